"""Pipeline health reports: latency, completeness and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import latency, reconciliation
from tillwatch.plans.common import (
    read_bronze,
    read_messages,
    read_transactions,
    read_writes,
)
from tillwatch.sources.scratch import materialize, output_folder
from tillwatch.sources.tables import write_report


def bronze_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean latency from transaction to ingestion, every 100 messages."""
    return latency.compute_ingest_progress(read_bronze(spark, data_dir, "event_time"))


def latency_sla_report(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_ms: float = latency.P95_TARGET_MS,
    folder: str | None = None
) -> DataFrame:
    """Write a JSON report of Bronze-to-Silver latency metrics and whether they meet the SLA threshold."""
    report = materialize(
        latency.build_sla_report(
            latency.compute_write_latencies(*_read_bronze_and_writes(spark, data_dir)),
            threshold_ms,
        )
    )
    write_report(
        report.withColumn("threshold_ms", F.lit(threshold_ms)),
        output_folder(spark, folder),
    )
    return report


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of Bronze-to-Silver latency."""
    return latency.compute_write_latencies(
        *_read_bronze_and_writes(spark, data_dir)
    ).histogram(latency.HISTOGRAM_BINS, "pair_count")


def latency_newest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze-to-Silver latency of the 1,000 most recently ingested transactions."""
    return latency.get_latest_pairs(*_read_bronze_and_writes(spark, data_dir))


def latency_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise event-to-Bronze, Bronze-to-Silver and end-to-end latency per day."""
    return latency.summarize_by_stage(read_transactions(spark, data_dir))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the load report as a JSON document with rounded rates, and return it unrounded."""
    messages = read_messages(spark, data_dir, for_parsing=False)
    report = materialize(
        reconciliation.build_load_report(
            messages, *_read_bronze_and_writes(spark, data_dir)
        )
    )
    rounded_columns = {
        name: F.round(name, 2)
        for name in ("duration_seconds", "throughput_per_sec", "success_rate")
    }
    write_report(report.withColumns(rounded_columns), output_folder(spark, folder))
    return report


def layer_count_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative Bronze and Silver row counts over time, to detect backlogs and stalls."""
    return reconciliation.build_count_timeline(
        *_read_bronze_and_writes(spark, data_dir)
    )


def layer_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ID mismatches between Bronze and the Silver write log."""
    return reconciliation.find_id_mismatches(*_read_bronze_and_writes(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic messages."""
    return reconciliation.find_offset_gaps(
        read_messages(spark, data_dir, for_parsing=False)
    )


def _read_bronze_and_writes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_bronze(spark, data_dir), read_writes(spark, data_dir)
