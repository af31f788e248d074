"""Commands that operate on an existing deployment folder."""

import logging
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.masks import ANALYST_ROLE
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.gold import COMPLIANCE_VIEW
from tillwatch.operators.latency import build_delivery_report
from tillwatch.operators.redrive import repair_and_classify
from tillwatch.plans.common import REPORT_TIME
from tillwatch.plans.streams import StreamConfig
from tillwatch.sources import compaction
from tillwatch.sources.folders import Folder
from tillwatch.sources.kafka import KafkaTopic
from tillwatch.sources.layers import Layers
from tillwatch.sources.scratch import materialize_observed
from tillwatch.sources.tables import AppendTable, all_files, batch_part
from tillwatch.streaming import chain
from tillwatch.streaming.counted import BATCH_MESSAGES, CountedIngest
from tillwatch.streaming.gold import RECEIPT_SCHEMA

logger = logging.getLogger(__name__)


def open_views(
    spark: SparkSession, folder: str, *, role: str = ANALYST_ROLE
) -> DataFrame:
    """Offer ``silver_masked``, as ``role`` sees it, and ``compliance_eda_view`` to SQL users. No table is written.

    ``REFRESH TABLE`` brings a view up to date with what any session or stream has loaded since.
    """
    chain.register_views(_open_deployment(spark, folder, "silver"), role)
    return spark.table(COMPLIANCE_VIEW)


def compact_bronze(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = REPORT_TIME,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
    grace_minutes: float = compaction.GRACE_PERIOD / timedelta(minutes=1),
) -> DataFrame:
    """Compact the ingestion date partitions older than the ``as_of`` date, and return file counts before and after.

    Safe to run concurrently with ingestion. Replaced files are also removed from the Silver stream's file listing,
    by the first run after that stream has read them and at least ``grace_minutes`` after they were replaced.
    """
    tables = _open_deployment(spark, folder, "bronze")
    files_before = _count_files_per_date(tables.bronze)
    for table, consumers in tables.appended_by("bronze"):
        compaction.compact(
            table, lambda day: day < as_of.date().isoformat(), target_bytes
        )
        compaction.retire(table, consumers, timedelta(minutes=grace_minutes))
    files_after = _count_files_per_date(tables.bronze)
    columns = {
        "ingestion_date": pa.array(files_after.keys(), pa.date32()),
        "is_closed": pa.array([day < as_of.date() for day in files_after], pa.bool_()),
        "files_before": pa.array(
            [files_before[day] for day in files_after], pa.int64()
        ),
        "files_after": pa.array(files_after.values(), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def redrive_quarantine(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = REPORT_TIME,
    update_gold: bool = True,
) -> DataFrame:
    """Repair quarantined messages, load those missing from Silver, and return each message's outcome.

    Pass ``update_gold=False`` while the Gold stream is running, as it picks up the new rows automatically.
    """
    tables = _open_deployment(spark, folder, "checkpoints/silver")
    run_time = timestamp_literal(as_of)
    classified = repair_and_classify(
        tables.quarantine.read(), tables.silver.read(), run_time
    )
    classified, metrics = materialize_observed(
        classified, new=F.count_if("is_new"), size=F.count("*")
    )
    if metrics["new"]:
        tables.silver.add(classified.filter("is_new"), batch_part("redrive"), run_time)
    tables.redrive_outcomes.replace(classified)
    logger.info(
        "Redrive: %d of %d quarantined messages loaded", metrics["new"], metrics["size"]
    )
    if update_gold:
        chain.StreamingPipeline(None, tables, as_of).catch_up("gold")
    return tables.redrive_outcomes.read()


def ingest_counted(
    spark: SparkSession,
    folder: str,
    *,
    source: str | None = None,
    kafka: KafkaTopic | None = None,
    batch_size: int = BATCH_MESSAGES,
    stop_after: int | None = None,
) -> DataFrame:
    """Load Bronze in batches of ``batch_size`` valid messages, up to ``stop_after`` messages, and return the run's counts.

    Reads from ``kafka`` if given, otherwise from the data directory ``source``, which defaults to ``folder``.
    The next run resumes immediately after the last message consumed.
    """
    messages = StreamConfig(kafka=kafka).topic(
        spark, source or folder, all_at_once=True
    )
    counts = CountedIngest(Layers(spark, folder)).run(messages, batch_size, stop_after)
    return spark.createDataFrame(pa.Table.from_pylist([counts]))


def delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report message latency from publish time to each layer, compared with the latency targets.

    The publish time is the message's Kafka timestamp or the timestamp of its source file.
    """
    tables = _open_deployment(spark, folder, "checkpoints/bronze")
    receipts = all_files(tables.gold_receipts, RECEIPT_SCHEMA, "json")
    commits = receipts.select(
        F.explode("loads").alias("load"),
        F.timestamp_seconds("epoch_seconds").alias("stored_at"),
    )
    return build_delivery_report(
        tables.bronze.read(stamped=True), tables.silver.read(stamped=True), commits
    )


def _open_deployment(spark: SparkSession, folder: str, needed: str) -> Layers:
    if not (Folder(spark, folder) / needed).exists():
        raise FileNotFoundError(
            f"{folder} is not the folder of a deployment: it has no {needed}"
        )
    return Layers(spark, folder)


def _count_files_per_date(table: AppendTable) -> Counter[date]:
    partition_dirs = (file.rsplit("/", 2)[1] for file in table.read().inputFiles())
    return Counter(
        date.fromisoformat(name.removeprefix(f"{table.partition_by}="))
        for name in partition_dirs
    )
