"""Streaming jobs.

By default a job processes the available input and returns its output table. Rerunning it with the same folder
resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.models.fraud import load_or_train_model
from tillwatch.operators.bronze import with_flag_columns
from tillwatch.operators.silver import TRANSACTION_COLUMNS, DERIVED_COLUMNS
from tillwatch.plans.common import (
    REPORT_TIME,
    open_layers,
    read_silver,
    repartition_topic,
)
from tillwatch.sources.compaction import StreamConsumer, compact_if_needed
from tillwatch.sources.inputs import SCHEMAS, batch_limit_options, stream_input
from tillwatch.sources.kafka import KafkaTopic
from tillwatch.sources.layers import Layers
from tillwatch.sources.tables import AppendTable, SnapshotTable
from tillwatch.streaming import chain, dedup, gold, monitors, outliers, scoring
from tillwatch.streaming.ordering import start_sorting
from tillwatch.streaming.runner import await_termination

_INGESTION_ORDER = ("bronze_ingestion_time", "row_id")


@dataclass(frozen=True)
class StreamConfig:
    """Runtime configuration for a streaming job.

    ``folder`` holds its tables and checkpoints. ``kafka`` is read in place of the ``topic_messages`` files.
    ``batch_size`` caps the input files or Kafka messages per micro-batch. A ``continuous`` job runs indefinitely
    at its default trigger interval; setting ``interval`` (e.g. ``"10 seconds"``) overrides it and implies ``continuous``.
    """

    folder: str | None = None
    kafka: KafkaTopic | None = None
    batch_size: int | None = None
    continuous: bool = False
    interval: str | None = None

    def source(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        *,
        all_at_once: bool = False,
    ) -> DataFrame:
        """Read an input table as a stream. With ``all_at_once``, all pending files form one micro-batch."""
        return stream_input(
            spark,
            data_dir,
            table,
            {} if all_at_once else batch_limit_options(spark, self.batch_size),
        )

    def topic(
        self, spark: SparkSession, data_dir: str, *, all_at_once: bool = False
    ) -> DataFrame:
        """Read the topic as a stream. For file sources, ``published_at`` is the file modification time."""
        if self.kafka:
            return self.kafka.stream(spark, self.batch_size)
        messages = self.source(
            spark, data_dir, "topic_messages", all_at_once=all_at_once
        )
        return repartition_topic(
            messages.withColumn(
                "published_at", F.col("_metadata.file_modification_time")
            ),
            data_dir,
        )

    def pace(self, layer: str) -> str | None:
        """Return the trigger interval for ``layer``, or None to process the available input and stop."""
        return self.interval or (chain.INTERVALS[layer] if self.continuous else None)

    def carry(
        self,
        tables: Layers,
        data_dir: str,
        layers: Sequence[str],
        as_of: datetime | None = None,
        spare_clean_rows: bool = False,
    ) -> None:
        """Run the given pipeline layers. A continuous run uses the wall clock instead of ``as_of``."""
        messages = self.topic(tables.spark, data_dir)
        intervals = {layer: self.pace(layer) for layer in chain.sort_layers(*layers)}
        if any(intervals.values()):
            chain.StreamingPipeline(
                messages, tables, spare_clean_rows=spare_clean_rows
            ).keep_running(intervals)
        else:
            chain.StreamingPipeline(messages, tables, as_of, spare_clean_rows).catch_up(
                *layers
            )


DEFAULT_STREAM_CONFIG = StreamConfig()


def topic_to_gold(
    spark: SparkSession,
    data_dir: str,
    run: StreamConfig = DEFAULT_STREAM_CONFIG,
    *,
    as_of: datetime = REPORT_TIME,
    layers: Sequence[str] = chain.LAYERS,
    spare_clean_rows: bool = False,
) -> DataFrame:
    """Stream the topic through Bronze, Silver and all Gold tables, register the SQL views, and return the daily summary.

    ``layers`` selects which layers run. Location risk is computed as of ``as_of``, except that a continuous run
    takes its reference time from Silver. With ``spare_clean_rows`` a clean row gets a quality score of 100, not 90.
    The views are registered at startup; they are refreshed, and the rows counted, after each Gold update.
    """
    tables = open_layers(spark, run.folder)
    chain.register_views(tables)
    run.carry(tables, data_dir, layers, as_of, spare_clean_rows)
    chain.log_row_counts(tables)
    return tables.gold_daily.read().drop(
        "avg_risk_score", "top_fraud_location", "top_fraud_hour", "updated_at"
    )


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Ingest the topic into Bronze, flagging data-quality issues and dead-lettering corrupt messages."""
    tables = open_layers(spark, run.folder)
    run.carry(tables, data_dir, ["bronze"])
    return with_flag_columns(tables.bronze.read())


def stream_bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    run: StreamConfig = DEFAULT_STREAM_CONFIG,
    *,
    ingest: bool = True,
    spare_clean_rows: bool = False,
) -> DataFrame:
    """Load new Bronze rows into Silver: typed, scored and deduplicated by transaction ID.

    The job also ingests the topic into Bronze. Disable ``ingest`` if another application does that.
    """
    tables = open_layers(spark, run.folder)
    run.carry(
        tables,
        data_dir,
        ["bronze", "silver"] if ingest else ["silver"],
        spare_clean_rows=spare_clean_rows,
    )
    return tables.silver.read().select(
        *TRANSACTION_COLUMNS,
        *DERIVED_COLUMNS,
        "bronze_ingestion_time",
        "data_quality_score",
    )


def stream_silver_dedup(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Deduplicate transactions that are redelivered within 24 hours. Files must arrive in ingestion order."""
    tables = open_layers(spark, run.folder)
    deduplicated = AppendTable(
        spark, tables.path("deduplicated"), SCHEMAS["card_transactions"]
    )
    rejected = AppendTable(
        spark,
        tables.path("held_back"),
        f"{SCHEMAS['card_transactions']}, reason string",
    )
    checkpoint = tables.checkpoint("deduplicated")
    _run_in_ingestion_order(
        data_dir,
        run,
        deduplicated.schema,
        dedup.start_redelivery_filter,
        [deduplicated, rejected],
        checkpoint,
    )
    return deduplicated.read().select(
        "row_id",
        "transaction_id",
        "user_id",
        "amount",
        "event_time",
        "bronze_ingestion_time",
    )


def stream_gold_daily_upsert(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Update the daily summary from the change feed, correcting past days for late-arriving rows."""
    return _maintain_gold_table(spark, data_dir, run, "daily").drop("updated_at")


def stream_gold_hourly_trends(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Update the hourly trends from the change feed, aggregating full hours and including late-arriving rows."""
    return _maintain_gold_table(spark, data_dir, run, "hourly")


def stream_gold_location_risk(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Maintain location risk levels over a sliding seven-day window, expiring old rows and inactive locations."""
    return _maintain_gold_table(spark, data_dir, run, "locations")


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Log amounts that are outliers relative to the user's previous 30 days. Files must arrive in ingestion order."""
    tables = open_layers(spark, run.folder)
    alerts = AppendTable(spark, tables.path("outlier_alerts"), outliers.ALERT_SCHEMA)
    checkpoint = tables.checkpoint("outlier_alerts")
    _run_in_ingestion_order(
        data_dir,
        run,
        outliers.INPUT_SCHEMA,
        outliers.start_outlier_alerts,
        [alerts],
        checkpoint,
    )
    return alerts.read()


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Track the messages consumed, errors, offset and mean latency per topic partition and hour."""
    tables = open_layers(spark, run.folder)
    messages = run.topic(spark, data_dir)
    table = SnapshotTable(
        spark, tables.path("ingest_statistics"), monitors.INGEST_STATISTICS_SCHEMA
    )
    await_termination(
        monitors.start_ingest_monitor(
            messages, table, tables.checkpoint("ingest_statistics"), run.pace("silver")
        )
    )
    return table.read()


def stream_silver_lag_watch(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Track the transactions that did not reach Silver within two seconds."""
    tables = open_layers(spark, run.folder)
    breach_log = AppendTable(
        spark, tables.path("lag_breaches"), monitors.BREACH_LOG_SCHEMA
    )
    messages = run.topic(spark, data_dir)
    writes = run.source(spark, data_dir, "silver_writes")
    query = monitors.start_lag_monitor(
        messages,
        writes,
        breach_log,
        tables.checkpoint("lag_breaches"),
        run.pace("silver"),
    )
    await_termination(query, upkeep=lambda: compact_if_needed(breach_log))
    return monitors.current_breaches(breach_log.read())


def stream_pii_access_monitor(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Monitor PII access per role over sliding three-hour windows."""
    tables = open_layers(spark, run.folder)
    statements = run.source(spark, data_dir, "query_history")
    table = SnapshotTable(
        spark, tables.path("access_windows"), monitors.ACCESS_WINDOWS_SCHEMA
    )
    await_termination(
        monitors.start_access_monitor(
            statements, table, tables.checkpoint("access_windows"), run.pace("gold")
        )
    )
    return table.read()


def stream_fraud_model_scores(
    spark: SparkSession, data_dir: str, run: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Score incoming messages with a model that is trained on historical data in the first run and then reused."""
    tables = open_layers(spark, run.folder)
    messages = run.topic(spark, data_dir)
    model = load_or_train_model(
        read_silver(spark, data_dir), tables.path("fraud_model")
    )
    table = AppendTable(spark, tables.path("fraud_scores"), scoring.SCORE_SCHEMA)
    query = scoring.start_fraud_scoring(
        messages, model, table, tables.checkpoint("fraud_scores"), run.pace("bronze")
    )
    await_termination(query, upkeep=lambda: compact_if_needed(table))
    return table.read()


def _maintain_gold_table(
    spark: SparkSession, data_dir: str, run: StreamConfig, name: str
) -> DataFrame:
    tables = open_layers(spark, run.folder)
    changes = gold.change_feed(run.source(spark, data_dir, "card_transactions"))
    table = getattr(tables, f"gold_{name}")
    checkpoint = tables.checkpoint(f"gold_{name}")
    await_termination(
        gold.start_gold(
            changes, gold.GoldTables(**{name: table}), checkpoint, run.pace("gold")
        )
    )
    return table.read()


def _run_in_ingestion_order(
    data_dir: str,
    run: StreamConfig,
    schema: StructType | str,
    start: Callable[..., StreamingQuery],
    outputs: Sequence[AppendTable],
    checkpoint: str,
) -> None:
    """Run a job that requires ingestion order: sort the pending transactions, then process them in bounded batches.

    By default all pending files are sorted together. Set ``batch_size`` only if older files hold earlier rows.
    """
    spark = outputs[0].spark
    interval = run.pace("silver")
    queue = AppendTable(spark, f"{checkpoint}_queue", schema)
    transactions = run.source(
        spark, data_dir, "card_transactions", all_at_once=not run.batch_size
    )

    def compact_tables() -> None:
        compact_if_needed(queue, [StreamConsumer(checkpoint)])
        for table in outputs:
            compact_if_needed(table)

    sort_query = start_sorting(
        transactions, _INGESTION_ORDER, queue, f"{checkpoint}_sorting", interval
    )
    try:
        if not interval:
            await_termination(sort_query)
        await_termination(
            sort_query,
            start(queue.stream(), *outputs, checkpoint, interval),
            upkeep=compact_tables,
        )
    finally:
        sort_query.stop()
