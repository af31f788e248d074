"""End-to-end operational procedures. Each sets up a deployment from the input tables and runs against it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.functions.times import hour_start, timestamp_literal
from tillwatch.operators import bronze, gold
from tillwatch.operators.privacy import MASKED_VIEW
from tillwatch.plans import deployment
from tillwatch.plans.common import REPORT_TIME, open_layers, read_messages, read_silver
from tillwatch.plans.streams import DEFAULT_STREAM_CONFIG, StreamConfig
from tillwatch.primitives.joins import combine_aggregates, union_by_name
from tillwatch.session import run_concurrently, shuffle_tasks
from tillwatch.sources.layers import Layers
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import BATCH_LOAD, AppendTable
from tillwatch.streaming import chain
from tillwatch.streaming.counted import BATCH_MESSAGES, CountedIngest
from tillwatch.streaming.runner import Batch, start_stream, await_termination

BACKFILL_TIME = datetime(2024, 1, 30, 12)
CONSUMER_PAUSE_TIME = datetime(2024, 1, 20, 12)
LOAD_TIMES = (datetime(2024, 1, 20, 23, 55), REPORT_TIME)
RUN_MESSAGE_LIMITS = (250, 250)

_BACKLOG_MESSAGES_PER_TASK = 500_000


def backfill_to_live(
    spark: SparkSession,
    data_dir: str,
    run: StreamConfig = DEFAULT_STREAM_CONFIG,
    *,
    topic_dir: str | None = None,
    backfilled_at: datetime = BACKFILL_TIME,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Backfill Silver and the daily table, then run the streaming pipeline into the same tables.

    Historical data is read from ``data_dir``, as is the topic unless ``topic_dir`` or Kafka is configured. A rerun
    skips a completed backfill and resumes the pipeline.
    """
    tables = open_layers(spark, run.folder)
    if tables.gold_daily.latest_version() is None:
        tables.silver.rebuild(
            read_silver(spark, data_dir), timestamp_literal(backfilled_at)
        )
        tables.gold_daily.replace(
            gold.backfill_daily_summary(tables.silver.read(), backfilled_at)
        )
    run.carry(tables, topic_dir or data_dir, chain.LAYERS, as_of)
    return tables.gold_daily.read().drop(
        "fraud_rate", "avg_risk_score", "top_fraud_location", "top_fraud_hour"
    )


def quarantine_redrive(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Load the topic into Silver, then repair the quarantined messages and redrive them into Silver and Gold."""
    tables = open_layers(spark, folder)
    DEFAULT_STREAM_CONFIG.carry(tables, data_dir, ["bronze", "silver"], as_of)
    return deployment.redrive_quarantine(spark, tables.base, as_of=as_of)


def stream_counted_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    batch_size: int = BATCH_MESSAGES,
    stops: Sequence[int] = RUN_MESSAGE_LIMITS,
) -> DataFrame:
    """Ingest the topic with one run per message limit in ``stops``, then a final run that drains the backlog.

    Returns each message's run number and, for valid messages in the limited runs, its batch number.
    """
    ingest = CountedIngest(open_layers(spark, folder))
    messages = DEFAULT_STREAM_CONFIG.topic(spark, data_dir, all_at_once=True)
    for message_limit in stops:
        ingest.run(messages, batch_size, message_limit)
    ingest.run(messages, shuffle_tasks(spark) * _BACKLOG_MESSAGES_PER_TASK)

    stored = union_by_name(
        ingest.bronze.read(), ingest.dead_letters.read().drop("batch_number")
    )
    return stored.select(
        *bronze.POSITION_COLUMNS,
        F.when(F.col("reason").isNull(), "BRONZE")
        .otherwise("DEAD_LETTER")
        .alias("outcome"),
        "run_number",
        F.when(F.col("run_number") <= len(stops), F.col("batch_number")).alias(
            "batch_number"
        ),
    )


def live_analyst_views(
    spark: SparkSession, data_dir: str, *, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Register the analyst views once and snapshot them after each load. The last load includes all remaining rows."""
    tables = open_layers(spark)
    history = read_silver(spark, data_dir)
    after_cutoff_flags = (
        (F.col("silver_processed_time") > timestamp_literal(load_time)).cast("int")
        for load_time in load_times[:-1]
    )
    assigned_load = sum(after_cutoff_flags, F.lit(1))
    snapshots = []
    for load_number, load_time in enumerate(load_times, 1):
        tables.silver.add(
            history.filter(assigned_load == load_number),
            f"{BATCH_LOAD}{load_number}",
            timestamp_literal(load_time),
        )
        _refresh_gold(tables, load_time)
        if snapshots:
            chain.refresh_views(spark)
        else:
            deployment.open_views(spark, tables.base)
        cards = spark.table(MASKED_VIEW).select("row_id", "credit_card")
        joined = cards.join(spark.table(gold.COMPLIANCE_VIEW), "row_id")
        columns = ("row_id", "credit_card", "daily_fraud_rate", "location_risk_trend")
        snapshots.append(
            materialize(
                joined.select(F.lit(load_number).alias("load_number"), *columns)
            )
        )
    return union_by_name(*snapshots)


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    paused_at: datetime = CONSUMER_PAUSE_TIME,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Compact hourly Bronze loads while a streaming consumer is paused, and reconcile row counts per date."""
    tables = open_layers(spark)
    ingestion_time = F.col("ingestion_timestamp")
    messages_by_hour = read_messages(spark, data_dir, for_parsing=False).repartition(
        shuffle_tasks(spark), hour_start(ingestion_time)
    )
    valid_rows = bronze.classify_messages(messages_by_hour).filter(
        F.col("reason").isNull()
    )
    hourly_part = F.concat_ws(
        "-", F.lit(f"{BATCH_LOAD}hour"), "ingestion_date", F.hour(ingestion_time)
    )
    consumer_log = AppendTable(
        spark,
        tables.path("received"),
        "ingestion_date date, read_before bigint, read_after bigint",
    )

    def consume_bronze(count_column: str) -> None:
        def write_batch_counts(batch: Batch) -> None:
            per_date = batch.rows.groupBy(
                ingestion_time.cast("date").alias("ingestion_date")
            )
            consumer_log.append(
                per_date.agg(F.count("*").alias(count_column)), batch.name
            )

        await_termination(
            start_stream(
                tables.bronze.stream().select(ingestion_time),
                write_batch_counts,
                tables.checkpoint("silver"),
                None,
            )
        )

    tables.bronze.append_parts(
        valid_rows.filter(ingestion_time < timestamp_literal(paused_at)), hourly_part
    )
    consume_bronze("read_before")
    tables.bronze.append_parts(
        valid_rows.filter(ingestion_time >= timestamp_literal(paused_at)), hourly_part
    )
    file_stats = deployment.compact_bronze(spark, tables.base, as_of=as_of)
    consume_bronze("read_after")

    stored_counts = tables.bronze.read().groupBy("ingestion_date")
    distinct_id_count = F.count_distinct("transaction_id")
    stored_counts = stored_counts.agg(
        F.count("*").alias("stored_rows"),
        distinct_id_count.alias("unique_transactions"),
    )
    read_counts = consumer_log.read().groupBy("ingestion_date")
    read_counts = read_counts.agg(
        *(sum_or_zero(name).alias(name) for name in ("read_before", "read_after"))
    )
    aggregates = (
        file_stats.select("ingestion_date", "is_closed"),
        stored_counts,
        read_counts,
        file_stats.drop("is_closed"),
    )
    return combine_aggregates(*aggregates, keys=["ingestion_date"])


def _refresh_gold(tables: Layers, as_of: datetime) -> None:
    silver = tables.silver.read()
    run_concurrently(
        tables.spark,
        lambda: tables.gold_daily.replace(gold.backfill_daily_summary(silver, as_of)),
        lambda: tables.gold_locations.upsert(
            gold.compute_recent_location_risk(silver, as_of), ["location"]
        ),
    )
