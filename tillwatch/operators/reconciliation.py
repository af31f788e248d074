"""Reconciliation checks that every message sent was delivered exactly once.

``messages`` only needs the envelope columns; ``bronze`` needs those and ``transaction_id``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.functions.times import micros_between, ceil_timestamp
from tillwatch.operators.bronze import POSITION_COLUMNS
from tillwatch.primitives.joins import combine_aggregates, union_by_name
from tillwatch.primitives.ordered import running
from tillwatch.sources.scratch import materialize

POLL_INTERVAL = timedelta(seconds=3)


def build_load_report(
    messages: DataFrame, bronze: DataFrame, writes: DataFrame
) -> DataFrame:
    """Build a one-row report of messages sent, rows per layer, throughput, success rate, duplicates and missing ids."""
    sent_stats = messages.agg(
        F.count_distinct(*POSITION_COLUMNS).alias("events_sent"),
        F.min("ingestion_timestamp").alias("began"),
    )
    has_id = F.col("transaction_id").isNotNull()
    silver_rows = F.col("silver_rows")
    layer_stats = _count_layer_rows_by(F.col("transaction_id"), bronze, writes).agg(
        sum_or_zero("bronze_rows").alias("bronze_count"),
        sum_or_zero(silver_rows).alias("silver_count"),
        sum_or_zero(F.when(has_id & (silver_rows > 1), silver_rows - 1)).alias(
            "duplicate_rows"
        ),
        F.count_if(has_id & (silver_rows == 0)).alias("missing_ids"),
    )
    duration = micros_between(F.col("began"), F.col("ended")) / 1e6
    return combine_aggregates(
        sent_stats,
        layer_stats,
        writes.agg(F.max("silver_processed_time").alias("ended")),
    ).select(
        "events_sent",
        "bronze_count",
        "silver_count",
        duration.alias("duration_seconds"),
        F.when(duration > 0, F.try_divide("events_sent", duration)).alias(
            "throughput_per_sec"
        ),
        F.coalesce(
            F.try_divide(F.col("silver_count") * 100.0, "events_sent"), F.lit(0.0)
        ).alias("success_rate"),
        "duplicate_rows",
        "missing_ids",
    )


def find_id_mismatches(bronze: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the transaction ids that are missing from Silver, duplicated in Silver, or missing from Bronze."""
    status = (
        F.when(F.col("bronze_rows") == 0, "NOT_IN_BRONZE")
        .when(F.col("silver_rows") == 0, "NOT_IN_SILVER")
        .when(F.col("silver_rows") > 1, "DUPLICATED")
    )
    classified = _count_layer_rows_by(
        F.col("transaction_id"), bronze, writes
    ).withColumn("status", status)
    return classified.filter(
        F.col("transaction_id").isNotNull() & F.col("status").isNotNull()
    )


def build_count_timeline(bronze: DataFrame, writes: DataFrame) -> DataFrame:
    """Return cumulative Bronze and Silver row counts and the backlog for each poll interval with new rows."""
    poll_counts = materialize(
        _count_layer_rows_by(
            ceil_timestamp(F.col("arrival"), POLL_INTERVAL).alias("poll_time"),
            bronze,
            writes,
        )
    )
    counts = {
        "bronze_count": F.col("bronze_rows"),
        "silver_count": F.col("silver_rows"),
    }
    return running(poll_counts, order=["poll_time"], totals=counts).select(
        "poll_time",
        *counts,
        (F.col("bronze_count") - F.col("silver_count")).alias("backlog")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges per topic partition, with the ingestion times before and after each gap."""
    offsets = materialize(
        messages.select(*POSITION_COLUMNS, "ingestion_timestamp").distinct()
    )
    lag_columns = {"before": F.struct("source_offset", "ingestion_timestamp")}
    with_previous = running(
        offsets,
        keys=["source_partition"],
        order=["source_offset"],
        previous=lag_columns,
    )
    first_missing = F.col("before.source_offset") + 1
    return with_previous.filter(first_missing < F.col("source_offset")).select(
        "source_partition",
        first_missing.alias("first_missing"),
        (F.col("source_offset") - 1).alias("last_missing"),
        (F.col("source_offset") - first_missing).alias("missing_count"),
        F.col("before.ingestion_timestamp").alias("time_before"),
        F.col("ingestion_timestamp").alias("time_after"),
    )


def _count_layer_rows_by(
    group_key: Column, bronze: DataFrame, writes: DataFrame
) -> DataFrame:
    """Count Bronze and Silver rows grouped by an expression over ``transaction_id`` and ``arrival``, without a join."""
    layers = union_by_name(
        bronze.withColumns(
            {"arrival": F.col("ingestion_timestamp"), "is_silver": F.lit(False)}
        ),
        writes.withColumns(
            {"arrival": F.col("silver_processed_time"), "is_silver": F.lit(True)}
        ),
    )
    return layers.groupBy(group_key).agg(
        F.count_if(~F.col("is_silver")).alias("bronze_rows"),
        F.count_if("is_silver").alias("silver_rows"),
    )
