"""Streaming deduplication.

These operators are streaming aggregations. Unlike ``dropDuplicates``, they choose which row to keep by an explicit
ordering, and partial aggregation collapses duplicates before the shuffle. The micro-batch timestamp, which Spark
preserves across retries, identifies the batch in which a row was first seen.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import times
from tillwatch.primitives.joins import broadcast_if_small, union_by_name
from tillwatch.sources.scratch import cached
from tillwatch.sources.tables import AppendTable, append_routed
from tillwatch.streaming.runner import Batch, start_stream

logger = logging.getLogger(__name__)

RETENTION = timedelta(hours=24)

_OCCURRENCE_COLUMNS = ("transaction_id", "bronze_ingestion_time", "row_id")


def emit_new_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the batch where it first appears."""
    batch_time = F.current_timestamp()
    first_seen_df = (
        stream.withColumn("seen_at", batch_time)
        .groupBy(*keys)
        .agg(F.min("seen_at").alias("known_since"))
    )
    return first_seen_df.filter(F.col("known_since") == batch_time).select(*keys)


def emit_first_row_updates(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit ``keys`` and ``order_by`` when a key gets a new first row; ``supersedes`` is true if it replaces one."""
    batch_time = F.current_timestamp()
    grouped = stream.withColumn("seen_at", batch_time).groupBy(*keys)
    first_df = grouped.agg(
        F.min(F.struct(*order_by, "seen_at")).alias("first"),
        F.min("seen_at").alias("known_since"),
    )
    updates_df = first_df.filter(F.col("first.seen_at") == batch_time)
    return updates_df.select(
        *keys, "first.*", (F.col("known_since") != batch_time).alias("supersedes")
    ).drop("seen_at")


def deduplicate_by_period(occurrences_df: DataFrame) -> DataFrame:
    """Pick the ``passing`` row per ``transaction_id`` and ``period``, if the id was unseen for over ``RETENTION``.

    Periods are tumbling windows of that length. Only an id's earliest row by ``seen_at`` in a period can pass, and it
    is compared only with the id's last row in the previous period. On a stream, the watermark evicts older periods.
    It allows one extra period for out-of-order data; rows that arrive later than that get no ``verdict``.
    """
    ingestion_time = F.col("bronze_ingestion_time")
    period_offset = F.col("ahead")
    periods_df = (
        occurrences_df.select(
            *_OCCURRENCE_COLUMNS, "seen_at", F.explode(F.lit([0, 1])).alias("ahead")
        )
        .withColumn("period", _period(period_offset))
        .withWatermark("period", f"{3 * int(RETENTION.total_seconds())} seconds")
        .groupBy("transaction_id", "period")
        .agg(
            F.min(
                F.when(
                    period_offset == 0, F.struct("seen_at", ingestion_time, "row_id")
                )
            ).alias("first"),
            F.max(F.when(period_offset == 1, ingestion_time)).alias("last_before"),
        )
    )
    gap = F.col("first.bronze_ingestion_time") - F.col("last_before")
    passing_row_id = F.when(
        gap.isNull() | (gap > times.interval(RETENTION)), F.col("first.row_id")
    )
    return periods_df.select(
        "transaction_id",
        "period",
        F.struct(passing_row_id.alias("passing")).alias("verdict"),
    )


def start_redelivery_filter(
    transactions: DataFrame,
    passed: AppendTable,
    held_back: AppendTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Append deduplicated rows to ``passed`` and all other rows, with a ``reason``, to ``held_back``.

    The state store holds no PII: it identifies the passing rows, while the full rows bypass the aggregation.
    Rows behind the watermark are counted in a warning and deduplicated against the stored tables, so a single
    future timestamp cannot block later traffic. Late duplicates get the reason ``LATE_REDELIVERY``.
    """
    has_id = F.col("transaction_id").isNotNull()
    join_keys = ["transaction_id", "period"]
    verdicts_df = deduplicate_by_period(
        transactions.filter(has_id).withColumn("seen_at", F.current_timestamp())
    )
    ingestion_time = F.col("bronze_ingestion_time")
    is_late = has_id & F.col("verdict").isNull()
    late_time = F.when(is_late, ingestion_time)

    def deduplicate_late_rows(late_df: DataFrame, stats: dict) -> DataFrame:
        in_range = ingestion_time.between(
            times.timestamp_literal(stats["first"] - RETENTION),
            times.timestamp_literal(stats["last"] + RETENTION),
        )
        late_ids_df = broadcast_if_small(
            late_df.select("transaction_id"), stats["late"]
        )
        stored_df = (
            union_by_name(passed.read(), held_back.read())
            .filter(in_range)
            .join(late_ids_df, "transaction_id", "left_semi")
        )
        occurrence_dfs = (
            df.select(*_OCCURRENCE_COLUMNS, F.lit(rank).alias("seen_at"))
            for rank, df in enumerate([stored_df, late_df])
        )
        return deduplicate_by_period(union_by_name(*occurrence_dfs)).withColumnRenamed(
            "verdict", "late_verdict"
        )

    def process_batch(batch: Batch) -> None:
        records_df = (
            batch.rows.filter(F.col("verdict").isNull())
            .drop("verdict")
            .withColumn("period", _period(0))
        )
        joined_df = records_df.join(
            batch.rows.select(*join_keys, "verdict").dropna(), join_keys, "left"
        )
        stat_exprs = {
            "late": F.count(late_time),
            "first": F.min(late_time),
            "last": F.max(late_time),
        }
        with cached(batch.rows), cached(joined_df, **stat_exprs) as stats:
            verdict = F.col("verdict")
            if stats["late"]:
                logger.warning(
                    "Batch %d: %d rows came too late for the state",
                    batch.number,
                    stats["late"],
                )
                joined_df = joined_df.join(
                    deduplicate_late_rows(joined_df.filter(is_late), stats),
                    join_keys,
                    "left",
                )
                verdict = F.coalesce("verdict", "late_verdict")
            reason = (
                F.when(~has_id, "MISSING_ID")
                .when(is_late, "LATE_REDELIVERY")
                .otherwise("REDELIVERED")
            )
            is_passing = F.col("row_id") == verdict["passing"]
            route = F.when(is_passing, "passed").otherwise("held")
            tables = {"passed": passed, "held": held_back}
            append_routed(
                joined_df.withColumn("reason", F.when(route == "held", reason)),
                route,
                tables,
                batch.name,
            )

    stream = union_by_name(transactions, verdicts_df)
    sinks = [passed, held_back]
    return start_stream(
        stream, process_batch, checkpoint, interval, fills=sinks, large_state=True
    )


def _period(offset: Column | int) -> Column:
    period_index = (
        times.intervals_since_epoch(F.col("bronze_ingestion_time"), RETENTION) + offset
    )
    return F.timestamp_seconds(period_index * int(RETENTION.total_seconds()))
