"""Streaming monitors for ingestion, Silver load lag and PII access.

None of them uses a watermark, so late rows are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import times
from tillwatch.operators import latency
from tillwatch.operators.audit import ACCESS_WINDOW_HOURS, references_pii
from tillwatch.operators.bronze import extract_typed_column
from tillwatch.primitives.joins import union_by_name
from tillwatch.sources.tables import AppendTable, SnapshotTable
from tillwatch.streaming.dedup import emit_new_keys
from tillwatch.streaming.history import RunningTotals
from tillwatch.streaming.runner import Batch, start_stream

INGEST_STATISTICS_SCHEMA = """
    source_partition int, hour_start timestamp_ntz, consumed bigint, errors bigint,
    max_offset bigint, avg_latency_ms double"""
BREACH_LOG_SCHEMA = """
    transaction_id string, first_ingested timestamp_ntz, first_written timestamp_ntz,
    lag_ms bigint, status string, batch bigint"""
ACCESS_WINDOWS_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, role_name string,
    pii_queries bigint, unique_users bigint, rows_produced bigint"""


def start_ingest_monitor(
    messages: DataFrame, table: SnapshotTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Continuously upsert ingestion statistics per topic partition and hour."""

    def process_batch(batch: Batch) -> None:
        table.upsert(batch.rows, ["source_partition", "hour_start"])

    return start_stream(
        latency.ingest_statistics(messages), process_batch, checkpoint, interval
    )


def start_lag_monitor(
    messages: DataFrame,
    silver_writes: DataFrame,
    breach_log: AppendTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Log every change in a transaction's SLA breach status. Read the log with :func:`current_breaches`.

    Both streams are unioned and aggregated by transaction id. Unlike a stream-stream join, this avoids fan-out
    and lets either stream run arbitrarily far ahead of the other.
    """
    batch_time = F.current_timestamp()
    events_df = union_by_name(
        extract_typed_column(messages, "transaction_id"), silver_writes
    ).filter(F.col("transaction_id").isNotNull())
    by_transaction = events_df.withColumn("seen_at", batch_time).groupBy(
        "transaction_id"
    )
    by_transaction = by_transaction.agg(
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.min("silver_processed_time").alias("first_written"),
        F.min("seen_at").alias("known_since"),
    )
    lag_ms = latency.to_epoch_millis("first_written") - latency.to_epoch_millis(
        "first_ingested"
    )
    status = F.when(F.col("first_written").isNull(), "NOT_WRITTEN").when(
        lag_ms >= latency.P95_TARGET_MS, "LATE"
    )
    # An id from an earlier batch may already be logged as a breach, so log it even if it now meets the SLA.
    should_log = status.isNotNull() | (F.col("known_since") != batch_time)
    changes_df = by_transaction.filter(should_log).withColumns(
        {"lag_ms": lag_ms, "status": status}
    )

    def process_batch(batch: Batch) -> None:
        breach_log.append(
            batch.rows.withColumn("batch", F.lit(batch.number)), batch.name
        )

    return start_stream(
        changes_df,
        process_batch,
        checkpoint,
        interval,
        fills=[breach_log],
        large_state=True,
    )


def current_breaches(breach_log_df: DataFrame) -> DataFrame:
    """Return the transactions whose latest entry in the lag monitor's log is an SLA breach."""
    entry = F.struct("first_ingested", "first_written", "lag_ms", "status")
    latest_df = breach_log_df.groupBy("transaction_id").agg(
        F.max_by(entry, "batch").alias("entry")
    )
    return latest_df.select("transaction_id", "entry.*").filter(
        F.col("status").isNotNull()
    )


def start_access_monitor(
    query_history: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Maintain PII query counts and distinct user counts per role and three-hour sliding window.

    The state store tracks the users seen in each window and emits each new user once; other metrics are additive.
    """
    totals = RunningTotals(
        table.spark,
        f"{checkpoint}/totals",
        keys="window_start timestamp_ntz, role_name string",
        sums="pii_queries bigint, unique_users bigint, rows_produced bigint",
    )
    hour = times.interval(times.HOUR)
    access_df = (
        query_history.filter(references_pii())
        .withColumn("back", F.explode(F.lit(list(range(ACCESS_WINDOW_HOURS)))))
        .withColumn(
            "window_start", times.hour_start(F.col("start_time")) - hour * F.col("back")
        )
    )
    new_users_df = emit_new_keys(
        access_df.filter(F.col("user_name").isNotNull()),
        ["window_start", "role_name", "user_name"],
    )
    changes_df = union_by_name(
        access_df.select(
            "window_start", "role_name", "rows_produced", F.lit(1).alias("pii_queries")
        ),
        new_users_df.select(
            "window_start", "role_name", F.lit(1).alias("unique_users")
        ),
    )

    def process_batch(batch: Batch) -> None:
        windows_df = totals.add(batch.rows, batch.number).fillna(
            0, ["unique_users", "rows_produced"]
        )
        table.replace(
            windows_df.withColumn(
                "window_end", F.col("window_start") + hour * ACCESS_WINDOW_HOURS
            )
        )

    return start_stream(
        changes_df, process_batch, checkpoint, interval, large_state=True
    )
