"""Shared helpers for starting streaming queries and passing micro-batches to their handlers.

A query can stop between any two writes of a micro-batch, and Spark then replays that batch. Handlers must therefore
be idempotent: they key appends by batch name, key updates to totals by batch number, or upsert.
"""

import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import SHUFFLE_PARTITIONS, overridden, shuffle_tasks
from tillwatch.sources.folders import Folder
from tillwatch.sources.tables import AppendTable

MAINTENANCE_INTERVAL_SECONDS = 60
ROWS_PER_TASK = 10_000

# Per-transaction or per-user state outgrows the heap, so use RocksDB unless the session is configured otherwise.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# No output waits for a watermark, so state eviction can be deferred to the next non-empty micro-batch.
_SKIP_EMPTY_BATCHES_CONFIG = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# On a local disk, the default checkpoint file manager spawns several shell processes for every file rename.
_LOCAL_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch whose ``name`` is stable across retries and unique across all streams.

    Evaluating ``rows`` commits the stream's state, so a handler must write or cache the entire DataFrame.
    """

    rows: DataFrame
    number: int
    name: str

    def packed(self, row_count: int) -> "Batch":
        """Return this batch coalesced to a partition count suited to ``row_count``. Cache the batch first.

        Stateful operators output one partition per state partition, so every write would otherwise run a task for each.
        """
        return replace(self, rows=self.rows.coalesce(row_count // ROWS_PER_TASK + 1))


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[Batch], object],
    checkpoint_path: str,
    trigger_interval: str | None,
    *,
    fills: Sequence[AppendTable] = (),
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``batch_handler``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. With ``None``, it processes
    and writes all available data, then terminates. ``fills`` lists the target tables that it appends to.
    """
    require_checkpoint(checkpoint_path, fills)
    query_future: Future[StreamingQuery] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful queries, but the handler runs ordinary batch jobs.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            batch_handler(
                Batch(batch_df, batch_id, f"{query_future.result().id}-{batch_id:010d}")
            )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", str(checkpoint_path))
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    is_local_checkpoint = Folder(spark, checkpoint_path).is_on_local_disk()
    default_config = (ROCKSDB_STATE_CONFIG if large_state else {}) | (
        _LOCAL_CHECKPOINT_CONFIG if is_local_checkpoint else {}
    )
    missing_config = {
        key: value
        for key, value in default_config.items()
        if spark.conf.get(key, None) is None
    }
    with overridden(
        spark,
        missing_config
        | _SKIP_EMPTY_BATCHES_CONFIG
        | {SHUFFLE_PARTITIONS: str(shuffle_tasks(spark))},
    ):
        query_future.set_result(writer.start())
    return query_future.result()


def require_checkpoint(checkpoint_path: str, tables: Sequence[AppendTable]) -> None:
    """Raise if a table has streamed rows but the checkpoint is missing, since a restart would append duplicates."""
    for table in tables:
        if (
            not Folder(table.spark, checkpoint_path).exists()
            and table.was_streamed_to()
        ):
            raise ValueError(
                f"{table.path} has streamed rows but {checkpoint_path} is missing, so all would load again"
            )


def count_committed_batches(query: StreamingQuery) -> int:
    """Count committed micro-batches as of the last progress report. An idle report carries the next batch's ID."""
    progress = query.lastProgress
    return progress["batchId"] + bool(progress["numInputRows"]) if progress else 0


def await_termination(
    *queries: StreamingQuery,
    each_second: Callable[[], None] = lambda: None,
    upkeep: Callable[[], None] = lambda: None,
) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the remaining queries.

    The ``upkeep`` maintenance callback runs once a minute while queries are active, and again after they finish.
    """
    try:
        active_queries, next_maintenance_time = (
            list(queries),
            time.monotonic() + MAINTENANCE_INTERVAL_SECONDS,
        )
        while active_queries := [
            query
            for query in active_queries
            if not query.awaitTermination(1 / len(active_queries))
        ]:
            each_second()
            if time.monotonic() >= next_maintenance_time:
                upkeep()
                next_maintenance_time = time.monotonic() + MAINTENANCE_INTERVAL_SECONDS
        upkeep()
    finally:
        for query in queries:
            query.stop()
