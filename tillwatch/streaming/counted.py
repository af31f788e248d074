"""Ingestion with batch sizes and run limits measured in messages, independent of the topic's file boundaries.

A stream assigns sequence numbers to all pending messages in topic order and queues them. A run then advances a cursor
through the queue. Each batch range goes to a write-ahead log, so a restart replays the same range and stores it once.
"""

import logging
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import integer_divide
from tillwatch.operators import bronze
from tillwatch.operators.silver import DELIVERY_ORDER
from tillwatch.primitives.ordered import running
from tillwatch.sources.compaction import compact_if_needed
from tillwatch.sources.folders import Folder
from tillwatch.sources.inputs import SCHEMAS
from tillwatch.sources.layers import Layers
from tillwatch.sources.tables import AppendTable
from tillwatch.streaming.bronze import store_messages
from tillwatch.streaming.runner import (
    Batch,
    require_checkpoint,
    start_stream,
    await_termination,
)

logger = logging.getLogger(__name__)

BATCH_MESSAGES = 100
RUN_COLUMNS = "run_number int, batch_number int"

_QUEUE_SCHEMA = f"""
    {SCHEMAS["topic_messages"]}, published_at timestamp,
    is_sound boolean, read_before bigint, consumed_before bigint, shelf bigint"""
_MESSAGES_PER_SHELF = 10_000_000


class _BatchRange(NamedTuple):
    """A batch's sequence numbers ``[first, end)``. ``consumed`` is the cumulative valid message count at ``end``."""

    number: int = -1
    run_number: int = 0
    batch_number: int = 0
    first: int = 0
    end: int = 0
    consumed_before: int = 0
    consumed: int = 0


class CountedIngest:
    """Count-based Bronze ingestion for one deployment."""

    def __init__(self, tables: Layers):
        self.bronze = tables.bronze.with_columns(RUN_COLUMNS)
        self.dead_letters = tables.dead_letters.with_columns(RUN_COLUMNS)
        self._checkpoint = tables.checkpoint("counted_ingest")
        self._queue = AppendTable(
            tables.spark, f"{self._checkpoint}/queue", _QUEUE_SCHEMA, "shelf"
        )
        self._steps = Folder(tables.spark, f"{self._checkpoint}/steps")

    def run(
        self,
        messages: DataFrame,
        batch_size: int = BATCH_MESSAGES,
        stop_after: int | None = None,
    ) -> Counter[str]:
        """Commit batches of ``batch_size`` valid messages until ``stop_after`` are consumed or the topic is drained.

        Corrupt messages count towards neither limit. Returns the run's ``consumed`` and ``errors`` counts.
        """
        if batch_size < 1:
            raise ValueError("a batch needs at least one message")
        require_checkpoint(self._checkpoint, [self.bronze, self.dead_letters])
        await_termination(
            start_stream(messages, self._enqueue, f"{self._checkpoint}/stream", None)
        )
        compact_if_needed(self._queue)

        batch = _BatchRange()
        counts = Counter(consumed=0, errors=0)
        if wal_files := self._steps.glob("[0-9]*"):
            self._carry_out(
                batch := _BatchRange(**self._steps.read_json(wal_files[-1]))
            )
        batch = batch._replace(run_number=batch.run_number + 1, batch_number=0)
        while stop_after is None or counts["consumed"] < stop_after:
            target_size = (
                batch_size
                if stop_after is None
                else min(batch_size, stop_after - counts["consumed"])
            )
            if not (next_batch := self._plan(batch, target_size)):
                break
            batch = next_batch
            self._steps.write_json(f"{batch.number:012d}.json", batch._asdict())
            counts.update(self._carry_out(batch))
        logger.info(
            "Run %d: %d consumed and %d errors",
            batch.run_number,
            counts["consumed"],
            counts["errors"],
        )
        return counts

    def _enqueue(self, batch: Batch) -> None:
        last_partition_start = (
            max(map(_parse_partition_value, self._queue.pieces()), default=0)
            * _MESSAGES_PER_SHELF
        )
        read, consumed = _get_ingest_progress(
            self._between(last_partition_start, last_partition_start)
        ) or (0, 0)
        decoded_df = bronze.decode(batch.rows, "transaction_id").withColumn(
            "is_sound", F.col("payload").isNotNull()
        )
        counts = {
            "read_before": F.lit(1),
            "consumed_before": F.col("is_sound").cast("int"),
        }
        with self._queue.folder.staging() as staging_dir:
            decoded_df.drop("payload").write.parquet(staging_dir.path)
            staged_df = decoded_df.sparkSession.read.parquet(
                f"{staging_dir.path}/*.parquet"
            )
            numbered_df = running(
                staged_df, order=DELIVERY_ORDER, totals=counts, inclusive=False
            ).withColumns(
                {
                    "read_before": F.col("read_before") + read,
                    "consumed_before": F.col("consumed_before") + consumed,
                }
            )
            partition_id = integer_divide(F.col("consumed_before"), _MESSAGES_PER_SHELF)
            self._queue.append(
                numbered_df.withColumn("shelf", partition_id), batch.name
            )

    def _plan(self, last: _BatchRange, wanted: int) -> _BatchRange | None:
        """Return the next range, ending after ``wanted`` valid messages or at the queue's end; None if drained."""
        limit = last.consumed + wanted
        next_df = self._between(last.consumed, limit).filter(
            f"read_before >= {last.end} AND consumed_before < {limit}"
        )
        if not (progress := _get_ingest_progress(next_df)):
            return None
        end, consumed = progress
        return _BatchRange(
            last.number + 1,
            last.run_number,
            last.batch_number + 1,
            last.end,
            end,
            last.consumed,
            consumed,
        )

    def _carry_out(self, batch: _BatchRange) -> Counter[str]:
        df = self._between(batch.consumed_before, batch.consumed)
        df = df.filter(F.col("read_before").between(batch.first, batch.end - 1))
        tagged_df = df.withColumns(
            {
                "run_number": F.lit(batch.run_number),
                "batch_number": F.lit(batch.batch_number),
            }
        )
        part_name = f"counted-{batch.number:012d}"
        return store_messages(
            bronze.classify_messages(tagged_df),
            self.bronze,
            self.dead_letters,
            part_name,
        )

    def _between(self, consumed_from: int, consumed_through: int) -> DataFrame:
        """Read the queue partitions that cover the given inclusive range of valid message counts."""
        partition_ids = range(
            consumed_from // _MESSAGES_PER_SHELF,
            consumed_through // _MESSAGES_PER_SHELF + 1,
        )
        return self._queue.read_pieces(
            [
                path
                for path in self._queue.pieces()
                if _parse_partition_value(path) in partition_ids
            ]
        )


def _get_ingest_progress(queue_df: DataFrame) -> tuple[int, int] | None:
    """Return the cumulative (read, consumed) counts through the last message, or None if ``queue_df`` is empty."""
    progress = F.max(
        F.struct(
            F.col("read_before") + 1,
            F.col("consumed_before") + F.col("is_sound").cast("int"),
        )
    )
    return queue_df.agg(progress).first()[0]


def _parse_partition_value(piece: str) -> int:
    return int(piece.rpartition("=")[2])
