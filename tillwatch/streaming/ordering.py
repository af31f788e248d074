"""Backlog sorting, so that order-dependent jobs can process their input in bounded micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.tables import AppendTable
from tillwatch.streaming.runner import Batch, start_stream


def start_sorting(
    stream: DataFrame,
    order_by: Sequence[str],
    queue: AppendTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Sort each batch by ``order_by`` and append it to ``queue``, whose stream reads the files in ascending order.

    Input files may overlap in time, so a batch should include all pending files. The sort is a cluster-wide
    range shuffle and caches nothing.
    """

    def enqueue(batch: Batch) -> None:
        queue.append(batch.rows.orderBy(*order_by), batch.name)

    return start_stream(
        stream.select(queue.schema.names), enqueue, checkpoint, interval, fills=[queue]
    )
