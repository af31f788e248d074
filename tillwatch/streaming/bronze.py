"""Streaming ingestion from the transaction topic into the Bronze layer."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators import bronze
from tillwatch.sources.tables import AppendTable, append_routed
from tillwatch.streaming.runner import Batch, start_stream

logger = logging.getLogger(__name__)

BRONZE_INTERVAL = "1 second"


def store_messages(
    classified_df: DataFrame, table: AppendTable, dead_letters: AppendTable, part: str
) -> Counter[str]:
    """Route rows from :func:`bronze.classify_messages` to the Bronze ``table`` or ``dead_letters`` in a single pass.

    Return the number of rows appended to each, keyed by ``consumed`` and ``errors`` respectively.
    """
    route = F.when(F.col("reason").isNull(), "consumed").otherwise("errors")
    return Counter(
        append_routed(
            classified_df, route, {"consumed": table, "errors": dead_letters}, part
        )
    )


def start_bronze_ingest(
    messages_df: DataFrame,
    table: AppendTable,
    dead_letters: AppendTable,
    checkpoint: str,
    interval: str | None = BRONZE_INTERVAL,
) -> StreamingQuery:
    """Start a stream that writes each micro-batch with :func:`store_messages` and logs the run's cumulative counts."""
    counts: Counter[str] = Counter()

    def write_batch(batch: Batch) -> None:
        counts.update(store_messages(batch.rows, table, dead_letters, batch.name))
        logger.info(
            "Bronze batch %d: %d consumed and %d errors",
            batch.number,
            counts["consumed"],
            counts["errors"],
        )

    return start_stream(
        bronze.classify_messages(messages_df),
        write_batch,
        checkpoint,
        interval,
        fills=[table, dead_letters],
    )
