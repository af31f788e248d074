"""Streaming load from Bronze to Silver, deduplicated by transaction ID.

The stream is a union of the Bronze rows and marker rows ("claims"), one for each transaction ID whose earliest
delivery is in the batch. Claims come from state that holds only IDs and positions, so a batch's cost scales with
its own size, and Silver is scanned only when a row needs correcting. IDs loaded by batch jobs enter the same
state and sort before any streamed delivery, so the stream never duplicates their rows.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import timestamp_literal
from tillwatch.operators import silver
from tillwatch.operators.bronze import decode
from tillwatch.operators.silver import DELIVERY_ORDER
from tillwatch.primitives.joins import broadcast_if_small, union_by_name
from tillwatch.session import run_concurrently
from tillwatch.sources.layers import SilverTable
from tillwatch.sources.scratch import cached
from tillwatch.sources.tables import BATCH_LOAD, AppendTable
from tillwatch.streaming.dedup import emit_first_row_updates
from tillwatch.streaming.runner import Batch, start_stream

logger = logging.getLogger(__name__)

SILVER_INTERVAL = "1 minute"


def start_silver_load(
    bronze_df: DataFrame,
    silver_table: SilverTable,
    quarantine_table: AppendTable,
    checkpoint_path: str,
    trigger_interval: str | None = SILVER_INTERVAL,
    exempt_clean_rows: bool = False,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Start a query that keeps each transaction's earliest eligible Bronze row in Silver, regardless of read order.

    Ineligible rows go to ``quarantine_table``. ``exempt_clean_rows`` is passed to :func:`silver.quality_score`.
    The load timestamp is ``run_time`` if given, otherwise the micro-batch timestamp.
    """
    deliveries_df = bronze_df.select(
        "transaction_id",
        *DELIVERY_ORDER,
        "published_at",
        F.col("raw_payload").alias("message"),
        silver.quality_score(F.col("data_quality_flags"), exempt_clean_rows).alias(
            "data_quality_score"
        ),
        silver.is_silver_eligible().alias("qualifies"),
    )
    candidates_df = union_by_name(
        deliveries_df.filter("qualifies").withColumn("is_streamed", F.lit(True)),
        silver_table.batch_loaded_ids().withColumn("is_streamed", F.lit(False)),
    )
    earliest_df = emit_first_row_updates(
        candidates_df, ["transaction_id"], ["is_streamed", *DELIVERY_ORDER]
    )
    claims_df = earliest_df.filter(F.col("is_streamed") | F.col("supersedes"))
    load_timestamp = timestamp_literal(run_time) if run_time else F.localtimestamp()
    row_filters = {
        "claims": F.col("is_streamed"),
        "corrections": F.col("supersedes"),
        "rejects": ~F.col("qualifies"),
    }

    def write_silver(batch: Batch, claim_count: int, correction_count: int) -> int:
        if correction_count:
            silver_table.retract(
                _find_superseded_rows(batch, correction_count, silver_table),
                batch.name,
                load_timestamp,
            )
        return (
            silver_table.add(
                _select_claimed_rows(batch.rows), batch.name, load_timestamp
            )
            if claim_count
            else 0
        )

    def write_quarantine(batch: Batch, reject_count: int) -> int:
        return (
            quarantine_table.append(
                silver.get_quarantined_messages(
                    batch.rows.filter(row_filters["rejects"])
                ),
                batch.name,
            )
            if reject_count
            else 0
        )

    def write_batch(batch: Batch) -> None:
        with cached(
            batch.rows,
            **{name: F.count_if(condition) for name, condition in row_filters.items()},
        ) as counts:
            batch = batch.packed(counts["size"])
            loaded_count, quarantined_count = run_concurrently(
                batch.rows.sparkSession,
                lambda: write_silver(batch, counts["claims"], counts["corrections"]),
                lambda: write_quarantine(batch, counts["rejects"]),
            )
        logger.info(
            "Silver batch %d: %d rows loaded, %d quarantined",
            batch.number,
            loaded_count,
            quarantined_count,
        )

    target_tables = [silver_table.additions, quarantine_table]
    return start_stream(
        union_by_name(deliveries_df, claims_df),
        write_batch,
        checkpoint_path,
        trigger_interval,
        fills=target_tables,
        large_state=True,
    )


def _select_claimed_rows(batch_df: DataFrame) -> DataFrame:
    """Build a Silver row for each claimed transaction ID from its earliest eligible delivery in the batch."""
    eligible_delivery = F.when(
        F.col("qualifies"),
        F.struct(*DELIVERY_ORDER, "published_at", "message", "data_quality_score"),
    )
    transactions_df = batch_df.groupBy("transaction_id").agg(
        F.min(eligible_delivery).alias("first"),
        F.bool_or("is_streamed").alias("is_claimed"),
    )
    return silver.from_decoded_messages(
        decode(transactions_df.filter("is_claimed").select("first.*")),
        F.localtimestamp(),
    )


def _find_superseded_rows(
    batch: Batch, correction_count: int, silver_table: SilverTable
) -> DataFrame:
    """Return rows from previous micro-batches that are superseded by an earlier delivery or a batch-loaded row."""
    superseded_ids_df = broadcast_if_small(
        batch.rows.filter("supersedes").select("transaction_id"), correction_count
    )
    streamed_df = silver_table.read().filter(
        ~F.col("load").startswith(BATCH_LOAD) & (F.col("load") != batch.name)
    )
    return streamed_df.join(superseded_ids_df, "transaction_id", "left_semi")
