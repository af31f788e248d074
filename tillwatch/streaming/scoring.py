"""Streaming fraud scoring for messages as they arrive on the topic."""

from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import payload
from tillwatch.functions.columns import with_column_evaluated_once
from tillwatch.functions.rules import is_accepted
from tillwatch.models.fraud import predict
from tillwatch.operators.bronze import POSITION_COLUMNS, decode
from tillwatch.operators.silver import to_typed_columns
from tillwatch.primitives.joins import union_by_name
from tillwatch.sources.tables import AppendTable
from tillwatch.streaming.dedup import emit_new_keys
from tillwatch.streaming.runner import Batch, start_stream

SCORE_SCHEMA = "source_partition int, source_offset bigint, transaction_id string, fraud_probability double"
AMOUNT_LIMIT = Decimal(10**13)


def start_fraud_scoring(
    messages_df: DataFrame,
    model: PipelineModel,
    scores_table: AppendTable,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that appends one fraud score per message with a valid amount, deduplicating redeliveries.

    State holds only the (partition, offset) pairs seen so far. Scores bypass state and are kept only for new pairs.
    """
    sent_amount = F.col("sent_amount")
    decoded_df = with_column_evaluated_once(
        decode(messages_df), "sent_amount", payload.amount("decimal(38,24)")
    )
    scores_df = predict(
        model,
        to_typed_columns(
            decoded_df.filter(is_accepted(sent_amount) & (sent_amount < AMOUNT_LIMIT))
        ),
    )
    scores_df = scores_df.select(
        *POSITION_COLUMNS,
        F.struct("transaction_id", "fraud_probability").alias("score")
    )
    new_positions_df = emit_new_keys(messages_df, POSITION_COLUMNS).withColumn(
        "is_new", F.lit(True)
    )

    def write_batch(batch: Batch) -> None:
        agg_exprs = F.min("score").alias("score"), F.bool_or("is_new").alias("is_new")
        positions_df = batch.rows.groupBy(*POSITION_COLUMNS).agg(*agg_exprs)
        new_scores_df = positions_df.filter(
            F.col("is_new") & F.col("score").isNotNull()
        )
        scores_table.append(
            new_scores_df.select(*POSITION_COLUMNS, "score.*"), batch.name
        )

    return start_stream(
        union_by_name(scores_df, new_positions_df),
        write_batch,
        checkpoint_path,
        trigger_interval,
        fills=[scores_table],
        large_state=True,
    )
