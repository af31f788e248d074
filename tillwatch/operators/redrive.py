"""Reprocess quarantined messages whose timestamp or amount is valid but in a different format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import payload
from tillwatch.operators import silver
from tillwatch.operators.bronze import ENVELOPE_COLUMNS, POSITION_COLUMNS, decode
from tillwatch.operators.silver import DELIVERY_ORDER
from tillwatch.primitives.joins import join_summaries, broadcast_if_small, union_by_name
from tillwatch.sources.scratch import materialize, materialize_counted


def repair_and_classify(
    quarantined: DataFrame, existing_silver: DataFrame, processed_at: Column
) -> DataFrame:
    """Deduplicate and repair quarantined messages, score them as Silver rows, and assign each an ``outcome``.

    The outcome is ``STILL_INVALID`` if validation fails again, ``LOADED`` for the first valid message of an id
    not in ``existing_silver``, and ``DUPLICATE`` otherwise. A message loaded by an earlier run stays ``LOADED``,
    with ``is_new`` set to false.
    """
    messages = quarantined.select(
        *ENVELOPE_COLUMNS, F.col("raw_payload").alias("message")
    ).dropDuplicates(list(POSITION_COLUMNS))
    scored = decode(messages).withColumn(
        "data_quality_score", silver.quality_score(payload.quality_flags())
    )
    repaired = silver.from_decoded_messages(
        payload.with_repaired_payload(scored, F.col("message")), processed_at
    ).drop("message")
    repaired, row_count = materialize_counted(
        repaired.withColumn("qualifies", silver.is_silver_eligible())
    )

    valid = repaired.filter("qualifies")
    existing_matches = existing_silver.join(
        broadcast_if_small(valid.select("transaction_id"), row_count),
        "transaction_id",
        "left_semi",
    )
    candidates = union_by_name(
        existing_matches.withColumn("is_new", F.lit(False)),
        valid.withColumn("is_new", F.lit(True)),
    )
    first_per_id = candidates.groupBy("transaction_id").agg(
        F.min(F.struct("is_new", *DELIVERY_ORDER)).alias("winner"),
        F.count("*").alias("contenders"),
    )
    joined = join_summaries(
        valid,
        materialize(first_per_id),
        ["transaction_id"],
        size="contenders",
        spread_by="row_id",
    )
    is_first = F.struct(*POSITION_COLUMNS) == F.struct(
        *(F.col("winner")[name].alias(name) for name in POSITION_COLUMNS)
    )
    outcome_columns = {
        "outcome": F.when(is_first, "LOADED").otherwise("DUPLICATE"),
        "is_new": is_first & F.col("winner.is_new"),
    }
    invalid = repaired.filter(~F.col("qualifies")).select(
        *POSITION_COLUMNS, "transaction_id"
    )
    return union_by_name(
        joined.withColumns(outcome_columns),
        invalid.withColumn("outcome", F.lit("STILL_INVALID")),
    )
