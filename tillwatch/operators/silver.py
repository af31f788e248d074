"""Silver layer transformations: type casting, validation, fraud flagging, risk scoring and deduplication by id."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import payload, rules
from tillwatch.functions.columns import all_not_null, with_column_evaluated_once
from tillwatch.functions.payload import LABEL
from tillwatch.functions.times import day_of_week, timestamp_literal
from tillwatch.operators.bronze import (
    ENVELOPE_COLUMNS,
    POSITION_COLUMNS,
    decode_valid_messages,
)

# Silver columns extracted from the message payload, and those derived by the scoring rules.
TRANSACTION_COLUMNS = tuple(
    "event_time" if name == "timestamp" else name
    for name in payload.FIELD_TYPES
    if name != LABEL
)
TEXT_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if name not in ("amount", "event_time")
)
DERIVED_COLUMNS = (
    "is_fraud",
    "fraud_reason",
    "risk_score",
    "location_risk_level",
    "hour_of_day",
    "day_of_week",
)

# The maximum quality score, and the penalty for a row with a quality flags record.
FULL_QUALITY_SCORE = 100
FLAG_PENALTY = 10

DELIVERY_ORDER = ("ingestion_timestamp", *POSITION_COLUMNS)

_OFFSET_BITS = 48


def is_silver_eligible() -> Column:
    """Return a predicate that is true for Bronze rows that pass Silver validation."""
    return all_not_null(["transaction_id", "event_time", "amount"]) & rules.is_accepted(
        F.col("amount")
    )


def get_quarantined_messages(messages: DataFrame) -> DataFrame:
    """Return messages accepted by Bronze but rejected by Silver, with the reason and the raw payload for repair."""
    reason = (
        F.when(payload.is_missing("transaction_id"), "MISSING_ID")
        .when(payload.event_time().isNull(), "BAD_TIMESTAMP")
        .when(rules.is_accepted(payload.amount(payload.MONEY_TYPE)), None)
        .when(payload.amount("double") < 1, "NON_POSITIVE_AMOUNT")
        .otherwise("BAD_AMOUNT")
    )
    classified = with_column_evaluated_once(
        decode_valid_messages(messages, "transaction_id", "timestamp", "amount"),
        "reason",
        reason,
    )
    return classified.filter(F.col("reason").isNotNull()).select(
        *ENVELOPE_COLUMNS,
        "payload.transaction_id",
        "reason",
        F.col("message").alias("raw_payload")
    )


def to_typed_columns(decoded: DataFrame) -> DataFrame:
    """Replace a fully decoded ``payload`` with typed columns. Unparseable values become null."""
    columns = {name: payload.payload_field(name) for name in (*TEXT_COLUMNS, LABEL)}
    columns |= {
        "amount": payload.amount(payload.MONEY_TYPE),
        "event_time": payload.event_time(),
    }
    return decoded.withColumns(columns).drop("payload")


def quality_score(flags: Column, exempt_clean_rows: bool = False) -> Column:
    """Compute a row's data quality score.

    Bronze writes a flags record for every row, so all rows get the same score unless ``exempt_clean_rows``
    is set, which skips the penalty when the record is empty.
    """
    is_penalised = F.size(flags) > 0 if exempt_clean_rows else flags.isNotNull()
    return (FULL_QUALITY_SCORE - F.when(is_penalised, FLAG_PENALTY).otherwise(0)).cast(
        "decimal(5,2)"
    )


def score(transactions: DataFrame) -> DataFrame:
    """Add the fraud flag, fraud reason, risk score, location risk level and calendar columns."""
    reason = rules.fraud_reason(F.col("amount"), F.col(LABEL))
    return transactions.withColumns(
        {
            "is_fraud": reason.isNotNull(),
            "fraud_reason": reason,
            "risk_score": rules.risk_score(F.col("amount")),
            "location_risk_level": rules.location_risk_level(F.col("location")),
            "hour_of_day": F.hour("event_time"),
            "day_of_week": day_of_week(F.col("event_time")),
            "event_date": F.col("event_time").cast("date"),
        }
    )


def from_decoded_messages(decoded: DataFrame, processed_at: Column) -> DataFrame:
    """Build Silver rows from fully decoded, eligible messages. ``row_id`` encodes the topic partition and offset."""
    position = F.shiftleft(
        F.col("source_partition").cast("bigint"), _OFFSET_BITS
    ).bitwiseXOR(F.col("source_offset"))
    return score(to_typed_columns(decoded)).withColumns(
        {
            "row_id": F.coalesce(position, F.xxhash64("transaction_id")),
            "bronze_ingestion_time": F.col("ingestion_timestamp"),
            "silver_processed_time": processed_at,
        }
    )


def enrich(transactions: DataFrame) -> DataFrame:
    """Build Silver rows by scoring the typed transactions whose amount in whole units is positive."""
    return score(transactions.filter(rules.is_accepted(F.col("amount"))))


def filter_since(silver: DataFrame, start: datetime) -> DataFrame:
    """Keep rows with an event time at or after ``start``. The date and month filters enable partition pruning."""
    bounds = {
        "event_time": timestamp_literal(start),
        "event_date": start.date(),
        "event_month": start.date().replace(day=1),
    }
    for column, bound in bounds.items():
        if column in silver.columns:
            silver = silver.filter(F.col(column) >= F.lit(bound))
    return silver


def apply_raw_amount_rules(transactions: DataFrame) -> DataFrame:
    """Score with the raw-amount rules, which keep cents and ignore the label, and flag differences from Silver."""
    amount = F.col("amount")
    is_fraud = amount > rules.FRAUD_AMOUNT
    risk_score = rules.raw_risk_score(amount)
    differs = (
        ~rules.is_accepted(amount)
        | (is_fraud != F.col("is_fraud"))
        | (risk_score != F.col("risk_score"))
    )
    return score(transactions.filter(amount.isNotNull())).select(
        "row_id",
        "transaction_id",
        "amount",
        is_fraud.alias("is_fraud"),
        risk_score.alias("risk_score"),
        "location_risk_level",
        differs.alias("differs_from_silver"),
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return the earliest row per transaction id, with its delivery count and a flag for conflicting duplicates.

    Uses an aggregate instead of a window so that partial aggregation reduces duplicates before the shuffle.
    """
    order_columns = ("bronze_ingestion_time", "row_id")
    other_columns = [
        name
        for name in transactions.columns
        if name not in ("transaction_id", *order_columns)
    ]
    content = F.struct("user_id", "amount", "event_time")
    grouped = transactions.filter(F.col("transaction_id").isNotNull()).groupBy(
        "transaction_id"
    )
    first_per_id = grouped.agg(
        F.min(F.struct(*order_columns, *other_columns)).alias("first"),
        F.count("*").alias("deliveries"),
        (F.min(content) != F.max(content)).alias("has_conflict"),
    )
    return first_per_id.select(
        "transaction_id", "first.*", "deliveries", "has_conflict"
    )
