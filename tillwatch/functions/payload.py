"""Schema, parsing and data quality flags for transaction message payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import build_map
from tillwatch.functions.strict_json import (
    as_boolean,
    as_integer,
    as_string,
    json_type,
    with_parsed_json,
)
from tillwatch.functions.times import (
    EPOCH,
    MILLISECOND,
    interval,
    micros_between,
    timestamp_literal,
)

# Payload fields and their expected JSON types.
FIELD_TYPES = {
    "transaction_id": "string",
    "user_id": "string",
    "name": "string",
    "credit_card": "string",
    "amount": "number",
    "location": "string",
    "timestamp": "string",
    "device_id": "string",
    "ip_address": "string",
    "merchant": "string",
    "category": "string",
    "is_fraud_simulated": "boolean",
}

# Required fields and the quality flags that can be raised on them.
REQUIRED_FIELDS = ("transaction_id", "user_id", "amount", "timestamp")
MISSING = "MISSING"
NON_POSITIVE = "INVALID_VALUE_NON_POSITIVE"
FUTURE_DATE = "FUTURE_DATE"
INVALID_FORMAT = "INVALID_FORMAT"

LABEL = "is_fraud_simulated"
MONEY_TYPE = "decimal(15,2)"

_TIMESTAMP_NTZ_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d(:\d\d(:\d\d(\.\d{1,6})?)?)?)?\z"
)
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)\z"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


def with_payload(df: DataFrame, text: Column, field_names: Sequence[str]) -> DataFrame:
    """Parse ``text`` into the ``payload`` column used throughout this module. Null unless it is a JSON object."""
    converters = {
        "timestamp": _parse_timestamp_ntz,
        "amount": _type_and_text,
        LABEL: as_boolean,
    }

    def convert_fields(parsed: Column) -> Column:
        return F.struct(
            *(
                converters.get(name, lambda value: value)(parsed[name]).alias(name)
                for name in field_names
            )
        )

    # Variants preserve the JSON type, distinguishing 12 from "12" and an explicit null from an absent field.
    field_ddls = (
        f"`{name}`: {'string' if FIELD_TYPES[name] == 'string' else 'variant'}"
        for name in field_names
    )
    return with_parsed_json(
        df, "payload", text, f"struct<{', '.join(field_ddls)}>", convert_fields
    )


def with_repaired_payload(df: DataFrame, text: Column) -> DataFrame:
    """Repair a ``payload`` whose timestamp or amount arrived in an alternative format.

    Time zone suffixes are dropped without converting the time, 13-digit integer timestamps are read as epoch
    milliseconds, and an absent amount falls back to ``Amount``.
    """
    raw = F.col("as_sent")
    epoch_millis = as_integer(raw["timestamp"], "bigint")
    event_ts = F.coalesce(
        _parse_timestamp_ntz(
            F.regexp_replace(as_string(raw["timestamp"]), _TIMEZONE_PATTERN, "")
        ),
        F.when(
            epoch_millis.between(10**12, 10**13 - 1),
            timestamp_literal(EPOCH) + interval(MILLISECOND) * epoch_millis,
        ),
    )
    amount_field = F.when(
        payload_field("amount")["type"].isNull(), _type_and_text(raw["Amount"])
    ).otherwise(payload_field("amount"))
    parsed_df = with_parsed_json(
        df, "as_sent", text, "struct<`timestamp`: variant, `Amount`: variant>"
    )
    repaired_payload = (
        F.col("payload")
        .withField("timestamp", event_ts)
        .withField("amount", amount_field)
    )
    return parsed_df.withColumn("payload", repaired_payload).drop("as_sent")


def payload_field(name: str) -> Column:
    """Return a field of the parsed payload. String fields hold non-string values as JSON text."""
    return F.col("payload")[name]


def is_missing(name: str) -> Column:
    """Check whether a string field or the amount is absent or null."""
    return (
        payload_field(name)["text"] if name == "amount" else payload_field(name)
    ).isNull()


def event_time() -> Column:
    """Return the ``timestamp`` field, or null unless it is a valid timestamp without a time zone."""
    return payload_field("timestamp")


def amount(numeric_type: str) -> Column:
    """Cast ``amount`` to ``numeric_type``. Null unless it is a number or plain decimal string that fits the type."""
    amount_field = payload_field("amount")
    is_numeric = (amount_field["type"] == "number") | amount_field["text"].rlike(
        _DECIMAL_PATTERN
    )
    return F.when(is_numeric, amount_field["text"].try_cast(numeric_type))


def ingest_latency_micros(event_ts: Column) -> Column:
    """Return the microseconds from ``event_ts`` to ingestion, or null if unknown or not positive."""
    ingestion_ts = F.col("ingestion_timestamp")
    return F.when(event_ts < ingestion_ts, micros_between(event_ts, ingestion_ts))


def amount_flag() -> Column:
    """Flag null or non-positive amounts. Absent and ``false`` count as zero; strings are validated in Silver."""
    value_type = payload_field("amount")["type"]
    text = payload_field("amount")["text"]
    is_false = (value_type == "boolean") & (text == "false")
    is_non_positive = (value_type == "number") & (text.try_cast("double") <= 0)
    return F.when(value_type.isNull() | is_false | is_non_positive, NON_POSITIVE).when(
        value_type == "null", MISSING
    )


def timestamp_flag() -> Column:
    """Flag invalid or future timestamps. Comparing against ingestion time keeps replays deterministic."""
    event_ts = event_time()
    return F.when(event_ts.isNull(), INVALID_FORMAT).when(
        event_ts > F.col("ingestion_timestamp"), FUTURE_DATE
    )


def flag_map(flags: dict[str, Column]) -> Column:
    """Build a map from field name to quality flag, omitting null flags."""
    # map_filter has no codegen support, so skip it for clean messages, which are the common case.
    non_null_flags = F.map_filter(build_map(flags), lambda _, flag: flag.isNotNull())
    return F.when(F.coalesce(*flags.values()).isNull(), F.create_map()).otherwise(
        non_null_flags
    )


def quality_flags() -> Column:
    """Return the quality flags for the required fields, or an empty map if the message is clean."""
    return flag_map(
        {
            "transaction_id": F.when(is_missing("transaction_id"), MISSING),
            "user_id": F.when(is_missing("user_id"), MISSING),
            "amount": amount_flag(),
            "timestamp": timestamp_flag(),
        }
    )


def _parse_timestamp_ntz(text: Column) -> Column:
    """Validate the format before casting, since Spark also accepts time zones, bare years and unpadded dates."""
    return F.when(text.rlike(_TIMESTAMP_NTZ_PATTERN), text.try_cast("timestamp_ntz"))


def _type_and_text(value: Column) -> Column:
    return F.struct(json_type(value).alias("type"), value.cast("string").alias("text"))
