"""Bronze layer: decode topic messages, keep raw payloads with quality flags, and dead-letter corrupt messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import payload
from tillwatch.functions.strict_json import (
    as_integer,
    as_string,
    is_json,
    with_parsed_json,
)
from tillwatch.primitives.joins import broadcast_if_small, union_by_name
from tillwatch.sources.scratch import materialize_observed

POSITION_COLUMNS = ("source_partition", "source_offset")
ENVELOPE_COLUMNS = (*POSITION_COLUMNS, "ingestion_timestamp")


def decode(messages_df: DataFrame, *fields: str) -> DataFrame:
    """Add ``payload`` with the parsed ``fields`` (all by default), or null if the message is not a JSON object."""
    return payload.with_payload(
        messages_df, F.col("message"), fields or tuple(payload.FIELD_TYPES)
    )


def decode_valid_messages(messages_df: DataFrame, *fields: str) -> DataFrame:
    """Decode messages and keep those valid for Bronze. Pass only the ``fields`` you need; the rest are skipped."""
    return decode(messages_df, *fields).filter(F.col("payload").isNotNull())


def extract_typed_column(messages_df: DataFrame, column: str) -> DataFrame:
    """Return the envelope and either ``transaction_id`` or ``event_time`` for valid messages, typed as in Bronze."""
    field_name = {"transaction_id": "transaction_id", "event_time": "timestamp"}[column]
    return decode_valid_messages(messages_df, field_name).select(
        *ENVELOPE_COLUMNS, payload.payload_field(field_name).alias(column)
    )


def classify_messages(messages_df: DataFrame) -> DataFrame:
    """Convert each message to a Bronze row or, if corrupt, to a dead letter with its text, key and ``reason``."""
    is_corrupt = F.col("payload").isNull()
    bronze_cols = {
        name: F.when(~is_corrupt, value)
        for name, value in _bronze_columns(payload.quality_flags()).items()
    }
    dead_letter_cols = {
        "message": F.col("message"),
        "message_key": F.col("message_key"),
        "reason": _dead_letter_reason(),
    }
    dead_letter_cols = {
        name: F.when(is_corrupt, value) for name, value in dead_letter_cols.items()
    }
    return _with_ingestion_date(
        decode(messages_df, *payload.REQUIRED_FIELDS)
        .withColumns(bronze_cols | dead_letter_cols)
        .drop("payload")
    )


def to_bronze_rows(decoded_df: DataFrame) -> DataFrame:
    """Convert valid messages to Bronze rows. They must have been decoded with at least the required fields."""
    bronze_cols = (
        value.alias(name)
        for name, value in _bronze_columns(payload.quality_flags()).items()
    )
    return decoded_df.filter(F.col("payload").isNotNull()).select(
        *ENVELOPE_COLUMNS, *bronze_cols
    )


def dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages rejected from Bronze, each with its rejection reason."""
    corrupt_df = decoded_df.filter(F.col("payload").isNull())
    return corrupt_df.select(
        *ENVELOPE_COLUMNS,
        "message_key",
        "message",
        _dead_letter_reason().alias("reason"),
    )


def flag_columns() -> list[Column]:
    """Return the Bronze quality flags as one ``<field>_flag`` column per required field."""
    return [
        F.col("data_quality_flags")[name].alias(f"{name}_flag")
        for name in payload.REQUIRED_FIELDS
    ]


def with_flag_columns(bronze_df: DataFrame) -> DataFrame:
    """Return the Bronze presentation view: envelope, raw payload, flattened quality flags and processing stage."""
    return bronze_df.select(
        *ENVELOPE_COLUMNS, "raw_payload", *flag_columns(), "processing_stage"
    )


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming_df`` whose ``keys`` are not in ``existing_df``.

    Only the keys are compared. Payloads are then read only for the ingestion time range that contains new
    keys, and are shuffled only if both the new and the already stored key sets are too large to broadcast.
    """
    key = F.struct(*keys)
    ingestion_time = F.col("ingestion_timestamp")
    incoming_keys_df = incoming_df.select(
        key.alias("key"), ingestion_time, F.lit(True).alias("is_offer")
    )
    by_key = union_by_name(
        incoming_keys_df,
        existing_df.select(key.alias("key"), F.lit(False).alias("is_offer")),
    ).groupBy("key")
    key_status_df = by_key.agg(
        F.max("is_offer").alias("is_offered"),
        F.min("is_offer").alias("is_missing"),
        F.min(ingestion_time).alias("first"),
        F.max(ingestion_time).alias("last"),
    )
    is_new = F.col("is_missing")
    key_status_df, metrics = materialize_observed(
        key_status_df.filter("is_offered"),
        missing=F.count_if(is_new),
        known=F.count_if(~is_new),
        first=F.min(F.when(is_new, F.col("first"))).cast("string"),
        last=F.max(F.when(is_new, F.col("last"))).cast("string"),
    )
    if not (metrics["missing"] and metrics["known"]):
        return incoming_df if metrics["missing"] else incoming_df.limit(0)
    in_time_range = (
        ingestion_time.between(
            *(
                F.lit(metrics[bound]).cast("timestamp_ntz")
                for bound in ("first", "last")
            )
        )
        | ingestion_time.isNull()
    )
    in_smaller_set, join_type = (
        (is_new, "left_semi")
        if metrics["missing"] <= metrics["known"]
        else (~is_new, "left_anti")
    )
    join_keys_df = key_status_df.filter(in_smaller_set).select(
        F.col("key").alias("listed_key")
    )
    join_keys_df = broadcast_if_small(
        join_keys_df, min(metrics["missing"], metrics["known"])
    )
    return incoming_df.filter(in_time_range).join(
        join_keys_df, key == F.col("listed_key"), join_type
    )


def explode_buffers(buffers_df: DataFrame) -> DataFrame:
    """Explode each flushed buffer into one row per element, using the Bronze schema and the source's quality flags.

    ``problem`` is null for valid rows. Invalid elements carry the offending text in ``raw_payload``, as does
    the single row emitted for each buffer that is not a JSON array.
    """
    parsed_df = with_parsed_json(
        buffers_df, "elements", F.col("batch_json"), "array<variant>"
    )
    is_unreadable = F.col("elements").isNull()
    elements_df = (
        parsed_df.filter(is_unreadable | (F.size("elements") > 0))
        .withColumn("batch_json", F.when(is_unreadable, F.col("batch_json")))
        .select(
            *buffers_df.columns,
            F.posexplode_outer("elements").alias("element_index", "element"),
        )
    )

    def get_field(name: str) -> Column:
        return F.try_variant_get("element", f"$.{name}", "variant")

    # Each element contains the message (p), its partition (part), its offset (off) and its quality flags (q).
    messages_df = elements_df.withColumns(
        {
            "message": as_string(get_field("p")),
            "source_partition": as_integer(get_field("part"), "int"),
            "source_offset": as_integer(get_field("off"), "bigint"),
            "ingestion_timestamp": F.col("flushed_at"),
        }
    )
    flags_schema = (
        f"struct<{', '.join(f'`{name}`: string' for name in payload.REQUIRED_FIELDS)}>"
    )
    decoded_df = with_parsed_json(
        decode(messages_df, *payload.REQUIRED_FIELDS),
        "sent",
        as_string(get_field("q")),
        flags_schema,
    )

    is_valid = F.col("payload").isNotNull()
    raw_text = F.when(is_valid, F.col("message")).otherwise(
        F.coalesce(F.to_json("element"), "batch_json")
    )
    error_reason = F.when(F.col("element_index").isNull(), "UNREADABLE_BATCH").when(
        ~is_valid, "UNREADABLE_ELEMENT"
    )
    flags = payload.flag_map(
        {name: F.col("sent")[name] for name in payload.REQUIRED_FIELDS}
    )
    bronze_cols = (value.alias(name) for name, value in _bronze_columns(flags).items())
    records_df = decoded_df.withColumn("message", raw_text)
    return _with_ingestion_date(
        records_df.select(
            "batch_id",
            "element_index",
            *ENVELOPE_COLUMNS,
            *bronze_cols,
            error_reason.alias("problem"),
        )
    )


def _bronze_columns(flags: Column) -> dict[str, Column]:
    """Build the Bronze columns. Id, time and amount are extracted so readers can filter without parsing the payload."""
    return {
        "raw_payload": F.col("message"),
        "transaction_id": payload.payload_field("transaction_id"),
        "event_time": payload.event_time(),
        "amount": payload.amount(payload.MONEY_TYPE),
        "data_quality_flags": flags,
        "processing_stage": F.lit("BRONZE"),
    }


def _dead_letter_reason() -> Column:
    message = F.col("message")
    is_empty = message.isNull() | ~message.rlike(r"[^ \t\r\n]")
    return (
        F.when(is_empty, "EMPTY")
        .when(is_json(message), "NOT_OBJECT")
        .otherwise("MALFORMED")
    )


def _with_ingestion_date(df: DataFrame) -> DataFrame:
    return df.withColumn("ingestion_date", F.col("ingestion_timestamp").cast("date"))
