"""Strict RFC 8259 JSON parsing."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import build_map, with_column_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in
# a single-element array between two random sentinel keys: anything other than exactly one value
# either causes a syntax error or changes the wrapper's structure.
_OPENING, _CLOSING = uuid4().hex, uuid4().hex

# The parser also accepts some non-ASCII characters as hex digits in a Unicode escape.
# The pattern starts with the backslash so the lookbehind runs only there, not at every character.
_BAD_ESCAPE = r"\\(?<!\\\\)(?:\\\\)*+u(?!\p{XDigit}{4})"


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return F.coalesce(
        F.exists(F.array(_parse_with_sentinels(text, "string")), _is_valid_parse),
        F.lit(False),
    )


def with_parsed_json(
    df: DataFrame,
    col_name: str,
    text: Column,
    value_type: str,
    convert: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Parse ``text`` as JSON, apply ``convert`` and store the result in ``col_name``.

    The result is null unless the text is exactly one JSON value of ``value_type``. Duplicate keys resolve to the
    last value; as a side effect, the session's variant parser is configured to do the same.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    column = F.col(col_name)
    wrapped_df = df.withColumn(col_name, _parse_with_sentinels(text, value_type))
    parsed_df = wrapped_df.withColumn(
        col_name, F.when(_is_valid_parse(column), F.get(column["fence"][_OPENING], 0))
    )
    return with_column_evaluated_once(
        parsed_df, col_name, F.when(column.isNotNull(), convert(column))
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type (string, number, boolean, null, object or array), or SQL null if absent."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.when(
        value.isNotNull(),
        F.coalesce(build_map(_JSON_TYPES)[spark_type], F.lit("number")),
    )


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_boolean(value: Column) -> Column:
    """Return a variant's value if it is a JSON boolean, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def as_integer(value: Column, integer_type: str) -> Column:
    """Return a variant's value if it is a JSON integer that fits ``integer_type``, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(integer_type))


def _parse_with_sentinels(text: Column, value_type: str) -> Column:
    checked_text = F.when(~(text.contains(r"\u") & text.rlike(_BAD_ESCAPE)), text)
    wrapped_text = F.concat(
        F.lit(f'{{"fence":{{"{_OPENING}":['),
        checked_text,
        F.lit(f'],"{_CLOSING}":[]}}}}'),
    )
    return F.from_json(
        wrapped_text,
        f"fence map<string, array<{value_type}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_parse(parsed: Column) -> Column:
    wrapper = parsed["fence"]
    return (
        parsed["corrupt"].isNull()
        & (F.size(wrapper) == 2)
        & (F.size(wrapper[_OPENING]) == 1)
        & wrapper[_CLOSING].isNotNull()
    )
