"""Helpers for building column expressions."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def build_map(entries: Mapping[str, Column | str]) -> Column:
    """Build a map column from literal keys to columns or string literals."""
    return F.create_map(*(F.lit(item) for entry in entries.items() for item in entry))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not inline generators,
    so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
