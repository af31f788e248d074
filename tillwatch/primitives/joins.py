"""Skew-resistant join, union and upsert helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import all_not_null

MAX_BROADCAST_ROWS = 200_000
HEAVY_KEY_ROWS = 20_000
MAX_HEAVY_KEYS = 20_000


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count, ``size``, is at most ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*dfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates that have one row per key (or a single row) and disjoint non-key columns."""
    unioned = union_by_name(*dfs)
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*agg_exprs)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with the rows of ``source`` upserted by key.

    Both inputs must have at most one row per key. Key matching is null-safe, and rows are never deleted.
    """
    values = F.struct(*(name for name in target.columns if name not in keys))
    unioned = target.withColumn("_is_new", F.lit(False)).unionByName(
        source.withColumn("_is_new", F.lit(True))
    )
    merged = unioned.groupBy(*keys).agg(F.max_by(values, "_is_new").alias("_values"))
    return merged.select(*keys, "_values.*").select(*target.columns)


def join_summaries(
    rows: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: str,
) -> DataFrame:
    """Left-join each row to its key's single summary row, without sending all rows of a hot key to one task.

    Adaptive query execution cannot split a skewed join when one side is an aggregate on the join key, so the
    skew is handled here. ``size`` names the summary column holding the key's row count. The summaries of
    up to ``MAX_HEAVY_KEYS`` of the hottest keys are broadcast. Rows with one of those keys or a null key need
    no match from the shuffle join, so they are salted with a hash of the ``spread_by`` column.
    """
    value_cols = [name for name in summaries.columns if name not in keys]
    summary_structs = summaries.filter(all_not_null(keys)).select(
        *keys, F.struct(*value_cols).alias("_light")
    )
    row_count = F.col("_light")[size]
    hot_summaries = (
        summary_structs.filter(row_count >= HEAVY_KEY_ROWS)
        .orderBy(row_count.desc())
        .limit(MAX_HEAVY_KEYS)
    )

    key_hash = F.xxhash64(*keys)
    salt = F.when(F.col("_heavy").isNull() & all_not_null(keys), key_hash).otherwise(
        F.xxhash64(spread_by)
    )
    joined = (
        rows.join(
            F.broadcast(hot_summaries.withColumnRenamed("_light", "_heavy")),
            list(keys),
            "left",
        )
        .withColumn("_route", salt)
        .join(summary_structs.withColumn("_route", key_hash), [*keys, "_route"], "left")
    )
    summary = F.coalesce("_heavy", "_light")
    return joined.select(
        *rows.columns, *(summary[name].alias(name) for name in value_cols)
    )
