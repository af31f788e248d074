"""Exact percentiles by distributed selection.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. This module counts the
values in narrow buckets and searches only the buckets that contain a target rank. Input rows are never shuffled.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import integer_divide, widen_integer
from tillwatch.primitives.joins import broadcast_if_small, combine_aggregates
from tillwatch.sources.scratch import materialize_observed

AMOUNT_PERCENTILES = {
    "p25": 25,
    "median": 50,
    "p75": 75,
    "p90": 90,
    "p95": 95,
    "p99": 99,
}

# A range with more rows than this is split into smaller buckets and recounted instead of being sorted.
MAX_SORTED_ROWS = 200_000
_CELLS = 16_384
_BANDS_PER_DOUBLING = 32


def exact_percentiles(
    rows: DataFrame,
    value: str,
    percents: Mapping[str, int],
    *,
    keys: Sequence[str] = (),
    weight: str | None = None,
    result_type: str = "double",
) -> DataFrame:
    """Compute linearly interpolated percentiles per key, one column per ``percents`` entry (name to integer percent).

    ``weight`` names an optional frequency column. Null values are ignored.
    ``rows`` is scanned at least twice, so materialize it if it is expensive to compute.
    """
    double_value = F.col(value).cast("double")
    values_df = rows.filter(F.col(value).isNotNull()).select(
        *keys,
        F.floor(
            F.signum(double_value)
            * F.log2(F.abs(double_value) + 1)
            * _BANDS_PER_DOUBLING
        ).alias("_band"),
        F.col(value).alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_copies"),
    )
    ranges_df = _initial_search_ranges(values_df, keys, percents)
    is_final_pass = False
    while not is_final_pass:
        unresolved_count = F.when(F.col("_low") < F.col("_high"), F.col("_rows"))
        ranges_df, metrics = materialize_observed(
            ranges_df, size=F.count("*"), widest=F.max(unresolved_count)
        )
        is_final_pass = (metrics["widest"] or 0) <= MAX_SORTED_ROWS
        ranges_df = _narrow_search_ranges(
            values_df,
            broadcast_if_small(ranges_df, metrics["size"]),
            keys,
            to_one_value=is_final_pass,
        )
    percentiles = (
        _interpolate_percentile(percent).cast(result_type).alias(name)
        for name, percent in percents.items()
    )
    return ranges_df.groupBy(*keys).agg(*percentiles)


def describe_amounts(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count, exact percentiles, mean, sample standard deviation, min and max of ``amount`` per key."""
    amount = F.col("amount").cast("double")
    stats = rows.groupBy(*keys).agg(
        F.count("amount").alias("amount_count"),
        F.avg(amount).alias("avg_amount"),
        F.stddev_samp(amount).alias("stddev_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    combined = combine_aggregates(
        stats,
        exact_percentiles(rows, "amount", AMOUNT_PERCENTILES, keys=keys),
        keys=keys,
    )
    return combined.select(
        *keys,
        "amount_count",
        *AMOUNT_PERCENTILES,
        "avg_amount",
        "stddev_amount",
        "min_amount",
        "max_amount",
    )


def _initial_search_ranges(
    values_df: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Return the range containing each target ``_rank`` per key, with the count of smaller values in ``_below``."""
    running_window = Window.partitionBy(*keys).orderBy("_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = _aggregate_ranges(values_df, *keys, "_band").withColumns(
        {
            "_below": F.sum("_copies").over(running_window) - F.col("_copies"),
            "_total": F.sum("_copies").over(full_window),
        }
    )
    ranks = F.array(
        *(rank for percent in percents.values() for rank in _bounding_ranks(percent))
    )
    return buckets.withColumn("_rank", F.explode(F.array_distinct(ranks))).filter(
        _contains_rank()
    )


def _narrow_search_ranges(
    values_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], to_one_value: bool
) -> DataFrame:
    """Narrow each search range to the bucket containing its rank, or to the exact value if ``to_one_value``."""
    search_range = F.col("_search")
    value = F.col("_value")
    join_conditions = [
        F.col(name).eqNullSafe(search_range[name]) for name in ("_band", *keys)
    ]
    in_range_df = values_df.join(
        ranges_df.select(F.struct("*").alias("_search")),
        [*join_conditions, value.between(search_range["_low"], search_range["_high"])],
    )
    fraction = F.try_divide(
        (value - search_range["_low"]).cast("double"),
        search_range["_high"] - search_range["_low"],
    )
    bucket = value if to_one_value else F.floor(fraction * _CELLS).alias("_cell")
    buckets = _aggregate_ranges(
        in_range_df,
        *keys,
        "_band",
        *(search_range[name].alias(name) for name in ("_rank", "_below", "_total")),
        bucket,
    )
    cumulative_count = F.sum("_copies").over(
        Window.partitionBy(*keys, "_rank").orderBy("_low")
    )
    return buckets.withColumn(
        "_below", F.col("_below") + cumulative_count - F.col("_copies")
    ).filter(_contains_rank())


def _aggregate_ranges(values_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return values_df.groupBy(*group_cols).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_rows"),
        F.sum("_copies").alias("_copies"),
    )


def _contains_rank() -> Column:
    return (F.col("_below") <= F.col("_rank")) & (
        F.col("_rank") < F.col("_below") + F.col("_copies")
    )


def _position(percent: int) -> Column:
    """Return the percentile's zero-based position in the sorted values, scaled by 100."""
    return widen_integer(F.col("_total") - 1) * percent


def _bounding_ranks(percent: int) -> tuple[Column, Column]:
    position = _position(percent)
    return integer_divide(position, 100), integer_divide(position + 99, 100)


def _interpolate_percentile(percent: int) -> Column:
    lower, upper = (
        F.max(F.when(F.col("_rank") == rank, F.col("_low")))
        for rank in _bounding_ranks(percent)
    )
    fraction = F.max(_position(percent) % 100).cast("int") * F.lit(Decimal("0.01"))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
