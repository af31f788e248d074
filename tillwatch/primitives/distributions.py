"""Distributed histograms and kernel density estimates."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.primitives.joins import combine_aggregates

_CELLS_PER_BANDWIDTH = 64
_KERNEL_REACH = 8


def bin_number(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the value's one-based equal-width bin between ``low`` and ``high``. The last bin includes ``high``."""
    if low == high:
        return F.lit(num_bins // 2 + 1)
    return F.least(
        F.floor((value - low) / (high - low) * num_bins) + 1, F.lit(num_bins)
    ).cast("int")


def fill_missing_bins(
    counts_df: DataFrame,
    low: float | None,
    high: float | None,
    num_bins: int,
    count_col: str,
) -> DataFrame:
    """Add empty bins and bin edges to the counts per ``bin_number``. Return no rows if ``low`` is None.

    A zero-width range is widened by 0.5 on both sides.
    """
    bin_ids = counts_df.sparkSession.range(
        1, 1 if low is None else num_bins + 1, numPartitions=1
    )
    low, high = float(low or 0), float(high or 0)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges_df = bin_ids.select(
        F.col("id").cast("int").alias("bin_number"),
        _linspace_point(F.col("id") - 1, low, high, num_bins).alias("lower_edge"),
        _linspace_point(F.col("id"), low, high, num_bins).alias("upper_edge"),
    )
    return combine_aggregates(edges_df, counts_df, keys=["bin_number"]).fillna(
        0, [count_col]
    )


def histogram(
    df: DataFrame, value_col: str, num_bins: int, count_col: str
) -> DataFrame:
    """Return equal-width bins from the minimum to the maximum value, with edges and row counts."""
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    binned = df.filter(F.col(value_col).isNotNull()).select(
        bin_number(F.col(value_col), low, high, num_bins).alias("bin_number")
    )
    return fill_missing_bins(
        binned.groupBy("bin_number").agg(F.count("*").alias(count_col)),
        low,
        high,
        num_bins,
        count_col,
    )


def gaussian_density(df: DataFrame, value_col: str, num_points: int) -> DataFrame:
    """Estimate the Gaussian kernel density, with Scott's bandwidth, on an evenly spaced grid over the value range.

    Values are pre-aggregated into bins much narrower than the bandwidth, and each bin's kernel is truncated to
    nearby grid points. The approximation error is well under one percent. Constant input returns no rows.
    """
    value_count, stddev, low, high = df.agg(
        F.count(value_col), F.stddev_samp(value_col), F.min(value_col), F.max(value_col)
    ).first()
    if low == high:
        return df.sparkSession.createDataFrame(
            [], f"point_number int, {value_col} double, density double"
        )
    bandwidth = stddev * value_count**-0.2
    num_steps = num_points - 1
    spacing = (high - low) / num_steps
    kernel_radius = _KERNEL_REACH * bandwidth

    bins = df.filter(F.col(value_col).isNotNull()).groupBy(
        F.floor(F.col(value_col) * (_CELLS_PER_BANDWIDTH / bandwidth))
    )
    bins = bins.agg(F.avg(value_col).alias("centre"), F.count("*").alias("weight"))
    first_index = F.greatest(
        F.floor((F.col("centre") - kernel_radius - low) / spacing), F.lit(0)
    )
    last_index = F.least(
        F.ceil((F.col("centre") + kernel_radius - low) / spacing), F.lit(num_steps)
    )
    grid_point = _linspace_point(F.col("id"), low, high, num_steps)
    kernel = F.exp(-0.5 * ((grid_point - F.col("centre")) / bandwidth) ** 2)
    kernel_sums = bins.withColumn(
        "id", F.explode(F.sequence(first_index, last_index))
    ).groupBy("id")
    kernel_sums = kernel_sums.agg(F.sum(F.col("weight") * kernel).alias("mass"))

    curve = df.sparkSession.range(num_points, numPartitions=1).join(
        kernel_sums, "id", "left"
    )
    return curve.select(
        (F.col("id") + 1).cast("int").alias("point_number"),
        grid_point.alias(value_col),
        (
            F.coalesce("mass", F.lit(0.0))
            / (value_count * bandwidth * math.sqrt(2 * math.pi))
        ).alias("density"),
    )


def _linspace_point(step: Column, low: float, high: float, num_steps: int) -> Column:
    return F.when(step == num_steps, high).otherwise(
        step * ((high - low) / num_steps) + low
    )
