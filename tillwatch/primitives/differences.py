"""Exact statistics of ``end - start`` over all pairs of rows that share a key, at a cost linear in the row count."""

import json
from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_or_zero, widen_integer
from tillwatch.primitives.distributions import fill_missing_bins
from tillwatch.primitives.joins import broadcast_if_small, union_by_name
from tillwatch.primitives.ordered import running
from tillwatch.primitives.percentiles import exact_percentiles
from tillwatch.session import shuffle_tasks
from tillwatch.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

MAX_JOINED_VALUES = 32

_PROBES_PER_RANGE = 200_000
_MAX_SUBRANGES = 2048


class PairDifferences:
    """Pairwise differences between ``starts`` and ``ends``, two DataFrames with ``key`` and integer ``value``.

    If either side of a key has at most ``MAX_JOINED_VALUES`` distinct values, its differences are computed with a
    join. All other keys are treated as skewed: their pairs are never generated, only counted against thresholds
    in a sweep over the sorted values.
    Both inputs are scanned several times, so materialize them if they are expensive to compute.
    """

    def __init__(self, starts: DataFrame, ends: DataFrame):
        points = union_by_name(
            starts.withColumn("is_start", F.lit(True)),
            ends.withColumn("is_start", F.lit(False)),
        )
        pairs, skewed_points = _join_unskewed_keys(
            points.filter(F.col("key").isNotNull())
        )
        self._listed, totals = materialize_observed(
            pairs.groupBy("difference").agg(F.sum("pairs").alias("pairs")),
            pairs=F.sum("pairs"),
            total=F.sum(widen_integer(F.col("difference")) * F.col("pairs")),
            least=F.min("difference"),
            greatest=F.max("difference"),
        )
        self._points, self._starts = None, 0
        if skewed_points is not None:
            # Each start explodes into many probe rows, so use more partitions than the input size suggests.
            all_points = union_by_name(
                skewed_points, _differences_to_points(self._listed)
            )
            repartitioned = all_points.repartition(
                shuffle_tasks(points.sparkSession), "key", "value"
            )
            self._points, metrics = materialize_observed(
                repartitioned, starts=F.count_if("is_start")
            )
            self._starts, totals = metrics["starts"], _compute_difference_totals(
                self._points
            )

        self.count = int(totals["pairs"] or 0)
        self.mean = int(totals["total"]) / self.count if self.count else None
        self.least = totals["least"]
        self.greatest = totals["greatest"]

    def percentiles(self, percents: Mapping[str, int]) -> DataFrame:
        """Return one row with a linearly interpolated percentile per ``percents`` entry (name to integer percent)."""
        if self._points is None:
            return exact_percentiles(
                self._listed, "difference", percents, weight="pairs"
            )
        positions = {
            name: divmod((self.count - 1) * percent, 100)
            for name, percent in percents.items()
        }
        bounding_ranks = {
            name: (rank, rank + bool(remainder))
            for name, (rank, remainder) in positions.items()
        }
        values = self._at_ranks(
            {rank for pair in bounding_ranks.values() for rank in pair}
        )
        percentile_cols = (
            F.lit(
                values[lower]
                + (values[upper] - values[lower]) * positions[name][1] / 100
            ).alias(name)
            for name, (lower, upper) in bounding_ranks.items()
        )
        return self._listed.sparkSession.range(1, numPartitions=1).select(
            *percentile_cols
        )

    def histogram(self, num_bins: int, count_col: str) -> DataFrame:
        """Return equal-width bins from the minimum to the maximum difference, with edges and pair counts."""
        min_diff = self.least or 0
        max_diff = self.greatest or 0
        # Use integer arithmetic to find each bin's inclusive upper bound.
        if min_diff == max_diff:
            thresholds = [min_diff - 1] * (num_bins // 2)
        else:
            thresholds = [
                min_diff + (i * (max_diff - min_diff) - 1) // num_bins
                for i in range(1, num_bins)
            ]
        counts = [
            curr - prev
            for prev, curr in pairwise([0, *self._within([*thresholds, max_diff])])
        ]
        bin_ids = self._listed.sparkSession.range(
            len(counts) if self.count else 0, numPartitions=1
        )
        counts_df = bin_ids.select(
            (F.col("id") + 1).cast("int").alias("bin_number"),
            _int_array_literal(counts)[F.col("id")].alias(count_col),
        )
        return fill_missing_bins(
            counts_df, self.least, self.greatest, num_bins, count_col
        )

    def _within(self, thresholds: Sequence[int]) -> list[int]:
        """Count the pairs whose difference is at or below each threshold."""
        if self._points is None:
            sums = (
                sum_or_zero(F.when(F.col("difference") <= threshold, F.col("pairs")))
                for threshold in thresholds
            )
            return list(self._listed.agg(*sums).first())
        pair_counts = dict(
            _count_pairs_within(self._points, sorted(set(thresholds))).collect()
        )
        return [pair_counts[threshold] for threshold in thresholds]

    def _at_ranks(self, ranks: Collection[int]) -> dict[int, int]:
        """Return the difference at each zero-based rank in sorted order.

        Each pass computes cumulative pair counts at more thresholds, until every rank lies between two adjacent ones.
        """
        num_subranges = min(max(_PROBES_PER_RANGE // self._starts, 2), _MAX_SUBRANGES)
        cum_counts = {self.least - 1: 0, self.greatest: self.count}
        while True:
            bounds = sorted(cum_counts)
            upper_indices = {
                rank: bisect_right(bounds, rank, key=cum_counts.get) for rank in ranks
            }
            ranges = {
                (bounds[index - 1], bounds[index]): rank
                for rank, index in upper_indices.items()
            }
            thresholds = [
                threshold
                for (low, high), rank in ranges.items()
                for threshold in _next_split_points(
                    low,
                    high,
                    num_subranges,
                    (rank - cum_counts[low]) / (cum_counts[high] - cum_counts[low]),
                )
            ]
            if not thresholds:
                return {rank: bounds[index] for rank, index in upper_indices.items()}
            cum_counts.update(zip(thresholds, self._within(thresholds), strict=True))


def _next_split_points(
    low: int, high: int, num_subranges: int, quantile: float
) -> set[int]:
    """Return evenly spaced split points for a range, plus two around the linear estimate of ``quantile``."""
    width = high - low
    estimate = low + int(width * quantile)
    margin = int(width**0.7) // 4
    splits = (
        estimate - margin,
        estimate + margin + 1,
        *(low + width * i // num_subranges for i in range(num_subranges)),
    )
    return {split for split in splits if low < split < high}


def _join_unskewed_keys(points: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return ``difference`` and ``pairs`` counts for unskewed keys, and the points of skewed keys, if any.

    A single shuffle computes the count, min and max for each side of each key. For nearly all keys this summary
    determines every value, and therefore every pair. Only the remaining keys are deduplicated into weighted
    values and joined.
    """

    def infer_values(is_on_side: Column) -> Column:
        """Return the side's one or two distinct values with weights, or null if the summary is insufficient."""
        value = F.when(is_on_side, F.col("value"))
        row_count = F.count(value)
        min_value = F.min(value)
        max_value = F.max(value)
        extremes = F.array(
            *(
                _point(bound, F.lit(1).cast("bigint"))
                for bound in (min_value, max_value)
            )
        )
        return F.when(
            min_value == max_value, F.array(_point(min_value, row_count))
        ).when(row_count == 2, extremes)

    def pair_with_ends(start: Column) -> Column:
        return F.transform(
            "ends",
            lambda end: _point(
                end["value"] - start["value"], end["weight"] * start["weight"]
            ),
        )

    start_count = F.count_if("is_start")
    end_count = F.count_if(~F.col("is_start"))
    side_cols = infer_values(F.col("is_start")).alias("starts"), infer_values(
        ~F.col("is_start")
    ).alias("ends")
    key_stats = (
        points.groupBy("key")
        .agg(*side_cols, F.least(start_count, end_count).alias("fewer"))
        .filter(F.col("fewer") > 0)
    )
    is_resolved = F.col("starts").isNotNull() & F.col("ends").isNotNull()
    resolved_pairs = F.inline_outer(
        F.when(is_resolved, F.flatten(F.transform("starts", pair_with_ends)))
    )
    summaries, unresolved_metrics = materialize_observed(
        key_stats.select(
            F.when(~is_resolved, F.struct("key", "fewer")).alias("untold"),
            resolved_pairs,
        ),
        keys=F.count("untold"),
        fewer=F.max("untold.fewer"),
    )
    pairs = summaries.filter(F.col("untold").isNull()).selectExpr(
        "value AS difference", "weight AS pairs"
    )
    if not unresolved_metrics["keys"]:
        return pairs, None

    unresolved_keys = broadcast_if_small(
        summaries.select("untold.key").dropna(), unresolved_metrics["keys"]
    )
    unresolved_points = points.join(unresolved_keys, "key", "left_semi")
    weighted = unresolved_points.groupBy(*points.columns).agg(
        F.count("*").alias("weight")
    )
    skewed = None
    if unresolved_metrics["fewer"] > MAX_JOINED_VALUES:
        weighted, skewed = _split_by_key_condition(
            materialize(weighted), F.least(start_count, end_count) > MAX_JOINED_VALUES
        )
    return union_by_name(pairs, _join_pair_differences(weighted)), skewed


def _point(value: Column, weight: Column) -> Column:
    return F.struct(value.alias("value"), weight.alias("weight"))


def _split_by_key_condition(
    points: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split points by a per-key aggregate condition into (unmatched, matched); matched is None if empty."""
    per_key = points.groupBy("key").agg(condition.alias("is_chosen"))
    matched_keys, key_count = materialize_counted(
        per_key.filter("is_chosen").select("key")
    )
    if not key_count:
        return points, None
    matched_keys = broadcast_if_small(matched_keys, key_count)
    return points.join(matched_keys, "key", "left_anti"), points.join(
        matched_keys, "key", "left_semi"
    )


def _join_pair_differences(points: DataFrame) -> DataFrame:
    pairs = (
        points.filter("is_start")
        .alias("start")
        .join(points.filter(~F.col("is_start")).alias("end"), "key")
    )
    return pairs.select(
        (F.col("end.value") - F.col("start.value")).alias("difference"),
        (F.col("start.weight") * F.col("end.weight")).alias("pairs"),
    )


def _differences_to_points(differences: DataFrame) -> DataFrame:
    """Encode precomputed differences as points under a null key: one start at 0 and one end per difference."""
    ends = differences.selectExpr(
        "false AS is_start", "difference AS value", "pairs AS weight"
    )
    return ends.union(differences.sparkSession.sql("SELECT true, 0, 1"))


def _compute_difference_totals(points: DataFrame) -> dict:
    """Compute the count, sum, min and max of the differences from each key's start and end aggregates."""

    def aggregate_side(is_on_side: Column) -> Column:
        value = F.when(is_on_side, F.col("value"))
        weight = widen_integer(F.when(is_on_side, F.col("weight")))
        return F.struct(
            F.sum(weight).alias("rows"),
            F.sum(value * weight).alias("total"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )

    key_stats = points.groupBy("key").agg(
        aggregate_side(F.col("is_start")).alias("start"),
        aggregate_side(~F.col("is_start")).alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    totals = key_stats.agg(
        F.sum(start["rows"] * end["rows"]).alias("pairs"),
        F.sum(end["total"] * start["rows"] - start["total"] * end["rows"]).alias(
            "total"
        ),
        F.min(end["least"] - start["greatest"]).alias("least"),
        F.max(end["greatest"] - start["least"]).alias("greatest"),
    )
    return totals.first().asDict()


def _count_pairs_within(points: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the pairs within each threshold, using the running count of ends at ``start + threshold``."""
    probes = points.filter("is_start").withColumn(
        "limit", F.explode(_int_array_literal(thresholds))
    )
    cumulative = running(
        union_by_name(
            points.filter(~F.col("is_start")),
            probes.withColumn("value", F.col("value") + F.col("limit")),
        ),
        keys=["key"],
        order=["value", "is_start"],
        totals={"ends": F.when(~F.col("is_start"), F.col("weight"))},
    )
    return (
        cumulative.filter("is_start")
        .groupBy("limit")
        .agg(F.sum(F.col("weight") * F.col("ends")).alias("pairs"))
    )


def _int_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call; ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")
