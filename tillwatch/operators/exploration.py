"""Exploratory views of Silver for the compliance dashboard."""

from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.gold import (
    COUNT_MEASURES,
    fraud_rate,
    compute_location_risk,
    with_measures,
    sum_measures,
)
from tillwatch.primitives.joins import combine_aggregates
from tillwatch.primitives.ordered import running
from tillwatch.primitives.percentiles import describe_amounts
from tillwatch.sources.scratch import materialize

FEATURES = ("amount", "risk_score", "hour_of_day", "day_of_week", "is_fraud")
CUBE_DIMENSIONS = ("location", "category", "hour_of_day")


def rank_locations(silver_df: DataFrame) -> DataFrame:
    """Rank locations by unrounded fraud rate, highest first; ties share a rank."""
    negated_fraud_rate = -F.col("fraud_transactions") / F.col("total_transactions")
    locations_df = materialize(
        compute_location_risk(silver_df).withColumn("safety", negated_fraud_rate)
    )
    rate_counts_df = locations_df.groupBy("safety").count()
    ranks_df = running(
        rate_counts_df, order=["safety"], totals={"through": F.col("count")}
    ).select(
        "safety", (F.col("through") - F.col("count") + 1).cast("int").alias("risk_rank")
    )
    return locations_df.join(ranks_df, "safety").drop("safety")


def compute_amount_distribution(silver_df: DataFrame) -> DataFrame:
    """Compute the amount distribution for all, fraudulent and normal transactions."""
    segments = F.array(
        F.lit("all"), F.when(F.col("is_fraud"), "fraud").otherwise("normal")
    )
    return describe_amounts(
        silver_df.select(F.explode(segments).alias("segment"), "amount"), ["segment"]
    )


def compute_feature_correlation(silver_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of ``FEATURES``; null if either feature is constant."""
    features_df = silver_df.filter(F.col("event_time").isNotNull()).select(
        *(F.col(name).cast("double") for name in FEATURES)
    )
    covariances_df = features_df.agg(
        F.count("*").alias("row_count"),
        *(
            F.covar_pop(a, b).alias(f"{a}:{b}")
            for a, b in combinations_with_replacement(sorted(FEATURES), 2)
        ),
    )

    def get_covariance(a: str, b: str) -> Column:
        return F.col(":".join(sorted((a, b))))

    def build_correlation_row(a: str, b: str) -> Column:
        correlation = F.try_divide(
            get_covariance(a, b), F.sqrt(get_covariance(a, a) * get_covariance(b, b))
        )
        return F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            "row_count",
            correlation.alias("correlation"),
        )

    return covariances_df.select(
        F.inline(
            F.array(
                *(build_correlation_row(a, b) for a, b in product(FEATURES, FEATURES))
            )
        )
    )


def build_dashboard_cube(silver_df: DataFrame) -> DataFrame:
    """Aggregate fraud metrics for every combination of ``CUBE_DIMENSIONS``, including all subtotals.

    To avoid shuffling exploded rows, the eight grouping sets are expanded late: for measures, after pre-aggregating
    at the finest grain, and for users, after deduplicating their dimension values and repartitioning by ``user_id``.
    """
    measures = [*COUNT_MEASURES, "total_amount", "fraud_amount"]
    group_keys = ["grouped_by", *CUBE_DIMENSIONS]
    preaggregated_df = (
        with_measures(silver_df).groupBy(*CUBE_DIMENSIONS).agg(*sum_measures(measures))
    )
    user_dimensions_df = (
        silver_df.filter(F.col("user_id").isNotNull())
        .select("user_id", *CUBE_DIMENSIONS)
        .distinct()
    )
    user_groups_df = (
        user_dimensions_df.repartition("user_id")
        .select("user_id", _explode_grouping_sets())
        .distinct()
    )
    cube_df = combine_aggregates(
        preaggregated_df.select(*measures, _explode_grouping_sets())
        .groupBy(group_keys)
        .agg(*sum_measures(measures)),
        user_groups_df.groupBy(group_keys).agg(F.count("*").alias("unique_users")),
        keys=group_keys,
    )
    return cube_df.fillna(0, ["unique_users"]).select(
        *group_keys,
        *COUNT_MEASURES,
        fraud_rate(),
        "total_amount",
        "fraud_amount",
        "unique_users",
    )


def _explode_grouping_sets() -> Column:
    """Generate one row per grouping set, with its name in ``grouped_by`` and null for the excluded dimensions."""
    subset_sizes = range(len(CUBE_DIMENSIONS) + 1)
    grouping_sets = (
        F.struct(
            F.lit(",".join(subset) or "total").alias("grouped_by"),
            *(
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in CUBE_DIMENSIONS
            ),
        )
        for size in subset_sizes
        for subset in combinations(CUBE_DIMENSIONS, size)
    )
    return F.inline(F.array(*grouping_sets))
