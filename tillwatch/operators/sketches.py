"""Single-pass estimates from mergeable sketches, for tables too large to profile exactly.

Table-wide sketches are merged in two stages, so the final task receives ``_MERGE_GROUPS`` sketches instead of
one per input split.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.functions.times import hour_start, micros_between
from tillwatch.operators.latency import P95_TARGET_MS
from tillwatch.operators.silver import TEXT_COLUMNS
from tillwatch.operators.trends import WEEK_DAYS
from tillwatch.primitives.percentiles import AMOUNT_PERCENTILES

HEAVY_HITTER_FIELDS = ("user_id", "device_id", "merchant")
HEAVY_HITTER_SHARE = 0.0015

# Sketch sizes. Typical errors: 0.8% for distinct counts, 0.02% for ranks, 0.02% of the row count for frequencies.
_HLL_LOG_BUCKETS = 14
_KLL_SIZE = 16_384
_RANK_ACCURACY = 5_000
_MAX_ITEMS_TRACKED = 10_000
_MERGE_GROUPS = 256


def estimate_amount_percentiles(amounts: DataFrame) -> DataFrame:
    """Estimate the ``AMOUNT_PERCENTILES`` of ``amount``, each within 0.1% rank error."""
    groups = _with_merge_group(amounts).groupBy("merge_group")
    partial = groups.agg(
        F.count("amount").alias("rows"),
        F.kll_sketch_agg_double("amount", _KLL_SIZE).alias("sketch"),
    )
    merged = partial.agg(
        sum_or_zero("rows").alias("amount_count"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    percentiles = list(AMOUNT_PERCENTILES.values())
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    estimated = merged.select(
        "amount_count", F.when(F.col("amount_count") > 0, quantiles).alias("estimates")
    )
    return estimated.select(
        "*", F.posexplode(F.lit(percentiles)).alias("index", "percent_point")
    ).select(
        "percent_point",
        "amount_count",
        F.get("estimates", "index").alias("amount_estimate"),
    )


def estimate_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count for each text column."""

    def build_sketch(name: str) -> Column:
        return F.struct(
            F.count(name).alias("rows"), _distinct_sketch(F.col(name)).alias("sketch")
        ).alias(name)

    def merge_sketches(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("field"),
            sum_or_zero(f"{name}.rows").alias("filled_rows"),
            _distinct_estimate(f"{name}.sketch").alias("unique_estimate"),
        )

    partial = (
        _with_merge_group(transactions)
        .groupBy("merge_group")
        .agg(*map(build_sketch, TEXT_COLUMNS))
    )
    return partial.agg(
        F.array(*map(merge_sketches, TEXT_COLUMNS)).alias("fields")
    ).select(F.inline("fields"))


def find_heavy_hitters(transactions: DataFrame) -> DataFrame:
    """Return the users, devices and merchants with an estimated share of at least ``HEAVY_HITTER_SHARE``."""
    values = transactions.unpivot(
        [], list(HEAVY_HITTER_FIELDS), "field", "value"
    ).filter(F.col("value").isNotNull())
    max_items = F.lit(_MAX_ITEMS_TRACKED)
    groups = _with_merge_group(values).groupBy("field", "merge_group")
    partial = groups.agg(
        F.count("*").alias("rows"),
        F.call_function("approx_top_k_accumulate", "value", max_items).alias("sketch"),
    )
    merged = partial.groupBy("field").agg(
        F.sum("rows").alias("filled_rows"),
        F.call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", max_items)
    estimates = merged.select(
        "field", "filled_rows", F.inline(top_k).alias("field_value", "count_estimate")
    )
    return estimates.filter(
        F.col("count_estimate") >= F.col("filled_rows") * HEAVY_HITTER_SHARE
    ).select("field", "field_value", "filled_rows", "count_estimate")


def estimate_hourly_latency(transactions: DataFrame) -> DataFrame:
    """Estimate Bronze-to-Silver latency percentiles per ingestion hour, with an exact count of SLA breaches."""
    latency = (
        micros_between(F.col("bronze_ingestion_time"), F.col("silver_processed_time"))
        / 1000
    )
    percentiles = (50, 95, 99)
    hourly_stats = transactions.groupBy(
        hour_start(F.col("bronze_ingestion_time")).alias("hour_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(latency >= P95_TARGET_MS).alias("breach_count"),
        F.approx_percentile(
            latency, [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
        ).alias("estimates"),
    )
    estimates = {
        f"p{percentile}_ms": F.col("estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return hourly_stats.withColumns(estimates).drop("estimates")


def build_daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Build HLL sketches of all users and users with fraud per event date and location, mergeable over any range."""
    user_id = F.col("user_id")
    daily_groups = silver.filter(F.col("event_time").isNotNull()).groupBy(
        "event_date", "location"
    )
    return daily_groups.agg(
        F.count("*").alias("transactions"),
        _distinct_sketch(user_id).alias("users"),
        _distinct_sketch(F.when(F.col("is_fraud"), user_id)).alias("fraud_users"),
    )


def estimate_users_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users per location over an inclusive date range, using only the daily sketches."""
    return (
        daily_sketches.filter(F.col("event_date").between(start_date, end_date))
        .groupBy("location")
        .agg(*_user_sketch_aggregates())
    )


def estimate_weekly_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate rolling seven-day distinct users for each location and date with activity."""
    report_dates = F.sequence("event_date", F.date_add("event_date", WEEK_DAYS - 1))
    weekly_groups = daily_sketches.withColumn(
        "report_date", F.explode(report_dates)
    ).groupBy("report_date", "location")
    merged = weekly_groups.agg(
        F.max("event_date").alias("last_active"), *_user_sketch_aggregates()
    )
    return merged.filter(F.col("last_active") == F.col("report_date")).drop(
        "last_active"
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def _distinct_sketch(column: Column) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch ignores empty strings, which must count."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _HLL_LOG_BUCKETS
    )


def _distinct_estimate(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def _user_sketch_aggregates() -> list[Column]:
    return [
        F.sum("transactions").alias("total_transactions"),
        _distinct_estimate("users").alias("users_estimate"),
        _distinct_estimate("fraud_users").alias("fraud_users_estimate"),
    ]
