"""Gold layer: fraud metrics aggregated by day, hour and location.

Every table is derived from additive measures. Measures can be summed across batches, and a Silver row
with ``sign`` -1 retracts its earlier contribution, so batch and streaming jobs share these definitions.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import (
    percentage,
    rounded_ratio,
    sum_or_zero,
    widen_money,
)
from tillwatch.functions.rules import fraud_rate_level
from tillwatch.functions.times import (
    HOUR,
    hour_start,
    interval,
    midnight_before,
    timestamp_literal,
)
from tillwatch.operators.silver import filter_since
from tillwatch.primitives.joins import union_by_name

TREND_WINDOW = timedelta(hours=24)
RISK_WINDOW = timedelta(days=7)
COMPLIANCE_VIEW = "compliance_eda_view"
COUNT_MEASURES = ("total_transactions", "fraud_transactions")
MEASURES = (*COUNT_MEASURES, "total_amount", "fraud_amount", "risk_points")


def with_measures(silver: DataFrame) -> DataFrame:
    """Add a column for each of ``MEASURES`` holding the row's signed contribution."""
    sign = F.col("sign") if "sign" in silver.columns else F.lit(1)
    amount = widen_money(
        F.when(sign > 0, F.col("amount")).when(sign < 0, -F.col("amount")).otherwise(0)
    )
    return silver.withColumns(
        {
            "total_transactions": sign,
            "fraud_transactions": F.when(F.col("is_fraud"), sign).otherwise(0),
            "total_amount": amount,
            "fraud_amount": F.when(F.col("is_fraud"), amount).otherwise(0),
            "risk_points": F.col("risk_score").cast("int") * sign,
        }
    )


def sum_measures(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in measures]


def fraud_rate() -> Column:
    """Return the fraud percentage computed from aggregated measures."""
    return percentage(F.col("fraud_transactions"), F.col("total_transactions")).alias(
        "fraud_rate"
    )


def risk_level() -> Column:
    """Return the risk level computed from aggregated measures."""
    return fraud_rate_level(
        F.col("fraud_transactions"), F.col("total_transactions")
    ).alias("risk_level")


def measures_with_event_time(silver: DataFrame) -> DataFrame:
    """Drop rows with a null event time and add the measure columns."""
    return with_measures(silver.filter(F.col("event_time").isNotNull()))


def compute_daily_partials(
    silver: DataFrame, fraud_only: bool = False, **extra_aggs: Column
) -> DataFrame:
    """Compute partial aggregates whose ``tally`` sums to a count per (date, hour) and per (date, location).

    Measures are populated only on the hourly rows; ``extra_aggs`` are included on every row.
    """
    count_agg = F.sum(
        "fraud_transactions" if fraud_only else "total_transactions"
    ).alias("tally")
    grouped = measures_with_event_time(silver).groupBy(
        F.col("event_date").alias("summary_date"), "hour_of_day", "location"
    )
    is_hour = F.col("is_hour")
    return (
        grouped.agg(
            count_agg,
            *sum_measures(),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .withColumn("is_hour", F.explode(F.lit([True, False])))
        .withColumn("location", F.when(~is_hour, F.col("location")))
        .withColumns(
            {name: F.when(is_hour, F.col(name)) for name in ("hour_of_day", *MEASURES)}
        )
        .drop("is_hour")
    )


def daily_from_partials(partials: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Build the daily summary from summed :func:`compute_daily_partials` output and ``unique_users_affected`` rows."""

    def most_frequent(name: str) -> Column:
        is_candidate = F.col(name).isNotNull() & (F.col("tally") > 0)
        return F.min(F.when(is_candidate, F.struct(-F.col("tally"), name)))[name]

    daily_totals = partials.groupBy("summary_date").agg(
        *sum_measures(),
        most_frequent("location").alias("top_fraud_location"),
        most_frequent("hour_of_day").alias("top_fraud_hour"),
        sum_or_zero("unique_users_affected").alias("unique_users_affected"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    return daily_totals.select(
        "summary_date",
        *COUNT_MEASURES,
        fraud_rate(),
        "total_amount",
        "fraud_amount",
        rounded_ratio(F.col("risk_points"), F.col("total_transactions")).alias(
            "avg_risk_score"
        ),
        "top_fraud_location",
        "top_fraud_hour",
        "unique_users_affected",
        *extra_aggs,
    )


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Build the :func:`compute_hourly_trends` result from summed :func:`compute_daily_partials` output."""
    start = F.col("summary_date").cast("timestamp_ntz") + interval(HOUR) * F.col(
        "hour_of_day"
    )
    return _to_hourly_trends(
        partials.filter(F.col("hour_of_day").isNotNull()).withColumn(
            "hour_start", start
        )
    )


def compute_daily_summary(silver: DataFrame, fraud_only: bool = False) -> DataFrame:
    """Compute counts, fraud rate, amounts, mean risk, top location and hour, and distinct users per event date.

    With ``fraud_only``, the top location, top hour and user count are based on fraudulent transactions only.
    """
    grouped_partials = compute_daily_partials(silver, fraud_only).groupBy(
        "summary_date", "hour_of_day", "location"
    )
    transactions = measures_with_event_time(
        silver.filter("is_fraud") if fraud_only else silver
    )
    user_counts = transactions.groupBy(F.col("event_date").alias("summary_date")).agg(
        F.count_distinct("user_id").alias("unique_users_affected")
    )
    return daily_from_partials(
        union_by_name(
            grouped_partials.agg(*sum_measures(["tally", *MEASURES])), user_counts
        )
    )


def compute_hourly_trends(silver: DataFrame) -> DataFrame:
    """Compute counts, fraud rate and total amount per event-time clock hour."""
    by_hour = measures_with_event_time(silver).groupBy(
        hour_start(F.col("event_time")).alias("hour_start")
    )
    return _to_hourly_trends(
        by_hour.agg(*sum_measures([*COUNT_MEASURES, "total_amount"]))
    )


def with_location_risk(totals: DataFrame) -> DataFrame:
    """Return per-location totals with the derived fraud rate and risk level."""
    return totals.select(
        "location", *COUNT_MEASURES, fraud_rate(), "total_amount", risk_level()
    )


def compute_location_risk(silver: DataFrame) -> DataFrame:
    """Compute counts, fraud rate, total amount and risk level per location. Null locations form their own group."""
    return with_location_risk(
        with_measures(silver)
        .groupBy("location")
        .agg(*sum_measures([*COUNT_MEASURES, "total_amount"]))
    )


def backfill_daily_summary(
    silver: DataFrame, run_time: datetime, fraud_only: bool = False
) -> DataFrame:
    """Compute the daily summary for all dates, with ``updated_at`` set to ``run_time``."""
    return compute_daily_summary(silver, fraud_only).withColumn(
        "updated_at", timestamp_literal(run_time)
    )


def compute_recent_location_risk(silver: DataFrame, run_time: datetime) -> DataFrame:
    """Compute location risk from rows since ``run_time - RISK_WINDOW``, with ``last_updated`` set to ``run_time``."""
    return compute_location_risk(
        filter_since(silver, run_time - RISK_WINDOW)
    ).withColumn("last_updated", timestamp_literal(run_time))


def refresh_daily_summary(
    silver: DataFrame, run_time: datetime, fraud_only: bool = False
) -> DataFrame:
    """Recompute the summary for the run date, using Silver as of ``run_time``."""
    since_midnight = _filter_as_of(silver, run_time, midnight_before(run_time, days=0))
    run_date_rows = since_midnight.filter(F.col("event_date") == F.lit(run_time.date()))
    return backfill_daily_summary(run_date_rows, run_time, fraud_only)


def refresh_hourly_trends(silver: DataFrame, run_time: datetime) -> DataFrame:
    """Recompute hourly trends since ``run_time - TREND_WINDOW``. The first hour may be partial."""
    return compute_hourly_trends(
        _filter_as_of(silver, run_time, run_time - TREND_WINDOW)
    )


def refresh_location_risk(silver: DataFrame, run_time: datetime) -> DataFrame:
    """Recompute recent location risk, using Silver as of ``run_time``."""
    return compute_recent_location_risk(
        _filter_as_of(silver, run_time, run_time - RISK_WINDOW), run_time
    )


def build_compliance_view(
    silver: DataFrame, daily_summary: DataFrame, location_risk: DataFrame
) -> DataFrame:
    """Enrich every Silver row with its daily fraud rate and location risk level, excluding PII columns.

    Pass persisted Gold tables so that Spark has size statistics and can broadcast them or split skewed partitions.
    """
    fraud_rates = daily_summary.select(
        F.col("summary_date").alias("event_date"),
        F.col("fraud_rate").alias("daily_fraud_rate"),
    )
    risk_levels = location_risk.select(
        "location", F.col("risk_level").alias("location_risk_trend")
    )
    joined = silver.join(fraud_rates, "event_date", "left").join(
        risk_levels, "location", "left"
    )
    return joined.select(
        "row_id",
        "transaction_id",
        "amount",
        "location",
        "event_time",
        "is_fraud",
        "risk_score",
        "location_risk_level",
        "hour_of_day",
        "day_of_week",
        "daily_fraud_rate",
        "location_risk_trend",
    )


def _to_hourly_trends(totals: DataFrame) -> DataFrame:
    end = (F.col("hour_start") + interval(HOUR)).alias("hour_end")
    return totals.select(
        "hour_start", end, *COUNT_MEASURES, fraud_rate(), "total_amount"
    )


def _filter_as_of(silver: DataFrame, run_time: datetime, start: datetime) -> DataFrame:
    return filter_since(silver, start).filter(
        F.col("silver_processed_time") <= timestamp_literal(run_time)
    )
