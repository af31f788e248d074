"""Fraud trends over time: daily series, spikes, risk history and late arrivals.

Window functions run over daily aggregates, so their size is bounded by the number of dates, not the size of Silver.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import percentage, sum_or_zero
from tillwatch.functions.times import HOUR, interval
from tillwatch.operators.gold import (
    COUNT_MEASURES,
    measures_with_event_time,
    fraud_rate,
    compute_hourly_trends,
    risk_level,
    sum_measures,
)

WEEK_DAYS = 7
BASELINE_HOURS = 24
SPIKE_Z_THRESHOLD = 3
LAST_DAILY_REFRESH = timedelta(hours=23, minutes=55)


def compute_fraud_trend(silver: DataFrame) -> DataFrame:
    """Compute the fraud rate, rolling seven-day rate, week-over-week change and cumulative loss per event date."""
    daily_totals = (
        measures_with_event_time(silver)
        .groupBy(F.col("event_date").alias("summary_date"))
        .agg(*sum_measures([*COUNT_MEASURES, "fraud_amount"]))
    )
    date_window = Window.orderBy(F.unix_date("summary_date"))
    rolling_window = date_window.rangeBetween(1 - WEEK_DAYS, 0)
    week_ago_window = date_window.rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    weekly_rate = percentage(
        F.sum("fraud_transactions").over(rolling_window),
        F.sum("total_transactions").over(rolling_window),
    )
    return daily_totals.select(
        "summary_date",
        *COUNT_MEASURES,
        fraud_rate(),
        weekly_rate.alias("fraud_rate_7d"),
        (fraud_rate() - F.max(fraud_rate()).over(week_ago_window))
        .cast("decimal(5,2)")
        .alias("rate_change_7d"),
        F.sum("fraud_amount").over(date_window).alias("cumulative_fraud_amount"),
    )


def detect_hourly_spikes(silver: DataFrame) -> DataFrame:
    """Flag spikes in the hourly fraud count by z-score against the previous 24 hours. Hours without data count as 0."""
    # Replicate each hour's count to the later hours that include it in their baseline.
    exploded = compute_hourly_trends(silver).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_HOURS)))
    )
    is_current_hour = F.col("ahead") == 0
    baseline_count = F.when(~is_current_hour, F.col("fraud_transactions")).cast(
        "decimal(14,0)"
    )
    hourly_stats = exploded.groupBy(
        (F.col("hour_start") + interval(HOUR) * F.col("ahead")).alias("hour_start")
    ).agg(
        *(
            F.max(F.when(is_current_hour, F.col(name))).alias(name)
            for name in COUNT_MEASURES
        ),
        sum_or_zero(baseline_count).alias("sum"),
        sum_or_zero(baseline_count * baseline_count).alias("squares"),
    )
    mean = F.col("sum").cast("double") / BASELINE_HOURS
    variance_numerator = (
        F.col("squares") * BASELINE_HOURS - F.col("sum") * F.col("sum")
    ).cast("double")
    stddev = F.sqrt(variance_numerator / (BASELINE_HOURS * (BASELINE_HOURS - 1)))
    z_score = F.round(F.try_divide(F.col("fraud_transactions") - mean, stddev), 6)
    return hourly_stats.filter(F.col("total_transactions").isNotNull()).select(
        "hour_start",
        *COUNT_MEASURES,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        F.coalesce(z_score > SPIKE_Z_THRESHOLD, F.lit(False)).alias("is_spike"),
    )


def compute_location_risk_history(silver: DataFrame) -> DataFrame:
    """Compute the rolling seven-day risk level and the previous level for each location and date with activity."""
    measures = [*COUNT_MEASURES, "total_amount"]
    daily_totals = (
        measures_with_event_time(silver)
        .groupBy(F.col("event_date").alias("report_date"), "location")
        .agg(*sum_measures(measures))
    )
    date_window = Window.partitionBy("location").orderBy(F.unix_date("report_date"))
    rolling_totals = daily_totals.withColumns(
        {
            name: F.sum(name).over(date_window.rangeBetween(1 - WEEK_DAYS, 0))
            for name in measures
        }
    )
    risk_levels = rolling_totals.select(
        "report_date",
        "location",
        *COUNT_MEASURES,
        fraud_rate(),
        "total_amount",
        risk_level(),
    )
    return risk_levels.withColumn(
        "previous_risk_level", F.lag("risk_level").over(date_window)
    )


def summarize_late_arrivals(silver: DataFrame) -> DataFrame:
    """Summarize, per event date, rows that reached Silver after that day's last refresh of the current-day summary."""
    last_refresh = F.col("event_date").cast("timestamp_ntz") + interval(
        LAST_DAILY_REFRESH
    )
    is_late = F.col("silver_processed_time") > last_refresh
    days_late = F.datediff(F.col("silver_processed_time").cast("date"), "event_date")
    daily_groups = measures_with_event_time(silver).groupBy(
        F.col("event_date").alias("summary_date")
    )
    return daily_groups.agg(
        F.count("*").alias("total_transactions"),
        F.count_if(is_late).alias("missed_transactions"),
        F.count_if(is_late & F.col("is_fraud")).alias("missed_fraud"),
        sum_or_zero(F.when(is_late, F.col("total_amount"))).alias("missed_amount"),
        percentage(F.count_if(is_late), F.count("*")).alias("missed_pct"),
        F.max(F.when(is_late, days_late)).alias("max_days_late"),
    )
