"""Trend reports and exploratory analyses of Silver."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import behavior, exploration, links, trends
from tillwatch.operators.gold import RISK_WINDOW
from tillwatch.operators.silver import filter_since
from tillwatch.plans.common import REPORT_TIME, read_silver, read_transactions


def eda_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraud rate, rolling seven-day rate, week-over-week change and cumulative loss."""
    return trends.compute_fraud_trend(read_silver(spark, data_dir))


def gold_hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in the hourly fraud count relative to the previous 24 hours."""
    return trends.detect_hourly_spikes(read_silver(spark, data_dir))


def gold_location_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily history of each location's rolling seven-day risk level."""
    return trends.compute_location_risk_history(read_silver(spark, data_dir))


def gold_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving transactions missed by the daily refresh, which only covers the current day."""
    return trends.summarize_late_arrivals(read_silver(spark, data_dir))


def eda_location_ranking(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Rank locations by fraud rate, using transactions from seven days before ``as_of`` onward."""
    return exploration.rank_locations(
        filter_since(read_silver(spark, data_dir), as_of - RISK_WINDOW)
    )


def eda_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amount distributions of all, fraudulent and non-fraudulent transactions."""
    return exploration.compute_amount_distribution(read_silver(spark, data_dir))


def eda_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of amount, risk score, hour, weekday and fraud flag."""
    return exploration.compute_feature_correlation(read_silver(spark, data_dir))


def eda_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute fraud metrics by location, category and hour of day, with all subtotals."""
    return exploration.build_dashboard_cube(read_silver(spark, data_dir))


def user_behavior_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction with the user's prior velocity, spending, devices and location."""
    return behavior.compute_behavior_signals(read_silver(spark, data_dir))


def linked_user_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into rings that share cards or devices."""
    return links.find_user_rings(read_transactions(spark, data_dir))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops, via shared cards or devices, from each user to the nearest user with high-amount fraud."""
    return links.compute_fraud_distances(read_transactions(spark, data_dir))
