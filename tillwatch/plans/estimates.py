"""Approximate profiling and monitoring jobs with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sketches
from tillwatch.operators.profile import extract_raw_amounts
from tillwatch.plans.common import read_messages, read_silver, read_transactions
from tillwatch.sources.scratch import output_folder
from tillwatch.sources.tables import replace_table


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Bronze amount percentiles within 0.1% rank error."""
    return sketches.estimate_amount_percentiles(
        extract_raw_amounts(read_messages(spark, data_dir))
    )


def approx_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text column within 5%."""
    return sketches.estimate_distinct_counts(read_transactions(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all users, devices and merchants with at least 0.2% of the rows. None below 0.1% are returned."""
    return sketches.find_heavy_hitters(read_transactions(spark, data_dir))


def approx_latency_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly Bronze-to-Silver latency percentiles, with an exact count of SLA breaches."""
    return sketches.estimate_hourly_latency(read_transactions(spark, data_dir))


def approx_weekly_users(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write user sketches per date and location to ``folder``, and estimate rolling seven-day distinct users from them."""
    daily_sketches = sketches.build_daily_user_sketches(read_silver(spark, data_dir))
    return sketches.estimate_weekly_users(
        replace_table(daily_sketches, output_folder(spark, folder))
    )
