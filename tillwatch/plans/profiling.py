"""Data profiling jobs for the Bronze layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import profile
from tillwatch.plans.common import REPORT_TIME, read_messages
from tillwatch.sources.scratch import materialize, output_folder
from tillwatch.sources.tables import AppendTable, batch_part


def bronze_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    folder: str | None = None
) -> DataFrame:
    """Append this run's nested profile, dated ``as_of``, to the profile history, and return its metrics."""
    history = AppendTable(spark, output_folder(spark, folder), profile.PROFILE_SCHEMA)
    latest_profile = materialize(
        profile.build_profile(read_messages(spark, data_dir), as_of)
    )
    history.append(latest_profile, batch_part("profile"))
    return profile.unpivot_profiles(latest_profile)


def bronze_profile_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ingestion day: distinct values per field and the proportion of clean rows."""
    return profile.build_daily_profile(read_messages(spark, data_dir))


def bronze_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze row, transaction and user counts, and the ingestion time range."""
    return profile.compute_basic_stats(read_messages(spark, data_dir))


def bronze_null_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rates of the main payload fields."""
    return profile.compute_null_rates(read_messages(spark, data_dir))


def bronze_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles, mean, standard deviation and range of the raw amounts."""
    return profile.compute_amount_distribution(read_messages(spark, data_dir))


def bronze_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten locations with the most Bronze rows."""
    return profile.get_top_locations(read_messages(spark, data_dir))


def bronze_dq_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows by their amount and timestamp data-quality flags."""
    return profile.summarize_flags(read_messages(spark, data_dir))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the observed payload fields and JSON types, and when each was first seen."""
    return profile.detect_schema_drift(read_messages(spark, data_dir))
