"""Scheduled refreshes and rebuilds of the Gold tables.

A refresh reads only the rows that had reached Silver by its run time, so it is idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import gold
from tillwatch.plans.common import REPORT_TIME, open_layers, read_silver
from tillwatch.session import run_concurrently
from tillwatch.sources.layers import DAILY_SCHEMA, HOURLY_SCHEMA, LOCATION_SCHEMA
from tillwatch.sources.scratch import output_folder
from tillwatch.sources.tables import SnapshotTable
from tillwatch.streaming.chain import register_compliance_view

RUN_TIMES = (datetime(2024, 1, 20, 23, 55), datetime(2024, 1, 30, 12), REPORT_TIME)


def gold_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    fraud_only: bool = False,
) -> DataFrame:
    """Summarise the day of ``as_of`` using the Silver rows available at that time."""
    return gold.refresh_daily_summary(read_silver(spark, data_dir), as_of, fraud_only)


def gold_hourly_trends(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute hourly fraud metrics starting 24 hours before ``as_of``; the first hour may be partial."""
    return gold.refresh_hourly_trends(read_silver(spark, data_dir), as_of)


def gold_location_risk(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each location's fraud risk with a seven-day lookback from ``as_of``."""
    return gold.refresh_location_risk(read_silver(spark, data_dir), as_of)


def gold_daily_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] = RUN_TIMES,
    folder: str | None = None,
) -> DataFrame:
    """For each run time in order, upsert that day's summary into the daily table in ``folder``."""
    silver = read_silver(spark, data_dir)
    table = SnapshotTable(spark, output_folder(spark, folder), DAILY_SCHEMA)
    for run_time in run_times:
        table.upsert(gold.refresh_daily_summary(silver, run_time), ["summary_date"])
    return table.read()


def gold_hourly_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] = RUN_TIMES,
    folder: str | None = None,
) -> DataFrame:
    """For each run time in order, upsert the last 24 hours into the hourly table in ``folder``."""
    silver = read_silver(spark, data_dir)
    table = SnapshotTable(spark, output_folder(spark, folder), HOURLY_SCHEMA)
    for run_time in run_times:
        table.upsert(gold.refresh_hourly_trends(silver, run_time), ["hour_start"])
    return table.read()


def gold_location_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] = RUN_TIMES,
    folder: str | None = None,
) -> DataFrame:
    """For each run time in order, upsert the active locations' risk into the location table in ``folder``."""
    silver = read_silver(spark, data_dir)
    table = SnapshotTable(spark, output_folder(spark, folder), LOCATION_SCHEMA)
    for run_time in run_times:
        table.upsert(gold.refresh_location_risk(silver, run_time), ["location"])
    return table.read()


def gold_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    as_of: datetime = REPORT_TIME,
    fraud_only: bool = False,
) -> DataFrame:
    """Rebuild the daily table in ``folder`` from the full history, with ``updated_at`` set to ``as_of``."""
    table = SnapshotTable(spark, output_folder(spark, folder), DAILY_SCHEMA)
    table.replace(
        gold.backfill_daily_summary(read_silver(spark, data_dir), as_of, fraud_only)
    )
    return table.read().drop("updated_at")


def compliance_eda_view(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Rebuild the daily and location tables, and register a SQL view joining them to Silver for investigators.

    ``REFRESH TABLE`` picks up changes to all three tables. To only register the view, use the ``open_views`` command.
    """
    silver = read_silver(spark, data_dir)
    layers = open_layers(spark, folder)
    run_concurrently(
        spark,
        lambda: layers.gold_daily.replace(gold.backfill_daily_summary(silver, as_of)),
        lambda: layers.gold_locations.replace(
            gold.compute_recent_location_risk(silver, as_of)
        ),
    )
    return register_compliance_view(read_silver(spark, data_dir, live=True), layers)
