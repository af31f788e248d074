"""The outlier log and related reports. All read rows starting 30 days before ``as_of``, with no upper bound."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import outliers
from tillwatch.operators.outliers import BASE_COLUMNS
from tillwatch.plans.common import REPORT_TIME, read_silver
from tillwatch.primitives.distributions import gaussian_density, histogram
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import materialize, output_folder
from tillwatch.sources.tables import SnapshotTable, replace_table

logger = logging.getLogger(__name__)

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200


def outlier_zscores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the per-user z-score of each transaction amount."""
    scored = _read_scored_rows(spark, data_dir, as_of)
    return scored.select(
        *BASE_COLUMNS, "event_time", "location", "is_fraud", "z_score", "is_outlier"
    )


def outlier_flagged(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the outliers with their event time, location and fraud flag, without updating the outlier log."""
    return _read_outliers(spark, data_dir, as_of).select(
        *BASE_COLUMNS, "event_time", "location", "is_fraud", "z_score"
    )


def outlier_log(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the outlier log in ``folder``, and warn about the largest outliers if the count exceeds the threshold."""
    transactions = _read_lookback_window(spark, data_dir, as_of)
    entries = outliers.to_log_entries(outliers.find_outliers(transactions), as_of)
    table = SnapshotTable(spark, output_folder(spark, folder), entries.schema)
    outlier_count = table.replace(entries)
    logger.info(
        "Outlier run of %s: %d rows scanned, %d outliers found",
        as_of,
        transactions.count(),
        outlier_count,
    )
    if outlier_count > outliers.ALERT_COUNT_THRESHOLD:
        largest = ", ".join(
            f"{row.transaction_id} ({row.amount})"
            for row in outliers.get_largest_outliers(table.read()).collect()
        )
        logger.warning(
            "ALERT: %d outliers need review. The largest: %s", outlier_count, largest
        )
    return table.read()


def outlier_review_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the outlier log in ``folder``, merging in the investigators' reviews and notes."""
    entries = outliers.to_log_entries(_read_outliers(spark, data_dir, as_of), as_of)
    merged = outliers.with_reviews(
        entries, read_input(spark, data_dir, "outlier_reviews")
    )
    stored = replace_table(merged, output_folder(spark, folder))
    return stored.select(
        *BASE_COLUMNS,
        "z_score",
        "review_count",
        "is_reviewed",
        "reviewer",
        "reviewed_at",
        "notes",
    )


def outlier_alert(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report the five largest outliers if there are more than five in total."""
    return outliers.build_alert(_read_lookback_window(spark, data_dir, as_of))


def outlier_top5(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the five largest outliers, regardless of the alert threshold."""
    return outliers.get_largest_outliers(outlier_flagged(spark, data_dir, as_of=as_of))


def outlier_by_fraud_label(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count outliers by whether the fraud rules flagged them."""
    return outliers.count_by_fraud_label(_read_outliers(spark, data_dir, as_of))


def outlier_top_locations(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Find the ten locations with the most outliers."""
    return outliers.get_top_locations(_read_outliers(spark, data_dir, as_of))


def outlier_zscore_histogram(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the histogram of all z-scores."""
    scores = materialize(_read_scored_rows(spark, data_dir, as_of).select("z_score"))
    return histogram(scores, "z_score", HISTOGRAM_BINS, "row_count")


def outlier_zscore_density(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of all z-scores."""
    scores = materialize(_read_scored_rows(spark, data_dir, as_of).select("z_score"))
    return gaussian_density(scores, "z_score", DENSITY_POINTS).withColumnRenamed(
        "z_score", "z_value"
    )


def outlier_amount_box(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute box-plot statistics of the amounts of outliers and non-outliers."""
    return outliers.compute_amount_box_stats(_read_scored_rows(spark, data_dir, as_of))


def outlier_sigma_clipping(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Apply sigma clipping to detect outliers masked by larger ones."""
    return outliers.apply_sigma_clipping(_read_lookback_window(spark, data_dir, as_of))


def detector_backtest(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Backtest the amount tiers, the location rule and the outlier flag against the labels."""
    return outliers.backtest_detectors(_read_scored_rows(spark, data_dir, as_of))


def _read_lookback_window(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return outliers.filter_lookback_window(read_silver(spark, data_dir), as_of)


def _read_scored_rows(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return outliers.add_z_scores(_read_lookback_window(spark, data_dir, as_of))


def _read_outliers(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return outliers.find_outliers(_read_lookback_window(spark, data_dir, as_of))
