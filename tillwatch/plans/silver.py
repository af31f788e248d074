"""Batch jobs that build and validate Silver."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import timestamp_literal
from tillwatch.operators import quality, silver
from tillwatch.plans.common import (
    REPORT_TIME,
    read_messages,
    read_silver,
    read_transactions,
)
from tillwatch.sources.inputs import read_input
from tillwatch.sources.layers import SilverTable
from tillwatch.sources.scratch import output_folder
from tillwatch.sources.tables import replace_table

logger = logging.getLogger(__name__)

_TRANSACTION_COLUMNS = ("user_id", "amount", "location", "event_time")


def silver_enriched(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Rebuild the historical rows of the Silver table in ``folder``, and return all rows with their derived columns.

    This is the same table that the streams write and all jobs read. Streamed rows are preserved.
    """
    table = SilverTable(spark, output_folder(spark, folder))
    table.rebuild(read_silver(spark, data_dir), timestamp_literal(as_of))
    return table.read().select(
        "row_id", "transaction_id", *_TRANSACTION_COLUMNS, *silver.DERIVED_COLUMNS
    )


def silver_rules_raw_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the raw-amount rules, which keep cents and ignore labels, and report mismatches with Silver."""
    return silver.apply_raw_amount_rules(read_transactions(spark, data_dir))


def silver_dedup(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Deduplicate transactions, writing each first delivery to ``kept`` and rows with a null ID to ``without_id``."""
    folder = output_folder(spark, folder)
    transactions = read_transactions(spark, data_dir)
    replace_table(
        transactions.filter(F.col("transaction_id").isNull()), f"{folder}/without_id"
    )
    deduplicated = replace_table(
        silver.deduplicate_transactions(transactions), f"{folder}/kept"
    )
    return deduplicated.select(
        "transaction_id",
        "row_id",
        *_TRANSACTION_COLUMNS,
        "bronze_ingestion_time",
        "deliveries",
        "has_conflict",
    )


def silver_quarantine(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the Bronze rows that fail Silver validation to a quarantine folder, with payload and reason."""
    rejected = silver.get_quarantined_messages(read_messages(spark, data_dir))
    return replace_table(rejected, output_folder(spark, folder)).drop("raw_payload")


def dq_rule_suite(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write each transaction's results for the five data-quality rules, and log the counts per rule."""
    results = replace_table(
        _run_quality_checks(spark, data_dir), output_folder(spark, folder)
    )
    for rule, passed, failed in quality.count_rule_results(results).collect():
        logger.info("Rule %s: %d passed, %d failed", rule, passed, failed)
    return results


def dq_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that pass and fail each data-quality rule."""
    return quality.count_rule_results(_run_quality_checks(spark, data_dir))


def _run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_rules(
        read_transactions(spark, data_dir),
        read_input(spark, data_dir, "known_locations"),
    )
