"""Privacy audits of the query history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import audit
from tillwatch.plans.common import REPORT_TIME
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import materialize, output_folder
from tillwatch.sources.tables import write_report

SUMMARY_VIEW = "compliance_audit_report"


def audit_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    folder: str | None = None
) -> DataFrame:
    """Write the privacy compliance report for the 24 hours up to ``as_of`` as JSON, and return its metrics."""
    report = materialize(
        audit.build_compliance_report(_read_query_history(spark, data_dir), as_of)
    )
    write_report(report, output_folder(spark, folder))
    return audit.flatten_report(report)


def audit_pii_access(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """List the queries that accessed PII in the last three hours."""
    return audit.get_recent_pii_access(_read_query_history(spark, data_dir), as_of)


def audit_compliance_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize the last week's access to the fraud database and register the ``compliance_audit_report`` view."""
    summary = audit.summarize_access(_read_query_history(spark, data_dir), as_of)
    summary.createOrReplaceTempView(SUMMARY_VIEW)
    return summary


def audit_unmasked_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much unmasked PII each user read, and who used both masked and unmasked roles."""
    return audit.summarize_unmasked_exposure(_read_query_history(spark, data_dir))


def audit_role_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queries run under a role that the user did not hold at execution time."""
    return audit.find_role_violations(
        _read_query_history(spark, data_dir),
        read_input(spark, data_dir, "role_members"),
    )


def _read_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "query_history")
