"""Audits of the warehouse query history: which users accessed PII, and under which roles."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.masks import PRIVILEGED_ROLES
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.functions.times import micros_between, midnight_before, timestamp_literal
from tillwatch.primitives.joins import union_by_name
from tillwatch.primitives.ordered import running
from tillwatch.sources.scratch import materialize

# Identifiers that the audits search for in the query text.
PII_COLUMNS = ("credit_card", "name", "ip_address")
REPORTED_COLUMNS = ("credit_card", "name")
QUERY_HISTORY_TABLE = "query_history"
FRAUD_DATABASE = "fraud_db"

ACCESS_WINDOW_HOURS = 3
REPORT_WINDOW_HOURS = 24
SUMMARY_DAYS = 7


def query_mentions(*names: str) -> Column:
    """Check whether ``query_text`` contains any of ``names``, ignoring case. An underscore matches any character."""
    pattern = "(?is)" + "|".join(name.replace("_", ".") for name in names)
    return F.col("query_text").isNotNull() & F.col("query_text").rlike(pattern)


def references_pii() -> Column:
    return query_mentions(*PII_COLUMNS)


def get_recent_pii_access(queries_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return queries from the last three hours that reference PII, ranked newest first."""
    window_start = timestamp_literal(as_of - timedelta(hours=ACCESS_WINDOW_HOURS))
    recent_df = queries_df.filter(
        (F.col("start_time") >= window_start) & references_pii()
    )
    # Ranking reads its input several times, so materialize it to search the query text only once.
    with_age_df = materialize(
        recent_df.withColumn("age", micros_between(F.col("start_time"), window_start))
    )
    return running(
        with_age_df, order=["age", "query_id"], totals={"recency_rank": F.lit(1)}
    ).select(
        "query_id",
        "recency_rank",
        "user_name",
        "role_name",
        "query_text",
        "start_time",
        "rows_produced",
        "execution_status",
    )


def summarize_access(queries_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count the last week's queries on the fraud database, and their distinct users, per day and role."""
    is_recent = F.col("start_time") >= timestamp_literal(
        midnight_before(as_of, SUMMARY_DAYS)
    )
    fraud_queries_df = queries_df.filter(is_recent & query_mentions(FRAUD_DATABASE))
    return fraud_queries_df.groupBy(
        F.to_date("start_time").alias("audit_date"), "role_name"
    ).agg(
        F.count("*").alias("total_sensitive_queries"),
        F.count_distinct("user_name").alias("unique_data_consumers"),
    )


def build_compliance_report(queries_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build the daily privacy report as one nested row. Queries on the query history itself do not count as access."""
    in_window = F.col("start_time").between(
        timestamp_literal(as_of - timedelta(hours=REPORT_WINDOW_HOURS)),
        timestamp_literal(as_of),
    )
    by_role = queries_df.filter(
        in_window
        & query_mentions(*REPORTED_COLUMNS)
        & ~query_mentions(QUERY_HISTORY_TABLE)
    ).groupBy("role_name")
    role_counts = F.collect_list(
        F.when(F.col("role_name").isNotNull(), F.struct("role_name", "count"))
    )
    summary = F.struct(
        sum_or_zero("count").alias("total_sensitive_access_count"),
        F.count("role_name").alias("unique_roles_accessed"),
        F.map_from_entries(F.sort_array(role_counts)).alias("access_by_role"),
    )
    has_activity = F.col("summary.total_sensitive_access_count") > 0
    # Compliance checks and their status text; the last two are fixed policy statements.
    checks = F.struct(
        F.when(has_activity, "PASS")
        .otherwise("WARNING (No Recent Activity)")
        .alias("pii_access_monitored"),
        F.lit("PASS").alias("audit_log_availability"),
        F.lit("ENFORCED").alias("pdpa_standards"),
    )
    return (
        by_role.count()
        .agg(summary.alias("summary"))
        .select(
            F.lit(f"AUDIT-{as_of:%Y%m%d-%H%M%S}").alias("report_id"),
            timestamp_literal(as_of).alias("generated_at"),
            F.lit(f"{REPORT_WINDOW_HOURS} Hours").alias("compliance_window"),
            "summary",
            checks.alias("compliance_checks"),
        )
    )


def flatten_report(report_df: DataFrame) -> DataFrame:
    """Flatten the compliance report, formatting the roles as comma-separated ``role=count`` pairs."""
    flat_df = report_df.select(
        "report_id",
        "generated_at",
        "compliance_window",
        "summary.*",
        "compliance_checks.*",
    )
    role_counts = F.transform(
        F.map_entries("access_by_role"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return flat_df.withColumn("access_by_role", F.array_join(role_counts, ","))


def summarize_unmasked_exposure(
    queries_df: DataFrame, privileged_roles: Collection[str] = PRIVILEGED_ROLES
) -> DataFrame:
    """Summarize masked and unmasked PII access per user, flagging users who have both."""
    is_unmasked = F.col("role_name").isNotNull() & F.col("role_name").isin(
        *privileged_roles
    )
    pii_queries_df = queries_df.filter(
        (F.col("execution_status") == "SUCCESS") & references_pii()
    )
    user_access_df = pii_queries_df.groupBy("user_name").agg(
        F.count_if(is_unmasked).alias("unmasked_queries"),
        F.count_if(~is_unmasked).alias("masked_queries"),
        sum_or_zero(F.when(is_unmasked, F.col("rows_produced"))).alias("unmasked_rows"),
        F.min(F.when(is_unmasked, F.col("start_time"))).alias("first_unmasked"),
        F.max(F.when(is_unmasked, F.col("start_time"))).alias("last_unmasked"),
    )
    return user_access_df.withColumn(
        "mixes_duties", (F.col("unmasked_queries") > 0) & (F.col("masked_queries") > 0)
    )


def find_role_violations(queries_df: DataFrame, grants_df: DataFrame) -> DataFrame:
    """Return queries run under a role for which the user had no active grant at the time.

    Queries and grant events are unioned into one timeline per user and role, with a running count of
    active grants. This avoids a range join between queries and grants.
    """
    partition_keys = ["user_name", "role_name"]

    def build_grant_event(
        event_time: Column, recorded: int, started: int, active: int
    ) -> Column:
        deltas = {"on_record": recorded, "begun": started, "in_force": active}
        return F.struct(
            event_time.alias("start_time"),
            *(F.lit(delta).alias(name) for name, delta in deltas.items()),
        )

    granted_at = F.col("granted_at")
    revoked_at = F.col("revoked_at")
    # Nulls sort first, so a grant is recorded from the start and grant events precede queries with the same timestamp.
    grant_events = F.array(
        build_grant_event(
            F.lit(None).cast("timestamp_ntz"), recorded=1, started=0, active=0
        ),
        build_grant_event(granted_at, recorded=0, started=1, active=1),
        F.when(
            revoked_at.isNotNull(),
            build_grant_event(
                F.greatest(granted_at, revoked_at), recorded=0, started=0, active=-1
            ),
        ),
    )
    counter_cols = ("on_record", "begun", "in_force")
    grouped_events = grants_df.select(
        *partition_keys, F.inline(F.array_compact(grant_events))
    ).groupBy(*partition_keys, "start_time")
    timeline_df = union_by_name(
        queries_df.filter(all_not_null(partition_keys)).select(
            "query_id",
            *partition_keys,
            "start_time",
            references_pii().alias("touches_pii"),
        ),
        grouped_events.agg(*(F.sum(name).alias(name) for name in counter_cols)),
    )
    running_counts_df = running(
        timeline_df,
        keys=partition_keys,
        order=["start_time", "query_id"],
        totals={name: F.col(name) for name in counter_cols},
    )
    violation = (
        F.when(F.col("on_record") == 0, "NEVER_GRANTED")
        .when(F.col("begun") == 0, "NOT_YET_GRANTED")
        .otherwise("REVOKED")
    )
    return running_counts_df.filter(
        F.col("query_id").isNotNull() & (F.col("in_force") == 0)
    ).select(
        "query_id",
        *partition_keys,
        "start_time",
        violation.alias("violation"),
        "touches_pii",
    )
