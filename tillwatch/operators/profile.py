"""Data profiling for messages ingested into Bronze. Each profile takes topic messages and parses them once."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import payload
from tillwatch.functions.columns import build_map
from tillwatch.functions.numbers import percentage
from tillwatch.functions.payload import FIELD_TYPES, REQUIRED_FIELDS, payload_field
from tillwatch.functions.strict_json import json_type, with_parsed_json
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.bronze import decode_valid_messages
from tillwatch.primitives.joins import combine_aggregates
from tillwatch.primitives.ordered import top_ranked
from tillwatch.primitives.percentiles import describe_amounts, exact_percentiles
from tillwatch.sources.scratch import materialize

TOP_LOCATIONS = 10
NOMINAL_QUALITY_SCORE = 95
NULL_CHECKED_MEMBERS = ("transaction_id", "user_id", "amount", "location")
PROFILED_MEMBERS = ("transaction_id", "user_id", "amount")
DISTINCT_MEMBERS = (
    "transaction_id",
    "user_id",
    "location",
    "device_id",
    "merchant",
    "category",
)

PROFILE_SCHEMA = """
    profile_date date,
    total_records bigint,
    null_percentage map<string, double>,
    amount_stats map<string, double>,
    top_locations array<struct<location: string, count: bigint>>,
    quality_score decimal(5,2),
    profile_timestamp timestamp_ntz"""


def compute_basic_stats(messages: DataFrame) -> DataFrame:
    """Compute the row count, distinct transaction and user counts, and ingestion time range."""
    return decode_valid_messages(messages, "transaction_id", "user_id").agg(
        F.count("*").alias("total_records"),
        F.count_distinct(payload_field("transaction_id")).alias("unique_transactions"),
        F.count_distinct(payload_field("user_id")).alias("unique_users"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )


def compute_null_rates(messages: DataFrame) -> DataFrame:
    """Compute the count and percentage of missing or null values for each field in ``NULL_CHECKED_MEMBERS``."""
    counts = decode_valid_messages(messages, *NULL_CHECKED_MEMBERS).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(payload.is_missing(name)).alias(name)
            for name in NULL_CHECKED_MEMBERS
        ),
    )
    return counts.unpivot(
        "rows", list(NULL_CHECKED_MEMBERS), "field", "null_rows"
    ).select(
        "field",
        "null_rows",
        F.try_divide(F.col("null_rows") * 100.0, "rows").alias("null_pct"),
    )


def extract_raw_amounts(messages: DataFrame) -> DataFrame:
    """Extract ``amount`` from each Bronze row without range validation. Unparseable values become null."""
    return decode_valid_messages(messages, "amount").select(
        payload.amount("double").alias("amount")
    )


def compute_amount_distribution(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles, mean, standard deviation and range of the parseable amounts."""
    return describe_amounts(materialize(extract_raw_amounts(messages)))


def get_top_locations(messages: DataFrame) -> DataFrame:
    """Return the top locations by row count, with the sum and mean of their parseable amounts."""
    decoded = decode_valid_messages(messages, "location", "amount")
    return _rank_locations_by_count(
        decoded.select(
            payload_field("location").alias("location"),
            payload.amount("double").alias("amount"),
        )
    )


def summarize_flags(messages: DataFrame) -> DataFrame:
    """Count rows for each combination of amount and timestamp quality flags."""
    issues = payload.amount_flag().alias(
        "amount_issue"
    ), payload.timestamp_flag().alias("timestamp_issue")
    return (
        decode_valid_messages(messages, "amount", "timestamp")
        .groupBy(*issues)
        .agg(F.count("*").alias("row_count"))
    )


def build_daily_profile(messages: DataFrame) -> DataFrame:
    """Compute the row count, field cardinalities and percentage of unflagged rows per ingestion date."""
    decoded = decode_valid_messages(
        messages, *dict.fromkeys(DISTINCT_MEMBERS + REQUIRED_FIELDS)
    ).select(
        F.to_date("ingestion_timestamp").alias("profile_date"),
        (F.size(payload.quality_flags()) == 0).alias("is_clean"),
        *(payload_field(name).alias(name) for name in DISTINCT_MEMBERS),
    )
    return decoded.groupBy("profile_date").agg(
        F.count("*").alias("total_records"),
        *(F.count_distinct(name).alias(f"unique_{name}") for name in DISTINCT_MEMBERS),
        percentage(F.count_if("is_clean"), F.count("*")).alias("quality_score"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each top-level field and JSON type with its count, first and last occurrence, and whether it is expected."""
    parsed = with_parsed_json(
        messages, "members", F.col("message"), "map<string, variant>"
    )
    fields = parsed.select(
        "ingestion_timestamp", F.inline(_deduplicate_fields(F.col("members")))
    )
    observed_types = fields.groupBy(
        F.col("key").alias("member_name"), json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    expected_types = build_map(FIELD_TYPES)
    return observed_types.withColumn(
        "is_expected",
        expected_types[F.col("member_name")].eqNullSafe(F.col("json_type")),
    )


def build_profile(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Profile all Bronze rows into a single nested row matching ``PROFILE_SCHEMA``."""
    decoded = materialize(
        decode_valid_messages(messages, *PROFILED_MEMBERS, "location").select(
            payload_field("location").alias("location"),
            payload.amount("double").alias("amount"),
            *(
                payload.is_missing(name).alias(f"lacks_{name}")
                for name in PROFILED_MEMBERS
            ),
        )
    )
    totals = decoded.agg(
        F.count("*").alias("total_records"),
        *(
            F.try_divide(F.count_if(f"lacks_{name}") * 100.0, F.count("*")).alias(name)
            for name in PROFILED_MEMBERS
        ),
        F.min("amount").alias("min"),
        F.max("amount").alias("max"),
        F.avg("amount").alias("avg"),
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("location_rank", "location", "transaction_count"))
    )
    top_locations = F.transform(ranked, lambda entry: entry.dropFields("location_rank"))
    metrics = combine_aggregates(
        totals,
        exact_percentiles(decoded, "amount", {"p95": 95}),
        _rank_locations_by_count(decoded).agg(top_locations.alias("top_locations")),
    )

    def columns_to_map(*columns: str) -> Column:
        return F.map_from_arrays(F.lit(list(columns)), F.array(*columns))

    return metrics.select(
        F.lit(as_of.date()).alias("profile_date"),
        "total_records",
        columns_to_map(*PROFILED_MEMBERS).alias("null_percentage"),
        columns_to_map("min", "max", "avg", "p95").alias("amount_stats"),
        F.col("top_locations").cast("array<struct<location: string, count: bigint>>"),
        F.lit(NOMINAL_QUALITY_SCORE).cast("decimal(5,2)").alias("quality_score"),
        timestamp_literal(as_of).alias("profile_timestamp"),
    )


def unpivot_profiles(profiles: DataFrame) -> DataFrame:
    """Unpivot nested profiles to one row per metric for dashboards and comparisons."""

    def build_metric(
        section: str, item: Column, value: Column, rank: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            item.alias("item"),
            F.lit(rank).cast("int").alias("item_rank"),
            value.cast("double").alias("figure"),
        )

    def map_to_metrics(section: str) -> Column:
        return F.transform(
            F.map_entries(section),
            lambda entry: build_metric(section, entry["key"], entry["value"]),
        )

    metrics = F.concat(
        F.array(
            *(
                build_metric(section, F.lit("all"), F.col(section))
                for section in ("total_records", "quality_score")
            )
        ),
        map_to_metrics("null_percentage"),
        map_to_metrics("amount_stats"),
        F.transform(
            "top_locations",
            lambda entry, index: build_metric(
                "top_locations", entry["location"], entry["count"], index + 1
            ),
        ),
    )
    return profiles.select("profile_date", F.inline(metrics))


def _rank_locations_by_count(transactions: DataFrame) -> DataFrame:
    totals = transactions.groupBy("location").agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
    )
    order = [F.desc("transaction_count"), F.asc_nulls_last("location")]
    return top_ranked(totals, order, TOP_LOCATIONS, "location_rank")


def _deduplicate_fields(fields: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping only the last occurrence of each key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
