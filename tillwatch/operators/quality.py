"""The five data-quality rules: completeness, accuracy, consistency, timeliness and validity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import all_not_null
from tillwatch.functions.times import interval

RULES = ("is_complete", "is_accurate", "is_consistent", "is_timely", "is_valid")
INGESTION_SLA = timedelta(seconds=2)


def check_rules(transactions: DataFrame, known_locations: DataFrame) -> DataFrame:
    """Evaluate every rule for each transaction and count its failures. A null input fails its rule."""
    latency = F.col("bronze_ingestion_time") - F.col("event_time")
    zero_interval = interval(timedelta())
    card_digits = F.translate("credit_card", " -", "")
    checks = {
        "is_complete": all_not_null(
            ["transaction_id", "user_id", "amount", "event_time"]
        ),
        "is_accurate": (F.col("amount") > 0) & (latency >= zero_interval),
        "is_consistent": card_digits.rlike(r"\A[0-9]+\z")
        & F.call_function("luhn_check", card_digits),
        "is_timely": latency.between(zero_interval, interval(INGESTION_SLA)),
        "is_valid": F.col("is_known"),
    }
    joined = transactions.join(
        known_locations.select("location", F.lit(True).alias("is_known")),
        "location",
        "left",
    )
    rule_results = joined.select(
        "row_id",
        *(F.coalesce(checks[rule], F.lit(False)).alias(rule) for rule in RULES)
    )
    return rule_results.withColumn(
        "failed_rules", sum((~F.col(rule)).cast("int") for rule in RULES)
    )


def count_rule_results(rule_results: DataFrame) -> DataFrame:
    """Count the transactions that pass and fail each rule."""
    counts = rule_results.agg(
        F.count("*").alias("rows"), *(F.count_if(rule).alias(rule) for rule in RULES)
    )
    return counts.unpivot("rows", list(RULES), "rule", "passed").select(
        "rule", "passed", (F.col("rows") - F.col("passed")).alias("failed")
    )
