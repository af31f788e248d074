"""Boundary tests for the fraud and risk rules."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import make_input_df
from tillwatch.functions.numbers import percentage
from tillwatch.functions.rules import fraud_rate_level
from tillwatch.operators import gold, outliers, silver

SUNDAY = datetime(2024, 1, 14, 9)


def make_transactions_df(spark, rows):
    defaults = {"amount": Decimal(1000), "event_time": SUNDAY}
    return make_input_df(
        spark,
        "card_transactions",
        ({"row_id": row_id} | defaults | row for row_id, row in enumerate(rows)),
    )


def test_silver_compares_amounts_rounded_to_whole_rupiah(spark):
    expected = {
        "0.50": (False, 10),
        "1000000.00": (False, 10),
        "5000000.49": (False, 10),
        "5000000.50": (False, 40),
        "8000000.00": (False, 40),
        "10000000.50": (False, 70),
        "20000000.00": (False, 70),
        "50000000.49": (False, 70),
        "50000000.50": (True, 95),
        "60000000.00": (True, 95),
    }
    enriched_df = silver.enrich(
        make_transactions_df(
            spark, ({"amount": Decimal(amount)} for amount in [*expected, "0.49", "-9"])
        )
    )
    assert {
        str(row.amount): (row.is_fraud, row.risk_score) for row in enriched_df.collect()
    } == expected


def test_raw_amount_rules_use_unrounded_amounts_and_ignore_label(spark):
    rows = [{"amount": Decimal("50000000.01")}, {"is_fraud_simulated": True}, {}]
    scored_df = silver.apply_raw_amount_rules(
        make_transactions_df(spark, rows)
    ).orderBy("row_id")
    actual = [
        (row.is_fraud, row.risk_score, row.differs_from_silver)
        for row in scored_df.collect()
    ]
    assert actual == [(True, 95, True), (False, 10, True), (False, 10, False)]


def test_location_risk_level_uses_exact_name_match(spark):
    expected = {
        "Jakarta": "HIGH",
        "Bandung": "MEDIUM",
        "Denpasar": "LOW",
        "jakarta": "LOW",
        None: "LOW",
    }
    rows = silver.enrich(
        make_transactions_df(spark, ({"location": location} for location in expected))
    ).collect()
    assert {row.location: row.location_risk_level for row in rows} == expected
    assert {(row.hour_of_day, row.day_of_week) for row in rows} == {(9, 0)}


def test_rates_round_half_up_but_levels_use_the_unrounded_rate(spark):
    expected = {
        (1, 32): ("3.13", "MEDIUM"),
        (201, 20_000): ("1.01", "LOW"),
        (1, 10): ("10.00", "HIGH"),
        (10**11 + 1, 10**12): ("10.00", "CRITICAL"),
    }
    fraud_count = F.col("frauds")
    total_count = F.col("total")
    counts_df = spark.createDataFrame(list(expected), "frauds bigint, total bigint")
    rows = counts_df.select(
        "*",
        percentage(fraud_count, total_count).cast("string"),
        fraud_rate_level(fraud_count, total_count),
    ).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_daily_summary_supports_fraud_only_metrics(spark):
    fraud_row = {
        "user_id": "c",
        "location": "Medan",
        "is_fraud_simulated": True,
        "event_time": SUNDAY.replace(hour=23),
    }
    enriched_df = silver.enrich(
        make_transactions_df(
            spark,
            [*({"user_id": user, "location": "Jakarta"} for user in "ab"), fraud_row],
        )
    )
    columns = (
        "total_transactions",
        "top_fraud_location",
        "top_fraud_hour",
        "unique_users_affected",
    )
    assert tuple(gold.compute_daily_summary(enriched_df).select(*columns).first()) == (
        3,
        "Jakarta",
        9,
        3,
    )
    assert tuple(
        gold.compute_daily_summary(enriched_df, fraud_only=True)
        .select(*columns)
        .first()
    ) == (3, "Medan", 23, 1)


def test_outlier_requires_at_least_eleven_rows_per_user(spark):
    amounts_by_user = {
        "ten": [100] * 9 + [9000],
        "eleven": [100] * 10 + [9000],
        "steady": [77] * 20,
        None: [1] * 20 + [9000],
    }
    rows = (
        {"user_id": user, "amount": Decimal(amount)}
        for user, amounts in amounts_by_user.items()
        for amount in amounts
    )
    scored_rows = outliers.add_z_scores(make_transactions_df(spark, rows)).collect()
    assert [(row.user_id, row.amount) for row in scored_rows if row.is_outlier] == [
        ("eleven", 9000)
    ]
    assert {row.z_score for row in scored_rows if row.user_id in ("steady", None)} == {
        0
    }
