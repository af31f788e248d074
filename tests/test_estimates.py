"""Tests that each estimate is within its stated error bound of the exact value."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import query_rows
from tillwatch.operators import sketches
from tillwatch.operators.silver import TEXT_COLUMNS
from tillwatch.plans import estimates, outliers
from tillwatch.sources.tables import read_snapshot


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def assert_near_rank(estimate, values, quantile, rank_error):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def approx_count(exact_count, abs_tolerance):
    return pytest.approx(exact_count, rel=0.05, abs=abs_tolerance) if exact_count else 0


def test_amount_percentiles(spark, data_dir):
    amounts = [
        row["amount"]
        for row in query_rows(
            data_dir, "SELECT amount FROM bronze WHERE amount IS NOT NULL"
        )
    ]
    rows = sorted(estimates.approx_amount_percentiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (percentile, len(amounts)) for percentile in (25, 50, 75, 90, 95, 99)
    ]
    for row in rows:
        if amounts:
            assert_near_rank(
                row.amount_estimate, amounts, row.percent_point / 100, 0.001
            )
        else:
            assert row.amount_estimate is None


def test_distinct_counts(spark, data_dir):
    rows = query_rows(data_dir, "FROM card_transactions")
    non_null_values = {
        name: [row[name] for row in rows if row[name] is not None]
        for name in TEXT_COLUMNS
    }
    expected = {
        name: (len(values), approx_count(len(set(values)), 2))
        for name, values in non_null_values.items()
    }
    assert {
        row.field: row[1:]
        for row in estimates.approx_unique_values(spark, data_dir).collect()
    } == expected


def assert_heavy_hitters(result, rows):
    for field in sketches.HEAVY_HITTER_FIELDS:
        counts = Counter(row[field] for row in rows if row[field] is not None)
        heavy_hitters, non_null_count = {
            row.field_value: row for row in result if row.field == field
        }, counts.total()
        assert {
            value for value, count in counts.items() if count >= 0.002 * non_null_count
        } <= heavy_hitters.keys()
        for value, row in heavy_hitters.items():
            assert (
                row.filled_rows == non_null_count
                and counts[value] >= 0.001 * non_null_count
            )
            assert abs(row.count_estimate - counts[value]) <= 0.001 * non_null_count


def test_heavy_hitters(spark, data_dir):
    result = estimates.approx_heavy_hitters(spark, data_dir).collect()
    assert_heavy_hitters(result, query_rows(data_dir, "FROM card_transactions"))


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "CAST(exp(rand(1) * 30) AS bigint) AS number",
        *(
            f"CAST(number AS string) AS {field}"
            for field in sketches.HEAVY_HITTER_FIELDS
        ),
        "CAST(number AS double) AS amount",
    )
    records = df.toArrow().to_pylist()
    assert_heavy_hitters(sketches.find_heavy_hitters(df).collect(), records)
    for row in sketches.estimate_amount_percentiles(df).collect():
        assert_near_rank(
            row.amount_estimate,
            [record["amount"] for record in records],
            row.percent_point / 100,
            0.001,
        )


def test_hourly_latency(spark, data_dir):
    hourly_rows = query_rows(
        data_dir,
        """SELECT date_trunc('hour', bronze_ingestion_time) AS hour_start,
            list((epoch_us(silver_processed_time) - epoch_us(bronze_ingestion_time)) / 1000) AS latencies
        FROM card_transactions GROUP BY ALL ORDER BY hour_start""",
    )
    for row, hour in zip(
        sorted(estimates.approx_latency_sla(spark, data_dir).collect()),
        hourly_rows,
        strict=True,
    ):
        latencies = hour["latencies"]
        assert row[:3] == (
            hour["hour_start"],
            len(latencies),
            sum(latency >= 2000 for latency in latencies),
        )
        for percentile in (50, 95, 99):
            assert_near_rank(
                row[f"p{percentile}_ms"], latencies, percentile / 100, 0.005
            )


def test_weekly_and_custom_range_user_counts_from_stored_sketches(
    spark, data_dir, tmp_path
):
    rows = query_rows(
        data_dir,
        "SELECT event_date, location, user_id, is_fraud FROM silver WHERE event_time IS NOT NULL",
    )

    def compute_expected_counts(location, start_date, end_date):
        matching_rows = [
            row
            for row in rows
            if row["location"] == location
            and start_date <= row["event_date"] <= end_date
        ]
        users = {row["user_id"] for row in matching_rows} - {None}
        fraud_users = {row["user_id"] for row in matching_rows if row["is_fraud"]} - {
            None
        }
        return (
            len(matching_rows),
            approx_count(len(users), 3),
            approx_count(len(fraud_users), 3),
        )

    weekly_rows = estimates.approx_weekly_users(
        spark, data_dir, folder=tmp_path
    ).collect()
    group_keys = {(row["event_date"], row["location"]) for row in rows}
    expected = {
        (day, location): compute_expected_counts(location, day - timedelta(days=6), day)
        for day, location in group_keys
    }
    assert {row[:2]: row[2:] for row in weekly_rows} == expected

    date_range = date(2024, 1, 3), date(2024, 1, 21)
    for row in sketches.estimate_users_between(
        read_snapshot(spark, tmp_path), *date_range
    ).collect():
        assert row[1:] == compute_expected_counts(row.location, *date_range)


def test_zscore_density(spark, data_dir):
    scores = np.array(
        [row["z_score"] for row in query_rows(data_dir, "SELECT z_score FROM zscores")]
    )
    rows = sorted(outliers.outlier_zscore_density(spark, data_dir).collect())
    if not len(scores):
        assert rows == []
        return
    points = np.linspace(scores.min(), scores.max(), 200)
    bandwidth = scores.std(ddof=1) * len(scores) ** -0.2
    exact_density = np.exp(-0.5 * ((points[:, None] - scores) / bandwidth) ** 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert [row.point_number for row in rows] == list(range(1, 201))
    assert [row.z_value for row in rows] == pytest.approx(points)
    assert [row.density for row in rows] == pytest.approx(
        exact_density, abs=0.001 * exact_density.max()
    )
