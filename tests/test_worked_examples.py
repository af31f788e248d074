"""Small test cases with hand-calculated expected results. All users, devices and SQL statements are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_message_row, write_inputs
from tillwatch.plans.catalog import discover_jobs

NOON = datetime(2024, 1, 10, 12)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def make_transaction_inputs(*rows):
    defaults = {
        "user_id": "U",
        "amount": 10,
        "event_time": NOON,
        "bronze_ingestion_time": NOON,
    }
    return {
        "card_transactions": [
            defaults | {"row_id": row_id} | row for row_id, row in enumerate(rows)
        ]
    }


def audit_role_violations():
    grants = [("ann", NOON, NOON + HOUR), ("ann", NOON + DAY, None)]
    statements = [
        ("ann", "R", NOON - MICROSECOND, "ALTER TABLE t RENAME TO u"),
        ("ann", "R", NOON, "covered from the first instant"),
        ("ann", "R", NOON + HOUR, "select CREDIT-CARD"),
        ("ann", "R", NOON + 99 * DAY, "covered by the open grant"),
        ("Ann", "R", NOON, None),
        ("ann", None, NOON, "no role"),
    ]
    tables = {
        "role_members": [
            {
                "user_name": user,
                "role_name": "R",
                "granted_at": start,
                "revoked_at": end,
            }
            for user, start, end in grants
        ],
        "query_history": [
            dict(
                zip(
                    ("query_id", "user_name", "role_name", "start_time", "query_text"),
                    (query_id, *statement),
                )
            )
            for query_id, statement in enumerate(statements)
        ],
    }
    return tables, [
        (0, "ann", "R", NOON - MICROSECOND, "NOT_YET_GRANTED", True),
        (2, "ann", "R", NOON + HOUR, "REVOKED", True),
        (4, "Ann", "R", NOON, "NEVER_GRANTED", False),
    ]


def user_behavior_signals():
    tables = make_transaction_inputs(
        {"device_id": "a", "location": "X"},
        {"device_id": "a", "location": "Y", "amount": 20},
        {"device_id": "", "event_time": NOON + HOUR, "amount": 40},
        {
            "device_id": "b",
            "location": "X",
            "event_time": NOON + HOUR + MICROSECOND,
            "amount": 80,
        },
        {"device_id": "b", "amount": Decimal("0.49")},
        {"user_id": None},
    )
    return tables, [
        (0, "U", NOON, None, 1, Decimal("10.00"), True, False),
        (1, "U", NOON, 0.0, 2, Decimal("30.00"), False, True),
        (2, "U", NOON + HOUR, 3600.0, 3, Decimal("70.00"), False, False),
        (3, "U", NOON + HOUR + MICROSECOND, 1e-6, 2, Decimal("120.00"), True, False),
    ]


def gold_hourly_spikes():
    fraud = {"is_fraud_simulated": True}
    tables = make_transaction_inputs(
        fraud,
        {},
        fraud | {"event_time": NOON + DAY},
        fraud | {"event_time": NOON + 2 * DAY + HOUR},
    )
    # One fraud in 24 hourly buckets gives mean 1/24 and variance 1/24, so the next fraud has a z-score of 4.7.
    return tables, [
        (NOON, 2, 1, 0.0, 0.0, False),
        (NOON + DAY, 1, 1, 1 / 24, math.sqrt(1 / 24), True),
        (NOON + 2 * DAY + HOUR, 1, 1, 0.0, 0.0, False),
    ]


def eda_fraud_trend():
    fraud = {"is_fraud_simulated": True}
    tables = make_transaction_inputs(
        fraud,
        fraud,
        {},
        {"event_time": NOON + 6 * DAY},
        fraud | {"event_time": NOON + 7 * DAY},
    )
    return tables, [
        (
            date(2024, 1, 10),
            3,
            2,
            Decimal("66.67"),
            Decimal("66.67"),
            None,
            Decimal("20.00"),
        ),
        (
            date(2024, 1, 16),
            1,
            0,
            Decimal("0.00"),
            Decimal("50.00"),
            None,
            Decimal("20.00"),
        ),
        (
            date(2024, 1, 17),
            1,
            1,
            Decimal("100.00"),
            Decimal("50.00"),
            Decimal("33.33"),
            Decimal("30.00"),
        ),
    ]


def eda_dashboard_cube():
    fraud = {"location": "X", "category": "c", "is_fraud_simulated": True}
    tables = make_transaction_inputs(fraud, {"category": "c", "amount": 30})
    total_metrics = (2, 1, 50, 40, 10, 1)
    location_x_metrics = (1, 1, 100, 10, 10, 1)
    null_location_metrics = (1, 0, 0, 30, 0, 1)
    groupings = {
        "": (None, None),
        "category": ("c", None),
        "hour_of_day": (None, 12),
        "category,hour_of_day": ("c", 12),
    }
    expected = [
        (names or "total", None, *values, *total_metrics)
        for names, values in groupings.items()
    ]
    for location, metrics in (("X", location_x_metrics), (None, null_location_metrics)):
        expected += [
            (f"location,{names}".rstrip(","), location, *values, *metrics)
            for names, values in groupings.items()
        ]
    return tables, expected


def outlier_sigma_clipping():
    # Log amounts above the baseline, in units of ln 2: 14 rows at 0, one at 1 and one at 31 (mean 2, variance 898/15).
    expired = {"amount": 10**9, "event_time": datetime(2023, 12, 30, 23, 59)}
    tables = make_transaction_inputs(
        {"amount": 2**32 - 1}, {"amount": 3}, *[{"amount": 1}] * 14, expired
    )
    return tables, [
        (0, None, "U", 2**32 - 1, 1, 29 / math.sqrt(898 / 15)),
        (1, None, "U", 3, 2, 14 / math.sqrt(15)),
    ]


def bronze_ingest_latency():
    fast = [
        make_message_row(offset, NOON, timestamp="2024-01-10T11:59:59.9995")
        for offset in range(98)
    ]
    excluded = [
        make_message_row(98, NOON, timestamp="2024-01-10T12:00"),
        make_message_row(99, NOON, timestamp="2024-01-10T11:00Z"),
    ]
    slow = make_message_row(100, NOON + HOUR, timestamp="2024-01-10T12:59:59")
    # The last message is deliberately corrupt.
    tables = {
        "topic_messages": [
            slow,
            slow,
            *fast,
            *excluded,
            make_message_row(101, NOON) | {"message": "{"},
        ]
    }
    return tables, [(100, NOON, 98, 0.5), (102, NOON + HOUR, 100, 20.49)]


def stream_outlier_alerts():
    # Historical log amounts, in units of ln 2: five rows at 1 and five at 3 (mean 2, variance 10/9).
    midnight = datetime(2023, 12, 11)
    history = [
        {"amount": amount, "bronze_ingestion_time": midnight} for amount in [1, 7] * 5
    ]
    expired = [
        row | {"user_id": "V", "bronze_ingestion_time": midnight - MICROSECOND}
        for row in history
    ]
    tables = make_transaction_inputs(
        {"amount": 63},
        {"amount": 63, "user_id": "V"},
        {"amount": 63},
        *history,
        *expired,
    )
    return tables, [(0, None, "U", 63, NOON, 10, 4 / math.sqrt(10 / 9))]


@pytest.mark.parametrize(
    "example",
    [
        audit_role_violations,
        user_behavior_signals,
        gold_hourly_spikes,
        eda_fraud_trend,
        eda_dashboard_cube,
        outlier_sigma_clipping,
        bronze_ingest_latency,
        stream_outlier_alerts,
    ],
)
def test_job_matches_hand_calculated_result(concurrently, tmp_path, example):
    def check(spark, example):
        tables, expected = example()
        result_df = discover_jobs()[example.__name__](
            spark, write_inputs(tmp_path / example.__name__, **tables)
        )
        assert_same_rows(result_df.collect(), expected)

    concurrently(check)
