"""Tests for message parsing and validation in Bronze and Silver. All messages, valid or corrupt, are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from tests.support import make_input_df
from tillwatch.operators import bronze, silver

INGESTED = datetime(2024, 1, 15, 12)
VALID_PAYLOAD = {
    "transaction_id": "T1",
    "user_id": "U1",
    "amount": 15_000_000,
    "timestamp": "2024-01-15T10:30:00",
}
ABSENT = object()


def make_payload(**overrides):
    return json.dumps(
        {
            name: value
            for name, value in (VALID_PAYLOAD | overrides).items()
            if value is not ABSENT
        }
    )


def topic(spark, payloads):
    rows = (
        {
            "source_partition": 0,
            "source_offset": offset,
            "ingestion_timestamp": INGESTED,
            "message": payload,
        }
        for offset, payload in enumerate(payloads)
    )
    return make_input_df(spark, "topic_messages", rows)


def test_flags_data_quality_issues_per_field(spark):
    expected = {
        make_payload(): {},
        make_payload(amount=-1000): {"amount": "INVALID_VALUE_NON_POSITIVE"},
        make_payload(amount=0): {"amount": "INVALID_VALUE_NON_POSITIVE"},
        make_payload(amount=False): {"amount": "INVALID_VALUE_NON_POSITIVE"},
        make_payload(amount=ABSENT, Amount=5): {"amount": "INVALID_VALUE_NON_POSITIVE"},
        make_payload(amount=None): {"amount": "MISSING"},
        make_payload(amount="-5"): {},
        make_payload(amount="false"): {},
        make_payload(amount=True): {},
        make_payload(transaction_id=ABSENT, user_id=None): {
            "transaction_id": "MISSING",
            "user_id": "MISSING",
        },
        make_payload(transaction_id=""): {},
        make_payload(name=r"C:\users\é"): {},
        make_payload(timestamp="2024-01-15T12"): {},
        make_payload(timestamp="2024-01-15T12:00:00.000001"): {
            "timestamp": "FUTURE_DATE"
        },
        make_payload(timestamp="2024-01-15T10:30:00Z"): {"timestamp": "INVALID_FORMAT"},
        make_payload(timestamp="2023-02-29"): {"timestamp": "INVALID_FORMAT"},
        make_payload(timestamp=ABSENT): {"timestamp": "INVALID_FORMAT"},
    }
    bronze_df = bronze.to_bronze_rows(bronze.decode(topic(spark, expected)))
    assert (
        dict(bronze_df.select("raw_payload", "data_quality_flags").collect())
        == expected
    )


def test_bronze_requires_a_single_strict_json_object(spark):
    expected = {
        None: "EMPTY",
        " \n": "EMPTY",
        "[1, 2]": "NOT_OBJECT",
        "null": "NOT_OBJECT",
        '"{}"': "NOT_OBJECT",
        "{bad": "MALFORMED",
        "{'a': 1}": "MALFORMED",
        '{"amount": NaN}': "MALFORMED",
        r'{"name": "\u00e٣"}': "MALFORMED",
        "{} {}": "MALFORMED",
        '{}], "x": [{}': "MALFORMED",
    }
    decoded_df = bronze.decode(topic(spark, [*expected, " {}\n"]))
    assert (
        dict(bronze.dead_letters(decoded_df).select("message", "reason").collect())
        == expected
    )
    assert [row.raw_payload for row in bronze.to_bronze_rows(decoded_df).collect()] == [
        " {}\n"
    ]


def test_quarantine_reports_first_matching_reason(spark):
    expected = {
        make_payload(transaction_id=None, timestamp="soon"): "MISSING_ID",
        make_payload(timestamp="soon", amount="much"): "BAD_TIMESTAMP",
        make_payload(amount="1e3"): "BAD_AMOUNT",
        make_payload(amount=True): "BAD_AMOUNT",
        make_payload(amount="9999999999999.995"): "BAD_AMOUNT",
        make_payload(amount=0.494): "NON_POSITIVE_AMOUNT",
        make_payload(amount=-1e20): "NON_POSITIVE_AMOUNT",
    }
    valid_payloads = {
        make_payload(amount=0.495),
        make_payload(amount="9999999999999.994"),
    }
    messages_df = topic(spark, [*expected, *valid_payloads])
    assert (
        dict(
            silver.get_quarantined_messages(messages_df)
            .select("raw_payload", "reason")
            .collect()
        )
        == expected
    )
    eligible_df = bronze.to_bronze_rows(bronze.decode(messages_df)).filter(
        silver.is_silver_eligible()
    )
    assert {row.raw_payload for row in eligible_df.collect()} == valid_payloads


def test_casts_fields_and_keeps_last_value_of_duplicate_key(spark):
    payload = '{"amount": 1, "credit_card": 9900000000000002, "is_fraud_simulated": "true", "amount": "12.345"}'
    row = silver.to_typed_columns(bronze.decode(topic(spark, [payload]))).first()
    assert (row.amount, row.credit_card, row.is_fraud_simulated) == (
        Decimal("12.35"),
        "9900000000000002",
        None,
    )


def test_quality_penalty_can_be_skipped_for_clean_rows(spark):
    bronze_df = bronze.to_bronze_rows(
        bronze.decode(topic(spark, [make_payload(), make_payload(user_id=None)]))
    )
    score_cols = (
        silver.quality_score(bronze_df.data_quality_flags, exempt_clean)
        for exempt_clean in (False, True)
    )
    assert [
        tuple(row)
        for row in bronze_df.orderBy("source_offset").select(*score_cols).collect()
    ] == [(90, 100), (90, 90)]
