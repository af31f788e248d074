"""Small, schema-valid input tables with skewed keys and edge-case values.

One user, one device, one location and one transaction id each account for a third of the rows. Timestamps tie and
fall on window boundaries, amounts fall on thresholds, and every nullable column contains nulls. All names, cards,
addresses and corrupt messages are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

BASE_TIME = datetime(2023, 12, 26)
MICROSECOND = timedelta(microseconds=1)

BOUNDARY_TIMES = [
    datetime.fromisoformat(timestamp) + offset * MICROSECOND
    for timestamp in (
        "2023-12-31 00:00",
        "2024-01-13 23:55",
        "2024-01-20 00:00",
        "2024-01-20 23:55",
        "2024-01-23 00:00",
        "2024-01-23 18:30",
        "2024-01-24 00:00",
        "2024-01-29 12:00",
        "2024-01-29 18:30",
        "2024-01-30 12:00",
        "2024-01-30 15:30",
        "2024-01-30 17:30",
        "2024-01-30 18:30",
    )
    for offset in (-1, 0, 0, 1)
]
# The first timestamp falls in the US daylight saving time gap.
OUTLIER_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2000, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
]

BOUNDARY_AMOUNTS = [
    Decimal(threshold) + Decimal(cents)
    for threshold in (0, 5_000_000, 10_000_000, 50_000_000)
    for cents in ("-0.01", "0.00", "0.01", "0.49", "0.50")
] + [Decimal("9999999999999.99"), Decimal("-250000.00"), None]

CITIES = ["Jakarta", "Surabaya", "Bandung", "Medan", "Denpasar", "Ébrunaw"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "jakarta",
    "Jakarta ",
    "x",
    "\U0001f600",
    "～",
    "a\nb",
    "l" * 3000,
]
EDGE_CASE_CARDS = [
    None,
    "",
    "12",
    "1234",
    "- -",
    "****-****-****-1111",
    "9900 0000 0000 0002",
    "9900-0000-0000-0003",
    "９９",
]
EDGE_CASE_IP_ADDRESSES = [None, "", "2001:db8::1", ".1", "192.0.2.1, 192.0.2.2"]

CORRUPT_MESSAGES = [
    None,
    "",
    " \t\r\n",
    "\u00a0",
    "plain text",
    "null",
    "12",
    "true",
    '"text"',
    '""',
    "[]",
    '[{"transaction_id": "T1"}]',
    "{'transaction_id': 'T1'}",
    '{"transaction_id": "T1"',
    '{"transaction_id": "T1",}',
    '{"transaction_id": "T1"} trailing',
    '{"transaction_id": "T1"}{"transaction_id": "T2"}',
    '{"transaction_id": "T1"},{"transaction_id": "T2"}',
    '{"transaction_id": "T1"}]}}',
    '{"transaction_id": "T1"}}',
    '{"transaction_id": "line\nbreak"}',
    '{"amount": NaN}',
    '{"extra": [Infinity]}',
    '{"amount": 007}',
    '{"extra": "\\q"}',
    '{transaction_id: "T1"}',
    '/* note */ {"transaction_id": "T1"}',
    "NaN",
    "12 13",
]
# Raw JSON values for fields of an otherwise valid message. None omits the field.
EDGE_CASE_FIELDS = {
    "transaction_id": [
        None,
        "null",
        '""',
        "17",
        "true",
        '{"a":[1,null]}',
        '"T\\u0031"',
        '" T1"',
    ],
    "user_id": [None, "null", '""', "42"],
    "location": [None, "null", "7", '""', '"\\u00c9brunaw"', "[]"],
    "credit_card": [None, "9900000000000002"],
    "is_fraud_simulated": [None, "null", '"true"', "1"],
    "amount": [
        *(
            None,
            "null",
            "true",
            "false",
            "{}",
            "[5]",
            '""',
            '"abc"',
            '"1e3"',
            '" 12"',
            '"+5"',
            '"5."',
            '"NaN"',
        ),
        *(
            "0",
            "-0.0",
            "-3",
            "0.494",
            "0.495",
            "1.5e3",
            "2E-1",
            "1234.565",
            "50000000.495",
            "1e13",
            "-1e14",
        ),
        *(
            '"-12"',
            '"0"',
            '"0.495"',
            '"0012.345"',
            '"9999999999999.994"',
            '"9999999999999.995"',
            '"12\\n"',
        ),
    ],
    "timestamp": [
        *(
            None,
            "null",
            "20240115",
            '""',
            '"2024"',
            '"2024-1-5"',
            '"2024-02-30"',
            '"2024-01-15T24:00:00"',
        ),
        *(
            '"2024-01-15"',
            '"2024-01-15T10"',
            '"2024-01-15 10:30"',
            '"2024-01-15T10:30:00.5"',
            '"2024-03-10T02:30"',
        ),
        *(
            '"2024-01-15T10:30:00Z"',
            '"2024-01-15T10:30:00+07:00"',
            '"2024-01-15T10:30:00.1234567"',
        ),
        *(
            '"2024-01-15T10:30:60"',
            '" 2024-01-15"',
            '"2024-01-15\\n"',
            '"1969-12-31T23:59:59.999"',
            '"9999-12-31"',
        ),
        *('"0001-01-01T00:00:00"', '"1582-10-10"', '"0000-01-01"'),
    ],
}
EXTRA_FIELDS = [
    '"Amount": 5',
    '"extra": {"amount": -1, "k": 1, "k": 2}',
    '"amount": 777.77',
    '"user_id": null',
    '"": 0',
]
EDGE_CASE_FLAGS = [
    None,
    '{"amount": "MISSING", "user_id": null}',
    '{"timestamp": 5}',
    "{",
    "[]",
    {},
]

ROLES = ["DATA_AUDITOR", "ACCOUNTADMIN", "FRAUD_ANALYST", "FRAUD_ADMIN", "data_auditor"]
QUERY_TEXTS = [
    None,
    "",
    "SELECT Credit_Card FROM FRAUD_DB.silver",
    "select credit card",
    "select credit\ncard from fraud\U0001f600db",
    "select creditcard",
    "ALTER TABLE t RENAME TO u",
    "select IP-ADDRESS from fraud_db.gold",
    "select user_name from Query_History",
    "select 1 from fraud__db",
    "-- " + "x" * 5000 + "\nselect name",
]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    messages = _generate_messages(rng)
    return {
        "card_transactions": transactions,
        "topic_messages": messages,
        "silver_writes": _generate_silver_writes(rng),
        "flush_batches": _generate_buffered_batches(rng),
        "outlier_reviews": _generate_reviews(rng, transactions),
        "query_history": _generate_query_history(rng),
        "role_members": _generate_grants(rng),
        "known_locations": [{"location": city} for city in [*CITIES, "Nowhere"]],
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_key(rng: random.Random, prefix: str, cardinality: int) -> str | None:
    index = 0 if rng.random() < 1 / 3 else int(cardinality * rng.random() ** 2)
    return _maybe_edge_case(
        rng, f"{prefix}{index}", [None, "", f"{prefix.lower()}1"], 0.05
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return _maybe_edge_case(
        rng, BASE_TIME + timedelta(days=36) * rng.random() ** 0.6, BOUNDARY_TIMES, 0.25
    )


def _random_delay(rng: random.Random) -> timedelta:
    edge_cases = [
        timedelta(0),
        timedelta(seconds=2),
        timedelta(seconds=2) + MICROSECOND,
        -MICROSECOND,
        timedelta(days=1),
    ]
    return _maybe_edge_case(rng, timedelta(seconds=rng.expovariate(1)), edge_cases, 0.4)


def _generate_transactions(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-2000, 2000), 1500):
        user_id = _random_key(rng, "U", 150)
        event_time = _random_timestamp(rng)
        amount = Decimal(
            f"{rng.lognormvariate(12, _maybe_edge_case(rng, 0.4, [2.5])):.2f}"
        )
        ingestion_time = event_time + _random_delay(rng)
        rows.append(
            {
                "row_id": row_id,
                "transaction_id": _random_key(rng, "T", 2000),
                "user_id": user_id,
                "name": _maybe_edge_case(rng, "Test Person", EDGE_CASE_STRINGS),
                "credit_card": _maybe_edge_case(
                    rng,
                    f"card of {user_id}",
                    [*EDGE_CASE_CARDS, f"device of {user_id}"],
                    0.03,
                ),
                "amount": (
                    Decimal("1234.56")
                    if user_id == "U2"
                    else _maybe_edge_case(rng, amount, BOUNDARY_AMOUNTS, 0.06)
                ),
                "location": _maybe_edge_case(
                    rng,
                    _maybe_edge_case(rng, "Jakarta", CITIES, 0.7),
                    EDGE_CASE_STRINGS,
                ),
                "event_time": _maybe_edge_case(
                    rng, event_time, [None, *OUTLIER_TIMES], 0.05
                ),
                "device_id": _maybe_edge_case(
                    rng,
                    f"device of {user_id}",
                    [None, "", f"device of U{rng.randrange(150)}"],
                ),
                "ip_address": _maybe_edge_case(
                    rng, f"192.0.2.{rng.randrange(256)}", EDGE_CASE_IP_ADDRESSES
                ),
                "merchant": _random_key(rng, "M", 20),
                "category": _maybe_edge_case(
                    rng, rng.choice(["travel", "food"]), EDGE_CASE_STRINGS
                ),
                "is_fraud_simulated": _maybe_edge_case(
                    rng, rng.random() < 0.06, [None]
                ),
                "bronze_ingestion_time": ingestion_time,
                "silver_processed_time": ingestion_time + _random_delay(rng),
            }
        )
    return rows


def _generate_payload(rng: random.Random, **overrides: str | None) -> str:
    defaults = {
        "transaction_id": _random_key(rng, "T", 900),
        "user_id": _random_key(rng, "U", 40),
        "name": "Test Person",
        "credit_card": "9900000000000002",
        "amount": round(rng.lognormvariate(15, 2), 2),
        "location": _maybe_edge_case(rng, rng.choice(CITIES), EDGE_CASE_STRINGS, 0.2),
        "timestamp": _random_timestamp(rng).isoformat(),
        "device_id": _random_key(rng, "D", 40),
        "ip_address": "192.0.2.1",
        "merchant": _random_key(rng, "M", 20),
        "category": "food",
        "is_fraud_simulated": rng.random() < 0.1,
    }
    fields = {name: json.dumps(value) for name, value in defaults.items()} | overrides
    return (
        "{"
        + ", ".join(f'"{name}": {text}' for name, text in fields.items() if text)
        + "}"
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    overrides = [
        {name: text} for name, texts in EDGE_CASE_FIELDS.items() for text in texts
    ]
    payloads = [
        *CORRUPT_MESSAGES,
        *(
            _generate_payload(rng, **{"transaction_id": f'"odd{i}"', **override})
            for i, override in enumerate(overrides)
        ),
        *(f"{_generate_payload(rng)[:-1]}, {extra}}}" for extra in EXTRA_FIELDS * 3),
        *(_generate_payload(rng) for _ in range(600)),
        f"\n {_generate_payload(rng)}\t\r\n",
        "{}",
    ]
    offsets = rng.sample(range(2**32 - 400, 2**32 + 600), len(payloads))
    rows = [
        {
            "source_partition": _maybe_edge_case(rng, 0, [1, 70_000]),
            "source_offset": offset,
            "ingestion_timestamp": _random_timestamp(rng),
            "message_key": _random_key(rng, "U", 40),
            "message": payload,
        }
        for offset, payload in zip(offsets, payloads)
    ]
    rows += rng.choices(rows, k=40) + [rows[-5]] * 250
    rng.shuffle(rows)
    return rows


def _generate_silver_writes(rng: random.Random) -> list[dict]:
    timestamps = (_random_timestamp(rng) + _random_delay(rng) for _ in range(700))
    return [
        {"transaction_id": _random_key(rng, "T", 1000), "silver_processed_time": ts}
        for ts in timestamps
    ]


def _generate_buffered_batches(rng: random.Random) -> list[dict]:
    def generate_element() -> object:
        fields = {
            "p": _maybe_edge_case(
                rng,
                _generate_payload(rng),
                [*CORRUPT_MESSAGES, {"transaction_id": "T1"}, "{}"],
                0.3,
            ),
            "part": _maybe_edge_case(rng, 1, [None, "1", 1.5, 2**31, True], 0.3),
            "off": _maybe_edge_case(rng, 2**40, [None, "5", 2.0, 2**63, -1], 0.3),
            "q": _maybe_edge_case(rng, "{}", EDGE_CASE_FLAGS, 0.6),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.95
        }
        return _maybe_edge_case(rng, sampled_fields, [None, 3, "p", []])

    arrays = [json.dumps([generate_element() for _ in range(30)]) for _ in range(6)]
    batches = [
        *arrays,
        arrays[0],
        arrays[1][:-9],
        arrays[2] + "]",
        None,
        "",
        "[]",
        "{}",
        "null",
    ]
    return [
        {"batch_id": i, "flushed_at": _random_timestamp(rng), "batch_json": batch}
        for i, batch in enumerate(batches)
    ]


def _generate_reviews(rng: random.Random, transactions: list[dict]) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "transaction_id": _maybe_edge_case(
                rng, rng.choice(transactions)["transaction_id"], ["unknown"]
            ),
            "reviewer": _random_key(rng, "staff", 5),
            "reviewed_at": rng.choice(BOUNDARY_TIMES[-3:]),
            "is_reviewed": rng.choice([True, False, None]),
            "notes": rng.choice(EDGE_CASE_STRINGS),
        }
        for review_id in rng.sample(range(900), 600)
    ]


def _generate_query_history(rng: random.Random) -> list[dict]:
    return [
        {
            "query_id": query_id,
            "user_name": _random_key(rng, "STAFF", 12),
            "role_name": rng.choice([*ROLES, None, ""]),
            "query_text": rng.choice(QUERY_TEXTS),
            "start_time": _maybe_edge_case(
                rng,
                _random_timestamp(rng),
                [*BOUNDARY_TIMES[-20:], OUTLIER_TIMES[0]],
                0.3,
            ),
            "rows_produced": rng.choice([None, 0, 10, 2**40]),
            "execution_status": rng.choice(
                ["SUCCESS", "SUCCESS", "FAIL", "success", None]
            ),
            "execution_time": rng.choice([None, 15]),
        }
        for query_id in rng.sample(range(-300, 600), 600)
    ]


def _generate_grants(rng: random.Random) -> list[dict]:
    return [
        {
            "grant_id": grant_id,
            "user_name": _random_key(rng, "STAFF", 10) or "STAFF1",
            "role_name": rng.choice(ROLES),
            "granted_at": _maybe_edge_case(
                rng, _random_timestamp(rng), BOUNDARY_TIMES, 0.5
            ),
            "revoked_at": rng.choice(
                [None, _random_timestamp(rng), rng.choice(BOUNDARY_TIMES)]
            ),
        }
        for grant_id in range(50)
    ]
