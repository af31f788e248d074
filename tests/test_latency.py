"""Tests for latency report edge cases not covered by the shared datasets. All messages are synthetic."""

import json
from datetime import datetime, timedelta

import pytest

from tests.support import make_input_df
from tillwatch.operators import latency
from tillwatch.operators.bronze import extract_typed_column

START = datetime(2024, 1, 1)
SECOND = timedelta(seconds=1)


def make_layers(spark, num_messages, num_writes):
    """Build one message per second, and a Silver write 1,999.5 ms after each of the first ``num_writes`` messages."""
    messages = (
        {
            "ingestion_timestamp": START + i * SECOND,
            "message": json.dumps({"transaction_id": f"T{i}"}),
        }
        for i in range(num_messages)
    )
    writes = (
        {
            "transaction_id": f"T{i}",
            "silver_processed_time": START + (i + 1.9995) * SECOND,
        }
        for i in range(num_writes)
    )
    return extract_typed_column(
        make_input_df(spark, "topic_messages", messages), "transaction_id"
    ), make_input_df(spark, "silver_writes", writes)


@pytest.mark.parametrize(
    "written", [100, 87, 20], ids=["up to date", "behind", "stalled"]
)
def test_returns_latest_pairs_regardless_of_silver_lag(spark, written):
    rows = sorted(
        latency.get_latest_pairs(*make_layers(spark, 100, written), limit=3).collect()
    )
    assert [(row.transaction_id, row.latency_ms) for row in rows] == [
        (f"T{written - rank}", 1999) for rank in (1, 2, 3)
    ]


def test_equal_latencies_fall_in_middle_bin_and_sla_threshold_is_exclusive(spark):
    latencies = latency.compute_write_latencies(*make_layers(spark, 5, 4))
    (non_empty_bin,) = (
        latencies.histogram(latency.HISTOGRAM_BINS, "pairs")
        .filter("pairs > 0")
        .collect()
    )
    assert (
        non_empty_bin.bin_number,
        non_empty_bin.lower_edge,
        non_empty_bin.pairs,
    ) == (16, 1999, 4)
    assert [
        latency.build_sla_report(latencies, threshold_ms).first().sla_status
        for threshold_ms in (1999, 2000)
    ] == ["FAILED", "PASSED"]
