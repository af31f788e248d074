"""Tests for deployment operations: views, latency, redrives and counted ingest. Personal and card data is synthetic."""

import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import write_stream_file, make_message_row
from tillwatch.plans import deployment, procedures, streams
from tillwatch.plans.common import REPORT_TIME
from tillwatch.plans.streams import StreamConfig
from tillwatch.sources.folders import Folder
from tillwatch.sources.layers import Layers
from tillwatch.streaming import chain, counted


def crash_after_next_write(monkeypatch, table):
    original_publish = Folder.publish_as

    def publish_and_crash(staging_dir, target):
        original_publish(staging_dir, target)
        if f"/{table}/part=" in target.path:
            monkeypatch.setattr(Folder, "publish_as", original_publish)
            raise RuntimeError("injected crash")

    monkeypatch.setattr(Folder, "publish_as", publish_and_crash)
    return pytest.raises(RuntimeError, match="injected crash")


def test_views_reflect_streaming_updates_across_sessions(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tillwatch")
    writer_session = spark.newSession()
    reader_session = spark.newSession()
    folder = tmp_path / "lake"

    def wait_until(condition):
        deadline = time.monotonic() + 90
        while not condition():
            assert time.monotonic() < deadline and not job.done(), (
                job.done() and job.result()
            )
            time.sleep(0.5)

    def get_fraud_rates(session):
        return [
            row.daily_fraud_rate
            for row in session.sql("SELECT * FROM compliance_eda_view").collect()
        ]

    write_stream_file(
        [make_message_row(0, name="Quill")], tmp_path, "topic_messages", 0
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            streams.topic_to_gold,
            writer_session,
            str(tmp_path),
            StreamConfig(str(folder), interval="1 second"),
        )
        try:
            wait_until(
                lambda: "Rows per table: {'bronze': 1" in caplog.text
                and get_fraud_rates(writer_session) == [0]
            )
            files_before = set(folder.rglob("*.parquet"))
            deployment.open_views(reader_session, str(folder))
            assert (
                get_fraud_rates(reader_session) == [0]
                and set(folder.rglob("*.parquet")) == files_before
            )

            write_stream_file(
                [make_message_row(1, name="Feather", is_fraud_simulated=True)],
                tmp_path,
                "topic_messages",
                1,
            )
            wait_until(lambda: get_fraud_rates(writer_session) == [50, 50])
        finally:
            for query in writer_session.streams.active:
                query.stop()
    for view in ("silver_masked", "compliance_eda_view"):
        reader_session.sql(f"REFRESH TABLE {view}")
    assert get_fraud_rates(reader_session) == [50, 50]
    assert sorted(
        row.name for row in reader_session.table("silver_masked").collect()
    ) == ["F****r", "Q****l"]


def test_latency_is_measured_from_each_message_publish_time(spark, tmp_path):
    folder = str(tmp_path / "lake")
    for file_index, hours_ago in enumerate([1, 3]):
        file = write_stream_file(
            [make_message_row(file_index), make_message_row(10 + file_index, amount=0)],
            tmp_path,
            "topic_messages",
            file_index,
        )
        os.utime(file, (0, time.time() - 3600 * hours_ago))
    streams.topic_to_gold(spark, str(tmp_path), StreamConfig(folder))
    published_at = (
        write_stream_file([make_message_row(2)], tmp_path, "topic_messages", 2)
        .stat()
        .st_mtime
    )
    streams.topic_to_gold(spark, str(tmp_path), StreamConfig(folder))
    elapsed_ms = 1000 * (time.time() - published_at)

    report = {
        (row.phase, row.layer): row
        for row in deployment.delivery_latency(spark, folder).collect()
    }
    startup, running = (
        [report[phase, layer] for layer in chain.LAYERS]
        for phase in ("start-up", "running")
    )
    assert [row.messages for row in startup + running] == [4, 2, 2, 1, 1, 1]
    assert (startup[2].avg_ms, startup[2].p95_ms) == pytest.approx(
        (2 * 3.6e6, 2.9 * 3.6e6), rel=0.05
    )
    assert (startup[2].avg_status, startup[2].p95_status) == ("FAILED", "FAILED")
    assert 0 < running[0].avg_ms < running[1].avg_ms < running[2].avg_ms < elapsed_ms


def test_redrive_loads_repaired_messages_exactly_once(spark, monkeypatch, tmp_path):
    wrong_case_row = make_message_row(3) | {
        "message": '{"transaction_id": "T3", "Amount": "2.505", "timestamp": "2024-01-29"}'
    }
    rows = [
        make_message_row(0),
        make_message_row(1, timestamp="2024-01-29T10:00+07:00"),
        make_message_row(2, timestamp=1706486400001),
        wrong_case_row,
        wrong_case_row,
        make_message_row(4, transaction_id="T0", timestamp="2024-01-29Z"),
        make_message_row(5, transaction_id="T1", timestamp="2024-01-29Z"),
        make_message_row(6, timestamp="1706486400001"),
        make_message_row(7, amount=None, Amount=5),
    ]
    folder = str(tmp_path / "lake")
    write_stream_file(rows, tmp_path, "topic_messages", 0)
    streams.stream_bronze_to_silver(spark, str(tmp_path), StreamConfig(folder))
    with crash_after_next_write(monkeypatch, "silver"):
        deployment.redrive_quarantine(spark, folder)

    assert [
        row[1:]
        for row in sorted(deployment.redrive_quarantine(spark, folder).collect())
    ] == [
        (1, "T1", datetime(2024, 1, 29, 10), 10, "LOADED"),
        (2, "T2", datetime(2024, 1, 29, microsecond=1000), 10, "LOADED"),
        (3, "T3", datetime(2024, 1, 29), Decimal("2.51"), "LOADED"),
        (4, "T0", datetime(2024, 1, 29), 10, "DUPLICATE"),
        (5, "T1", datetime(2024, 1, 29), 10, "DUPLICATE"),
        (6, "T6", None, None, "STILL_INVALID"),
        (7, "T7", None, None, "STILL_INVALID"),
    ]
    layers = Layers(spark, folder)
    assert sorted(row.reason for row in layers.still_quarantined().collect()) == [
        "BAD_AMOUNT",
        "BAD_TIMESTAMP",
    ]
    assert layers.gold_daily.read().first().total_amount == Decimal("32.51")

    write_stream_file(
        [make_message_row(8, transaction_id="T1", amount=500)],
        tmp_path,
        "topic_messages",
        1,
    )
    assert streams.topic_to_gold(
        spark, str(tmp_path), StreamConfig(folder)
    ).first().total_amount == Decimal("32.51")


def test_streaming_pipeline_continues_from_backfill(spark, tmp_path):
    backfill_rows = [
        {
            "row_id": day,
            "transaction_id": "T0",
            "user_id": "U",
            "amount": 5,
            "event_time": datetime(2024, 1, day),
        }
        for day in (28, 29)
    ]
    write_stream_file(backfill_rows, tmp_path, "card_transactions", 0)
    write_stream_file(
        [
            make_message_row(0),
            make_message_row(1, user_id="U"),
            make_message_row(2, user_id="V"),
        ],
        tmp_path,
        "topic_messages",
        0,
    )
    daily_df = procedures.backfill_to_live(spark, str(tmp_path))
    assert [row[1:] for row in sorted(daily_df.collect())] == [
        (1, 0, 5, 0, 1, procedures.BACKFILL_TIME),
        (3, 0, 25, 0, 2, REPORT_TIME),
    ]


def test_counted_ingest_resumes_after_last_processed_offset(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(counted, "_MESSAGES_PER_SHELF", 4)
    # The messages at these offsets are deliberately corrupt.
    rows = [
        make_message_row(offset) | ({"message": "{"} if offset in (1, 4, 9) else {})
        for offset in range(12)
    ]

    def run_ingest(**options):
        return tuple(
            deployment.ingest_counted(
                spark, str(tmp_path), batch_size=2, **options
            ).first()
        )

    for file_index in (0, 1):
        write_stream_file(
            rows[file_index:10:2][::-1], tmp_path, "topic_messages", file_index
        )
    assert run_ingest(stop_after=3) == (3, 1)
    with crash_after_next_write(monkeypatch, "bronze"):
        run_ingest()
    write_stream_file(rows[10:], tmp_path, "topic_messages", 2)
    assert run_ingest() == (4, 1)

    ingest = counted.CountedIngest(Layers(spark, tmp_path))
    valid_by_offset, corrupt_by_offset = (
        {
            row.source_offset: (row.run_number, row.batch_number)
            for row in table.read().collect()
        }
        for table in (ingest.bronze, ingest.dead_letters)
    )
    expected_batches = {
        (1, 1): [0, 2],
        (1, 2): [3],
        (2, 1): [5, 6],
        (3, 1): [7, 8],
        (3, 2): [10, 11],
    }
    assert valid_by_offset == {
        offset: batch
        for batch, offsets in expected_batches.items()
        for offset in offsets
    }
    assert corrupt_by_offset == {1: (1, 1), 4: (2, 1), 9: (3, 2)}
    assert Layers(spark, tmp_path).topic_messages().count() == len(rows)
    with pytest.raises(ValueError, match="would load again"):
        streams.stream_bronze_ingest(spark, str(tmp_path), StreamConfig(str(tmp_path)))


@pytest.mark.parametrize(
    "name", ["open_views", "compact_bronze", "redrive_quarantine", "delivery_latency"]
)
def test_rejects_folder_without_deployment(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        getattr(deployment, name)(spark, str(tmp_path))
