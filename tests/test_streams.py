"""Tests for streaming jobs covering micro-batch boundaries, out-of-order data, crashes and restarts."""

import json
import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    query_rows,
    assert_matches_sql,
    assert_same_rows,
    write_stream_file,
    make_message_row,
)
from tillwatch.operators import gold
from tillwatch.operators.silver import filter_since
from tillwatch.plans import streams
from tillwatch.plans.catalog import discover_jobs
from tillwatch.plans.common import REPORT_TIME
from tillwatch.plans.streams import StreamConfig
from tillwatch.sources import inputs, tables
from tillwatch.sources.folders import Folder
from tillwatch.sources.inputs import SCHEMAS
from tillwatch.sources.layers import Layers

NUM_BATCHES = 3
INGESTION_ORDER = ("bronze_ingestion_time", "row_id")

# Each job's streaming input tables and their required sort columns. Tables with no sort columns arrive in random order.
STREAM_INPUTS = {
    "topic_to_gold": {"topic_messages": ()},
    "backfill_to_live": {"topic_messages": ()},
    "stream_outlier_alerts": {"card_transactions": INGESTION_ORDER},
    "stream_fraud_model_scores": {"topic_messages": ()},
    "stream_bronze_to_silver": {"topic_messages": ()},
    "stream_bronze_ingest": {"topic_messages": ()},
    "stream_ingest_monitor": {"topic_messages": ()},
    "stream_silver_dedup": {"card_transactions": INGESTION_ORDER},
    "stream_gold_daily_upsert": {"card_transactions": ()},
    "stream_gold_hourly_trends": {"card_transactions": ()},
    "stream_gold_location_risk": {"card_transactions": ()},
    "stream_silver_lag_watch": {"topic_messages": (), "silver_writes": ()},
    "stream_pii_access_monitor": {"query_history": ()},
}


@pytest.fixture(scope="module")
def crashing_folders():
    """Yield a set of fault-injection folders, in which the first write to each table commits and then crashes the job."""
    folders = set()
    crashed_tables = set()
    original_publish = Folder.publish_as

    def publish_and_crash(staging_folder, target):
        original_publish(staging_folder, target)
        table_path = Path(staging_folder.path.partition("/_staging-")[0])
        if table_path not in crashed_tables and folders.intersection(
            table_path.parents
        ):
            crashed_tables.add(table_path)
            raise RuntimeError("injected crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_as", publish_and_crash)
        yield folders


def get_input_batch(source_dir, table_name, sort_columns, batch_index):
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    if sort_columns:
        rows = rows.sort_by([(name, "ascending") for name in sort_columns])
    else:
        rows = rows.take(random.Random(5).sample(range(len(rows)), len(rows)))
    return rows[
        len(rows)
        * batch_index
        // NUM_BATCHES : len(rows)
        * (batch_index + 1)
        // NUM_BATCHES
    ]


def run_with_restarts(job):
    """Restart a job after each injected crash. Returns its result and the number of crashes."""
    for crash_count in range(20):
        try:
            return job(), crash_count
        except StreamingQueryException as exc:
            assert "injected crash" in str(exc)
    raise AssertionError("the job makes no progress")


def assert_layers_consistent(spark, data_dir, folder):
    """Assert that every message is in Bronze or the dead-letter table, and that Gold matches a rebuild from Silver."""
    layers = Layers(spark, folder)
    (expected,) = query_rows(
        data_dir,
        """SELECT count(*) AS bronze, count(rejection) AS quarantine,
            (SELECT count(*) FROM topic_messages) - count(*) AS dead_letters,
            (SELECT count(*) FROM first_deliveries) AS silver
        FROM bronze""",
    )
    assert layers.row_counts().items() >= expected.items()
    silver_df = layers.silver.read()
    assert_same_rows(
        layers.gold_daily.read().drop("updated_at").collect(),
        gold.compute_daily_summary(silver_df).collect(),
    )
    assert_same_rows(
        layers.gold_hourly.read().collect(),
        gold.compute_hourly_trends(silver_df).collect(),
    )
    location_risk_df = gold.compute_location_risk(
        filter_since(silver_df, REPORT_TIME - gold.RISK_WINDOW)
    )
    assert_same_rows(
        layers.gold_locations.read().drop("last_updated").collect(),
        location_risk_df.collect(),
    )
    assert spark.table("compliance_eda_view").count() == expected["silver"]
    assert spark.sql("SELECT DISTINCT name FROM silver_masked").collect() == [
        ("T****n",)
    ]


def test_late_arriving_earlier_delivery_corrects_silver_and_gold(spark, tmp_path):
    def write_message(batch_index, ingested_at, user_id, event_time):
        payload = json.dumps(
            {
                "transaction_id": "T1",
                "user_id": user_id,
                "amount": 10,
                "timestamp": event_time,
            }
        )
        row = {
            "source_partition": batch_index,
            "source_offset": 0,
            "ingestion_timestamp": ingested_at,
            "message": payload,
        }
        write_stream_file(
            make_arrow_table(SCHEMAS["topic_messages"], [row]),
            tmp_path,
            "topic_messages",
            batch_index,
        )

    def refresh_daily_summary():
        daily_df = streams.topic_to_gold(
            spark, str(tmp_path), StreamConfig(folder=str(tmp_path / "tables"))
        )
        return [
            (str(row.summary_date), row.total_transactions, row.unique_users_affected)
            for row in daily_df.collect()
        ]

    write_message(0, datetime(2024, 1, 29, 12), "late", "2024-01-29T11:00")
    assert refresh_daily_summary() == [("2024-01-29", 1, 1)]
    write_message(1, datetime(2024, 1, 28, 12), "early", "2024-01-28T11:00")
    assert refresh_daily_summary() == [("2024-01-28", 1, 1)]
    assert [row.user_id for row in spark.table("silver_masked").collect()] == ["early"]

    files_before = set(tmp_path.rglob("*.parquet"))
    assert refresh_daily_summary() == [("2024-01-28", 1, 1)]
    assert set(tmp_path.rglob("*.parquet")) == files_before

    shutil.copytree(
        tmp_path / "tables",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    for layer in ("bronze", "silver"):
        with pytest.raises(ValueError, match="would load again"):
            streams.topic_to_gold(
                spark,
                str(tmp_path),
                StreamConfig(folder=str(tmp_path / "restored")),
                layers=[layer],
            )


def test_batch_jobs_run_on_deployment_folder(spark, data_dirs, tmp_path):
    source_dir = data_dirs["awkward"]
    folder = str(tmp_path)
    for layers in (["bronze"], ["gold", "silver"]):
        streams.topic_to_gold(
            spark,
            source_dir,
            StreamConfig(folder=folder),
            layers=layers,
            spare_clean_rows=True,
        )
    assert {
        row.data_quality_score for row in spark.table("silver_masked").collect()
    } == {90, 100}

    assert_matches_sql(
        discover_jobs()["bronze_profile"](spark, folder), "bronze_profile", source_dir
    )
    assert_matches_sql(
        discover_jobs()["topic_offset_gaps"](spark, folder),
        "topic_offset_gaps",
        source_dir,
    )
    rebuilt_df = discover_jobs()["gold_daily_backfill"](spark, folder)
    stored_df = Layers(spark, folder).gold_daily.read()
    assert_same_rows(rebuilt_df.collect(), stored_df.drop("updated_at").collect())
    assert {row.updated_at for row in stored_df.collect()} == {REPORT_TIME}
    report = discover_jobs()["layer_reconciliation"](spark, folder).first()
    assert (report.silver_count, report.duplicate_rows) == (
        discover_jobs()["silver_dedup"](spark, folder).count(),
        0,
    )


def test_dedup_emits_id_again_only_after_gap_over_24_hours(spark, tmp_path):
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    ingested_at = datetime(2024, 1, 1, 23)
    for row_id, gap in enumerate(
        [timedelta(0), day, day, day + microsecond, timedelta(0), 9 * day]
    ):
        ingested_at += gap
        rows = [
            {
                "row_id": row_id,
                "transaction_id": "T1",
                "bronze_ingestion_time": ingested_at,
            },
            {"row_id": row_id + 100, "bronze_ingestion_time": ingested_at},
        ]
        write_stream_file(
            make_arrow_table(SCHEMAS["card_transactions"], rows),
            tmp_path,
            "card_transactions",
            row_id,
        )
        deduplicated_df = streams.stream_silver_dedup(
            spark, str(tmp_path), StreamConfig(folder=str(tmp_path / "tables"))
        )
    assert sorted(row.row_id for row in deduplicated_df.collect()) == [0, 3, 5]
    rejection_counts_df = (
        spark.read.parquet(f"{tmp_path}/tables/held_back").groupBy("reason").count()
    )
    assert dict(rejection_counts_df.collect()) == {"MISSING_ID": 6, "REDELIVERED": 3}


def test_future_timestamps_do_not_block_subsequent_rows(spark, tmp_path, caplog):
    future_time = REPORT_TIME + timedelta(days=30)
    old_delivery = ("old", REPORT_TIME)
    new_delivery = ("new", REPORT_TIME)
    batches = [
        [old_delivery, ("ahead", future_time)],
        [("ahead too", future_time)],
        [new_delivery, old_delivery],
    ]
    for batch_index, deliveries in enumerate(batches):
        rows = [
            {
                "row_id": 10 * batch_index + index,
                "transaction_id": transaction_id,
                "bronze_ingestion_time": ingested_at,
            }
            for index, (transaction_id, ingested_at) in enumerate(deliveries)
        ]
        write_stream_file(rows, tmp_path, "card_transactions", batch_index)
        deduplicated_df = streams.stream_silver_dedup(
            spark, str(tmp_path), StreamConfig(folder=str(tmp_path / "tables"))
        )
    assert sorted(row.row_id for row in deduplicated_df.collect()) == [0, 1, 10, 20]
    rejected_df = spark.read.parquet(f"{tmp_path}/tables/held_back").select(
        "row_id", "reason"
    )
    assert rejected_df.collect() == [(21, "LATE_REDELIVERY")]
    assert "2 rows came too late" in caplog.text


@pytest.mark.parametrize("name", ["stream_silver_dedup", "stream_outlier_alerts"])
def test_unordered_backlog_is_processed_in_ordered_batches(
    spark, data_dirs, monkeypatch, tmp_path, name
):
    for batch_index in range(NUM_BATCHES):
        rows = get_input_batch(
            data_dirs["awkward"], "card_transactions", (), batch_index
        )
        write_stream_file(rows, tmp_path, "card_transactions", batch_index)
    monkeypatch.setattr(tables, "_MAX_ROWS_PER_FILE", len(rows))
    monkeypatch.setattr(inputs, "_BATCH_BYTES_PER_TASK", 1)
    result_df = discover_jobs()[name](
        spark, str(tmp_path), StreamConfig(folder=str(tmp_path / "tables"))
    )
    assert_matches_sql(result_df, name, data_dirs["awkward"])
    assert list(tmp_path.glob("tables/checkpoints/*/commits/2"))


def test_continuous_run_ingests_new_files_and_stops_all_queries_on_failure(
    spark, crashing_folders, tmp_path
):
    def write_message(batch_index):
        write_stream_file(
            [make_message_row(batch_index)], tmp_path, "topic_messages", batch_index
        )

    session = spark.newSession()
    folder = tmp_path / "tables"
    config = StreamConfig(folder=str(folder), interval="200 milliseconds")
    write_message(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_bronze_to_silver, session, str(tmp_path), config
        )
        try:
            for batch_index in (1, 2):
                deadline = time.monotonic() + 120
                while Layers(spark, folder).silver.read().count() < batch_index:
                    assert time.monotonic() < deadline and not future.done()
                if batch_index == 2:
                    crashing_folders.add(folder)
                write_message(batch_index)
            assert "injected crash" in str(future.exception(timeout=120))
            assert not session.streams.active
        finally:
            for query in session.streams.active:
                query.stop()


def test_trigger_interval_defaults_per_layer_unless_overridden():
    assert StreamConfig().pace("silver") is None
    assert [
        StreamConfig(continuous=True).pace(layer) for layer in ("silver", "gold")
    ] == ["1 minute", "5 minutes"]
    assert StreamConfig(interval="5 seconds").pace("gold") == "5 seconds"
