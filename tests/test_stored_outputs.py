"""Tests for batch job outputs: tables, reports, views and log messages."""

import json
import logging
from datetime import datetime

import pytest

from tests.support import query_rows, assert_matches_sql, make_message_row, write_inputs
from tillwatch.plans import audit, bronze, gold, operations, outliers, profiling, silver
from tillwatch.plans.catalog import discover_jobs
from tillwatch.plans.common import REPORT_TIME, read_messages
from tillwatch.sources.layers import Layers
from tillwatch.sources.tables import read_snapshot


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["awkward"]


def read_single_json(folder):
    (path,) = folder.rglob("*.json")
    return json.loads(path.read_text(encoding="utf-8"))


@pytest.mark.parametrize(
    "name", ["gold_daily_merge", "gold_hourly_merge", "gold_location_merge"]
)
def test_incremental_and_repeated_refreshes_match_reference_sql(
    concurrently, data_dir, tmp_path, name
):
    def check(spark, name):
        for run_time in [*gold.RUN_TIMES, gold.RUN_TIMES[-1]]:
            result_df = discover_jobs()[name](
                spark, data_dir, run_times=[run_time], folder=tmp_path / name
            )
        assert_matches_sql(result_df, name, data_dir)

    concurrently(check)


@pytest.mark.parametrize(
    "name",
    [
        "gold_daily_backfill",
        "outlier_review_merge",
        "bronze_ingest",
        "bronze_batch_flatten",
        "bronze_profile",
    ],
)
def test_job_is_idempotent(concurrently, data_dir, tmp_path, name):
    def check(spark, name):
        discover_jobs()[name](spark, data_dir, folder=tmp_path / name)
        assert_matches_sql(
            discover_jobs()[name](spark, data_dir, folder=tmp_path / name),
            name,
            data_dir,
        )

    concurrently(check)


def test_repeated_replay_inserts_no_rows(spark, data_dir, tmp_path):
    bronze.bronze_replay_merge(spark, data_dir, folder=tmp_path)
    layers = Layers(spark, tmp_path)
    messages_df = read_messages(spark, data_dir)
    assert bronze.merge_into_bronze(messages_df, layers, load_number=3) == 0
    assert layers.bronze.read().filter("raw_payload IS NULL").isEmpty()
    assert layers.topic_messages().count() == messages_df.distinct().count()


def test_incremental_ingest_appends_only_new_offsets(spark, tmp_path):
    def load(name, offsets):
        input_dir = write_inputs(
            tmp_path / name,
            topic_messages=[make_message_row(offset) for offset in offsets],
        )
        bronze_df = bronze.bronze_ingest(spark, input_dir, folder=tmp_path / "lake")
        return sorted(row.source_offset for row in bronze_df.collect())

    assert load("first", [0]) == [0]
    assert load("second", [1, 2, 2]) == load("second again", [1, 2, 2]) == [0, 1, 2, 2]
    assert load("overlapping", [0, 1, 3]) == [0, 1, 2, 2, 3]


def test_batch_flatten_appends_only_new_buffers(spark, tmp_path):
    def load(name, batch_ids):
        buffers = [
            {
                "batch_id": batch_id,
                "flushed_at": REPORT_TIME,
                "batch_json": '[{"p": "{}"}]',
            }
            for batch_id in batch_ids
        ]
        input_dir = write_inputs(tmp_path / name, flush_batches=buffers)
        bronze_df = bronze.bronze_batch_flatten(
            spark, input_dir, folder=tmp_path / "lake"
        )
        return sorted(row.batch_id for row in bronze_df.collect())

    assert [load("first", [1]), load("second", [2]), load("overlapping", [2, 3])] == [
        [1],
        [1, 2],
        [1, 2, 3],
    ]


def test_profile_rerun_with_same_timestamp_includes_new_rows(spark, tmp_path):
    for size in (1, 2):
        input_dir = write_inputs(
            tmp_path / str(size),
            topic_messages=[make_message_row(offset) for offset in range(size)],
        )
        profile_df = profiling.bronze_profile(
            spark, input_dir, folder=tmp_path / "profiles"
        )
        assert profile_df.filter("section = 'total_records'").first().figure == size
    assert spark.read.parquet(str(tmp_path / "profiles")).count() == 2


def test_silver_rebuild_replaces_history_for_downstream_jobs(spark, data_dir, tmp_path):
    stale_rows = [
        row | {"amount": 1} if row["row_id"] % 3 else row
        for row in query_rows(data_dir, "FROM card_transactions")
    ]
    for input_dir in (
        write_inputs(tmp_path / "earlier", card_transactions=stale_rows),
        data_dir,
        data_dir,
    ):
        rebuilt_df = silver.silver_enriched(
            spark, input_dir, folder=tmp_path / "silver"
        )
    assert len(Layers(spark, tmp_path).silver.additions.parts()) == 2
    assert_matches_sql(rebuilt_df, "silver_enriched", data_dir)
    for name in ("gold_daily_backfill", "silver_masked_analyst", "compliance_eda_view"):
        assert_matches_sql(discover_jobs()[name](spark, str(tmp_path)), name, data_dir)


def test_unreadable_buffers_and_elements_are_quarantined(spark, data_dir, tmp_path):
    loaded_count = bronze.bronze_batch_flatten(spark, data_dir, folder=tmp_path).count()
    error_counts = dict(
        spark.read.parquet(f"{tmp_path}/unreadable_buffers")
        .groupBy("problem")
        .count()
        .collect()
    )
    assert error_counts == {
        "UNREADABLE_BATCH": 6,
        "UNREADABLE_ELEMENT": 7 * 30 - loaded_count,
    }


def test_profile_history_retains_earlier_profiles(spark, data_dirs, tmp_path):
    earlier_time = datetime(2024, 1, 1)
    profiling.bronze_profile(
        spark, data_dirs["empty"], as_of=earlier_time, folder=tmp_path
    )
    profiling.bronze_profile(spark, data_dirs["awkward"], folder=tmp_path)
    history_df = spark.read.parquet(str(tmp_path)).selectExpr(
        "profile_timestamp", "size(top_locations)"
    )
    assert dict(history_df.collect()) == {earlier_time: 0, REPORT_TIME: 10}


def test_deduplication_accounts_for_every_row(spark, data_dir, tmp_path):
    silver.silver_dedup(spark, data_dir, folder=tmp_path)
    deduplicated_df = read_snapshot(spark, tmp_path / "kept")
    missing_id_df = read_snapshot(spark, tmp_path / "without_id")
    input_rows = query_rows(data_dir, "FROM card_transactions")
    assert deduplicated_df.groupBy().sum("deliveries").first()[
        0
    ] + missing_id_df.count() == len(input_rows)
    assert set(deduplicated_df.columns) > set(input_rows[0])


def test_outlier_log_alerts_and_is_overwritten_by_empty_result(
    spark, data_dirs, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tillwatch")
    scanned_rows = query_rows(data_dirs["awkward"], "SELECT is_outlier FROM zscores")
    outlier_count = sum(row["is_outlier"] for row in scanned_rows)
    outliers.outlier_log(spark, data_dirs["awkward"], folder=tmp_path)
    assert (
        f"{len(scanned_rows)} rows scanned, {outlier_count} outliers found"
        in caplog.text
    )
    assert f"ALERT: {outlier_count} outliers" in caplog.text

    caplog.clear()
    outliers.outlier_log(spark, data_dirs["empty"], folder=tmp_path)
    assert read_snapshot(spark, tmp_path).isEmpty()
    assert "ALERT" not in caplog.text


def test_audit_report_is_single_nested_json_document(spark, data_dirs, tmp_path):
    audit.audit_report(
        spark, data_dirs["empty"], as_of=datetime(2025, 6, 1, 8), folder=tmp_path
    )
    assert read_single_json(tmp_path) == {
        "report_id": "AUDIT-20250601-080000",
        "generated_at": "2025-06-01T08:00:00.000",
        "compliance_window": "24 Hours",
        "summary": {
            "total_sensitive_access_count": 0,
            "unique_roles_accessed": 0,
            "access_by_role": {},
        },
        "compliance_checks": {
            "pii_access_monitored": "WARNING (No Recent Activity)",
            "audit_log_availability": "PASS",
            "pdpa_standards": "ENFORCED",
        },
    }


def test_reconciliation_report_rounds_rates(spark, data_dir, tmp_path):
    metrics = (
        operations.layer_reconciliation(spark, data_dir, folder=tmp_path)
        .first()
        .asDict()
    )
    assert read_single_json(tmp_path) == {
        name: round(value, 2) for name, value in metrics.items()
    }


def test_latency_report_uses_custom_threshold(spark, data_dirs, tmp_path):
    metrics = operations.latency_sla_report(
        spark, data_dirs["sample"], threshold_ms=1e9, folder=tmp_path
    ).first()
    assert metrics.sla_status == "PASSED"
    assert read_single_json(tmp_path) == metrics.asDict() | {"threshold_ms": 1e9}


@pytest.mark.parametrize(
    ("name", "view"),
    [
        ("compliance_eda_view", "compliance_eda_view"),
        ("audit_compliance_summary", "compliance_audit_report"),
    ],
)
def test_job_registers_sql_view(spark, data_dir, name, view):
    discover_jobs()[name](spark, data_dir)
    assert_matches_sql(spark.sql(f"SELECT * FROM {view}"), name, data_dir)
