"""Tests for predicate pushdown and column pruning in Parquet scans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, get_physical_plan
from tillwatch.operators import outliers
from tillwatch.operators.bronze import POSITION_COLUMNS, filter_new_rows
from tillwatch.plans.catalog import discover_jobs
from tillwatch.plans.common import read_messages, read_silver
from tillwatch.plans.streams import StreamConfig
from tillwatch.primitives import joins
from tillwatch.session import overridden


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def get_file_scans(df):
    return [line for line in get_physical_plan(df).splitlines() if "FileScan" in line]


@pytest.mark.parametrize(
    "name",
    [
        "gold_daily_summary",
        "gold_hourly_trends",
        "gold_location_risk",
        "outlier_zscores",
    ],
)
def test_windowed_jobs_push_down_filters_and_prune_pii_columns(spark, data_dirs, name):
    scans = get_file_scans(discover_jobs()[name](spark, data_dirs["sample"]))
    assert scans
    for scan in scans:
        assert (
            "GreaterThanOrEqual(event_time" in scan
            and "GreaterThanOrEqual(amount" in scan
        )
        assert not re.search("credit_card|ip_address", scan)


@pytest.mark.parametrize(
    "name", ["bronze_dq_flags", "bronze_profile_extended", "bronze_top_locations"]
)
def test_messages_are_parsed_once(spark, data_dirs, name):
    assert (
        get_physical_plan(discover_jobs()[name](spark, data_dirs["sample"])).count(
            "from_json("
        )
        == 1
    )


@pytest.fixture(scope="module")
def deployments(spark, data_dirs, tmp_path_factory):
    folders = {
        origin: tmp_path_factory.mktemp(origin) for origin in ("rebuilt", "streamed")
    }
    discover_jobs()["silver_enriched"](
        spark, data_dirs["awkward"], folder=folders["rebuilt"] / "silver"
    )
    discover_jobs()["stream_bronze_to_silver"](
        spark, data_dirs["awkward"], StreamConfig(folder=str(folders["streamed"]))
    )
    return folders


@pytest.mark.parametrize("origin", ["rebuilt", "streamed"])
def test_windowed_silver_read_prunes_month_partitions_without_join(
    spark, deployments, origin
):
    (scan,) = get_file_scans(
        discover_jobs()["gold_hourly_trends"](spark, str(deployments[origin]))
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_month#\d+ >= 2024-01-01", scan)
    assert (
        "GreaterThanOrEqual(event_time" in scan
        and "GreaterThanOrEqual(event_date" in scan
    )


@pytest.mark.parametrize(
    "name",
    [
        "latency_sla_report",
        "latency_newest_pairs",
        "bronze_ingest_latency",
        "layer_reconciliation",
    ],
)
def test_reports_on_stored_bronze_do_not_read_payload(
    spark, deployments, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(
        get_physical_plan(discover_jobs()[name](spark, str(deployments["streamed"])))
    )
    assert "/bronze/" in "".join(plans) and not re.search(
        "from_json|raw_payload", "".join(plans)
    )


@pytest.mark.parametrize("stored", ["source_offset % 10 = 0", "source_offset % 10 > 0"])
def test_replay_finds_missing_rows_without_shuffling_payload(spark, data_dirs, stored):
    messages_df = read_messages(spark, data_dirs["awkward"], for_parsing=False)
    missing_df = filter_new_rows(
        messages_df, messages_df.filter(stored), POSITION_COLUMNS
    )
    assert "hashpartitioning" not in get_physical_plan(missing_df)
    assert_same_rows(
        missing_df.collect(), messages_df.filter(f"NOT {stored}").collect()
    )


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_find_outliers_shuffles_only_above_broadcast_limit(
    spark, data_dirs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    silver_df = read_silver(spark, data_dirs["sample"]).select(*outliers.BASE_COLUMNS)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outliers_df = outliers.find_outliers(silver_df)
        assert ("hashpartitioning" in get_physical_plan(outliers_df)) == (
            broadcast_rows == 0
        )
        assert_same_rows(
            outliers_df.collect(),
            outliers.add_z_scores(silver_df).filter("is_outlier").collect(),
        )
