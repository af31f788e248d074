"""Tests for stored tables and scratch space, including repeated, failed and concurrent writes."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillwatch.sources.folders import ConcurrentWriteError, Folder
from tillwatch.sources.scratch import materialize, shared_root
from tillwatch.sources.tables import (
    AppendTable,
    SnapshotTable,
    append_routed,
    read_snapshot,
)
from tillwatch.streaming.history import DatePartitionedLog, RunningTotals

SCHEMA = "key string, value bigint"


def make_key_value_df(spark, values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def test_upsert_updates_and_inserts_without_deleting(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    assert table.read().collect() == []
    for source in (
        {"a": 1, "b": 2, None: 3},
        {"b": None, "c": 4, None: 5},
        {"b": None, "c": 4, None: 5},
        {},
    ):
        table.upsert(make_key_value_df(spark, source), ["key"])
    assert sorted(table.read().collect(), key=str) == [
        ("a", 1),
        ("b", None),
        ("c", 4),
        (None, 5),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    table.replace(make_key_value_df(spark, {"a": 1}))
    failing_df = make_key_value_df(spark, {"a": 2, "b": 0}).withColumn(
        "value", F.expr("10 div value")
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert read_snapshot(spark, tmp_path).collect() == [("a", 1)]


def test_second_concurrent_write_to_same_version_fails(spark, tmp_path):
    table_folder = Folder(spark, tmp_path)
    with table_folder.staging() as first, table_folder.staging() as second:
        first.create()
        second.create()
        first.publish_as(table_folder / "version=0")
        with pytest.raises(ConcurrentWriteError):
            second.publish_as(table_folder / "version=0")
    assert [path.name for path in tmp_path.iterdir()] == ["version=0"]


def test_read_snapshot_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, tmp_path)


def test_append_is_idempotent_and_skips_empty_parts(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    loads = [
        ({"a": 1}, "first"),
        ({"a": 1}, "first"),
        ({}, "empty"),
        ({"a": 1, "b": 2}, "second"),
    ]
    assert [
        table.append(make_key_value_df(spark, values), part) for values, part in loads
    ] == [1, 0, 0, 2]
    assert table.parts() == ["first", "second"]
    assert table.read().count() == 3


def test_routed_rows_are_computed_once(spark, tmp_path):
    tables = {name: AppendTable(spark, tmp_path / name, SCHEMA) for name in "abc"}
    eval_count = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize([("a", 1), ("a", 2), ("b", 3)]).map(
        lambda row: eval_count.add(1) or row
    )
    assert append_routed(rdd.toDF(SCHEMA), F.col("key"), tables, "load") == {
        "a": 2,
        "b": 1,
        "c": 0,
    }
    assert (eval_count.value, tables["b"].read().collect(), tables["c"].parts()) == (
        3,
        [("b", 3)],
        [],
    )


def test_read_raises_on_table_layout_mismatch(spark, tmp_path):
    SnapshotTable(spark, tmp_path / "snapshot", SCHEMA).replace(
        make_key_value_df(spark, {"a": 1})
    )
    AppendTable(spark, tmp_path / "log", SCHEMA).append(
        make_key_value_df(spark, {"a": 1}), "first"
    )
    log = AppendTable(spark, tmp_path / "snapshot", SCHEMA)
    snapshot = SnapshotTable(spark, tmp_path / "log", SCHEMA)
    for read in (log.read, log.live, log.stream, snapshot.read, snapshot.live):
        with pytest.raises(ValueError, match="is no table of"):
            read()


def test_old_snapshot_versions_are_archived(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    table.VERSIONS_IN_PLACE = 2
    for value in range(4):
        table.replace(make_key_value_df(spark, {"a": value}))
    assert table.read().collect() == table.live().collect() == [("a", 3)]
    assert [
        len(list(folder.glob("version=*")))
        for folder in (tmp_path, tmp_path / "_retired")
    ] == [2, 2]


def test_running_totals_rewrite_only_affected_dates(spark, tmp_path):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    totals = RunningTotals(
        spark, tmp_path, keys="day date", sums="value bigint", date_column="day"
    )
    results = [
        dict(
            totals.add(
                spark.createDataFrame([(day, 1) for day in days], totals.schema),
                batch_id,
                days,
            ).collect()
        )
        for batch_id, days in enumerate([[day1, day2], [day2], [day1, day2]])
    ]
    assert results == [{day1: 1, day2: 1}, {day2: 2}, {day1: 2, day2: 3}]


def test_running_totals_count_replayed_batch_once(spark, tmp_path):
    totals = RunningTotals(
        spark, tmp_path, keys="key string", sums="value bigint", maxima="peak bigint"
    )
    for values, batch_id in (({"a": 5, None: 1}, 0), ({"a": 2}, 3), ({"a": 2}, 3)):
        latest_df = totals.add(
            make_key_value_df(spark, values).withColumn("peak", F.col("value")),
            batch_id,
        )
    assert sorted(latest_df.collect(), key=str) == [("a", 7, 5), (None, 1, 1)]


def test_date_partitioned_log_reads_only_requested_partitions(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 9)]
    log = DatePartitionedLog(spark, tmp_path, "day date, value int", "day")
    for batch_id in (0, 1, 1):
        assert (
            log.append(
                spark.createDataFrame([(day, 7) for day in days], log.schema), batch_id
            )
            == days
        )
    df = log.read(log.days_between(date(2024, 1, 2), date(2024, 1, 8)))
    assert sorted(df.select("day", "value", "batch").collect()) == [
        (days[1], 7, 0),
        (days[1], 7, 1),
    ]
    assert all("day=2024-01-02" in path for path in df.inputFiles())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)
