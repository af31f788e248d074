"""Tests that compaction preserves rows, sends no duplicates to streaming consumers, and keeps file listing cheap."""

import shutil
from datetime import datetime, timedelta

import pytest

from tests.support import (
    query_rows,
    assert_same_rows,
    write_stream_file,
    make_message_row,
)
from tillwatch.plans import bronze, procedures, streams
from tillwatch.plans.common import REPORT_TIME
from tillwatch.plans.deployment import compact_bronze
from tillwatch.plans.streams import StreamConfig
from tillwatch.sources import compaction
from tillwatch.sources.compaction import StreamConsumer, compact_if_needed
from tillwatch.sources.folders import Folder
from tillwatch.sources.layers import Layers
from tillwatch.sources.tables import AppendTable
from tillwatch.streaming.runner import start_stream, await_termination


def test_compacting_2000_parts_bounds_file_listing_for_batch_and_stream_reads(
    spark, tmp_path
):
    table = AppendTable(spark, tmp_path / "a table", "id bigint")
    consumer = StreamConsumer(f"{tmp_path}/follower")
    batch_sizes = []

    def record_batch_size(batch):
        batch_sizes.append(batch.rows.count())

    def run_consumer():
        await_termination(
            start_stream(table.stream(), record_batch_size, consumer.checkpoint, None)
        )

    table.append(spark.range(1, numPartitions=1), "0")
    table.live().createOrReplaceTempView("tidied")
    for part in range(1, 2000):
        shutil.copytree(f"{table.path}/part=0", f"{table.path}/part={part}")
        if part == 1989:
            run_consumer()
    compact_if_needed(table, [consumer], grace=timedelta(0))
    assert (len(table.read().inputFiles()), len(table.parts())) == (1, 10)

    assert [table.append(spark.range(5), part) for part in ("7", "new")] == [0, 5]
    run_consumer()
    compact_if_needed(table, [consumer], grace=timedelta(0))
    run_consumer()
    spark.catalog.refreshTable("tidied")
    assert (batch_sizes, table.parts()) == ([1990, 15], ["new"])
    assert table.read().count() == spark.table("tidied").count() == 2005


def test_grace_period_retains_files_for_running_queries(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(compaction, "PARTS_BEFORE_TIDYING", 2)
    table = AppendTable(spark, tmp_path, "id bigint")
    for part in "abcd":
        table.append(spark.range(1), part)
        pre_compaction_df = table.read(stamped=True)
        compact_if_needed(table)
        assert sorted(pre_compaction_df.collect()) == sorted(
            table.read(stamped=True).collect()
        )
    assert len(table.pieces()) == 1


def test_closed_partitions_are_recompacted_only_after_late_data(
    spark, monkeypatch, tmp_path
):
    folder = str(tmp_path / "lake")
    closed_day_time = datetime(2024, 1, 29, 23)
    table = Layers(spark, folder).bronze.with_columns("load_number int")

    def ingest(file_index, *timestamps):
        write_stream_file(
            [
                make_message_row(10 * file_index + i, ts)
                for i, ts in enumerate(timestamps)
            ],
            tmp_path,
            "topic_messages",
            file_index,
        )
        streams.stream_bronze_ingest(spark, str(tmp_path), StreamConfig(folder=folder))

    def run_compaction():
        return {
            row.ingestion_date.day: row[1:]
            for row in compact_bronze(spark, folder, grace_minutes=0).collect()
        }

    write_stream_file(
        [make_message_row(99, closed_day_time)], tmp_path / "dump", "topic_messages", 0
    )
    bronze.bronze_replay_merge(spark, str(tmp_path / "dump"), folder=folder)
    ingest(0, closed_day_time, REPORT_TIME)
    ingest(1, REPORT_TIME)
    original_rows = table.read(stamped=True).collect()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish_as", lambda *_: 1 / 0)
        run_compaction()
    assert run_compaction() == {29: (True, 2, 1), 30: (False, 2, 2)}
    assert_same_rows(table.read(stamped=True).collect(), original_rows)

    paths_before = set(tmp_path.rglob("*"))
    assert (
        run_compaction()[29] == (True, 1, 1)
        and set(tmp_path.rglob("*")) == paths_before
    )
    ingest(2, closed_day_time)
    assert run_compaction()[29] == (True, 2, 1)
    assert (
        streams.stream_bronze_to_silver(
            spark, str(tmp_path), StreamConfig(folder=folder)
        ).count()
        == 5
    )
    run_compaction()
    assert (len(table.parts()), table.read().count()) == (2, 5)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_paused_consumer_receives_each_row_exactly_once(concurrently, data_dirs, data):
    def check(spark, data):
        daily_stats = procedures.bronze_compaction(spark, data_dirs[data]).collect()
        expected = query_rows(
            data_dirs[data],
            """SELECT ingestion_timestamp::DATE AS day, day < '2024-01-30', count(*), count(DISTINCT transaction_id),
                count(*) FILTER (ingestion_timestamp < '2024-01-20 12:00') AS early, count(*) - early AS late
            FROM bronze GROUP BY day""",
        )
        assert_same_rows(
            [day[:6] for day in daily_stats], [row.values() for row in expected]
        )
        assert all(
            day.files_after == (1 if day.is_closed else day.files_before)
            for day in daily_stats
        )

    concurrently(check)
