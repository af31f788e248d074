"""Test the streaming pipeline's fixed overhead per micro-batch. All transactions are synthetic."""

import pytest

from tests.support import write_stream_file, make_message_row
from tillwatch.plans.streams import StreamConfig
from tillwatch.session import SHUFFLE_PARTITIONS
from tillwatch.sources.layers import Layers
from tillwatch.sources.tables import Table
from tillwatch.streaming.chain import StreamingPipeline

LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def make_chain(spark, data_dir) -> StreamingPipeline:
    return StreamingPipeline(
        StreamConfig().topic(spark, str(data_dir)), Layers(spark, data_dir / "lake")
    )


def spy_on_writes(monkeypatch, tables: Layers, metric_fn) -> dict:
    """Return a dict that records ``metric_fn(df)`` for each table's latest write, keyed by directory name."""
    metrics, original_write = {}, Table._write

    def record_write(table, df, *args, **kwargs):
        if table.path.startswith(tables.base):
            metrics[table.path.rpartition("/")[2]] = metric_fn(df)
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", record_write)
    return metrics


def test_small_batch_is_written_by_a_single_task(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "12")
    write_stream_file(
        [make_message_row(1, user_id="U1"), make_message_row(2, amount=-1)],
        tmp_path,
        "topic_messages",
        0,
    )
    pipeline = make_chain(session, tmp_path)
    partition_counts = spy_on_writes(
        monkeypatch, pipeline.tables, lambda df: df.rdd.getNumPartitions()
    )
    pipeline.catch_up("bronze", "silver", "gold")
    assert (partition_counts["quarantine"], partition_counts["window"]) == (1, 1)
    assert pipeline.tables.quarantine.read().count() == 1
    assert pipeline.tables.gold_daily.read().select(
        "total_transactions", "unique_users_affected"
    ).collect() == [(1, 1)]


@pytest.mark.parametrize(
    ("own_threshold", "lists_by_job"), [(None, False), ("32", True)]
)
def test_pipeline_runs_file_listing_job_only_when_configured(
    spark, tmp_path, own_threshold, lists_by_job
):
    session = spark.newSession()
    session.conf.unset(LISTING_THRESHOLD)
    if own_threshold:
        session.conf.set(LISTING_THRESHOLD, own_threshold)
    for file_index in range(40):
        write_stream_file(
            [make_message_row(file_index)], tmp_path, "topic_messages", file_index
        )
    pipeline = make_chain(session, tmp_path)
    with pipeline.running({"bronze": "100 milliseconds"}) as queries:
        queries["bronze"].processAllAvailable()
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(
        str(queries["bronze"].runId)
    )
    assert len(job_ids) == 1 + lists_by_job
    assert session.conf.get(LISTING_THRESHOLD, None) == own_threshold
    assert pipeline.tables.bronze.read().count() == 40
