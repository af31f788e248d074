"""Tests that sparse joins give exact results at every size and shuffle few unmatched rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tillwatch.primitives import joins, sieve
from tillwatch.session import overridden


def key():
    return F.nullif(F.col("id") % 20_000, F.lit(0))


@pytest.fixture
def tables(spark):
    """Yield a DataFrame with duplicate and null join keys, and a lookup table with every tenth key, including null."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.range(30_000), spark.range(0, 20_000, 10).select(
            key().alias("key"), (-key()).alias("value")
        )


@pytest.mark.parametrize(
    "broadcast_rows, blocks",
    [(2000, 1), (0, 1), (0, 0)],
    ids=["broadcast", "filter", "shuffle"],
)
def test_each_join_strategy_splits_matched_and_unmatched_rows(
    tables, monkeypatch, broadcast_rows, blocks
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    df, lookup_df = tables
    matched = {
        row_id: -(row_id % 20_000) for row_id in range(0, 30_000, 10) if row_id % 20_000
    }
    assert_same_rows(
        sieve.join_matching(df, key(), lookup_df, "key", 2000).collect(),
        matched.items(),
    )
    unmatched = [(row_id,) for row_id in range(30_000) if row_id not in matched]
    assert (
        sorted(sieve.drop_matching(df, key(), lookup_df, "key", 2000).collect())
        == unmatched
    )


@pytest.mark.parametrize("join", [sieve.join_matching, sieve.drop_matching])
def test_bloom_filter_is_applied_before_shuffle(tables, monkeypatch, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    df, lookup_df = tables
    _, join_inputs_plan = get_physical_plan(
        join(df, key(), lookup_df, "key", 2000)
    ).split("SortMergeJoin")
    assert "BroadcastHashJoin" in join_inputs_plan


def test_bloom_filter_false_positive_rate_is_below_one_percent(spark):
    candidates_df, _ = sieve._split_by_bloom_filter(
        spark.range(110_000), F.col("id"), spark.range(10_000), 10_000
    )
    assert 10_000 <= candidates_df.count() < 11_000
