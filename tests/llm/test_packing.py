"""Test that bucket lengths minimize padding and that batches contain every token exactly once."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table, with_clashing_columns
from tillwatch.llm.packing import optimal_buckets, pack_batches


def make_lengths_df(spark, rows, partitions=3):
    return table(spark, "doc_id bigint, n_tokens bigint", rows, partitions)


def total_padding(histogram: dict[int, int], buckets) -> int:
    return sum(
        count * min(bucket - length for bucket in buckets if bucket >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40),
        st.sampled_from([1, 1, 2, 7, 10**12]),
        min_size=1,
        max_size=9,
    ),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, max_buckets):
    buckets, (*shorter, longest) = optimal_buckets(histogram, max_buckets), sorted(
        histogram
    )
    candidates = (
        [*subset, longest]
        for subset in combinations(shorter, min(max_buckets - 1, len(shorter)))
    )
    assert len(buckets) <= max_buckets and buckets == sorted(set(buckets))
    assert total_padding(histogram, buckets) == min(
        total_padding(histogram, candidate) for candidate in candidates
    )


def test_batches_are_full_and_contain_every_token_once(spark):
    rng = Random(0)
    doc_lengths = {
        doc_id: rng.choice([17, rng.randint(1, 64), rng.randint(1, 300)])
        for doc_id in range(900)
    }
    rows, repartitioned_rows = (
        sorted(
            pack_batches(
                make_lengths_df(spark, doc_lengths.items(), partitions),
                max_length=64,
                buckets=4,
                token_budget=200,
            ).collect()
        )
        for partitions in (1, 7)
    )
    assert rows == repartitioned_rows
    expected_chunks = [
        (doc_id, start, min(64, length - start))
        for doc_id, length in doc_lengths.items()
        for start in range(0, length, 64)
    ]
    assert [
        (row.doc_id, row.first_token, row.n_tokens) for row in rows
    ] == expected_chunks

    buckets = optimal_buckets(Counter(row.n_tokens for row in rows), 4)
    assert all(
        row.bucket_length == min(bucket for bucket in buckets if bucket >= row.n_tokens)
        for row in rows
    )
    slots_by_batch = defaultdict(list)
    for row in rows:
        slots_by_batch[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) and len(slots) * bucket <= 200
        for (_, bucket), slots in slots_by_batch.items()
    )
    assert (
        max(
            Counter(
                bucket
                for (_, bucket), slots in slots_by_batch.items()
                if len(slots) < 200 // bucket
            ).values()
        )
        == 1
    )


def test_bucket_selection_counts_duplicate_rows(spark):
    rows = [(0, 10)] * 50 + [(1, 1), (2, 30), (3, 30), (4, 30), (5, 64)]
    packed = pack_batches(
        make_lengths_df(spark, rows), max_length=64, buckets=2, token_budget=640
    ).collect()
    assert {row.bucket_length for row in packed} == {10, 64}


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -5), (4, 80_001), *[(None, 5)] * 5000]
    docs_df = with_clashing_columns(
        make_lengths_df(spark, rows),
        "piece",
        "bucket",
        "copies",
        "rank",
        "slot",
        "tokens",
    )
    packed = pack_batches(docs_df, max_length=8, buckets=3, token_budget=64).collect()
    assert sorted(
        (row.doc_id, row.n_tokens) for row in packed if row.batch_id is None
    ) == [(1, 0), (2, 0), (3, 0)]
    assert Counter(row.doc_id for row in packed if row.batch_id is not None) == {
        4: 10_001,
        None: 5000,
    }
    assert (
        len({(row.batch_id, row.slot) for row in packed if row.batch_id is not None})
        == 15_001
    )


@pytest.mark.parametrize("rows", [[], [(1, 0)]])
def test_input_without_tokens_produces_no_batches(spark, rows):
    assert [
        row.batch_id for row in pack_batches(make_lengths_df(spark, rows)).collect()
    ] == [None] * len(rows)
