"""Test that the filtered Jaccard join matches a brute-force all-pairs comparison. All text is synthetic."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    generate_prose,
    table,
    with_clashing_columns,
)
from tillwatch.llm import jaccard_join
from tillwatch.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillwatch.llm.shingles import FrequencySketch
from tillwatch.primitives import joins

STRICT = SimilarityConfig(words=3, percent=90, sketch_bits=14)


def make_shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> dict[tuple[int, int], float]:
    pairs = {}
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_percent * (
                union_size := len(left) + len(right) - intersection_size
            ):
                pairs[left_id, right_id] = intersection_size / union_size
    return pairs


def brute_force_groups(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple[int, int, int]]:
    shingle_sets = [make_shingles(text, similarity.words) for text in texts]
    group_ids = list(range(len(texts)))
    for left_id, right_id in brute_force_pairs(shingle_sets, similarity.percent):
        min_id, max_id = sorted((group_ids[left_id], group_ids[right_id]))
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    return list(zip(range(len(texts)), map(len, shingle_sets), group_ids))


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by applying small edits to earlier ones, so that many pairs fall near any similarity threshold."""
    rng = Random(seed)
    texts = [
        generate_prose(rng, size).split() for size in (1, 2, 4, 12, 30, 30, 60, 60, 120)
    ]
    for _ in range(240):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randint(0, 1)] = generate_prose(
            rng, rng.randint(0, 3)
        ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity",
    [
        STRICT,
        SimilarityConfig(sketch_bits=2),
        SimilarityConfig(words=1, percent=60, orders=1, sketch_bits=14),
    ],
)
def test_groups_match_brute_force(concurrently, similarity):
    def check(spark, similarity):
        texts = generate_near_duplicates(similarity.percent)
        assert collect_sorted(
            near_duplicate_groups(make_documents_df(spark, texts), similarity)
        ) == brute_force_groups(texts, similarity)

    concurrently(check)


def test_finds_all_pairs_with_small_blocks_and_shuffle_joins(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    texts = generate_near_duplicates(1)
    shingle_sets = [make_shingles(text, 3) for text in texts]
    canonical_ids = {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    }
    pairs_df, members_df = similar_pairs(make_documents_df(spark, texts), STRICT)
    expected = {
        pair: score
        for pair, score in brute_force_pairs(shingle_sets, 90).items()
        if set(pair) <= set(canonical_ids.values())
    }
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, score) for pair, score in expected.items()
    )
    assert dict(members_df.collect()) == canonical_ids
    assert collect_sorted(
        near_duplicate_groups(make_documents_df(spark, texts), STRICT)
    ) == brute_force_groups(texts, STRICT)


def test_keeps_one_row_per_group_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    text, other_text = (generate_prose(Random(seed), 60) for seed in (0, 1))
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, other_text),
        (4, None),
        (None, other_text),
    ]
    docs = with_clashing_columns(
        table(spark, "doc_id bigint, text string", rows),
        "row_key",
        "bit",
        "count",
        "stays",
    )
    deduplicated_df = drop_near_duplicates(docs, STRICT)
    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted(deduplicated_df)] == [
        (1, text),
        (3, other_text),
        (4, None),
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_prose(Random(0), 150).split()
    candidate_counts = []
    verify = jaccard_join._JaccardJoin.verify
    texts = [
        " ".join([*words[: i % 150], f"w{i}", *words[i % 150 + 1 :]])
        for i in range(1000)
    ]

    def count_and_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return verify(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", count_and_verify)
    assert {
        row.component_id
        for row in near_duplicate_groups(
            make_documents_df(spark, texts * 2), STRICT
        ).collect()
    } == {0}
    assert sum(candidate_counts) < 20 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(Random(0), 200_000)
    threshold_words = [f"w{i}" for i in range(12)]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, "two\tWORDS "),
            (6, "É"),
            (7, "é"),
        ],
        *[
            (8, " ".join(threshold_words)),
            (9, " ".join(threshold_words[:-1])),
            (None, " ".join(threshold_words)),
        ],
        *[
            (10, long_text),
            (10, long_text),
            (11, long_text + " more"),
            (11, "another text"),
            (None, "no id"),
            (None, "no id"),
        ],
    ]
    clashing_columns = (
        "node",
        "row_key",
        "row",
        "count",
        "first",
        "component_id",
        "fingerprint",
        "size",
        "value",
    )
    docs = with_clashing_columns(
        table(spark, "doc_id bigint, text string", rows), *clashing_columns
    )
    n_shingles = len(make_shingles(long_text, 3))
    expected = [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 10, 8),
            (9, 9, 8),
        ],
        *[
            (None, 10, 8),
            (10, n_shingles, 10),
            (10, n_shingles, 10),
            (11, n_shingles + 1, 10),
            (11, 1, 11),
            *[(None, 1, None)] * 2,
        ],
    ]
    assert sorted(
        map(tuple, near_duplicate_groups(docs, STRICT).collect()), key=repr
    ) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(docs, STRICT)
    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted(deduplicated_df)] == [
        rows[i] for i in (0, 1, 2, 3, 5, 6, 7, 10, 13, 14)
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, []), STRICT).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, []), STRICT).collect() == []


def test_merged_sketches_order_frequent_shingles_last():
    frequent = np.array([1], np.uint64)
    rare = np.array([2**63], np.uint64)
    partial_sketch = FrequencySketch(14)
    merged_sketch = FrequencySketch(14)
    partial_sketch.add([frequent] * 70 + [rare])
    for _ in range(2):
        merged_sketch.merge(partial_sketch.export())
    prefix, n_rare = merged_sketch.order().prefix(np.concatenate([frequent, rare]), 2)
    assert (prefix.view(np.uint64).tolist(), n_rare) == ([2**63, 1], 1)
