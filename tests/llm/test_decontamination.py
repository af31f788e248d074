"""Test that benchmark leak detection matches a brute-force edit-distance search. All text is synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    check_operator_contract,
    generate_prose,
    table,
    with_clashing_columns,
)
from tillwatch.llm import decontamination
from tillwatch.llm.decontamination import PassageIndex, LeakTolerance, find_leaks

BENCHMARK_ITEMS = [generate_prose(Random(seed), 45) for seed in range(6)]


def make_benchmark_df(spark, rows=tuple(enumerate(BENCHMARK_ITEMS))):
    return table(spark, "item_id bigint, text string", rows)


def min_edit_distance(pattern: str, text: str) -> int:
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        next_costs = np.concatenate(
            [[costs[0] + 1], np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)]
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return costs.min()


def apply_random_edits(rng: Random, text: str, n_edits: int, alphabet: str) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        edit_options = ["", rng.choice(alphabet), rng.choice(alphabet) + text[pos]]
        text = text[:pos] + rng.choice(edit_options) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "alphabet, gram_chars, hits_at_once",
    [("ab", 4, 50), ("acgt", 6, 2**20), ("abcdéß語", 7, 7)],
)
def test_qgram_filter_has_no_false_negatives(
    monkeypatch, alphabet, gram_chars, hits_at_once
):
    monkeypatch.setattr(decontamination, "_MAX_HITS_AT_ONCE", hits_at_once * 20)
    rng = Random(1)
    tolerance = LeakTolerance(
        60, 30, edit_percent=10, min_chars=30, gram_chars=gram_chars
    )

    def generate_noise(size: int) -> str:
        return "".join(rng.choices(alphabet, k=size))

    passages = [generate_noise(rng.randint(30, 60)) for _ in range(5)]
    variants = (
        apply_random_edits(rng, rng.choice(passages), rng.randint(0, 9), alphabet)
        for _ in range(150)
    )
    texts = [
        generate_noise(rng.choice([0, 3, 40]))
        + variant
        + generate_noise(rng.choice([0, 3, 40]))
        for variant in variants
    ]
    for text, matches in zip(
        texts, PassageIndex(passages, range(5), tolerance).matches(pa.array(texts))
    ):
        distances = {
            item_id: min_edit_distance(passage, text + " ")
            for item_id, passage in enumerate(passages)
        }
        expected = {
            item_id: edits
            for item_id, edits in distances.items()
            if edits <= len(passages[item_id]) // 10
        }
        assert {
            item_id: edits
            for _, _, item_id, edits in sorted(matches, key=lambda match: -match[3])
        } == expected
        assert all(
            min_edit_distance(passages[item_id], text[start:end]) <= edits
            for start, end, item_id, edits in matches
        )


@pytest.mark.parametrize("stride", [1, 7, 40])
def test_edited_excerpt_detection_matches_brute_force(spark, stride):
    rng = Random(3)
    tolerance = LeakTolerance(40, stride, edit_percent=10, min_chars=30, gram_chars=5)
    item = "".join(rng.choices("acgt", k=110))
    excerpts = (item[start : start + rng.randint(34, 48)] for start in range(75))
    texts = [
        f"tt{apply_random_edits(rng, excerpt, rng.randint(0, 5), 'acgt')}gg"
        for excerpt in excerpts
    ]
    rows = collect_sorted(
        find_leaks(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, [(0, item)]),
            tolerance,
        )
    )
    min_distances = [
        min(
            min_edit_distance(item[start : start + 40], text + " ")
            for start in range(71)
        )
        for text in texts
    ]
    expected = [edits if edits <= 4 else None for edits in min_distances]
    assert [
        min((leak.edits for leak in row.leaks), default=None) for row in rows
    ] == expected


def test_detects_exact_excerpt_at_every_offset(spark):
    item = " ".join(re.findall(r"\w+", BENCHMARK_ITEMS[0]))
    texts = [
        f"0000 {item[start : start + 100]} 0000" for start in range(len(item) - 99)
    ]
    rows = collect_sorted(
        find_leaks(make_documents_df(spark, texts), make_benchmark_df(spark))
    )
    assert [[(leak.item_id, leak.edits) for leak in row.leaks] for row in rows] == [
        [(0, 0)]
    ] * len(texts)


def test_locates_leaks_without_flagging_clean_texts(spark):
    prefix = "É😀 " + generate_prose(Random(10), 80) + "\n"
    suffix = " " + generate_prose(Random(11), 80)
    uppercase_item = re.sub(r"[. ]+", " -- ", BENCHMARK_ITEMS[1].upper())
    texts = [
        prefix + BENCHMARK_ITEMS[0] + suffix,
        prefix + uppercase_item,
        apply_random_edits(Random(2), BENCHMARK_ITEMS[2], 12, "xyz"),
        prefix + BENCHMARK_ITEMS[3][60:220] + suffix,
        BENCHMARK_ITEMS[4] + suffix + " " + BENCHMARK_ITEMS[4],
        prefix + BENCHMARK_ITEMS[5][:60] + suffix,
        prefix + BENCHMARK_ITEMS[5][:50],
        BENCHMARK_ITEMS[5][50:100] + suffix,
    ]
    rows = collect_sorted(
        find_leaks(
            make_documents_df(spark, texts, partitions=1), make_benchmark_df(spark)
        )
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [0],
        [1],
        [2],
        [3],
        [4, 4],
        [],
        [],
        [],
    ]
    assert [row.contaminated for row in rows] == [True] * 5 + [False] * 3
    start, end, _, edits = rows[0].leaks[0]
    assert (texts[0][start:end], edits) == (BENCHMARK_ITEMS[0].rstrip("."), 0)


def test_short_items_require_exact_word_match(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (0, BENCHMARK_ITEMS[0]),
            (1, "Who built the mill?"),
            (2, "Ö 42"),
            (3, "Mill"),
            (4, "?!"),
        ],
    )
    cases = {
        "É😀 asked: WHO built -- the mill? Nobody knew.": [
            (1, "WHO built -- the mill")
        ],
        f"ö 42 {BENCHMARK_ITEMS[0]} Ö-42": [
            (2, "ö 42"),
            (0, BENCHMARK_ITEMS[0].rstrip(".")),
            (2, "Ö-42"),
        ],
        "who built the miller a house, or ö 421": [],
        "who built": [],
        "the mill": [],
        " Mill! ": [(3, "Mill")],
        "": [],
    }
    for text, row in zip(
        cases,
        collect_sorted(
            find_leaks(
                make_documents_df(spark, list(cases), partitions=1), benchmark_df
            )
        ),
        strict=True,
    ):
        assert [
            (leak.item_id, text[leak.start : leak.end]) for leak in row.leaks
        ] == cases[text]


def test_multi_pass_result_matches_single_pass(spark):
    texts = [
        None,
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[0],
        " ".join(BENCHMARK_ITEMS[2:]),
        generate_prose(Random(9), 50),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts), "leaks", "digest", "all"
    )
    single_pass_df, multi_pass_df = (
        find_leaks(docs, make_benchmark_df(spark), passages_per_pass=size)
        for size in (1000, 12)
    )
    assert collect_sorted(
        multi_pass_df.select(*map("`{}`".format, single_pass_df.columns))
    ) == collect_sorted(single_pass_df)


def test_handles_edge_case_rows(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (7, BENCHMARK_ITEMS[0]),
            (7, BENCHMARK_ITEMS[0]),
            (9, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[1]),
            (1, None),
            (2, "the"),
        ],
    )
    long_text = generate_prose(Random(20), 200_000)
    results = check_operator_contract(
        spark,
        lambda docs: find_leaks(docs, benchmark_df),
        f"{BENCHMARK_ITEMS[1]} {long_text} {BENCHMARK_ITEMS[0]}",
    )
    assert (results["null"].contaminated, results["empty"].leaks) == (False, [])
    assert [leak.item_id for leak in results["text"].leaks] == [None, 7]


def test_empty_benchmark_produces_no_leaks(spark):
    assert (
        find_leaks(
            make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
        )
        .filter("contaminated")
        .count()
        == 0
    )


def test_rejects_edit_tolerance_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        LeakTolerance(edit_percent=20)
