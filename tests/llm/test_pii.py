"""Test that PII is detected and similar non-PII text is not. All names, addresses and numbers are synthetic."""

import re
import sys
from collections import Counter
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    check_operator_contract,
    generate_prose,
    table,
)
from tillwatch.llm.pii import (
    SPANS_TYPE,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from tillwatch.llm.pii.examples import weak_examples
from tillwatch.llm.pii.patterns import Span, find_pattern_spans
from tillwatch.llm.pii.segments import _TOKEN, Lattice, _gap_trait, _traits
from tillwatch.llm.pii.semi_crf import (
    Segment,
    SpanTagger,
    viterbi_decode,
    compute_marginals,
)


def reference_spans(text: str) -> list[tuple]:
    """Return validated email, IP, card and phone spans using unoptimized reference patterns."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card(match: str) -> bool:
        weighted = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(weighted)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark,
        [generate_prose(Random(seed), 60).capitalize() for seed in range(200)]
        + [None, ""],
    )


@pytest.fixture(scope="module")
def tagger(corpus):
    return fit_tagger(weak_examples(corpus))


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@..+- (0119é٣\n",
                "b.c",
                "a@b",
                "1.2",
                "255",
                "256",
                "+1 ",
                "4111111111111111",
            ]
        )
    )
)
def test_linear_time_patterns_match_reference(fragments):
    assert list(find_pattern_spans("".join(fragments))) == reference_spans(
        "".join(fragments)
    )


def test_marginals_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    n_tokens = 6
    max_length = 3
    n_kinds = 2

    def enumerate_labellings(start: int) -> list[list[Segment]]:
        if start == n_tokens:
            return [[]]
        ends = range(start + 1, min(start + max_length, n_tokens) + 1)
        heads = [Segment(start, end, kind) for end in ends for kind in range(n_kinds)]
        return enumerate_labellings(start + 1) + [
            [head, *rest] for head in heads for rest in enumerate_labellings(head.end)
        ]

    def get_score_index(segment: Segment) -> tuple:
        return segment.first, segment.end - segment.first - 1, 0, segment.kind

    def get_transitions(labelling: list[Segment]) -> list[tuple]:
        return [
            (left.kind, right.kind)
            for left, right in pairwise(labelling)
            if left.end == right.first
        ]

    labellings = enumerate_labellings(0)
    segments = sorted({segment for labelling in labellings for segment in labelling})
    for _ in range(10):
        scores, transition_scores = np.full(
            (n_tokens, max_length, 1, n_kinds), -1e4
        ), rng.normal(size=(n_kinds, n_kinds))
        for segment in segments:
            scores[get_score_index(segment)] = rng.normal(-1, 2)
        totals = np.array(
            [
                sum(scores[get_score_index(segment)] for segment in labelling)
                for labelling in labellings
            ]
        )
        totals += [
            sum(
                transition_scores[transition]
                for transition in get_transitions(labelling)
            )
            for labelling in labellings
        ]
        segment_marginals = np.zeros_like(scores)
        transition_marginals = np.zeros_like(transition_scores)
        for labelling, probability in zip(
            labellings, np.exp(totals) / np.exp(totals).sum()
        ):
            for segment in labelling:
                segment_marginals[get_score_index(segment)] += probability
            for transition in get_transitions(labelling):
                transition_marginals[transition] += probability
        assert all(
            map(
                np.allclose,
                compute_marginals(scores, transition_scores),
                (segment_marginals, transition_marginals),
            )
        )
        assert (
            viterbi_decode(
                [(s, scores[get_score_index(s)]) for s in segments], transition_scores
            )
            == labellings[totals.argmax()]
        )


def test_span_precision_and_recall_on_held_out_lines(corpus, tagger):
    lines = weak_examples(corpus, size=1000, seed=1).collect()
    counts = Counter()
    for line, predicted in zip(lines, tagger.tag([line.text for line in lines])):
        expected = set(map(tuple, line.spans))
        counts.update(
            right=len(expected & set(predicted)),
            wanted=len(expected),
            tagged=len(predicted),
        )
    assert counts["right"] > 0.95 * max(counts["wanted"], counts["tagged"])


def test_tagger_detects_spans_missed_by_patterns(spark, tagger):
    cases = {
        "Ö😀\nwrite to <email kim.lee@mail.example.org> or <ip 192.0.2.17>.": 2,
        "you can reach <email kim at example dot org> if needed": 0,
        "please ring <phone (202) 555-0143> after lunch": 0,
        "both <phone +1 (202) 555-0143> <card 4111111111111111> were listed": 0,
        "we met Dr. <name Quillfeather> and <name Maria Vantongeren> there": 0,
        "it went to <address 221 Harrow Street> by mistake": 0,
        "she was born on <birth_date 14 March 1987> in a village": 0,
        "the form shows <national_id 000-12-3456> and <iban DE00 1234 5678 9012 3456 78> too": 0,
        "Licensed under the Apache License, Version 2.0.": 0,
        "It cost $1,299.00 on 2021-03-15, and order 4111111111111112 left at 14:30.": 0,
        "They looked at the Northern Lights in 1999, as a red dot on the map.": 0,
    }
    annotation_pattern = re.compile(r"<(\w+) (.*?)>")
    texts = [annotation_pattern.sub(r"\2", case) for case in cases]
    for case, text, row in zip(
        cases,
        texts,
        collect_sorted(find_personal_data(make_documents_df(spark, texts), tagger)),
    ):
        assert sorted(
            (kind, text[start:end]) for kind, start, end in row.spans
        ) == sorted(annotation_pattern.findall(case))
        assert len(row.base_spans) == cases[case] and set(row.base_spans) <= set(
            row.spans
        )


def test_training_on_annotations_detects_names_without_context_cues(spark, corpus):
    names = [
        f"{first_name} {last_name}"
        for first_name in ("Ines", "Tariq", "Yuki")
        for last_name in ("Okafor", "Lindqvist")
    ] * 40
    rows = [
        (
            f"Contact {name} {generate_prose(Random(n), n % 4)}",
            [("name", 8, 8 + len(name))],
        )
        for n, name in enumerate(names)
    ]
    annotated_df = table(spark, f"text string, spans {SPANS_TYPE}", rows)
    trained_tagger = fit_tagger(
        weak_examples(corpus, size=1000).unionByName(annotated_df)
    )
    results = collect_sorted(
        redact_personal_data(
            make_documents_df(
                spark, ["Contact Zoe Nakamura", "we saw Northern Lights"]
            ),
            trained_tagger,
        )
    )
    assert [row.text for row in results] == ["Contact [NAME]", "we saw Northern Lights"]


def test_pruning_matches_exhaustive_scoring(monkeypatch, corpus, tagger):
    lines = [row.text for row in weak_examples(corpus, size=1000, seed=2).collect()] + [
        "",
        generate_prose(Random(1), 500),
    ]
    pruned = tagger.tag(lines)
    monkeypatch.setattr(
        SpanTagger,
        "_best_scores",
        lambda _, lattice: np.full(len(lattice.words), np.inf),
    )
    assert pruned == tagger.tag(lines)


def assert_lattice_matches_reference(lines: list[str]) -> None:
    lattice = Lattice(lines)
    features = np.transpose(lattice._traits)
    for line, start, end in zip(lines, lattice.firsts, lattice.ends, strict=True):
        parts = _TOKEN.split(line)
        token_spans = [match.span() for match in _TOKEN.finditer(line)]
        assert (
            list(zip(lattice.start[start:end], lattice.end[start:end])) == token_spans
        )
        assert list(map(tuple, features[start : end + 1])) == list(
            map(_traits, [*parts[1::2], ""])
        )
        assert list(lattice._gaps[start : end + 1]) == list(map(_gap_trait, parts[::2]))


TOKEN_PARTS = [
    *"aFz_1٣²éİǅ中😀-.@/'%+():[],   \t\0\xa0",
    "[at]",
    "(DOT)",
    "at",
    "Dr",
    "Gasse",
    "(202)",
    "a:b::1",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TOKEN_PARTS)).map("".join), max_size=4))
def test_batch_tokenization_matches_per_line_tokenization(lines):
    assert_lattice_matches_reference(lines)


def test_tokenization_matches_regex_for_all_unicode_characters():
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert_lattice_matches_reference(["".join(characters)])


def test_ordinary_words_skip_per_token_regex_and_feature_extraction(monkeypatch):
    pattern_spy = Mock(wraps=_TOKEN)
    traits_spy = Mock(wraps=_traits)
    monkeypatch.setattr("tillwatch.llm.pii.segments._TOKEN", pattern_spy)
    monkeypatch.setattr("tillwatch.llm.pii.segments._traits", traits_spy)
    assert (
        len(Lattice(["Über den Fluss, THEN ring 555-0143 now.", "Ask Maria"]).words)
        == 9
    )
    assert [call.args[0].strip() for call in pattern_spy.split.call_args_list] == [
        "555-0143"
    ]
    assert {call.args[0] for call in traits_spy.call_args_list} == {
        "",
        "555-0143",
        "Maria",
    }


def test_logs_count_of_unlearnable_spans(caplog):
    too_long = ("a b c d e f g h i j", [Span("name", 0, 19)])
    partial_token = ("Nakamura", [Span("name", 0, 4)])
    SpanTagger.fit([too_long, partial_token, ("Zoe", [Span("name", 0, 3)])], epochs=1)
    assert "2 annotated spans cannot be learnt" in caplog.text


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{'a' * 10**6} {'7' * 10**6} {generate_prose(Random(0), 100_000)} kim@example.org"
    results = check_operator_contract(
        spark, lambda df: find_personal_data(df, tagger), long_text
    )
    assert (
        results["null"].spans
        == results["empty"].spans
        == results["empty"].base_spans
        == []
    )
    assert results["text"].spans == [("email", len(long_text) - 15, len(long_text))]


def test_redaction(spark, tagger):
    text = "é mail 192.0.2.1@example.org now\nor ring +44 20 7946 0000, Mr. Quillfeather said"
    results = check_operator_contract(
        spark, lambda df: redact_personal_data(df, tagger), text
    )
    assert (results["null"].text, results["empty"].text) == (None, "")
    assert (results["text"].text, results["text"].n_spans) == (
        "é mail [EMAIL] now\nor ring [PHONE], Mr. [NAME] said",
        4,
    )


def test_empty_training_set_falls_back_to_patterns(spark):
    untrained_tagger = fit_tagger(
        weak_examples(make_documents_df(spark, []), size=5).limit(0)
    )
    (row,) = find_personal_data(
        make_documents_df(spark, ["Mr. Quillfeather, 192.0.2.1"]), untrained_tagger
    ).collect()
    assert row.spans == row.base_spans == [("ip", 18, 27)]
