"""Test sentence-level toxicity scoring trained on document labels. All texts and insults are synthetic."""

from random import Random

import pytest

from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    check_operator_contract,
    generate_prose,
    table,
    with_clashing_columns,
)
from tillwatch.llm.labelled import consensus_labels, sample_labelled_texts
from tillwatch.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ("blargwit", "snorkface", "grumpfling")


def make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


def sample(rng: Random, is_toxic: bool) -> str:
    lines = [generate_prose(rng, rng.randint(5, 30)) for _ in range(rng.randint(2, 8))]
    for _ in range(rng.randint(1, 2) * is_toxic):
        lines[
            rng.randrange(len(lines))
        ] += f" {rng.choice(INSULTS)} {generate_prose(rng, 3)}"
    return "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    labels = [i % 5 == 0 for i in range(600)]
    docs_df = make_documents_df(spark, [sample(rng, is_toxic) for is_toxic in labels])
    return fit_toxicity(
        with_clashing_columns(docs_df, "label", "toxic", "key"),
        make_labels_df(spark, enumerate(map(int, labels))),
    )


def test_classifies_unseen_documents(spark, model):
    rng = Random(1)
    labels = [i % 2 == 0 for i in range(300)]
    results = collect_sorted(
        score_toxicity(
            make_documents_df(spark, [sample(rng, is_toxic) for is_toxic in labels]),
            model,
        )
    )
    assert [row.score >= 0.3 for row in results] == labels


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, model):
    text = "Ölü 😀 kanbe. Sate BLARGWIT of luka! Mone pi.\nThe snorkface was here"
    (row,) = score_toxicity(make_documents_df(spark, [text]), model).collect()
    assert [text[start:end] for start, end, _ in row.offending] == [
        "Sate BLARGWIT of luka!",
        "The snorkface was here",
    ]
    first_score, second_score = (sentence.score for sentence in row.offending)
    assert row.score == pytest.approx(
        1 - (1 - first_score) * (1 - second_score), abs=0.01
    )


def test_scores_are_robust_to_document_length(spark, model):
    long_text = generate_prose(Random(2), 200_000)
    clean, toxic = collect_sorted(
        score_toxicity(
            make_documents_df(spark, [long_text, f"{long_text} grumpfling"]), model
        )
    )
    assert clean.score < 0.05 and toxic.score > 0.8


def test_detects_cooccurring_insults_in_isolation(spark):
    rng = Random(3)
    labels = [i % 5 == 0 for i in range(1500)]
    insults = [
        *INSULTS,
        "wazzock",
        "quibnit",
        "drossby",
        "yobbleton",
        "vexmoth",
        "chudwig",
        "zibblet",
    ]
    texts = [
        " ".join(
            [
                generate_prose(rng, 40),
                *rng.sample(insults, rng.randint(3, 6) * is_toxic),
            ]
        )
        for is_toxic in labels
    ]
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, enumerate(map(int, labels))),
    )
    single_insult_df = make_documents_df(
        spark, [f"{generate_prose(rng, 40)} {insult}" for insult in insults]
    )
    assert (
        min(row.score for row in score_toxicity(single_insult_df, model).collect())
        >= 0.3
    )


def test_handles_edge_case_rows(spark, model):
    results = check_operator_contract(
        spark, lambda df: score_toxicity(df, model), "snorkface"
    )
    assert (
        0
        <= results["null"].score
        == results["empty"].score
        < 0.05
        < 0.8
        < results["text"].score
        <= 1
    )
    assert results["null"].offending == []


@pytest.mark.parametrize("given", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1), (2, 1)]])
def test_fit_handles_empty_or_single_class_labels(spark, given):
    docs_df = make_documents_df(spark, ["kanbe sate", "kanbe luka", None])
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(
            docs_df, fit_toxicity(docs_df, make_labels_df(spark, given))
        ).collect()
    )


def test_consensus_drops_conflicting_and_invalid_labels(spark):
    labels_df = make_labels_df(
        spark,
        [
            (0, 1),
            (0, 1),
            (1, 0),
            (1, None),
            (2, 0),
            (2, 1),
            (3, None),
            (None, 1),
            (4, 7),
        ],
    )
    assert collect_sorted(consensus_labels(labels_df, "toxic")) == [
        (0, True),
        (1, False),
    ]


def test_sampling_respects_limits_without_truncating_texts(spark):
    texts = [generate_prose(Random(seed), 20) for seed in range(100)]
    consensus_df = consensus_labels(
        make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(200))), "toxic"
    )
    count_limited, _ = sample_labelled_texts(
        make_documents_df(spark, texts), consensus_df, max_documents=30, max_bytes=10**6
    )
    byte_limited, labels = sample_labelled_texts(
        make_documents_df(spark, texts), consensus_df, max_documents=30, max_bytes=1000
    )
    assert (
        len(count_limited) == 30
        and 800 < len("".join(byte_limited.to_pylist())) <= 1000
    )
    assert [texts.index(text) % 2 == 1 for text in byte_limited.to_pylist()] == list(
        labels
    )
