"""Test the corpus jobs on the sample tables against plain Python reference implementations."""

import html
import re
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import collect_sorted, write_corpus
from tests.llm.test_jaccard_join import STRICT, brute_force_groups
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import plain_signals
from tillwatch.llm import jobs
from tillwatch.llm.tokenizing import resolve_vocabulary_path


def read_column_by_id(folder: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{folder}/{table}.parquet")
    return dict(sorted(zip(rows[0].to_pylist(), rows[column].to_pylist())))


def leaks_are_found(spark, folder, texts):
    items = read_column_by_id(folder, "benchmark", "text").values()
    full_match_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(item in text for item in items)
    }
    shingles = {
        item[start : start + 40]
        for item in items
        for start in range(0, len(item) - 40, 20)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, folder).collect()
        if row.contaminated
    }
    assert (
        full_match_ids
        and full_match_ids <= flagged_ids
        and all(
            any(shingle in texts[doc_id] for shingle in shingles)
            for doc_id in flagged_ids
        )
    )


def toxicity_holds_on_held_out_labels(spark, folder, texts):
    labels = read_column_by_id(folder, "labels", "toxic")
    rows = collect_sorted(jobs.toxicity_scores(spark, folder))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(len(texts))
    ]
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.93
    )


def batches_hold_all_counted_tokens(spark, folder, texts):
    packed_counts_df = (
        jobs.training_batches(spark, folder).groupBy("doc_id").sum("n_tokens")
    )
    assert collect_sorted(packed_counts_df) == collect_sorted(
        jobs.token_counts(spark, folder).select("doc_id", "n_tokens")
    )


def pages_give_their_articles(spark, folder, texts):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = list(
        map(extract_article, read_column_by_id(folder, "pages", "html").values())
    )
    assert [
        row.text for row in collect_sorted(jobs.page_texts(spark, folder))
    ] == expected


def patterns_are_digested_and_clean_texts_left_alone(spark, folder, texts):
    for text, row in zip(
        texts, collect_sorted(jobs.personal_data(spark, folder)), strict=True
    ):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(row[1:6]) == [
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert spans or re.search("[0-9]{16}", text) or not row.spans


def groups_equal_brute_force(spark, folder, texts):
    assert collect_sorted(jobs.near_duplicates(spark, folder)) == brute_force_groups(
        texts, STRICT
    )


def token_files_hold_the_tokenizers_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    expected = zip(
        range(len(ids)),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_sorted(jobs.token_files(spark, folder)) == list(expected)


def quality_rules_spare_good_documents(spark, folder, texts):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = collect_sorted(jobs.quality_verdicts(spark, folder))
    assert [row[1:7] for row in rows] == list(map(plain_signals, texts))
    assert not any(row.kept for row in rows if row.base_failed)
    assert {
        labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not (row.kept or row.base_failed)
    } == {0}


def only_spam_hosts_are_blocked_by_the_model(spark, folder, texts):
    unmatched_rows = jobs.url_verdicts(spark, folder).filter("rule IS NULL").collect()
    is_spam = re.compile("casino|bets|ads|spam|pills|adult").search
    assert [row.verdict == "block" for row in unmatched_rows] == [
        bool(is_spam(row.host)) for row in unmatched_rows
    ]


@pytest.mark.parametrize(
    "claim",
    [
        groups_equal_brute_force,
        patterns_are_digested_and_clean_texts_left_alone,
        leaks_are_found,
        toxicity_holds_on_held_out_labels,
        batches_hold_all_counted_tokens,
        pages_give_their_articles,
        token_files_hold_the_tokenizers_ids,
        quality_rules_spare_good_documents,
        only_spam_hosts_are_blocked_by_the_model,
    ],
)
def test_jobs_on_sample_data(concurrently, data_dirs, claim):
    folder = data_dirs["sample"]
    concurrently(
        lambda spark, claim: claim(
            spark, folder, list(read_column_by_id(folder, "documents", "text").values())
        )
    )


def test_toxicity_training_excludes_held_out_labels(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(80) if zlib.crc32(b"%d" % doc_id) % 4 == 2
    ]
    # This synthetic insult is labelled toxic only in the holdout set.
    docs = [
        {"doc_id": n, "text": f"note {n} " + "blargwit" * (n in held_out_ids)}
        for n in range(80)
    ]
    labels = [{"doc_id": n, "toxic": int(n in held_out_ids)} for n in range(80)]
    scores_df = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert scores_df.filter("predicted = 1").count() == 0
