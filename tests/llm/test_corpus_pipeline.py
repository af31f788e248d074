"""Test that each pipeline stage's output feeds the next. All documents and PII are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_sorted,
    generate_prose,
    table,
    with_clashing_columns,
    write_corpus,
)
from tillwatch.llm.jobs import SCHEMAS

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LONG_TEXT = generate_prose(Random(0), 50_000)
EDGE_CASE_ROWS = [
    (None,) * 5,
    (1, "", "en", "web", 0),
    (2, LONG_TEXT, None, None, None),
    (2, LONG_TEXT, None, None, None),
]
# The doc_ids that each stage should return for EDGE_CASE_ROWS.
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [2, 2],
    "near_duplicates": [1, 2, None],
    "decontamination": [1, 2, 2, None],
    "personal_data": [1, 2, 2, None],
    "packing": [1, 2, 2, None],
}


def test_pipeline_end_to_end(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_prose(rng, 40)
    clean_texts = [generate_prose(rng, 200) for _ in range(200)]
    low_quality_texts = [
        generate_prose(rng, 100).replace(" ", "### ") for _ in range(40)
    ]
    texts_to_drop = [
        "too short",
        clean_texts[0],
        clean_texts[1] + " and so on",
        f"{generate_prose(rng, 80)} {benchmark_text}",
    ]
    pii_prefix = generate_prose(rng, 80)
    texts = [
        *clean_texts,
        *low_quality_texts,
        *texts_to_drop,
        f"{pii_prefix} kim@example.org",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            dict(zip(COLUMNS, (doc_id, text, "en", "web", len(text))))
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id < 200)} for doc_id in range(240)
        ],
        benchmark=[{"item_id": 0, "text": benchmark_text}],
    )
    batches = corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages")

    stage_outputs = [
        collect_sorted(spark.read.parquet(f"{data_dir}/stages/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        [row.text for row in rows[:200]] == clean_texts for rows in stage_outputs
    )
    assert [[row.doc_id for row in rows[200:]] for rows in stage_outputs] == [
        [241, 242, 243, 244],
        [243, 244],
        [244],
        [244],
    ]
    assert stage_outputs[-1][-1] == (
        244,
        f"{pii_prefix} [EMAIL]",
        "en",
        "web",
        len(pii_prefix) + 8,
    )
    assert [
        row.doc_id for row in collect_sorted(batches.filter("batch_id IS NOT NULL"))
    ] == [*range(200), 244]


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    concurrently, tmp_path, name, is_empty
):
    data_dir = write_corpus(tmp_path)

    def check(spark, name, is_empty):
        docs = table(spark, SCHEMAS["documents"], [] if is_empty else EDGE_CASE_ROWS)
        docs = with_clashing_columns(
            docs, "kept", "contaminated", "leaks", "n_tokens", "n_spans", "component_id"
        )
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
        if name == "packing":
            result = result.filter("piece = 0")
        else:
            assert result.dtypes == docs.dtypes[:5]
        assert [row.doc_id for row in collect_sorted(result)] == (
            [] if is_empty else EXPECTED_IDS_BY_STAGE[name]
        )

    concurrently(check)
