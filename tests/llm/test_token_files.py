"""Test that token IDs round-trip losslessly and that corruption is detected. All text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    generate_prose,
    table,
    with_clashing_columns,
)
from tillwatch.llm import range_coder, tokenizing
from tillwatch.llm.token_files import (
    CorruptTokensError,
    read_tokens,
    unpack_block,
    write_tokens,
)
from tillwatch.llm.tokenizing import TextEncoder, resolve_vocabulary_path

RANDOM = np.random.default_rng(0)
EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\x85\xa0'sSΣİ~¤.,\u0301",
    "Word.",
    "J\u030c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(
        resolve_vocabulary_path("word_bpe_49k.json"),
        drops_white_space=True,
        folds_words=True,
    )


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "ids, vocabulary",
    [
        *(
            (RANDOM.integers(0, 50_000, size), 50_000)
            for size in (1, 2, 511, 513, 300_001)
        ),
        (np.zeros(70_000, int), 1),
        (np.append(np.full(70_000, 7), 2**19 - 1), 2**19),
        (np.minimum(RANDOM.zipf(1.3, 300_000), 999), 1000),
        (RANDOM.integers(0, 3, 100_000), 3),
    ],
)
def test_range_coder_is_lossless(ids, vocabulary):
    assert np.array_equal(
        range_coder.decode(range_coder.encode(ids, vocabulary), len(ids), vocabulary),
        ids,
    )


def test_compression_rate_for_each_context_order():
    def bits_per_token(ids) -> float:
        return 8 * len(range_coder.encode(np.array(ids), 50_000)) / len(ids)

    order1_ids = [0]
    order2_ids = [0, 1]
    transitions = RANDOM.integers(0, 32, (32, 32))
    for is_noise, random_id in zip(
        RANDOM.random(200_000) < 0.1, RANDOM.integers(0, 32, 200_000)
    ):
        order1_ids.append(random_id if is_noise else (order1_ids[-1] + 1) % 32)
        order2_ids.append(
            random_id if is_noise else transitions[order2_ids[-2], order2_ids[-1]]
        )
    assert bits_per_token(RANDOM.integers(0, 32, 200_000)) < 5.4
    assert bits_per_token(order1_ids) < 1.4 and bits_per_token(order2_ids) < 1.4


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        )
    )
)
def test_word_cache_preserves_token_ids(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(["Skipped.", *texts])[1:])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_full_cache_preserves_token_ids(monkeypatch, encoder, plain_ids):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 3000)
    small_cache_encoder = TextEncoder(encoder.definition, drops_white_space=True)
    for text in (generate_prose(Random(seed), 60) for seed in range(8)):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == plain_ids(
            text
        )


def test_byte_level_tokenizer_preserves_whitespace():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces\n and é"
    ids, _ = TextEncoder.from_file(path).encode(pa.array([text]))
    assert Tokenizer.from_file(str(path)).decode(ids.tolist()) == text


def test_documents_round_trip_in_order_with_edge_case_rows(
    spark, tmp_path, encoder, plain_ids
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, generate_prose(Random(0), 100_000)),
    ]
    rows += [(i, generate_prose(Random(i), i)) for i in range(3, 60)]
    docs_df = with_clashing_columns(
        table(spark, "doc_id bigint, text string", rows[::-1]), "tie", "origin", "start"
    )
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        write_tokens(docs_df, str(tmp_path), encoder, end_id=2, block_ids=500)
    finally:
        spark.conf.unset(config_key)

    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    start = 0
    for (doc_id, text), row in zip(rows, stored_rows, strict=True):
        ids = [*plain_ids(text), 2]
        assert (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) == (
            doc_id,
            start,
            len(ids),
            ids,
        )
        start += len(ids)
    blocks = pq.read_table(tmp_path / "blocks")
    assert blocks.num_rows > len(blocks["shard"].unique()) > 1


def test_empty_dataset_round_trips_and_cannot_be_overwritten(spark, tmp_path, encoder):
    write_tokens(make_documents_df(spark, []), str(tmp_path), encoder, end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_documents_df(spark, ["text"]), str(tmp_path), encoder, end_id=2
        )


def test_detects_corruption(spark, tmp_path, encoder):
    write_tokens(
        make_documents_df(spark, ["some words"]), str(tmp_path), encoder, end_id=2
    )
    blocks = pq.read_table(tmp_path / "blocks")
    block = blocks["block"][0].as_py()
    # Corrupt the block at every byte offset, once by flipping a bit and once by truncating it.
    for offset in range(len(block)):
        for corrupted_block in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptTokensError):
                unpack_block(corrupted_block)
    pq.write_table(blocks, tmp_path / "blocks" / "stray.parquet")
    with pytest.raises(CorruptTokensError, match="manifest"):
        read_tokens(spark, str(tmp_path))
