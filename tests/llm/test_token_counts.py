"""Test that the automaton's token counts match greedy longest-match tokenization."""

import base64
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    check_operator_contract,
    generate_prose,
)
from tillwatch.llm.token_counts import PieceCounter, count_tokens
from tillwatch.llm.tokenizing import resolve_vocabulary_path

PIECES = st.sets(st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=25)


def greedy_pieces(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> list[bytes]:
    pieces = []
    while word:
        vocabulary = continuation_pieces if pieces else initial_pieces
        matches = [
            word[:size] for size in range(1, len(word) + 1) if word[:size] in vocabulary
        ]
        if not matches:
            return []
        pieces.append(matches[-1])
        word = word[len(matches[-1]) :]
    return pieces


@settings(max_examples=500, deadline=None, database=None)
@given(
    PIECES,
    PIECES,
    st.lists(st.text("abc", min_size=1, max_size=12).map(str.encode), min_size=10),
)
def test_counts_match_reference_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    counter = PieceCounter(initial_pieces, continuation_pieces)
    assert list(map(counter.count, words)) == [
        len(greedy_pieces(word, initial_pieces, continuation_pieces)) for word in words
    ]


def test_counts_match_reference_for_byte_level_vocabulary(spark):
    path = resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    single_bytes = {bytes([byte]) for byte in range(256)}
    pieces = {
        base64.b64decode(line.split()[0]) for line in path.read_bytes().splitlines()
    }
    initial_pieces = {
        piece[1:] for piece in pieces if piece.startswith(b" ")
    } | single_bytes
    texts = [generate_prose(Random(seed), 100) for seed in range(5)] + [
        " Straße\t語😀\u00a0x \x0b\x1c internationalization\n"
    ]
    words_per_doc = [text.encode().split() for text in texts]
    expected = [
        (
            len(words),
            sum(len(greedy_pieces(word, initial_pieces, pieces)) for word in words),
            0,
        )
        for words in words_per_doc
    ]
    results = collect_sorted(
        count_tokens(make_documents_df(spark, texts), PieceCounter.from_rank_file(path))
    )
    assert [(row.n_words, row.n_tokens, row.n_unknown) for row in results] == expected


def test_handles_edge_case_rows(spark):
    counter = PieceCounter.from_word_pieces(["un", "a", "##a", "##aaab", "##able"])
    results = check_operator_contract(
        spark,
        lambda df: count_tokens(df, counter),
        f"unable unaaa unknown {'a' * 10**6}",
    )
    counts = {
        sample: (row.n_words, row.n_tokens, row.n_unknown)
        for sample, row in results.items()
    }
    assert counts == {
        "null": (0, 0, 0),
        "empty": (0, 0, 0),
        "text": (4, 2 + 4 + 1 + 10**6, 1),
    }
