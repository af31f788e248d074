"""Greedy WordPiece token counts in linear time, without materialising the tokens.

Longest-match-first tokenization backtracks whenever a longer piece fails to match. Here every node of the vocabulary
trie stores the precomputed result of backtracking: the number of pieces to pop, and a failure link to resume from.
Each byte is then read once (Song et al., "Fast WordPiece Tokenization", 2021).
"""

import base64
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm import arrays
from tillwatch.llm.batches import sanitise_text, with_text_fields

_WORD_START, _WORD_INSIDE, _NOWHERE = 0, 1, -1
_COUNTS_SCHEMA = "n_words bigint, n_tokens bigint, n_unknown bigint"
_MAX_BATCH_BYTES = 8 * 2**20


class PieceCounter:
    """A trie with failure links over word-initial and continuation pieces, given as UTF-8 bytes."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        self._edges: dict[int, int] = {}
        depths, terminal_nodes = [0, 0], set()
        for root, vocabulary in (
            (_WORD_START, initial_pieces),
            (_WORD_INSIDE, continuation_pieces),
        ):
            for piece in vocabulary:
                node = root
                for depth, byte in enumerate(piece, 1):
                    node = self._edges.setdefault(node << 8 | byte, len(depths))
                    if node == len(depths):
                        depths.append(depth)
                terminal_nodes.add(node)

        self._failure = [_NOWHERE] * len(depths)
        self._pops = [0] * len(depths)
        for edge, node in sorted(self._edges.items(), key=lambda item: depths[item[1]]):
            link = (
                (_WORD_INSIDE, 1)
                if node in terminal_nodes
                else self._back_up(*divmod(edge, 256))
            )
            self._failure[node], self._pops[node] = link

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], marker: str = "##"
    ) -> "PieceCounter":
        """Build a counter from a WordPiece vocabulary whose continuation pieces begin with ``marker``."""
        pieces = list(pieces)
        continuation_pieces = [
            piece.removeprefix(marker).encode()
            for piece in pieces
            if piece.startswith(marker)
        ]
        return cls(
            [piece.encode() for piece in pieces if not piece.startswith(marker)],
            continuation_pieces,
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "PieceCounter":
        """Load a byte-level ``.tiktoken`` file, whose word-initial pieces begin with a space. No word is unknown."""
        pieces = [
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        ]
        single_bytes = [bytes([byte]) for byte in range(256)]
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith(b" ")]
        return cls(
            initial_pieces + single_bytes,
            [piece for piece in pieces if not piece.startswith(b" ")] + single_bytes,
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word's greedy tokenization, or 0 if it cannot be tokenized."""
        get_child = self._edges.get
        failure = self._failure
        pops = self._pops
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                node, n_pieces = failure[node], n_pieces + pops[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _WORD_INSIDE:
            node, n_pieces = failure[node], n_pieces + pops[node]
        return n_pieces if node == _WORD_INSIDE else 0

    def _back_up(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute a non-terminal node's failure link and pops: follow its parent's links until ``byte`` matches."""
        node = self._failure[parent]
        pops = self._pops[parent]
        while node != _NOWHERE and node << 8 | byte not in self._edges:
            node, pops = self._failure[node], pops + self._pops[node]
        return self._edges.get(node << 8 | byte, _NOWHERE), pops


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns for ``text``, splitting words on ASCII whitespace.

    A word that cannot be tokenized is unknown and counts as one token. Null and empty texts count 0, and long texts
    and words are never truncated. This is a single scan with no shuffle and depends only on ``text``, so null ids,
    duplicate rows and empty tables pass through.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        words = arrays.split_words(texts)
        distinct = words.distinct.cast(pa.large_binary()).to_pylist()
        piece_counts = np.fromiter(
            map(broadcast_counter.value.count, distinct), np.int64, len(distinct)
        )[words.indices]
        n_unknown = arrays.segmented_sum(piece_counts == 0, words.bounds)
        return [
            np.diff(words.bounds),
            arrays.segmented_sum(piece_counts, words.bounds) + n_unknown,
            n_unknown,
        ]

    return with_text_fields(
        docs, sanitise_text(), _COUNTS_SCHEMA, compute_counts, _MAX_BATCH_BYTES
    )
