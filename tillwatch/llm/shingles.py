"""Word shingles as sets of 64-bit hashes, and global orderings for prefix filtering."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillwatch.llm import arrays

FREQUENT_SHINGLE_THRESHOLD = 100

_COUNTERS_PER_CHUNK = 2**12
_RANKS_PER_LOG_UNIT = 2048


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    distinct = words.distinct.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        words.indices
    ]
    shingles = arrays.window_hashes(hashes, shingle_size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            yield arrays.sorted_distinct(shingles[start : end - shingle_size + 1])
        else:
            yield arrays.window_hashes(hashes[start:end], max(end - start, 1))


class FrequencySketch:
    """Approximate shingle document frequencies, in ``2 ** bits`` counters indexed by the high bits of the hash."""

    def __init__(self, bits: int):
        self._bits = bits
        self._counters = np.zeros(2**bits, np.int64)
        self._chunks = self._counters.reshape(-1, min(2**bits, _COUNTERS_PER_CHUNK))

    def add(self, shingle_sets: Iterable[np.ndarray]) -> None:
        np.add.at(
            self._counters,
            (np.concatenate(list(shingle_sets)) >> (64 - self._bits)).astype(np.intp),
            1,
        )

    def export(self) -> Iterator[tuple[int, bytes]]:
        """Yield the index and compressed bytes of each non-empty chunk, so tasks can merge chunks in parallel."""
        for index in np.flatnonzero(self._chunks.any(axis=1)).tolist():
            # Transpose into byte planes so the high bytes form long runs of zeros that compress well.
            planes = self._chunks[index].astype("<i8").view(np.uint8).reshape(-1, 8).T
            yield index, pa.compress(planes.tobytes(), "zstd", asbytes=True)

    def merge(self, chunks: Iterable[tuple[int, bytes]]) -> None:
        """Add the counts from chunks exported by another sketch."""
        for index, compressed in chunks:
            planes = np.frombuffer(
                pa.decompress(compressed, self._chunks[index].nbytes, "zstd"), np.uint8
            )
            self._chunks[index] += np.frombuffer(
                planes.reshape(8, -1).T.tobytes(), "<i8"
            )

    def order(self) -> "RarityOrder":
        """Return an ordering of shingles by ascending estimated frequency."""

        def to_ranks(counts: np.ndarray) -> np.ndarray:
            return (
                np.log1p(counts - min_count, dtype=np.float32) * _RANKS_PER_LOG_UNIT
            ).astype(np.uint16)

        min_count = self._counters.min()
        median = np.median(self._chunks[0])
        return RarityOrder(
            np.concatenate(list(map(to_ranks, self._chunks))),
            int(to_ranks(median + FREQUENT_SHINGLE_THRESHOLD)),
        )


@dataclass(frozen=True)
class RarityOrder:
    """Orders shingles by frequency rank, then by hash. Any fixed order is correct; this one is also selective.

    A counter ranked ``crowded_rank`` or higher is an outlier: one of its shingles may occur in very many documents.
    """

    ranks: np.ndarray
    crowded_rank: int

    def prefix(self, shingles: np.ndarray, size: int) -> tuple[np.ndarray, int]:
        """Return the ``size`` rarest of the hash-sorted ``shingles``, and how many rank below ``crowded_rank``."""
        ranks = self.ranks[shingles >> (65 - len(self.ranks).bit_length())]
        prefix_indices = ranks.argsort(kind="stable")[:size]
        return shingles[prefix_indices].view(np.int64), int(
            ranks[prefix_indices].searchsorted(self.crowded_rank)
        )


def sample_shingles(shingles: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Return the ``size`` smallest seeded shingle hashes, truncated to 32 bits. Collisions can only add overlap."""
    return np.partition(arrays.mix_keys(shingles, seed), size - 1)[:size].astype(
        np.int32
    )
