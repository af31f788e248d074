"""Helpers for texts stored as flat NumPy arrays. Text ``i`` of a slice spans ``bounds[i]`` to ``bounds[i + 1]``."""

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words: ``distinct`` is the vocabulary and ``indices`` maps each word to its entry."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word only needs processing once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    token_bounds = token_lists.offsets.to_numpy()
    bounds = token_bounds - np.searchsorted(np.flatnonzero(~is_word), token_bounds)
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], bounds)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and the text bounds."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, bounds_from_sizes([len(text) + 1 for text in texts])


def fold_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep digits and replace all other characters with spaces."""
    return _build_fold_table().take(codes)


def bounds_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to bounds (prefix sums starting at 0)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def segmented_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment."""
    return np.diff(bounds_from_sizes(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = bounds_from_sizes(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def extend_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Update each unsigned sequence hash with one more value. Only the high bits are well mixed."""
    return (hashes + values) * hashes.dtype.type(
        _GOLDEN_RATIO_64 >> (64 - 8 * hashes.itemsize)
    )


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` unsigned values."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), values.dtype)
    for offset in range(window_size):
        hashes = extend_hashes(hashes, values[offset : offset + len(hashes)])
    return hashes


def mix_keys(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudo-random permutation (SplitMix64) to 64-bit keys."""
    keys = keys + np.uint64(seed * _GOLDEN_RATIO_64 % 2**64)
    keys = (keys ^ (keys >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    keys = (keys ^ (keys >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return keys ^ (keys >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class KeySet:
    """Sorted distinct hashes for lookups that mostly miss. A prefilter on the high bits rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        prefix_bits = min(max(len(keys).bit_length() + 6, 16), 24)
        self._shift = 8 * keys.itemsize - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``hashes`` that match, and the corresponding indices in ``keys``."""
        positions = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).astype(np.intp))
        )
        candidates = hashes[positions]
        indices = np.minimum(np.searchsorted(self.keys, candidates), len(self.keys) - 1)
        is_match = self.keys[indices] == candidates
        return positions[is_match], indices[is_match]


@cache
def _build_fold_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_upper = np.strings.isupper(characters)
    characters[is_upper] = np.strings.lower(characters[is_upper])
    return np.where(
        np.strings.isalnum(characters), characters.view(np.uint32), np.uint32(SPACE)
    )
