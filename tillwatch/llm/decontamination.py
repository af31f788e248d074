"""Benchmark contamination detection that tolerates light edits and changes in case or punctuation.

A passage may start at any character of a benchmark item. By the q-gram lemma, a passage of ``m`` characters that
occurs with at most ``k`` edits shares at least ``m - q + 1 - k * q`` q-grams with the text, all on ``k + 1``
neighbouring diagonals. Shared q-grams are therefore counted in a sliding window along overlapping bands of
diagonals, and only passages whose window reaches this threshold are aligned. The filter has no false negatives
(Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All epsilon-Matches over a Given Length", 2006).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.batches import sanitise_text, with_text_fields
from tillwatch.primitives.joins import union_by_name
from tillwatch.primitives.ordered import running
from tillwatch.sources.scratch import materialize, materialize_counted

_LEAKS_SCHEMA = (
    "leaks array<struct<start: bigint, end: bigint, item_id: bigint, edits: int>>"
)
_MAX_HITS_AT_ONCE = 2**20
_MAX_BANDS_PER_BATCH = 2**12


@dataclass(frozen=True)
class LeakTolerance:
    """Matching thresholds for leak detection. Lengths are in characters, after normalising case and punctuation.

    A leak is a match of any ``passage_chars`` consecutive characters of an item, or of an entire shorter item, with
    an edit distance of at most ``edit_percent`` percent of that length. Items shorter than ``min_chars`` must match
    exactly, on word boundaries. A single-word item must match the entire text, since one word appearing in a
    sentence is not evidence of contamination.

    Items are indexed in overlapping sections that start every ``stride`` characters, so each passage is fully
    contained in one. ``gram_chars`` is the q-gram length. These two affect performance only, not which text matches.
    """

    passage_chars: int = 100
    stride: int = 50
    edit_percent: int = 8
    min_chars: int = 32
    gram_chars: int = 9

    def __post_init__(self) -> None:
        if not (
            0 < self.stride <= self.passage_chars
            and 0 < self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "stride and min_chars must lie between 1 and passage_chars"
            )
        if (
            self.shared_grams(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "so many edits can destroy every q-gram of a passage; lower gram_chars"
            )

    @property
    def section_chars(self) -> int:
        """The section length needed to cover ``stride`` passages at consecutive offsets."""
        return self.passage_chars + self.stride - 1

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return length * self.edit_percent // 100

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a passage shares with any match within the allowed edit distance."""
        return length - self.gram_chars + 1 - self.edits(length) * self.gram_chars


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    tolerance: LeakTolerance = LeakTolerance(),
    passages_per_pass: int = 40_000,
) -> DataFrame:
    """Match ``text`` against ``benchmark`` (``item_id``, ``text``) and add ``contaminated`` and ``leaks`` columns.

    Each leak has ``start`` and ``end`` in code points, the ``item_id``, and the ``edits`` of its closest passage.
    Overlapping matches for the same item are merged. A section shared by several items is attributed to the lowest id.

    At most ``passages_per_pass`` sections (see :class:`LeakTolerance`) are broadcast at a time. A benchmark that fits
    needs one scan and no shuffle; a larger one needs a scan per block and a join, and gives the same result.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are not truncated.
    Matching depends only on the text, so null ids and duplicate rows are preserved. Duplicate items count once.
    """
    sections_df, section_count = materialize_counted(
        _split_benchmark_sections(benchmark, tolerance)
    )
    if section_count <= passages_per_pass:
        matches_df = _with_passage_matches(docs_df, sections_df, tolerance)
    else:
        numbered_df = materialize(
            running(
                sections_df,
                order=["section"],
                totals={"number": F.lit(1)},
                inclusive=False,
            )
        )
        starts = range(0, section_count, passages_per_pass)
        block_dfs = [
            numbered_df.filter(
                F.col("number").between(start, start + passages_per_pass - 1)
            )
            for start in starts
        ]
        matches_df = _with_blockwise_matches(docs_df, block_dfs, tolerance)
    return _merge_overlaps(matches_df).withColumn("contaminated", F.size("leaks") > 0)


def _split_benchmark_sections(
    benchmark: DataFrame, tolerance: LeakTolerance
) -> DataFrame:
    def split_item(item: str) -> list[str]:
        max_start = max(len(item) - tolerance.passage_chars, 0)
        starts = range(0, max_start + 1, tolerance.stride) if item else []
        return [item[start : start + tolerance.section_chars] for start in starts]

    def compute_sections(texts: pa.Array) -> list[list]:
        codes, bounds, _ = _normalise_texts(texts)
        normalised_text = codes.tobytes().decode("utf-32-le")
        return [
            [
                split_item(normalised_text[start:end].strip())
                for start, end in pairwise(bounds)
            ]
        ]

    items_df = with_text_fields(
        benchmark, sanitise_text(), "sections array<string>", compute_sections
    )
    sections_df = items_df.select(
        F.col("item_id").cast("bigint"), F.explode("sections").alias("section")
    )
    return sections_df.groupBy("section").agg(F.min("item_id").alias("item_id"))


def _with_passage_matches(
    docs_df: DataFrame, sections_df: DataFrame, tolerance: LeakTolerance
) -> DataFrame:
    columns = sections_df.select("section", "item_id").toArrow().to_pydict()
    rows = list(zip(columns["section"], columns["item_id"]))
    indexes = []
    if passages := {
        section: item_id
        for section, item_id in rows
        if len(section) >= tolerance.min_chars
    }:
        indexes.append(PassageIndex(list(passages), list(passages.values()), tolerance))
    if phrases := {
        section: item_id
        for section, item_id in rows
        if len(section) < tolerance.min_chars
    }:
        indexes.append(PhraseIndex(phrases))
    broadcast_indexes = docs_df.sparkSession.sparkContext.broadcast(indexes)

    def compute_matches(texts: pa.Array) -> list[list]:
        matches_by_index = [index.matches(texts) for index in broadcast_indexes.value]
        return [
            [
                [match for matches in matches_by_index for match in matches[text_id]]
                for text_id in range(len(texts))
            ]
        ]

    return with_text_fields(docs_df, sanitise_text(), _LEAKS_SCHEMA, compute_matches)


def _with_blockwise_matches(
    docs_df: DataFrame, block_dfs: Sequence[DataFrame], tolerance: LeakTolerance
) -> DataFrame:
    digest = F.sha2(sanitise_text(), 256)

    def match_block(block_df: DataFrame) -> DataFrame:
        matched_df = _with_passage_matches(
            docs_df.select("text"), block_df, tolerance
        ).filter(F.size("leaks") > 0)
        return materialize(
            matched_df.select(digest.alias("digest"), "leaks").distinct()
        )

    per_text_df = (
        union_by_name(*map(match_block, block_dfs))
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("leaks")).alias("all"))
    )
    leaks_df = materialize(per_text_df.select(F.struct("digest", "all").alias("leaks")))
    joined_df = docs_df.drop("leaks").join(
        leaks_df, digest == F.col("leaks.digest"), "left"
    )
    return joined_df.withColumn("leaks", F.coalesce("leaks.all", F.array()))


def _merge_overlaps(matches_df: DataFrame) -> DataFrame:
    """Merge each item's overlapping or adjacent matches in a single left-to-right pass."""
    sorted_leaks = F.sort_array(
        F.transform("leaks", lambda leak: F.struct(leak["item_id"], leak.alias("leak")))
    )["leak"]

    def merge_leak(acc, leak):
        previous = F.try_element_at(acc, F.lit(-1))
        can_merge = previous["item_id"].eqNullSafe(leak["item_id"]) & (
            leak["start"] <= previous["end"]
        )
        merged = previous.withField("end", F.greatest(previous["end"], leak["end"]))
        merged = merged.withField("edits", F.least(previous["edits"], leak["edits"]))
        updated_acc = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return F.when(can_merge, updated_acc).otherwise(F.array_append(acc, leak))

    return matches_df.withColumn(
        "leaks",
        F.sort_array(F.aggregate(sorted_leaks, F.slice("leaks", 1, 0), merge_leak)),
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise case and punctuation, and collapse repeated spaces.

    Returns the normalised code points, the text bounds, and each code point's offset in its original text.
    """
    codes, bounds = arrays.code_points(texts.to_pylist())
    codes = arrays.fold_code_points(codes)
    keep_mask = codes != arrays.SPACE
    keep_mask[1:] |= codes[:-1] != arrays.SPACE
    positions = np.flatnonzero(keep_mask)
    normalised_bounds = np.searchsorted(positions, bounds)
    return (
        codes[positions],
        normalised_bounds,
        positions - np.repeat(bounds[:-1], np.diff(normalised_bounds)),
    )


def _iter_band_batches(bands: np.ndarray) -> Iterator[np.ndarray]:
    return (
        bands[..., start : start + _MAX_BANDS_PER_BATCH]
        for start in range(0, bands.shape[-1], _MAX_BANDS_PER_BATCH)
    )


def _merge_adjacent_matches(
    keys: np.ndarray, start: np.ndarray, end: np.ndarray, edits: np.ndarray
) -> list[list[int]]:
    """Merge overlapping or adjacent matches with the same key into ``[key, start, end, min_edits]`` rows."""
    order = np.lexsort((start, keys))
    keys = keys[order]
    start = start[order]
    end = end[order]
    edits = edits[order]
    key_offsets = np.cumsum(np.diff(keys, prepend=-1) != 0) * (end.max(initial=0) + 1)
    prev_max_end = np.maximum.accumulate(np.concatenate([[0], end + key_offsets]))[:-1]
    run_starts = np.flatnonzero(start + key_offsets > prev_max_end)
    runs = (
        keys[run_starts],
        start[run_starts],
        np.maximum.reduceat(end, run_starts),
        np.minimum.reduceat(edits, run_starts),
    )
    return np.stack(runs, axis=1).tolist()


def _hash_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offsets, end offsets and hashes of the words in normalised code points."""
    starts, ends = (
        np.flatnonzero(np.diff(codes != arrays.SPACE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    offsets = arrays.concat_ranges(np.zeros_like(starts), ends - starts).astype(
        np.uint64
    )
    char_hashes = arrays.mix_keys(offsets << 32 | codes[codes != arrays.SPACE])
    return (
        starts,
        ends,
        np.add.reduceat(char_hashes, arrays.bounds_from_sizes(ends - starts)[:-1]),
    )


class PhraseIndex:
    """Exact whole-word index of short normalised items. Hash matches are verified to rule out collisions."""

    def __init__(self, item_ids: dict[str, int | None]):
        self._item_ids = item_ids
        *_, word_hashes = _hash_words(arrays.code_points([" ".join(item_ids)])[0][:-1])
        sizes = np.array([phrase.count(" ") + 1 for phrase in item_ids], np.int64)
        starts = arrays.bounds_from_sizes(sizes)[:-1]
        self._by_size = {
            size: arrays.KeySet(
                arrays.sorted_distinct(
                    arrays.window_hashes(word_hashes, size)[starts[sizes == size]]
                )
            )
            for size in set(sizes.tolist())
        }

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return ``(start, end, item_id, edits)`` for every match in each text. ``edits`` is always 0."""
        codes, bounds, source_offsets = _normalise_texts(texts)
        starts, ends, word_hashes = _hash_words(codes)
        text_ids = arrays.find_run_indices(bounds, starts)
        word_counts = np.diff(np.searchsorted(starts, bounds))
        matches_by_text = [[] for _ in range(len(texts))]
        for size, phrase_hashes in self._by_size.items():
            hits, _ = phrase_hashes.find(arrays.window_hashes(word_hashes, size))
            hits = hits[text_ids[hits] == text_ids[hits + size - 1]]
            if size == 1:
                hits = hits[word_counts[text_ids[hits]] == 1]
            for text_id, start, end in zip(
                text_ids[hits], starts[hits], ends[hits + size - 1]
            ):
                if (
                    phrase := codes[start:end].tobytes().decode("utf-32-le")
                ) in self._item_ids:
                    matches_by_text[text_id].append(
                        (
                            int(source_offsets[start]),
                            int(source_offsets[end - 1]) + 1,
                            self._item_ids[phrase],
                            0,
                        )
                    )
        return matches_by_text


class PassageIndex:
    """Inverted q-gram index of a block of sections. Hash collisions only add candidates and never lose matches."""

    def __init__(
        self,
        sections: Sequence[str],
        item_ids: Sequence[int | None],
        tolerance: LeakTolerance,
    ):
        self._tolerance = tolerance
        self._item_ids = item_ids
        self._max_edits = tolerance.edits(tolerance.passage_chars)
        self._bin_width = self._max_edits + 1
        sizes = np.array([len(section) for section in sections], np.int64)
        self._lengths = np.minimum(sizes, tolerance.passage_chars)
        self._passage_counts = sizes - self._lengths + 1
        width = tolerance.section_chars
        self._letters = (
            np.array(sections, f"U{width}").view(np.uint32).reshape(-1, width)
        )

        cells = arrays.concat_ranges(
            np.arange(len(sections)) * width, sizes - tolerance.gram_chars + 1
        )
        gram_hashes = arrays.window_hashes(self._letters.ravel(), tolerance.gram_chars)[
            cells
        ]
        keys, counts = np.unique(gram_hashes, return_counts=True)
        self._grams = arrays.KeySet(keys)
        self._cell_bounds = arrays.bounds_from_sizes(counts).astype(np.int32)
        self._cells = cells[np.argsort(gram_hashes)].astype(np.int32)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return ``(start, end, item_id, min_edits)`` for every run of matching passages in each text."""
        codes, bounds, source_offsets = _normalise_texts(texts)
        # Pad by more than the maximum edit distance so an alignment cannot span two texts. Each text starts
        # on a bin boundary, so its bands do not depend on the preceding texts.
        pad_sizes = self._bin_width + (-np.diff(bounds, prepend=0)) % self._bin_width
        padded_codes = np.insert(codes, np.repeat(bounds, pad_sizes), 0)
        text_starts = bounds + np.cumsum(pad_sizes)

        matches_by_text = [set() for _ in range(len(texts))]
        for candidates in self._promising_passages(padded_codes):
            sections, start, end, edits = self._align(padded_codes, *candidates)
            text_ids = arrays.find_run_indices(text_starts, (start + end) // 2)
            shift = text_starts[text_ids] - bounds[text_ids]
            text_ends = bounds[text_ids + 1] - 1
            start = source_offsets[np.maximum(start - shift, bounds[text_ids])]
            end = np.minimum(
                source_offsets[np.minimum(end - shift - 1, text_ends)] + 1,
                source_offsets[text_ends],
            )
            for key, run_start, run_end, min_edits in _merge_adjacent_matches(
                text_ids * len(self._item_ids) + sections, start, end, edits
            ):
                text_id, section = divmod(key, len(self._item_ids))
                matches_by_text[text_id].add(
                    (run_start, run_end, self._item_ids[section], min_edits)
                )
        return [list(matches) for matches in matches_by_text]

    def _promising_passages(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the section indices, offsets and first diagonals of passages that meet the q-gram threshold in a band.

        A band is two adjacent bins. Bands below the threshold over a whole section are pruned first, since none of
        their windows can reach it.
        """
        width = self._tolerance.section_chars
        gram_chars = self._tolerance.gram_chars
        bins_per_section = len(codes) + 2 * width
        thresholds = self._tolerance.shared_grams(self._lengths)
        for positions, cells in self._hits(codes):
            sections, offsets = np.divmod(cells.astype(np.int64), width)
            bins = (
                sections * bins_per_section
                + (positions - offsets) // self._bin_width
                + width
            )
            hits = np.sort(bins * width + offsets)
            bins, counts = np.unique(hits // width, return_counts=True)
            counts[:-1] += np.where(np.diff(bins) == 1, counts[1:], 0)
            for bands in _iter_band_batches(
                bins[counts >= thresholds[bins // bins_per_section]]
            ):
                passage_counts = self._passage_counts[bands // bins_per_section]
                bands, offsets = np.repeat(bands, passage_counts), arrays.concat_ranges(
                    np.zeros_like(bands), passage_counts
                )
                sections, local_bins = np.divmod(bands, bins_per_section)
                window_starts = np.stack([bands, bands + 1]) * width + offsets
                window_ends = window_starts + self._lengths[sections] - gram_chars + 1
                hit_counts = (
                    np.searchsorted(hits, window_ends)
                    - np.searchsorted(hits, window_starts)
                ).sum(axis=0)
                passages = np.stack(
                    [sections, offsets, (local_bins - width) * self._bin_width]
                )
                yield from _iter_band_batches(
                    passages[:, hit_counts >= thresholds[sections]]
                )

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and section cells of q-gram hits, in chunks that overlap by the span of a band."""
        positions, gram_ids = self._grams.find(
            arrays.window_hashes(codes, self._tolerance.gram_chars)
        )
        starts = self._cell_bounds[gram_ids]
        counts = self._cell_bounds[gram_ids + 1] - starts
        hit_bounds = arrays.bounds_from_sizes(counts)
        chunk_starts = np.unique(
            arrays.find_run_indices(
                hit_bounds, np.arange(0, hit_bounds[-1], _MAX_HITS_AT_ONCE)
            )
        )
        overlap = self._tolerance.section_chars + 2 * self._bin_width
        for chunk_start, chunk_end in pairwise([*chunk_starts, len(positions)]):
            chunk = slice(
                chunk_start,
                np.searchsorted(positions, positions[chunk_end - 1] + overlap),
            )
            yield np.repeat(positions[chunk], counts[chunk]), self._cells[
                arrays.concat_ranges(starts[chunk], counts[chunk])
            ]

    def _align(
        self,
        codes: np.ndarray,
        sections: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Compute the banded edit distance from whole passages to any substring of the text, vectorised over bands.

        Each DP cell stores ``edits * width + start_diagonal``, so a single minimum tracks both.
        Returns the section indices, starts, ends and edits of the passages within the allowed edit distance.
        """
        width = self._bin_width + 2 * self._max_edits
        band_starts = diagonals + offsets - self._max_edits
        lengths = self._lengths[sections]
        passage_codes = self._letters[
            sections, offsets + np.arange(lengths.max())[:, None]
        ]
        text_codes = codes.take(
            band_starts + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        dp_type = np.min_scalar_type((lengths.max() + width + 1) * width).type
        dp = np.repeat(np.arange(width, dtype=dp_type)[:, None], len(sections), axis=1)
        shifts = [2**power for power in range((width - 1).bit_length())]
        for row in range(lengths.max()):
            next_dp = dp + (
                text_codes[row : row + width] != passage_codes[row]
            ) * dp_type(width)
            np.minimum(next_dp[:-1], dp[1:] + width, out=next_dp[:-1])
            for shift in shifts:
                np.minimum(
                    next_dp[shift:],
                    next_dp[:-shift] + shift * width,
                    out=next_dp[shift:],
                )
            dp = (
                next_dp if row < lengths.min() else np.where(row < lengths, next_dp, dp)
            )
        edits, start_diagonals = np.divmod(dp.min(axis=0), width)
        alignments = np.stack(
            [
                sections,
                band_starts + start_diagonals,
                band_starts + dp.argmin(axis=0) + lengths,
                edits,
            ]
        )
        return alignments[:, edits <= self._tolerance.edits(lengths)]
