"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a line into segments: single non-entity tokens, which score 0, and entities of up to ``MAX_TOKENS``
tokens. An entity's score is the sum of its segment-level feature weights for its kind, plus a transition weight if it
directly follows another entity. Dynamic programming over all segmentations predicts boundaries and kinds jointly.
"""

import heapq
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import attrgetter
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm import arrays
from tillwatch.llm.pii.patterns import KINDS, Span
from tillwatch.llm.pii.segments import MAX_TOKENS, Lattice

logger = logging.getLogger(__name__)

Example = tuple[str, Sequence[Span]]

_IMPOSSIBLE_SCORE = -1e4
_LINES_PER_STEP = 64
_LEARNING_RATE = 0.5
_ENTITY_COST = 4.0
_ROUNDING_TOLERANCE = 1e-3
_SEGMENTS_PER_BATCH = 2**15


class Segment(NamedTuple):
    """An entity covering tokens ``first`` to ``end`` (exclusive). ``kind`` is an index into ``KINDS``."""

    first: int
    end: int
    kind: int


@dataclass(frozen=True)
class SpanTagger:
    """A semi-CRF tagger with per-kind weights for features that were frequent or occurred in an entity in training.

    All other features map to a final row of zeros.
    """

    features: arrays.KeySet
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int) -> "SpanTagger":
        """Maximise the conditional likelihood with AdaGrad. Warn with a count of spans that match no candidate."""
        examples = sorted(
            examples, key=lambda example: (example[0].count(" "), example[0][::-1])
        )
        batches = [
            _TrainingBatch(examples[i : i + _LINES_PER_STEP])
            for i in range(0, len(examples), _LINES_PER_STEP)
        ]
        if n_ignored := sum(batch.ignored_spans for batch in batches):
            reason = f"they have over {MAX_TOKENS} tokens, or do not start and end with a token"
            logger.warning("%d annotated spans cannot be learnt: %s", n_ignored, reason)
        keys, counts = np.unique(
            np.concatenate([np.empty(0, np.uint64), *(b.keys for b in batches)]),
            return_counts=True,
        )
        selected_keys = np.concatenate(
            [keys[counts > 2], *(batch.gold_keys for batch in batches)]
        )
        features = arrays.KeySet(arrays.sorted_distinct(selected_keys))
        tagger = cls(
            features,
            np.zeros((len(features) + 1, len(KINDS)), np.float32),
            np.zeros((len(KINDS),) * 2),
        )

        weight_sq_grads = np.full_like(tagger.weights, 0.1)
        transition_sq_grads = np.full_like(tagger.transitions, 10.0)
        for epoch in range(epochs):
            for batch in Random(epoch).sample(batches, len(batches)):
                rows = tagger._rows(batch.keys)
                weight_grad, transition_grad = batch.gradient(
                    tagger.weights[rows], tagger.transitions
                )
                rows, weight_grad = (
                    rows[rows < len(features)],
                    weight_grad[rows < len(features)],
                )
                weight_sq_grads[rows] += weight_grad**2
                transition_sq_grads += transition_grad**2
                tagger.weights[rows] -= (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[rows])
                )
                tagger.transitions[:] -= (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
                )
        return tagger

    def tag(self, lines: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring labelling of each line."""
        lattice, scored_segments = Lattice(lines), []
        # Removing an entity loses at most two transitions, so an entity scoring below this bound is never optimal.
        min_score = -2 * max(self.transitions.max(), 0)
        for first, size in lattice.candidates(
            lattice.words[self._best_scores(lattice) > min_score - _ROUNDING_TOLERANCE]
        ):
            scores = self._summed(lattice.features(first, size)) - _ENTITY_COST
            rows, kinds = np.nonzero(scores > min_score)
            segments = map(
                Segment,
                first[rows].tolist(),
                (first + size)[rows].tolist(),
                kinds.tolist(),
            )
            scored_segments += zip(segments, scores[rows, kinds].tolist())

        spans = [[] for _ in lines]
        for first, end, kind in viterbi_decode(scored_segments, self.transitions):
            span = Span(
                KINDS[kind], int(lattice.start[first]), int(lattice.end[end - 1])
            )
            spans[arrays.find_run_indices(lattice.firsts, first)].append(span)
        return spans

    def _best_scores(self, lattice: Lattice) -> np.ndarray:
        """Return the maximum score of any entity starting at each token. Duplicate shapes are scored once."""
        scores = self._best_shapes(lattice, lattice.words, MAX_TOKENS)
        scores += self._summed(lattice.word_features(lattice.words))
        return scores.max(axis=1) - _ENTITY_COST

    def _best_shapes(
        self, lattice: Lattice, firsts: np.ndarray, max_size: int
    ) -> np.ndarray:
        """Return the maximum shape score per start token and kind, over segments of up to ``max_size`` tokens.

        Deduplicates again at each size because shorter shapes repeat more often.
        """
        if max_size == 0:
            return np.full((len(firsts), len(KINDS)), -np.inf, np.float32)
        representatives, group_ids = lattice.alike(firsts, max_size)
        best = self._best_shapes(lattice, representatives, max_size - 1)
        valid_rows = np.flatnonzero(lattice.fits(representatives, max_size))
        for offset in range(0, len(valid_rows), _SEGMENTS_PER_BATCH):
            rows = valid_rows[offset : offset + _SEGMENTS_PER_BATCH]
            scores = self._summed(
                lattice.shape_features(
                    representatives[rows], np.full(len(rows), max_size)
                )
            )
            best[rows] = np.maximum(best[rows], scores)
        return best.take(group_ids, axis=0)

    def _summed(self, hashes: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(rows, axis=0) for rows in self._rows(hashes.T))

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        # Most lookups are hits, for which a hash table is faster than the key set's binary search.
        rows = pc.index_in(hashes.ravel(), pa.array(self.features.keys)).fill_null(
            len(self.features)
        )
        return rows.to_numpy().reshape(hashes.shape)


class _Path(NamedTuple):
    total: float
    last: Segment | None
    before: "_Path | None"


def viterbi_decode(
    scored_segments: Iterable[tuple[Segment, float]], transitions: np.ndarray
) -> list[Segment]:
    """Return the highest-scoring segment sequence. ``scored_segments`` must be sorted by first token."""
    best_path = _Path(0.0, None, None)
    paths_by_end = defaultdict(list)
    end_heap = []
    by_total = attrgetter("total")
    for segment, score in scored_segments:
        while end_heap and end_heap[0] < segment.first:
            best_path = max(
                [best_path, *paths_by_end.pop(heapq.heappop(end_heap), ())],
                key=by_total,
            )
        candidates = [_Path(best_path.total + score, segment, best_path)]
        for adjacent_path in paths_by_end.get(segment.first, ()):
            total = (
                adjacent_path.total
                + transitions[adjacent_path.last.kind, segment.kind]
                + score
            )
            candidates.append(_Path(total, segment, adjacent_path))
        paths_by_end[segment.end].append(max(candidates, key=by_total))
        heapq.heappush(end_heap, segment.end)

    path, segments = (
        max(
            [best_path, *(path for paths in paths_by_end.values() for path in paths)],
            key=by_total,
        ),
        [],
    )
    while path.last:
        segments.append(path.last)
        path = path.before
    return segments[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute entity marginal probabilities and expected transition counts with the forward-backward algorithm.

    ``scores`` is indexed by (first token, size - 1, line, kind). Shorter lines are padded with non-entity tokens,
    which score 0 and so do not affect the result.
    """
    n_tokens, max_size, n_lines, n_kinds = scores.shape
    # The state is the kind of the segment just ended. The last is the non-entity state, whose transitions score 0.
    padded_transitions = np.pad(transitions, (0, 1))
    forward = np.full(
        (n_tokens + max_size + 1, n_lines, n_kinds + 1), _IMPOSSIBLE_SCORE
    )
    forward[0, :, n_kinds] = 0
    incoming = np.empty((n_tokens, n_lines, n_kinds + 1))
    for token in range(n_tokens):
        incoming[token] = _log_matmul(forward[token], padded_transitions)
        end_scores = forward[token + 1 : token + max_size + 1, :, :n_kinds]
        np.logaddexp(
            end_scores, incoming[token, :, :n_kinds] + scores[token], out=end_scores
        )
        forward[token + 1, :, n_kinds] = incoming[token, :, n_kinds]

    backward = np.zeros_like(forward)
    outgoing = np.empty_like(incoming)
    suffix_scores = np.empty_like(scores)
    for token in reversed(range(n_tokens)):
        suffix_scores[token] = (
            scores[token] + backward[token + 1 : token + max_size + 1, :, :n_kinds]
        )
        outgoing[token, :, :n_kinds] = np.logaddexp.reduce(suffix_scores[token])
        outgoing[token, :, n_kinds] = backward[token + 1, :, n_kinds]
        backward[token] = _log_matmul(outgoing[token], padded_transitions.T)

    log_z = backward[0, :, n_kinds, None]
    entity_probs = np.exp(incoming[:, None, :, :n_kinds] + suffix_scores - log_z)
    transition_probs = np.exp(
        forward[:n_tokens, :, :n_kinds, None]
        + transitions
        + (outgoing[..., :n_kinds] - log_z)[:, :, None]
    )
    return entity_probs, transition_probs.sum(axis=(0, 1))


def _log_matmul(log_rows: np.ndarray, log_matrix: np.ndarray) -> np.ndarray:
    row_max = log_rows.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(log_rows - row_max) @ np.exp(log_matrix))


class _TrainingBatch:
    """Candidate segments for a mini-batch of training lines.

    ``keys`` holds their distinct feature hashes, and ``gold_keys`` the feature hashes of the annotated entities.
    """

    def __init__(self, examples: Sequence[Example]):
        lattice = Lattice([text for text, _ in examples])
        first, size = map(np.concatenate, zip(*lattice.candidates(lattice.words)))
        line_ids = arrays.find_run_indices(lattice.firsts, first)
        hashes = lattice.features(first, size)
        self.keys, inverse = np.unique(hashes, return_inverse=True)
        self._features = inverse.reshape(hashes.shape).astype(np.int32)
        self._cells = first - lattice.firsts[line_ids], size - 1, line_ids
        self._shape = (
            (lattice.ends - lattice.firsts).max(),
            MAX_TOKENS,
            len(examples),
            len(KINDS),
        )

        labels = {
            (line_id, *span[1:]): span.kind
            for line_id, (_, spans) in enumerate(examples)
            for span in spans
        }
        positions = enumerate(
            zip(
                line_ids.tolist(),
                lattice.start[first].tolist(),
                lattice.end[first + size - 1].tolist(),
            )
        )
        gold = [
            (row, KINDS.index(labels[position]))
            for row, position in positions
            if position in labels
        ]
        self.ignored_spans = len(labels) - len(gold)
        rows, kinds = self._gold = tuple(np.array(gold, np.intp).reshape(-1, 2).T)
        is_adjacent = (first + size)[rows[:-1]] == first[rows[1:]]
        self._gold_transitions = kinds[:-1][is_adjacent], kinds[1:][is_adjacent]
        self.gold_keys = hashes[rows].ravel()

    def gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (expected minus observed counts) for ``keys`` by kind and for the transitions."""
        scores = np.full(self._shape, _IMPOSSIBLE_SCORE)
        scores[self._cells] = weights[self._features].sum(axis=1) - _ENTITY_COST
        entity_probs, transition_grad = compute_marginals(scores, transitions)
        errors = entity_probs[self._cells]
        errors[self._gold] -= 1
        np.subtract.at(transition_grad, self._gold_transitions, 1)
        feature_errors = np.repeat(errors.T, self._features.shape[1], axis=1)
        weight_grad = [
            np.bincount(self._features.ravel(), kind_errors, len(self.keys))
            for kind_errors in feature_errors
        ]
        return np.stack(weight_grad, axis=1), transition_grad
