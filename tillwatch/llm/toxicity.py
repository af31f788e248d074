"""Toxicity scoring with multiple-instance learning: sentences are scored, but only documents are labelled.

A sentence's evidence is the sum of the non-negative weights of its word stems and bigrams. A logistic link, shifted
so that zero evidence gives zero probability, converts it to the probability that the sentence is toxic. The document
score is a leaky noisy-OR: a document is toxic if any sentence is, or through an unobserved cause. An insult therefore
has the same effect regardless of document length, and clean text never accumulates into a toxic score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm import arrays
from tillwatch.llm.batches import iter_slices, sanitise_text, with_text_fields
from tillwatch.llm.labelled import consensus_labels, sample_labelled_texts

_SCORES_SCHEMA = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)
_STEM_LENGTHS = range(3, 17)
_SENTENCE_BIAS = -2.0
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LIFT = 4.0
_MAX_FEATURES = 50_000
_STEP_SIZE = 0.1
_NEGLIGIBLE_WEIGHT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features, their weights, and the leak (the baseline hazard of a document with no features)."""

    features: arrays.KeySet
    weights: np.ndarray
    leak: float

    def score(
        self, texts: pa.Array, sentence_threshold: float
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's toxicity score and its sentences that score at or above the threshold."""
        sentences = _Sentences(texts)
        sentence_ids, feature_ids = sentences.occurrences(self.features)
        hazards = _hazard(
            np.bincount(sentence_ids, self.weights[feature_ids], len(sentences.text))
        )
        probabilities = -np.expm1(-hazards)
        offending = [[] for _ in range(len(texts))]
        for sentence_id in np.flatnonzero(
            (probabilities >= sentence_threshold) & (probabilities > 0)
        ):
            offending[sentences.text[sentence_id]].append(
                (*sentences.span(sentence_id), probabilities[sentence_id])
            )
        return (
            -np.expm1(-self.leak - np.bincount(sentences.text, hazards, len(texts))),
            offending,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 * 2**20,
    l1_penalty: float = 2.0,
    l2_penalty: float = 1.0,
    iterations: int = 400,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Training uses a hash sample of untruncated labelled texts, capped at ``max_documents`` and ``max_bytes`` in total.
    Duplicates count once. Null ids, null labels and conflicting labels are excluded. Without toxic examples, the model
    scores everything near 0.

    ``l1_penalty`` is divided by each feature's significance, so that rare words do not overfit the few documents
    they occur in. ``l2_penalty`` spreads weight across insults that usually co-occur, so that each is still
    recognised on its own.
    """
    texts, is_toxic = sample_labelled_texts(
        docs, consensus_labels(labels, "toxic"), max_documents, max_bytes
    )
    return _fit(texts, is_toxic, l1_penalty, l2_penalty, iterations)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``offending`` spans (code points, end exclusive).

    This is a single scan with no shuffle. Null and empty texts get the model's lowest score and no spans; long texts
    are never truncated. Scores depend only on ``text``, so null ids, duplicate rows and empty tables pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_fields(
        docs,
        sanitise_text(),
        _SCORES_SCHEMA,
        lambda texts: broadcast_model.value.score(texts, sentence_threshold),
    )


class _Sentences:
    """The sentences in a batch of texts, split at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace."""

    def __init__(self, texts: pa.Array):
        codes, self._bounds = arrays.code_points(texts.to_pylist())
        self._letters = arrays.fold_code_points(codes)
        edges = np.flatnonzero(np.diff(self._letters != arrays.SPACE, prepend=False))
        self._word_starts = edges[::2]
        self._word_sizes = edges[1::2] - edges[::2]

        is_end, prev = codes == ord("\n"), codes[:-1]
        is_end[1:] |= (codes[1:] <= arrays.SPACE) & (
            (prev == ord(".")) | (prev == ord("!")) | (prev == ord("?"))
        )
        self._ends = np.flatnonzero(is_end)
        self._word_bounds = np.searchsorted(
            self._word_starts, np.concatenate([[0], self._ends])
        )
        self._sentence_of_word = np.repeat(
            np.arange(len(self._ends)), np.diff(self._word_bounds)
        )
        self.text = arrays.find_run_indices(self._bounds, self._ends)

    def span(self, sentence_id: int) -> tuple[int, int]:
        """Return the offsets of a sentence's first word and its end, relative to its text."""
        text_start = self._bounds[self.text[sentence_id]]
        return (
            self._word_starts[self._word_bounds[sentence_id]] - text_start,
            self._ends[sentence_id] - text_start,
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of sentence indices and feature hashes. A word's last stem includes its trailing space."""
        sentence_ids = self._sentence_of_word
        word_ids = np.arange(len(self._word_starts))
        hashes = np.zeros(len(word_ids), np.uint64)
        for size in range(1, _STEM_LENGTHS.stop):
            word_ids = word_ids[self._word_sizes[word_ids] + 1 >= size]
            hashes[word_ids] = stems = arrays.extend_hashes(
                hashes[word_ids], self._letters[self._word_starts[word_ids] + size - 1]
            )
            if size in _STEM_LENGTHS:
                yield sentence_ids[word_ids], stems
        same_sentence = sentence_ids[1:] == sentence_ids[:-1]
        yield sentence_ids[1:][same_sentence], arrays.extend_hashes(
            arrays.mix_keys(hashes[:-1]), hashes[1:]
        )[same_sentence]

    def occurrences(self, vocabulary: arrays.KeySet) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for the features in ``vocabulary``."""
        pairs, stride = [], max(len(vocabulary), 1)
        for sentence_ids, hashes in self.features():
            positions, feature_ids = vocabulary.find(hashes)
            pairs.append(sentence_ids[positions] * stride + feature_ids)
        return np.divmod(arrays.sorted_distinct(np.concatenate(pairs)), stride)


class _SentenceFeatures(NamedTuple):
    """Sparse (``sentence``, ``feature``) index pairs, and the ``text`` index of each sentence that has a feature."""

    sentence: np.ndarray
    feature: np.ndarray
    text: np.ndarray


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that a sentence is clean. These values are additive under noisy-OR."""
    return np.logaddexp(0, _SENTENCE_BIAS + evidence) - np.logaddexp(0, _SENTENCE_BIAS)


def _fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    l1_penalty: float,
    l2_penalty: float,
    iterations: int,
) -> ToxicityModel:
    """Maximise the penalised likelihood of the document labels by multiplicative updates.

    Each update uses the ratio of the gradient's positive part (from toxic documents not yet explained) to its
    negative part (from clean documents and the penalties). This favours features that explain many documents.
    """
    if not is_toxic.any():
        return ToxicityModel(arrays.KeySet(np.empty(0, np.uint64)), np.empty(0), 0.0)
    features, significance = _select_toxic_features(
        texts.filter(is_toxic), texts.filter(~is_toxic)
    )
    bags = _extract_sentence_features(texts, features)
    weights = np.full(len(features), _NEGLIGIBLE_WEIGHT)
    leak = is_toxic.mean()
    for _ in range(iterations):
        evidence = np.bincount(bags.sentence, weights[bags.feature], len(bags.text))
        slopes = 1 / (1 + np.exp(-_SENTENCE_BIAS - evidence))
        hazards = leak + np.bincount(bags.text, _hazard(evidence), len(texts))
        toxic_grad = is_toxic * np.exp(-hazards) / -np.expm1(-hazards)
        pos_grad, neg_grad = (
            np.bincount(
                bags.feature,
                (slopes * doc_grad[bags.text])[bags.sentence],
                len(features),
            )
            for doc_grad in (toxic_grad, ~is_toxic)
        )
        weights *= (
            np.clip(
                pos_grad
                / (neg_grad + l1_penalty / significance + l2_penalty * weights),
                0.01,
                100,
            )
            ** _STEP_SIZE
        )
        leak = (leak * toxic_grad.sum() + 0.5) / ((~is_toxic).sum() + 1)
    is_active = weights > _NEGLIGIBLE_WEIGHT
    return ToxicityModel(
        arrays.KeySet(features.keys[is_active]), weights[is_active], float(leak)
    )


def _select_toxic_features(
    toxic_texts: pa.Array, clean_texts: pa.Array
) -> tuple[arrays.KeySet, np.ndarray]:
    """Return the features that recur in toxic texts and have high lift over clean texts, with their significance."""
    candidates = np.empty(0, np.uint64)
    for batch in iter_slices(toxic_texts):
        candidates = arrays.sorted_distinct(
            np.concatenate(
                [candidates, *(hashes for _, hashes in _Sentences(batch).features())]
            )
        )
    toxic_counts = _compute_document_frequencies(toxic_texts, arrays.KeySet(candidates))
    has_min_support = toxic_counts >= _MIN_TOXIC_DOCUMENTS
    candidates = candidates[has_min_support]
    toxic_counts = toxic_counts[has_min_support]
    clean_counts = _compute_document_frequencies(clean_texts, arrays.KeySet(candidates))
    lift = (
        toxic_counts
        / len(toxic_texts)
        / ((clean_counts + 0.5) / (len(clean_texts) + 1))
    )
    selected = np.argsort(-lift, kind="stable")[:_MAX_FEATURES]
    selected = np.sort(selected[lift[selected] >= _MIN_LIFT])
    toxic_rate = len(toxic_texts) / (len(toxic_texts) + len(clean_texts))
    return arrays.KeySet(candidates[selected]), _log_likelihood_ratio(
        toxic_counts[selected], clean_counts[selected], toxic_rate
    )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each feature's toxic rate against the overall ``toxic_rate``."""
    total_counts = toxic_counts + clean_counts
    cells = (toxic_counts, total_counts * toxic_rate), (
        clean_counts,
        total_counts * (1 - toxic_rate),
    )
    return sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in cells
    )


def _compute_document_frequencies(
    texts: pa.Array, features: arrays.KeySet
) -> np.ndarray:
    counts = np.zeros(len(features), np.int64)
    for batch in iter_slices(texts):
        sentences = _Sentences(batch)
        sentence_ids, feature_ids = sentences.occurrences(features)
        pairs = arrays.sorted_distinct(
            feature_ids * len(batch) + sentences.text[sentence_ids]
        )
        counts += np.bincount(pairs // len(batch), minlength=len(features))
    return counts


def _extract_sentence_features(
    texts: pa.Array, features: arrays.KeySet
) -> _SentenceFeatures:
    parts, sentence_offset, text_offset = [], 0, 0
    for batch in iter_slices(texts):
        sentences = _Sentences(batch)
        sentence_ids, feature_ids = sentences.occurrences(features)
        sentence_ids, dense_ids = np.unique(sentence_ids, return_inverse=True)
        parts.append(
            (
                dense_ids + sentence_offset,
                feature_ids,
                sentences.text[sentence_ids] + text_offset,
            )
        )
        sentence_offset += len(sentence_ids)
        text_offset += len(batch)
    return _SentenceFeatures(*map(np.concatenate, zip(*parts)))
