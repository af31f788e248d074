"""Detect and redact personally identifiable information (PII).

Fixed patterns match well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers.
A semi-Markov conditional random field detects what they miss: obfuscated or national formats, adjacent values with
no separator, and names, street addresses, birth dates, bank accounts and national ids.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.batches import sanitise_text, with_text_fields
from tillwatch.llm.labelled import hash_sample
from tillwatch.llm.pii.patterns import KINDS, Span, find_pattern_spans
from tillwatch.llm.pii.semi_crf import SpanTagger

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def fit_tagger(
    examples: DataFrame, max_examples: int = 6000, max_chars: int = 400, epochs: int = 4
) -> SpanTagger:
    """Train a tagger on lines of ``text`` and their ``spans``, either hand-annotated or from ``examples.weak_examples``.

    Training uses a hash sample of at most ``max_examples`` lines of up to ``max_chars``. Null spans are treated as
    empty. A warning reports how many sampled spans cannot be learnt because they are too long or split a token.
    """
    lines = examples.select(
        sanitise_text().alias("text"),
        F.coalesce(F.col("spans").cast(SPANS_TYPE), F.array()).alias("spans"),
    )
    sample = hash_sample(
        lines.filter(F.length("text") <= max_chars), max_examples
    ).collect()
    return SpanTagger.fit(
        [(text, [Span(*span) for span in spans]) for text, spans in sample], epochs
    )


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``base_spans`` (pattern matches in ``text``) and ``spans`` (pattern matches plus tagger predictions).

    Offsets are in code points, end exclusive, and spans are sorted by kind, then start. Predictions fully covered
    by pattern matches are dropped. Null and empty texts have no spans, and long texts are not truncated. Runs in a
    single scan without a shuffle and depends only on ``text``, so null ids, duplicate rows and empty tables pass
    through.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    schema = f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return with_text_fields(
        docs,
        sanitise_text(),
        schema,
        lambda texts: _detect_spans(texts, broadcast_tagger.value),
    )


def redact_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder, but all count towards ``n_spans``. Null text stays null.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: pa.Array) -> list[list]:
        _, spans = _detect_spans(texts.fill_null(""), broadcast_tagger.value)
        redacted = [
            text and _redact_text(text, doc_spans)
            for text, doc_spans in zip(texts.to_pylist(), spans)
        ]
        return [redacted, list(map(len, spans))]

    return with_text_fields(
        docs,
        F.when(F.col("text").isNotNull(), sanitise_text()),
        "text string, n_spans bigint",
        redact_batch,
    )


def _detect_spans(
    texts: pa.Array, tagger: SpanTagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the pattern spans and the combined pattern and tagger spans for each text.

    Spans never cross line breaks. The tagger runs on every line, but patterns only match lines with a digit or an @.
    """
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_offsets = lines_by_doc.offsets.to_numpy()
    predictions = tagger.tag(lines.to_pylist())
    may_match = pc.match_substring_regex(lines, "[0-9@]").to_numpy(zero_copy_only=False)
    line_idxs = np.flatnonzero(may_match | np.fromiter(map(bool, predictions), bool))
    doc_idxs = arrays.find_run_indices(doc_offsets, line_idxs)
    starts = arrays.bounds_from_sizes(pc.utf8_length(lines).to_numpy() + 1)
    char_offsets = starts[line_idxs] - starts[doc_offsets[doc_idxs]]
    lines = lines.take(line_idxs).to_pylist()

    base_spans = [[] for _ in range(len(texts))]
    all_spans = [[] for _ in range(len(texts))]
    for doc_idx, char_offset, line, line_idx in zip(
        doc_idxs.tolist(), char_offsets.tolist(), lines, line_idxs.tolist()
    ):
        pattern_spans, covered = list(find_pattern_spans(line)), bytearray(len(line))
        for span in pattern_spans:
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
        tagger_spans = [
            span
            for span in predictions[line_idx]
            if not all(covered[span.start : span.end])
        ]
        base_spans[doc_idx] += (span.moved(char_offset) for span in pattern_spans)
        all_spans[doc_idx] += (
            span.moved(char_offset) for span in pattern_spans + tagger_spans
        )
    for spans in (*base_spans, *all_spans):
        spans.sort(key=lambda span: (KINDS.index(span.kind), span.start, span.end))
    return base_spans, all_spans


def _redact_text(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
