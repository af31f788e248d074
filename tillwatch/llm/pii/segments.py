"""Tokenisation, candidate segment generation and segment-level feature extraction."""

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property, lru_cache
from itertools import groupby
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from tillwatch.llm import arrays
from tillwatch.llm.pii.patterns import extract_digits, is_ipv4, passes_luhn

MAX_TOKENS = 9

# Lexicon of common given names, honorifics, and words that introduce or form part of PII, in English, German,
# French and Spanish.
WORD_CLASSES = {
    "given_name": """ahmed alejandro alice amanda andrea andrew anna antonio barbara brian camille carlos carmen charles
        claire daniel david diego elena elizabeth emily emma fatima francisco george hans helen isabel jacques james
        jane javier jean jennifer jessica john jorge joseph juan julia karen kevin klaus laura linda lisa lucas luis
        lukas manuel maria marie mary matthew michael michel miguel mohammed monika nancy nathalie nicolas olivia
        pablo patricia paul pedro peter philippe pierre priya richard robert sabine sarah sofia sophie stefan susan
        thomas ursula william wolfgang""".split(),
    "title": "dr frau herr madame miss mme monsieur mr mrs ms prof sr sra".split(),
    "name_cue": "dear name signed sincerely".split(),
    "street": "ave avenue boulevard court drive lane place rd road square st street way".split(),
    "street_first": "avenida calle chemin plaza rue".split(),
    "month": "january february march april may june july august september october november december".split(),
    "birth_cue": "birth birthday born dob geboren nacido naissance".split(),
    "phone_cue": "call cell fax mobile phone tel telefon".split(),
    "id_cue": "passport ssn".split(),
}

_PADDING_TOKENS = MAX_TOKENS + 2
_STARTS_PER_BATCH = 2**12
_WORD_TO_CLASS = {word: name for name, words in WORD_CLASSES.items() for word in words}
_SPELLED_OUT_SYMBOLS = frozenset(("at", "dot", "@"))
_STREET_SUFFIXES = ("straße", "strasse", "gasse")
_LEXICON_WORDS = _SPELLED_OUT_SYMBOLS.union(_WORD_TO_CLASS)
_TOKEN = re.compile(
    r"""(
        [0-9a-fA-F]{1,4} (?: ::? [0-9a-fA-F]{1,4} ){2,7} \b
        | [\[(] (?i: at | dot ) [\])]
        | (?: \+ | \( (?= [0-9]{1,5} \) ) )? \w+ (?: [-.@/'%+()]{1,2} \w+ )*+
        | @
    )""",
    re.VERBOSE,
)
# Any token other than a run of word characters contains an @, or one of these directly before a word character.
_JOINING_PUNCTUATION = list(map(ord, "-./'%+():["))


class _TokenTraits(NamedTuple):
    """Token attributes used for feature extraction. All fields except counts and flags are hashes."""

    word: int
    form: int
    exact_form: int
    digits: int
    is_plain: int


class Lattice:
    """A batch of lines flattened into one token sequence, padded so that no segment crosses a line boundary.

    Line ``i`` covers tokens ``firsts[i]`` to ``ends[i]``. ``start`` and ``end`` hold each token's character offsets
    within its line, and ``words`` holds the indices of all non-padding tokens.
    """

    def __init__(self, lines: Sequence[str]):
        code_points, line_bounds = arrays.code_points(lines)
        token_starts, token_ends = _token_bounds(code_points)
        token_counts = np.diff(np.searchsorted(token_starts, line_bounds))
        self.firsts = (
            _PADDING_TOKENS
            + arrays.bounds_from_sizes(token_counts + _PADDING_TOKENS)[:-1]
        )
        self.ends = self.firsts + token_counts
        self.words = arrays.concat_ranges(self.firsts, token_counts)

        # Padding tokens are positioned at the end of the preceding line.
        padded_counts = np.append(0, token_counts) + _PADDING_TOKENS
        start = np.repeat(line_bounds, padded_counts)
        end = np.repeat(line_bounds, padded_counts)
        start[self.words], end[self.words] = token_starts, token_ends
        line_start = np.repeat(np.append(0, line_bounds[:-1]), padded_counts)
        self.start = start - line_start
        self.end = end - line_start

        gaps, tokens = _gaps_and_tokens("\n".join([*lines, ""]), start, end)
        vocab = tokens.dictionary.to_numpy(zero_copy_only=False)
        indices = tokens.indices.to_numpy()
        self._tokens = vocab[indices]
        self._traits = _TokenTraits(
            *_compute_token_traits(vocab.tolist()).take(indices, axis=1)
        )
        self._gaps = np.fromiter(
            map(_gap_trait, gaps.dictionary.to_pylist()), np.uint32
        )[gaps.indices.to_numpy()]
        self._blanks = arrays.bounds_from_sizes(start == end)
        self._digits, self._plain = arrays.bounds_from_sizes(
            self._traits.digits
        ), arrays.bounds_from_sizes(self._traits.is_plain)

    def candidates(self, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the first token and size of every segment starting at ``firsts``, in order, in bounded batches."""
        for offset in range(0, max(len(firsts), 1), _STARTS_PER_BATCH):
            first = firsts[offset : offset + _STARTS_PER_BATCH, None]
            rows, columns = np.nonzero(self.fits(first, np.arange(1, MAX_TOKENS + 1)))
            yield first[rows, 0], columns + 1

    def fits(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Return whether each segment of ``size`` tokens starting at ``first`` stays within one line."""
        return self._blanks[first + size] == self._blanks[first]

    def alike(self, firsts: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Group start tokens whose segments of up to ``max_size`` tokens have identical :meth:`shape_features`.

        Returns one representative per group and each token's group index. Shape features depend on the segment plus
        two tokens of context on either side, and use a token's text only for its digits.
        """
        context_hashes = np.zeros(len(firsts), np.uint64)
        for offset in range(-2, max_size + 2):
            context_hashes = arrays.extend_hashes(
                context_hashes, self._shapes.take(firsts + offset)
            )
        encoded = pa.array(context_hashes).dictionary_encode()
        representatives = np.empty(len(encoded.dictionary), firsts.dtype)
        group_ids = encoded.indices.to_numpy()
        representatives[group_ids] = firsts
        return representatives, group_ids

    @cached_property
    def _shapes(self) -> np.ndarray:
        word, form, exact_form, digit_counts, _ = self._traits
        shapes = np.zeros(len(word), np.uint64)
        for part in (form, exact_form, self._gaps, word * (digit_counts > 0)):
            shapes = arrays.extend_hashes(shapes, part)
        return arrays.mix_keys(shapes)

    def features(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return one row of feature hashes per segment."""
        return np.hstack([self.word_features(first), self.shape_features(first, size)])

    def word_features(self, first: np.ndarray) -> np.ndarray:
        """Return hashes of the unigram and bigram preceding each segment. These are independent of segment size."""
        word = self._traits.word
        return _hash_templates(
            [(word[first - 1],), (word[first - 2], word[first - 1])], first_number=1
        )

    def shape_features(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return hashed word-shape features for each segment and its neighbouring tokens."""
        _, form, exact_form, *_ = self._traits
        end, gap = first + size, self._gaps
        shape_hash = self._outline(form, first, size)
        exact_shape_hash = self._outline(exact_form, first, size)
        n_digits = self._digits[end] - self._digits[first]
        n_plain = self._plain[end] - self._plain[first]
        is_luhn = np.zeros(len(first), bool)
        for row in np.flatnonzero(
            (n_digits >= 13) & (n_digits <= 19) & (n_plain == 0)
        ).tolist():
            is_luhn[row] = passes_luhn(
                extract_digits("".join(self._tokens[first[row] : end[row]]))
            )

        templates = (
            (size,),
            (n_plain,),
            (shape_hash,),
            (exact_shape_hash,),
            (exact_shape_hash, is_luhn),
            (np.minimum(n_digits, 40), is_luhn, n_plain > 0),
            (form[first], form[end - 1]),
            (exact_form[first],),
            (exact_form[end - 1],),
            (form[first - 1], shape_hash),
            (form[first - 1], gap[first], form[first]),
            (form[first - 2], form[first - 1], form[first]),
            (form[end - 1], gap[end], form[end]),
            (form[end - 1], form[end], form[end + 1]),
        )
        return _hash_templates(templates, first_number=3)

    def _outline(
        self, forms: np.ndarray, first: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        """Hash each segment's token shapes together with the punctuation between them."""
        hashes = forms[first].astype(np.uint64)
        for offset in range(1, size.max(initial=1)):
            extended = arrays.extend_hashes(
                arrays.extend_hashes(hashes, self._gaps[first + offset]),
                forms[first + offset],
            )
            hashes = np.where(offset < size, extended, hashes)
        return hashes


def _hash_templates(
    templates: Sequence[tuple[np.ndarray, ...]], first_number: int
) -> np.ndarray:
    """Return one column of hashes per feature template, seeded with the template id to keep templates distinct."""
    columns = []
    for template_id, parts in enumerate(templates, first_number):
        column = np.full(len(parts[0]), template_id << 40, np.uint64)
        for part in parts:
            column = arrays.extend_hashes(column, part.astype(np.uint64))
        columns.append(column)
    return np.stack(columns, axis=1)


def _token_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of ``_TOKEN`` matches. ``code_points`` must end with a newline.

    Tokens never span whitespace, so the regex runs only on whitespace-delimited chunks where punctuation may be part
    of a token. In all other chunks, the tokens are the runs of word characters.
    """
    is_word = _word_character_mask().take(code_points)
    before_words = np.flatnonzero(is_word[1:] & ~is_word[:-1])
    punct_offsets = np.append(
        before_words[np.isin(code_points[before_words], _JOINING_PUNCTUATION)],
        np.flatnonzero(code_points == ord("@")),
    )
    chunk_bounds = np.append(0, np.flatnonzero(code_points <= arrays.SPACE) + 1)
    punct_chunks = arrays.sorted_distinct(
        arrays.find_run_indices(chunk_bounds, punct_offsets)
    )
    scan_offsets = arrays.concat_ranges(
        chunk_bounds[punct_chunks],
        chunk_bounds[punct_chunks + 1] - chunk_bounds[punct_chunks],
    )
    substrings = _TOKEN.split(code_points[scan_offsets].tobytes().decode("utf-32-le"))
    match_bounds = scan_offsets[
        arrays.bounds_from_sizes(list(map(len, substrings)))[1:-1]
    ]

    is_word[scan_offsets] = False
    bounds = np.sort(
        np.append(np.flatnonzero(np.diff(is_word, prepend=False)), match_bounds),
        kind="stable",
    )
    return bounds[::2], bounds[1::2]


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean lookup table of regex word characters, indexed by code point."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.strings.isalnum(characters) | (characters == "_")


def _gaps_and_tokens(
    text: str, start: np.ndarray, end: np.ndarray
) -> list[pa.DictionaryArray]:
    """Return dictionary-encoded arrays of the gap before each token and of the tokens themselves."""
    encoded = text.encode()
    byte_offsets = np.append(
        np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80), len(encoded)
    )
    bounds = byte_offsets[np.append(0, np.column_stack([start, end]))]
    substrings = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(encoded)
    )
    return [
        substrings.take(np.arange(first, len(substrings), 2)).dictionary_encode()
        for first in (0, 1)
    ]


def _compute_token_traits(tokens: Sequence[str]) -> np.ndarray:
    """Return one column of :func:`_traits` per token. Vectorised for ordinary words, whose shape is just their case."""

    def to_mask(predicate: Callable, values: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(predicate, values), bool, len(values))

    words = list(map(str.lower, tokens))
    is_lower = to_mask(str.islower, tokens)
    is_upper = to_mask(str.isupper, tokens)
    form = np.select([is_lower, is_upper], [crc32(b"a"), crc32(b"A")], crc32(b"Aa"))
    hashes = np.fromiter(map(crc32, map(str.encode, words)), np.uint32, len(words))
    traits = np.array([hashes, form, form, np.zeros_like(form), is_lower], np.uint32)

    has_class = to_mask(_LEXICON_WORDS.__contains__, words) | to_mask(
        lambda word: word.endswith(_STREET_SUFFIXES), words
    )
    fallback_indices = np.flatnonzero(has_class | ~to_mask(str.isalpha, tokens))
    traits[:, fallback_indices] = np.array(
        [_traits(tokens[index]) for index in fallback_indices.tolist()], np.uint32
    ).T
    return traits


@lru_cache(maxsize=2**16)
def _traits(token: str) -> tuple[int, ...]:
    """Return the fields of :class:`_TokenTraits` as a plain tuple, which NumPy converts faster."""
    word = token.lower()
    form = exact_form = _word_form(token, word)
    if form is None:
        runs = [
            (kind, len(list(run))) for kind, run in groupby(map(_character_kind, token))
        ]
        form = "".join(kind for kind, _ in runs)
        exact_form = "".join(
            f"{kind}{length}" if kind in "9A" else kind for kind, length in runs
        )
    n_digits = 0 if token.isalpha() else len(extract_digits(token))
    return (
        crc32(word.encode()),
        crc32(form.encode()),
        crc32(exact_form.encode()),
        n_digits,
        form == "a",
    )


def _word_form(token: str, word: str) -> str | None:
    """Return the token's shape, or None if it must be derived from its runs of digits, letters and punctuation."""
    if word.strip("[]()") in _SPELLED_OUT_SYMBOLS:
        return word
    if token.isalpha():
        case = "a" if token.islower() else "A" if token.isupper() else "Aa"
        return case + _WORD_TO_CLASS.get(
            word, "street_name" if word.endswith(_STREET_SUFFIXES) else ""
        )
    if "@" in token:
        return "mailbox" if "." in token.rpartition("@")[2] else "handle"
    if token.count(":") > 2 or "::" in token:
        return "ipv6" if token.count(":") == 7 or "::" in token else "colons"
    return "ipv4" if is_ipv4(token) else None


def _character_kind(character: str) -> str:
    return (
        "9"
        if character.isdigit()
        else "A" if character.isupper() else "a" if character.isalpha() else character
    )


@lru_cache(maxsize=2**10)
def _gap_trait(gap: str) -> int:
    return crc32("".join(gap.split())[-2:].encode())
