"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm import arrays

_ID_LIST_TYPE = pa.list_(pa.int32())
_MAX_REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 256
_SEPARATOR = "~"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need access to it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass
class TextEncoder:
    """A tokenizer that is serialised as its JSON definition and adds no special tokens.

    Set ``drops_white_space`` if encoding a text is equivalent to concatenating the ids of its words. Each worker then
    caches ids per word, up to a size limit, which gives the same result several times faster. There are far fewer
    distinct words with ``folds_words``: set it if the tokenizer also ignores case and splits letters from punctuation.
    """

    definition: str = field(repr=False)
    drops_white_space: bool = False
    folds_words: bool = False

    def __post_init__(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)

    @classmethod
    def from_file(cls, path: str | Path, **options: bool) -> "TextEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), **options)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if not self.drops_white_space:
            encoded = self._encode_each(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = arrays.split_words(self._folded(texts) if self.folds_words else texts)
        encoded = self._recall(words.distinct.cast(pa.string())).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.bounds]

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters and insert a space between a letter and a following full stop or comma.

        An uppercase letter before a non-ASCII character is preserved, as it may compose with a combining accent.
        If any text contains a special token, the whole batch is returned unchanged.
        """
        _, offsets, content = pa.concat_arrays(
            [texts.cast(pa.large_string())]
        ).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        original = np.frombuffer(content, np.uint8, bounds[-1])
        codes = original.copy()
        codes[:-1][(codes[:-1] - ord("A") < 26) & (codes[1:] < 128)] += ord("a") - ord(
            "A"
        )
        is_punct = (codes[1:] == ord(".")) | (codes[1:] == ord(","))
        punct_positions = 1 + np.flatnonzero(is_punct & (codes[:-1] - ord("a") < 26))
        variants = (
            original.tobytes(),
            np.insert(codes, punct_positions, arrays.SPACE).tobytes(),
        )
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.content.encode() in variant
            for token in special_tokens
            for variant in variants
        ):
            return texts
        buffers = map(
            pa.py_buffer,
            (bounds + np.searchsorted(punct_positions, bounds), variants[1]),
        )
        return pa.Array.from_buffers(pa.large_string(), len(texts), [None, *buffers])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using the cache where possible."""
        positions = pc.index_in(self._words, value_set=words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        is_plain = (
            np.array(pc.match_substring_regex(words.take(misses), "^[a-z]+$"))
            & self.folds_words
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        batches = (
            words.take(other_misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(other_misses), _WORDS_PER_CALL)
        )
        new_words = words.take(np.concatenate([plain_misses, other_misses]))
        new_ids = pa.concat_arrays(
            [
                self._encode_plain(words.take(plain_misses)),
                *map(self._encode_words, batches),
            ]
        )
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        if (
            sum(array.nbytes for array in (self._words, self._ids, new_words, new_ids))
            <= _MAX_REMEMBERED_BYTES
        ):
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, plain_misses, other_misses])))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Pass lowercase ASCII words directly to the model, as a ``folds_words`` tokenizer would not alter them."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words.to_pylist()],
            _ID_LIST_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string, which is much cheaper than encoding each separately.

        Falls back to per-word encoding if the separator is not a single token or a word also produces its id.
        """
        text = f" {_SEPARATOR} ".join([*words.to_pylist(), ""])
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )
        ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        bounds = np.concatenate([[0], ends - np.arange(len(ends))])
        return pa.ListArray.from_arrays(bounds.astype(np.int32), np.delete(ids, ends))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    @cached_property
    def _divider_ids(self) -> list[int]:
        return self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
