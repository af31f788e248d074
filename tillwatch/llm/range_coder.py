"""An adaptive, context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: the id that previously followed the last two
ids (order 2), the id that followed the last id (order 1), and the frequencies of all ids so far (order 0). The mixing
weights are learnt online, separately for each confidence state of the two predictors.

Arithmetic coding is sequential, so a block is split into lanes that advance in lockstep as NumPy vectors. Each lane
has its own coder, and all share one model, which is reset for every block. The model uses only integer arithmetic,
so encoding and decoding are deterministic across machines.
"""

import numpy as np

from tillwatch.llm.arrays import bounds_from_sizes

MAX_VOCABULARY = 2**19

_IDS_PER_LANE = 512
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_BITS = 18
_PAIR_MULTIPLIER = 162_013
_FULL_RANGE = 2**63 - 1
_LOW_BITS = 31
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1


class _Model:
    """The adaptive probability model used by both encoder and decoder. A predictor entry is ``id * 4 + confidence``.

    ``x >> 31`` is a mask that is all ones where ``x`` is negative; it avoids casting a boolean comparison result.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._vocabulary, self._step = vocab_size, 0
        self._entries = np.zeros(vocab_size + 2**_PAIR_BITS, np.int32)
        self._contexts = np.repeat([[0], [vocab_size]], n_lanes, axis=1)
        self._id_counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        self._credits = np.repeat([[8], [1], [1]], 32, axis=1) << _WEIGHT_BITS
        self._refresh_frequencies()
        self._refresh_weights()
        self._predict()

    def code(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's interval start and size among ``2 ** _TOTAL_BITS`` slots, and update the model."""
        hits = (self._guesses == ids).astype(np.int32)
        indices = ids.astype(np.intp)
        mass_below = self._stakes & ((self._guesses - ids) >> 31)
        hit_mass = self._stakes * hits
        starts = (
            self._base_weight * self._starts.take(indices)
            + mass_below[0]
            + mass_below[1]
        )
        sizes = (
            self._base_weight * self._frequencies.take(indices)
            + hit_mass[0]
            + hit_mass[1]
        )

        self._step += 1
        self._uncounted.append(indices)
        is_power_of_two = self._step.bit_count() == 1
        if is_power_of_two or self._step % 16 == 0:
            self._credit(sizes, hit_mass)
        if is_power_of_two or self._step % 128 == 0:
            self._refresh_frequencies()
        self._remember(ids, hits)
        self._predict()
        return starts, sizes

    def ids_at(self, slots: np.ndarray) -> np.ndarray:
        """Map each lane's slot to an id: subtract the predictors' probability mass, then use the order-0 table."""
        if self._owners is None:
            ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._owners = np.repeat(ids, self._frequencies)
        offsets = slots - self._base_weight * self._starts.take(self._guesses)
        in_order = self._guesses[0] <= self._guesses[1]
        offsets[0] -= self._stakes[1] * ~in_order
        offsets[1] -= self._stakes[0] * in_order
        mass_below = np.minimum(np.maximum(offsets, 0), self._stakes)
        return self._owners.take(
            (slots - mass_below[0] - mass_below[1]) // self._base_weight
        ).astype(np.int32)

    def _predict(self) -> None:
        self._seen = self._entries.take(self._contexts)
        self._guesses, self._confidence = self._seen >> 2, self._seen & 3
        agree = self._guesses[0] == self._guesses[1]
        self._states = (
            self._confidence[0] * 8 + self._confidence[1] * 2 + agree
        ).astype(np.intp)
        self._stakes = self._weights.take(self._states, axis=1)
        self._base_weight = (
            2**_TOTAL_BITS - self._stakes[0] - self._stakes[1]
        ) >> _FREQUENCY_BITS

    def _remember(self, ids: np.ndarray, hits: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. A miss at zero confidence replaces the id."""
        confidence = np.minimum(self._confidence + 2 * hits - 1, 3)
        entries = self._seen - self._confidence + confidence
        entries += (confidence >> 31) & (ids * 4 - entries)
        # When lanes share a context, the last write wins, in both the encoder and the decoder.
        self._entries[self._contexts.ravel()] = entries.ravel()
        self._contexts[1] = (
            (self._contexts[0] * _PAIR_MULTIPLIER + ids) & (2**_PAIR_BITS - 1)
        ) + self._vocabulary
        self._contexts[0] = ids

    def _credit(self, sizes: np.ndarray, hit_mass: np.ndarray) -> None:
        """Run one online expectation-maximisation step, accumulating each order's share of the id's probability."""
        mass_by_order = np.vstack([sizes - hit_mass[0] - hit_mass[1], hit_mass]).astype(
            np.int64
        )
        self._credits -= self._credits >> 3
        for totals, responsibility in zip(
            self._credits, (mass_by_order << _WEIGHT_BITS) // sizes
        ):
            np.add.at(totals, self._states, responsibility)
        self._refresh_weights()

    def _refresh_weights(self) -> None:
        weights = self._credits[1:] * (2**_WEIGHT_BITS - 1) // self._credits.sum(axis=0)
        self._weights = (weights << _FREQUENCY_BITS).astype(np.int32)

    def _refresh_frequencies(self) -> None:
        if self._uncounted:
            self._id_counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._vocabulary
            )
        frequencies = 1 + self._id_counts * (
            2**_FREQUENCY_BITS - self._vocabulary
        ) // max(self._id_counts.sum(), 1)
        frequencies[frequencies.argmax()] += 2**_FREQUENCY_BITS - frequencies.sum()
        self._frequencies, self._starts = frequencies.astype(
            np.int32
        ), bounds_from_sizes(frequencies).astype(np.int32)
        self._uncounted, self._owners = [], None


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress one or more ids below ``vocab_size`` into per-lane word counts followed by the 32-bit words."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_lanes, n_steps = _shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(ids)] = ids
    model = _Model(vocab_size, n_lanes)
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, _FULL_RANGE)
    words = np.zeros((n_steps + 2, n_lanes), np.uint64)
    counts = np.zeros(n_lanes, np.int64)

    def emit_words(lanes: np.ndarray) -> None:
        pending, written = low[lanes], counts[lanes]
        words.put(written * n_lanes + lanes, pending >> _LOW_BITS)
        low[lanes], counts[lanes] = (
            pending & (2**_LOW_BITS - 1)
        ) << _WORD_BITS, written + 1

    for step_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        starts, sizes = model.code(step_ids)
        unit = width >> _TOTAL_BITS
        low += (unit * starts).view(np.uint64)
        width = unit * sizes
        renorm_lanes = np.flatnonzero(width < 2**_LOW_BITS)
        emit_words(renorm_lanes)
        width[renorm_lanes] <<= _WORD_BITS
    for _ in range(2):
        emit_words(np.arange(n_lanes))

    stream = words[: counts.max()].T[np.arange(counts.max()) < counts[:, None]]
    # A word's 33rd bit carries into the previous word. Carries never cross lanes, as each lane's value stays below 1.
    while (carries := stream >> _WORD_BITS).any():
        stream &= _WORD_MASK
        stream[:-1] += carries[1:]
    return counts.astype("<u2").tobytes() + stream.astype("<u4").tobytes()


def decode(payload: bytes, n_tokens: int, vocab_size: int) -> np.ndarray:
    """Decode ``n_tokens`` ids from a payload produced by :func:`encode`."""
    n_lanes, n_steps = _shape(n_tokens)
    cursors = bounds_from_sizes(np.frombuffer(payload, "<u2", n_lanes))[:-1]
    stream = np.frombuffer(payload, "<u4", offset=2 * n_lanes).astype(np.int64)
    # The coder's window is 63 bits wide, so reads are offset from the word boundaries by one bit.
    words = stream >> 1
    words[1:] |= (stream[:-1] & 1) << _LOW_BITS
    value = words[cursors] << _WORD_BITS | words[cursors + 1]
    width = np.full(n_lanes, _FULL_RANGE)
    cursors += 2

    model = _Model(vocab_size, n_lanes)
    ids = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        unit = width >> _TOTAL_BITS
        ids[step] = model.ids_at((value // unit).astype(np.int32))
        starts, sizes = model.code(ids[step])
        value -= unit * starts
        width = unit * sizes
        renorm_lanes = np.flatnonzero(width < 2**_LOW_BITS)
        positions = cursors[renorm_lanes]
        value[renorm_lanes], cursors[renorm_lanes] = (
            value[renorm_lanes] << _WORD_BITS | words[positions],
            positions + 1,
        )
        width[renorm_lanes] <<= _WORD_BITS
    return ids.T.ravel()[:n_tokens]


def _shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // _IDS_PER_LANE)
    return n_lanes, -(-n_tokens // n_lanes)
