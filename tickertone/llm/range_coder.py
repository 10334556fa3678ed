"""An adaptive context-mixing range coder for one block of token ids.

Three models are mixed into one distribution: token frequencies (order 0), a prediction from the previous token
(order 1), and a prediction from the previous two tokens (order 2). The mixing weights are learned from each
prediction's hit rate at its current confidence level. The model is reset for every block and uses only
integers, so the decoder reproduces it exactly on any machine.

The block is split into equal-length lanes, each with its own range coder. The lanes advance in lockstep and
share the model, so thousands of ids can be coded in a few vectorized operations.
"""

import math

import numpy as np

from tickertone.llm.batches import lengths_to_offsets

_ID_BITS = 19
MAX_VOCABULARY = 1 << _ID_BITS

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# Each coder has 62 bits of state and renormalizes by emitting the upper 32 whenever its range fits in the lower 30.
_LOW_BITS = 30
_LOW_MASK = (1 << _LOW_BITS) - 1
_FULL_RANGE = 1 << (_LOW_BITS + 32)
_PAIR_SLOTS = 1 << 18
_MAX_LANE_LENGTH = 1024
_STEPS_BETWEEN_REFITS = 128
# Four confidence levels for each of the two predictions, and a flag for whether they agree.
_NUM_MIXING_CONTEXTS = 32
# Next confidence level of each prediction, indexed by 4 * mixing context + bitmask of correct predictions.
_CONFIDENCE_TRANSITIONS = np.array(
    [
        [
            min(max((outcome >> shift & 3) + (1 if outcome & hit_mask else -1), 0), 3)
            for outcome in range(4 * _NUM_MIXING_CONTEXTS)
        ]
        for shift, hit_mask in ((5, 1), (3, 2))
    ],
    np.int32,
)


class _MixtureModel:
    """The adaptive probability model. In two-row arrays, row 0 is order 1 and row 1 is order 2."""

    def __init__(self, vocabulary: int, num_lanes: int):
        self._counts = np.zeros(vocabulary, np.int64)
        # Counts per mixing context of which predictions were correct: neither, first only, second only or both.
        self._outcomes = np.ones((_NUM_MIXING_CONTEXTS, 4), np.int64)
        # One packed entry per context: 4 * predicted id + confidence (0 to 3).
        self._memory = np.zeros(vocabulary + _PAIR_SLOTS, np.int32)
        self._contexts = np.zeros((2, num_lanes), np.int64)
        self._steps = 0
        self._new_ids = []
        self._new_outcomes = []
        self._refit()
        self._guess()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative frequency (interval start) and frequency of each lane's id in the mixture."""
        indices, self._right = ids.astype(np.intp), self._guesses == ids
        mass_below = (self._guesses < ids) * self._guess_mass
        mass_at = self._right * self._guess_mass
        cum_freq = (
            self._base_weight * _lookup(self._cumulative, indices)
            + mass_below[0]
            + mass_below[1]
        )
        return (
            cum_freq,
            self._base_weight * _lookup(self._frequencies, indices)
            + mass_at[0]
            + mass_at[1],
        )

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains each lane's target: subtract the prediction mass, then use order 0."""
        if self._id_of_slot is None:
            all_ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_of_slot = np.repeat(all_ids, self._frequencies)
        starts = self._base_weight * _lookup(self._cumulative, self._guesses)
        second_is_lower = self._guesses[1] < self._guesses[0]
        starts[0] += second_is_lower * self._guess_mass[1]
        starts[1] += ~second_is_lower * self._guess_mass[0]
        mass_below = np.minimum(np.maximum(targets, starts) - starts, self._guess_mass)
        # Double-precision division is faster than integer division and truncates to the same result for 28-bit values.
        return _lookup(
            self._id_of_slot,
            ((targets - mass_below[0] - mass_below[1]) / self._base_weight).astype(
                np.intp
            ),
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the ids from the last :meth:`interval` call.

        A prediction is replaced when it misses at zero confidence.
        """
        hits = self._right.view(np.uint8)
        outcomes = 4 * self._situations + hits[0] + 2 * hits[1]
        predictions = self._guesses + (
            (self._confidence - 1) >> 31 & (ids - self._guesses)
        )
        self._memory[self._contexts.ravel()] = (
            predictions << 2 | _lookup(_CONFIDENCE_TRANSITIONS, outcomes)
        ).ravel()
        self._new_ids.append(ids)
        self._new_outcomes.append(outcomes)
        pair_hash = ((self._contexts[0] << _ID_BITS) + ids) * 0x2545F4914F6CDD1D >> 44
        self._contexts[1] = len(self._counts) + (pair_hash & (_PAIR_SLOTS - 1))
        self._contexts[0] = ids
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_BETWEEN_REFITS == 0:
            self._counts += np.bincount(
                np.concatenate(self._new_ids), minlength=len(self._counts)
            )
            self._outcomes += np.bincount(
                np.concatenate(self._new_outcomes), minlength=4 * _NUM_MIXING_CONTEXTS
            ).reshape(-1, 4)
            self._new_ids, self._new_outcomes = [], []
            self._refit()
        self._guess()

    def _guess(self) -> None:
        packed_entries = _lookup(self._memory, self._contexts)
        self._guesses, self._confidence = packed_entries >> 2, packed_entries & 3
        levels = self._confidence.astype(np.uint8)
        self._situations = (
            8 * levels[0]
            + 2 * levels[1]
            + (self._guesses[0] == self._guesses[1]).view(np.uint8)
        )
        weights = _lookup(self._weights, self._situations)
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._guess_mass = weights << _FREQUENCY_BITS

    def _refit(self) -> None:
        """Normalize counts to frequencies and outcomes to mixing weights. Every id keeps a nonzero frequency."""
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = (
            1 + self._counts * remaining_mass // max(self._counts.sum(), 1)
        ).astype(np.int32)
        self._cumulative = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_of_slot = None
        _, order1_only, order2_only, both = self._outcomes.T
        scaled_hits = np.stack([order1_only, order2_only + both]) * (
            (1 << _WEIGHT_BITS) - 1
        )
        self._weights = (scaled_hits // self._outcomes.sum(axis=1)).astype(np.int32)
        self._outcomes -= self._outcomes // 2


def encode_ids(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array of ids below ``vocabulary``. Return all lanes' 32-bit words and the count per lane."""
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    ids_by_step = np.ascontiguousarray(
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T,
        np.int32,
    )
    model = _MixtureModel(vocabulary, num_lanes)
    low, width = np.zeros(num_lanes, np.int64), np.full(num_lanes, _FULL_RANGE)
    output_buffer = np.zeros((num_steps + 2) * num_lanes, np.int64)
    lane_word_counts = np.zeros(num_lanes, np.int64)

    def emit_words(lanes: np.ndarray) -> None:
        value, count = low[lanes], lane_word_counts[lanes]
        output_buffer[count * num_lanes + lanes] = value >> _LOW_BITS
        low[lanes], lane_word_counts[lanes] = (value & _LOW_MASK) << 32, count + 1

    for step_ids in ids_by_step:
        cum_freq, freq = model.interval(step_ids)
        scale = width >> _TOTAL_BITS
        low += scale * cum_freq
        width = scale * freq
        renorm_lanes = (width <= _LOW_MASK).nonzero()[0]
        emit_words(renorm_lanes)
        width[renorm_lanes] <<= 32
        model.learn(step_ids)
    for _ in range(2):
        emit_words(np.arange(num_lanes))

    words_by_lane = (
        output_buffer[: lane_word_counts.max() * num_lanes].reshape(-1, num_lanes).T
    )
    words = words_by_lane[np.arange(words_by_lane.shape[1]) < lane_word_counts[:, None]]
    # Propagate each word's 33rd bit as a carry into the previous word. A lane's first word never has a carry.
    while (carries := words >> 32).any():
        words &= 0xFFFFFFFF
        words[:-1] += carries[1:]
    return words.astype("<u4"), lane_word_counts


def decode_ids(
    words: np.ndarray, lane_word_counts: np.ndarray, num_ids: int, vocabulary: int
) -> np.ndarray:
    """Decode the ``num_ids`` token ids encoded by :func:`encode_ids`."""
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    model = _MixtureModel(vocabulary, num_lanes)
    words = words.astype(np.int64)
    # The 62-bit coder state ends two bits before a word boundary, so each refill spans two words.
    refills = (words[:-1] & 3) << _LOW_BITS | words[1:] >> 2
    cursor = lengths_to_offsets(lane_word_counts)[:-1] + 1
    code = words[cursor - 1] << _LOW_BITS | words[cursor] >> 2
    width = np.full(num_lanes, _FULL_RANGE)
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in ids_by_step:
        scale = width >> _TOTAL_BITS
        step_ids[:] = model.id_at((code // scale).astype(np.int32))
        cum_freq, freq = model.interval(step_ids)
        code -= scale * cum_freq
        width = scale * freq
        renorm_lanes = (width <= _LOW_MASK).nonzero()[0]
        code[renorm_lanes] = code[renorm_lanes] << 32 | refills[cursor[renorm_lanes]]
        width[renorm_lanes] <<= 32
        cursor[renorm_lanes] += 1
        model.learn(step_ids)
    return np.ascontiguousarray(ids_by_step.T, "<u4").ravel()[:num_ids]


def _lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather entries along the last axis. Indices are always in range, and "wrap" is the cheapest bounds mode."""
    return table.take(indices, -1, None, "wrap")


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes in a block and their length. The last lane is zero-padded."""
    num_steps = min(_MAX_LANE_LENGTH, math.isqrt(num_ids))
    return -(-num_ids // num_steps), num_steps
