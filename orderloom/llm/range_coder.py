"""Compress token IDs by arithmetic coding with an adaptive mixture of order-2, order-1 and order-0 models.

The probability of the next ID is a weighted mixture of four components:

- order 2 predicts the ID that last followed the same two IDs;
- order 1 predicts the ID that last followed the same ID;
- order 0 uses each ID's frequency so far, recomputed at increasing intervals;
- a uniform distribution over the vocabulary handles unseen IDs.

The weights count how often each component was the first to predict correctly. They are tracked separately for each
mixer state: which orders have a prediction, whether they agree, and which component was last correct. The coder
narrows its range to the first correct component's weight, then to the ID's interval within that component. Any
probability that later components assign to the same ID is lost, but the learned weights mostly compensate for this.

Each block starts from a fresh model and can be decoded independently. This also enables vectorization: hundreds of
blocks are coded in parallel lanes, with each NumPy operation advancing all of them by one step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from orderloom.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, find_run_offsets

BLOCK_TOKENS = 4096
# The range always has at least 32 bits, which must fit the total weight times the size of any component.
MAX_VOCAB_SIZE = 1 << 19

_ORDER_2, _ORDER_1, _ORDER_0, _NEW = range(4)
_FREQUENCY_UPDATE_STEPS = (32, 96, 256, 512, 1024, 1792, 2816)
_ROWS_PER_BATCH = 64
_SLOT_BITS = 11
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
_WORD_RADIX = np.uint64(1 << 32)

# The four cumulative weights are packed into 16-bit fields of one integer, so a weight update is a single addition.
_WEIGHT_INCREMENTS = np.array(
    [sum(1 << 16 * field for field in range(component, 4)) for component in range(4)],
    np.uint64,
)
_INITIAL_WEIGHTS = np.array(
    [
        _WEIGHT_INCREMENTS[2:].sum()
        + _WEIGHT_INCREMENTS[0] * (s & 1)
        + _WEIGHT_INCREMENTS[1] * (s >> 1 & 1)
        for s in range(32)
    ]
)
_CONTEXT_MASKS = np.array([[(1 << 2 * _ID_BITS) - 1], [_ID_MASK]], np.uint64)


def encode_blocks(blocks: np.ndarray, vocab_size: int) -> list[bytes]:
    """Encode each row of ``blocks`` to bytes. All token IDs must be less than ``vocab_size``."""
    lanes, num_tokens = blocks.shape
    if (
        num_tokens > BLOCK_TOKENS
        or not blocks.max(initial=0) < vocab_size <= MAX_VOCAB_SIZE
    ):
        raise ValueError(
            f"a block has up to {BLOCK_TOKENS} ids below the vocabulary's size of at most {MAX_VOCAB_SIZE}"
        )
    blocks = blocks.astype(np.uint32, copy=False)
    mixer = _ContextMixer(lanes, vocab_size)
    encoder = _Encoder(lanes, num_tokens)
    for start, stop in _iter_update_intervals(num_tokens):
        component_sizes = np.array([1, 1, max(start, 1), vocab_size], np.uint64)
        next_ids = blocks[:, start:stop]
        for ids, (rank, count) in zip(
            next_ids.T.copy(),
            _iter_frequencies(blocks[:, :start], next_ids, vocab_size),
        ):
            is_miss = mixer.predict() != ids
            both_missed = is_miss[_ORDER_2] & is_miss[_ORDER_1]
            is_new = both_missed & (count == 0)
            component = (
                is_miss[_ORDER_2].view(np.uint8) + both_missed + is_new
            ).astype(np.intp)
            encoder.narrow(encoder.range // mixer.total(), *mixer.weight_of(component))
            encoder.narrow(
                encoder.range // component_sizes[component],
                rank * both_missed + ids * is_new,
                np.maximum(count * both_missed, 1),
            )
            encoder.shift()
            mixer.learn(ids, component)
    return encoder.finish()


def decode_blocks(
    encoded_blocks: Sequence[bytes], num_tokens: int, vocab_size: int
) -> np.ndarray:
    """Decode the first ``num_tokens`` token IDs of each block, returning one row per block."""
    lanes = np.arange(len(encoded_blocks))
    mixer = _ContextMixer(len(lanes), vocab_size)
    decoder = _Decoder(encoded_blocks)
    decoded = np.empty((num_tokens, len(lanes)), np.uint32)
    # Each component's candidate token, packed as (ID, rank, count - 1). Only order 0 has counts.
    candidates = np.zeros((4, len(lanes)), np.uint64)
    rank_table = np.zeros((len(lanes), _FREQUENCY_UPDATE_STEPS[-1]), np.uint64)
    row_offsets = lanes * _FREQUENCY_UPDATE_STEPS[-1]
    for start, stop in _iter_update_intervals(num_tokens):
        component_sizes = np.array([1, 1, max(start, 1), vocab_size], np.uint64)
        _fill_rank_table(decoded[:start].T, rank_table)
        for step in range(start, stop):
            candidates[:_ORDER_0] = mixer.predict()
            scale = decoder.range // mixer.total()
            component = mixer.part_at(decoder.code // scale)
            decoder.narrow(scale, *mixer.weight_of(component))

            scale = decoder.range // component_sizes[component]
            scaled_code = decoder.code // scale
            candidates[_ORDER_0] = rank_table.take(
                row_offsets + scaled_code.view(np.int64) * (component == _ORDER_0)
            )
            candidates[_NEW] = scaled_code << _ID_BITS | scaled_code
            selected = candidates.take(component * len(lanes) + lanes)
            decoder.narrow(
                scale, selected >> _ID_BITS & _ID_MASK, (selected >> 2 * _ID_BITS) + 1
            )
            decoder.shift()
            decoded[step] = selected & _ID_MASK
            mixer.learn(decoded[step], component)
    return decoded.T


class _ContextMixer:
    """Tracks the order-2 and order-1 predictions and the four component weights for each block in a batch."""

    def __init__(self, lanes: int, vocab_size: int):
        self._vocabulary = vocab_size
        self._context = np.zeros(lanes, np.uint64)
        self._followers = np.zeros(2 * lanes << _SLOT_BITS, np.uint32)
        self._first_slots = np.arange(2 * lanes).reshape(2, lanes) << _SLOT_BITS
        self._learned = np.tile(_INITIAL_WEIGHTS, lanes)
        self._first_situations = self._after_last = np.arange(lanes) * len(
            _INITIAL_WEIGHTS
        )

    def predict(self) -> np.ndarray:
        """Return the IDs predicted by orders 2 and 1. An unseen context gives an out-of-vocabulary value."""
        hashes = (self._context & _CONTEXT_MASKS) * np.uint64(GOLDEN_RATIO_64)
        self._slots = (hashes >> 64 - _SLOT_BITS).view(np.int64) + self._first_slots
        # Each successor ID is stored XORed with its context hash, so a colliding context reads a random value.
        self._checks = (hashes >> 16).astype(np.uint32)
        predictions = self._followers.take(self._slots) ^ self._checks
        is_known = (predictions < self._vocabulary).view(np.uint8)
        orders_agree = (predictions[0] == predictions[1]).view(np.uint8)
        self._situations = self._after_last + (
            is_known[0] + 2 * is_known[1] + 4 * orders_agree
        )
        self._weights = self._learned.take(self._situations)
        return predictions

    def total(self) -> np.ndarray:
        return self._weights >> 48

    def weight_of(self, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative weight before ``component`` and the component's own weight."""
        bit_offsets = (component << 4).view(np.uint64)
        preceding_weight = self._weights << 16 >> bit_offsets & 0xFFFF
        return (
            preceding_weight,
            (self._weights >> bit_offsets & 0xFFFF) - preceding_weight,
        )

    def part_at(self, scaled_code: np.ndarray) -> np.ndarray:
        """Return the component index, which is the number of cumulative weights at or below ``scaled_code``.

        The high bit of each such field remains set after the packed subtraction.
        """
        high_bits = _WEIGHT_INCREMENTS[0] << 15
        return np.bitwise_count(
            (scaled_code * _WEIGHT_INCREMENTS[0] | high_bits) - self._weights
            & high_bits
        ).astype(np.intp)

    def learn(self, ids: np.ndarray, component: np.ndarray) -> None:
        self._followers[self._slots] = ids ^ self._checks
        self._learned[self._situations] = self._weights + _WEIGHT_INCREMENTS[component]
        self._after_last = self._first_situations + (component << 3)
        self._context = self._context << _ID_BITS | ids


class _Encoder:
    """Vectorized range encoder with 64-bit precision that emits 32-bit words."""

    def __init__(self, lanes: int, num_tokens: int):
        self.range = np.full(lanes, (1 << 64) - 1, np.uint64)
        self._low = self._low_before = np.zeros(lanes, np.uint64)
        self._words = np.zeros(lanes * (num_tokens + 2), np.uint32)
        self._firsts = np.arange(lanes) * (num_tokens + 2)
        self._next = self._firsts.copy()

    def narrow(self, scale: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        self._low = self._low + scale * start
        self.range = scale * size

    def shift(self) -> None:
        carry_positions = self._next[self._low < self._low_before] - 1
        while len(carry_positions):
            self._words[carry_positions] += 1
            carry_positions = carry_positions[self._words[carry_positions] == 0] - 1
        self._write((self.range < _WORD_RADIX).nonzero()[0])
        self._low_before = self._low

    def finish(self) -> list[bytes]:
        for _ in range(2):
            self._write(np.arange(len(self.range)))
        return [
            self._words[start:stop].astype("<u4").tobytes()
            for start, stop in zip(self._firsts, self._next)
        ]

    def _write(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        positions = self._next[lanes]
        self._words[positions] = low >> 32
        self._next[lanes] = positions + 1
        self._low[lanes] = low << 32
        self.range[lanes] <<= 32


class _Decoder:
    """Vectorized range decoder that mirrors ``_Encoder``. ``code`` is each encoded value's offset within its range."""

    def __init__(self, encoded_blocks: Sequence[bytes]):
        self._words = np.frombuffer(b"".join(encoded_blocks), "<u4")
        offsets = lengths_to_offsets([len(block) // 4 for block in encoded_blocks])[:-1]
        self.range = np.full(len(encoded_blocks), (1 << 64) - 1, np.uint64)
        self.code = (
            self._words[offsets].astype(np.uint64) << 32 | self._words[offsets + 1]
        )
        self._next = offsets + 2

    def narrow(self, scale: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        self.code -= scale * start
        self.range = scale * size

    def shift(self) -> None:
        lanes = (self.range < _WORD_RADIX).nonzero()[0]
        positions = self._next[lanes]
        self.code[lanes] = self.code[lanes] << 32 | self._words[positions]
        self._next[lanes] = positions + 1
        self.range[lanes] <<= 32


def _iter_update_intervals(num_tokens: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        [
            0,
            *(step for step in _FREQUENCY_UPDATE_STEPS if step < num_tokens),
            num_tokens,
        ]
    )


def _count(
    history: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row's distinct IDs with their ranks and counts, in batches of rows.

    An ID's rank is the number of smaller IDs in its row (its cumulative frequency), so every row starts at rank zero.
    """
    for batch_start in range(0, len(history) if history.size else 0, _ROWS_PER_BATCH):
        sorted_ids = np.array(
            history[batch_start : batch_start + _ROWS_PER_BATCH], order="C"
        )
        sorted_ids.sort(axis=1)
        # Set a marker bit on alternate rows so that runs cannot cross row boundaries.
        sorted_ids[1::2] |= 1 << _ID_BITS
        run_offsets = find_run_offsets(sorted_ids.ravel())
        ids = sorted_ids.ravel()[run_offsets[:-1]] & _ID_MASK
        run_offsets = run_offsets.astype(np.uint32)
        yield slice(batch_start, batch_start + len(sorted_ids)), ids, run_offsets[
            :-1
        ] % history.shape[1], np.diff(run_offsets)


def _iter_frequencies(
    history: np.ndarray, next_ids: np.ndarray, vocab_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each column of ``next_ids``, the ranks and counts of its IDs in the matching rows of ``history``."""
    frequencies = np.zeros(next_ids.shape, np.uint32)
    lookup = np.zeros(vocab_size, np.uint32)
    for rows, ids, ranks, counts in _count(history):
        ids = ids.astype(np.intp)
        entries = ranks << 16 | counts
        for row, (start, stop) in enumerate(
            pairwise([*np.flatnonzero(ranks == 0).tolist(), None]), rows.start
        ):
            lookup[ids[start:stop]] = entries[start:stop]
            frequencies[row] = lookup.take(next_ids[row])
            lookup[ids[start:stop]] = 0
    return ((column >> 16, column & 0xFFFF) for column in frequencies.T.copy())


def _fill_rank_table(history: np.ndarray, rank_table: np.ndarray) -> None:
    """Write each sorted row of ``history`` to the start of its ``rank_table`` row, packed as (ID, rank, count - 1)."""
    for rows, ids, ranks, counts in _count(history):
        packed = ((counts - 1).astype(np.uint64) << _ID_BITS | ranks) << _ID_BITS | ids
        rank_table[rows, : history.shape[1]] = np.repeat(packed, counts).reshape(
            -1, history.shape[1]
        )
