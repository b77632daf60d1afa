"""NumPy helpers for hashing and ragged arrays (variable-length lists stored in one flat array)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hash(
    values: np.ndarray, width: int, base: int = GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each sliding window of ``width`` values: a polynomial in ``base``, modulo 2 ** 64.

    Each window's hash is built from the hashes of its halves, so only O(log width) passes over the array are needed.
    """
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values
    if width % 2:
        return (
            rolling_hash(values, width - 1, base)[:-1] * np.uint64(base)
            + values[width - 1 :]
        )
    half_width = width // 2
    half_hashes = rolling_hash(values, half_width, base)
    return (
        half_hashes[:-half_width] * np.uint64(pow(base, half_width, 1 << 64))
        + half_hashes[half_width:]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


class KeyGroups(NamedTuple):
    """Sort-based grouping by key: ``order`` holds the sort indices and ``bounds`` the group offsets into them."""

    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyGroups:
        order = np.argsort(keys)
        return cls(order, find_run_offsets(keys[order]))

    @classmethod
    def within(cls, parent_ids: np.ndarray, hashes: np.ndarray) -> KeyGroups:
        """Group by parent ID and hash."""
        return cls.of(hashes ^ mix64(parent_ids))

    def examples(self) -> np.ndarray:
        """Return the index of one representative element per group."""
        return self.order[self.bounds[:-1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self.order], self.bounds[:-1])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its members, in their original order."""
        member_values = np.empty(len(self.order), group_values.dtype)
        member_values[self.order] = np.repeat(group_values, self.sizes())
        return member_values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list as raw bytes. Spark transfers binary values in bulk but copies arrays element by element."""
    byte_offsets = pa.array(offsets * values[:1].nbytes, pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, which must not contain nulls."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
