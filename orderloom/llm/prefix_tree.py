"""Compressed trie of sorted sets for batched set similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import lengths_to_parent_indices

# Limits the size of the membership matrix (tree elements by probes).
_TABLE_CELLS = 1 << 22


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check whether sets with these sizes and overlap meet a Jaccard threshold. Accepts scalars, arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


class _Node(NamedTuple):
    label: np.ndarray  # elements on the edge from the parent
    least_size: int  # minimum set size in this subtree
    most_left: (
        int  # maximum number of elements after the label for any set in this subtree
    )
    ending: list[int]
    children: list[_Node]


class PrefixTree:
    """Trie of non-empty sets given as ascending arrays. Overlap with a shared prefix is computed only once.

    ``sizes`` may exceed the array lengths, since elements unique to one set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        self._elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._root = self._grow(
            np.split(
                codes,
                np.cumsum([len(elements) for elements in sets[:-1]], dtype=np.int64),
            )
        )
        self.most_probes = max(_TABLE_CELLS // len(self._elements), 1)

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for each stored set with a match. Pass at most ``most_probes`` probes."""
        membership = self._membership(probes)
        prefix_counts = np.cumsum(membership, axis=0, dtype=np.int32)
        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, candidates, overlap = stack.pop()
            if len(node.label):
                overlap = (
                    overlap
                    + membership[node.label].sum(axis=0, dtype=np.int32)[candidates]
                )
                # Additional overlap in this subtree is bounded by the elements remaining on either side.
                remaining = np.minimum(
                    prefix_counts[-1, candidates]
                    - prefix_counts[node.label[-1], candidates],
                    node.most_left,
                )
                can_match = is_similar(
                    overlap + remaining, sizes[candidates], node.least_size, threshold
                )
                candidates, overlap = candidates[can_match], overlap[can_match]
            if not len(candidates):
                continue
            for set_index in node.ending:
                matched_probes = candidates[
                    is_similar(
                        overlap, sizes[candidates], self._sizes[set_index], threshold
                    )
                ]
                if len(matched_probes):
                    yield set_index, matched_probes
            stack += [(child, candidates, overlap) for child in node.children]

    def _membership(self, probes: Sequence[np.ndarray]) -> np.ndarray:
        elements = np.concatenate(probes)
        codes = np.minimum(
            np.searchsorted(self._elements, elements), len(self._elements) - 1
        )
        is_known = self._elements[codes] == elements
        membership = np.zeros((len(self._elements), len(probes)), np.uint8)
        membership[
            codes[is_known],
            lengths_to_parent_indices([len(probe) for probe in probes])[is_known],
        ] = 1
        return membership

    def _grow(self, sets: list[np.ndarray]) -> _Node:
        """Build the trie. In lexicographic order, each subtree is contiguous and branches where its sets first differ."""
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        lengths = np.array([len(sets[i]) for i in order])
        sizes = self._sizes[order]
        prefix_lengths = np.array(
            [_common_prefix_length(sets[i], sets[j]) for i, j in pairwise(order)],
            np.int64,
        )

        roots: list[_Node] = []
        stack = [(0, len(order), 0, roots)]
        while stack:
            low, high, depth, siblings = stack.pop()
            split_depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
            label = sets[order[low]][depth:split_depth]
            node = _Node(
                label,
                sizes[low:high].min(),
                lengths[low:high].max() - split_depth,
                [],
                [],
            )
            siblings.append(node)
            boundaries = (
                low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == split_depth)
            )
            for start, stop in pairwise([low, *boundaries.tolist(), high]):
                if lengths[start] == split_depth:
                    node.ending.append(order[start])
                else:
                    stack.append((start, stop, split_depth, node.children))
        return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
