"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    rolling_hash,
    to_binary,
)

# Regular expressions for words and word delimiters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_WHITESPACE = b"\t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()
# Non-ASCII spaces and punctuation: Latin-1, the General Punctuation block, and the ideographic space, comma and period.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"

_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_WHITESPACE_AND_PUNCTUATION_TO_SPACE = bytes.maketrans(
    _WHITESPACE + _PUNCTUATION, b" " * len(_WHITESPACE + _PUNCTUATION)
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace and stored in one buffer. A null text has no words.

    Word ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.
    In ``content``, text ``t`` begins at ``text_starts[t]``, and there is a space on both sides of every word.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = _WHITESPACE_TO_SPACE
    ):
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        raw_bytes, offsets = from_binary(padded, np.uint8)
        self.content = np.frombuffer(
            raw_bytes.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        self.text_starts = offsets + 1
        is_space = self.content == ord(" ")
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def lower_case(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts, lowercasing ASCII letters only."""
        return cls(texts, _WHITESPACE_TO_SPACE.lower())

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase the texts and tokenize them on both whitespace and punctuation."""
        lowered = pc.utf8_lower(texts.cast(pa.string()))
        return cls(
            pc.replace_substring_regex(lowered, _UNICODE_PUNCTUATION_PATTERN, " "),
            _WHITESPACE_AND_PUNCTUATION_TO_SPACE,
        )

    def cut(self, max_bytes: int) -> TokenizedTexts:
        """Return the same texts with each word longer than ``max_bytes`` split into multiple words."""
        long_words = np.flatnonzero(self.lengths > max_bytes)
        if not len(long_words):
            return self
        split_counts = (self.lengths[long_words] - 1) // max_bytes
        splits = np.repeat(
            self.starts[long_words], split_counts
        ) + max_bytes * concat_ranges(1, split_counts)
        delimited = np.insert(self.content, splits, ord(" "))
        return TokenizedTexts(
            to_binary(
                delimited, self.text_starts + np.searchsorted(splits, self.text_starts)
            ).view(pa.string())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.bytes_at(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self.bytes_at(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + mix64(offsets)), lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hashes)

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes of ``content`` at each offset as a little-endian integer."""
        strided_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return strided_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    def strings(self, selection: np.ndarray | slice = slice(None)) -> list[str]:
        delimited = self.content[
            concat_ranges(self.starts[selection], self.lengths[selection] + 1)
        ]
        return delimited.tobytes().decode(errors="replace").split(" ")[:-1]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each shingle of ``width`` words, in order, and the shingle count per text.

        A text with fewer than ``width`` words produces one shingle of all its words. A text with no words produces none.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        offsets = lengths_to_offsets(counts)
        shingles = np.empty(offsets[-1], np.uint64)
        shingles[np.repeat(self.counts >= width, counts)] = rolling_hash(
            self.hashes, width
        )[self.windows(width)[0]]
        for length in range(1, width):
            short_texts = np.flatnonzero(self.counts == length)
            hashes = self.hashes[
                concat_ranges(self.bounds[short_texts], self.counts[short_texts])
            ]
            shingles[offsets[short_texts]] = rolling_hash(hashes, length)[::length]
        return mix64(shingles), counts
