"""Deduplicate substrings across documents by removing passages that appear in an earlier document.

Each sliding window of words gets two Rabin-Karp hashes, and a corpus-wide aggregation finds the minimum document id
for each window. Windows that also occur in a document with a smaller id are merged into maximal intervals and removed.
For the motivation, see Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import lengths_to_offsets, mix64, rolling_hash, to_list_array
from orderloom.llm.tallies import SHARD_BYTES, aggregate_corpus
from orderloom.llm.words import TokenizedTexts

WINDOW_WORDS = 50
_SECOND_HASH_BASE = 0xD1342543DE82EF95
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``(doc_id, text, n_words, n_removed, removed)`` for each row: the remaining text, with whitespace preserved,
    and the removed intervals as word positions ``[start, stop)``. Words are compared without normalization, and windows
    are matched against the original input. The probability that a hash collision flags a window as a duplicate is
    about 1e-13, regardless of corpus size.

    Null text is treated as empty. Duplicates within a document, or between rows that share an id, are not removed.
    Null ids sort last.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    return aggregate_corpus(
        docs,
        partial(_WindowShard, width=window),
        np.minimum,
        _RESULT_SCHEMA,
        shard_bytes,
    )


class _WindowShard:
    """The sliding windows of one shard, keyed by hash, with the document id as the value to aggregate."""

    def __init__(self, doc_ids: pa.Array, texts: pa.Array, width: int):
        self.doc_ids = doc_ids
        self.texts = texts
        self.width = width
        self.words = TokenizedTexts(texts)
        self.firsts, counts = self.words.windows(width)
        self.keys = rolling_hash(self.words.hashes, width)[self.firsts]
        self.amounts = np.repeat(
            doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy(), counts
        )

    @property
    def routes(self) -> np.ndarray:
        return mix64(
            rolling_hash(self.words.hashes, self.width, _SECOND_HASH_BASE)[self.firsts]
        )

    def conclude(self, aggregates: np.ndarray) -> pa.Table:
        words = self.words
        row_indices, starts, stops = self._merge(self.firsts[aggregates < self.amounts])
        offsets = np.searchsorted(row_indices, np.arange(len(self.texts) + 1))

        # Remove each interval's trailing whitespace too, so the surrounding words keep their original separator.
        byte_ends = np.minimum(
            np.append(words.starts, len(words.content))[stops],
            words.text_starts[row_indices + 1],
        )
        byte_ranges = (
            np.column_stack([words.starts[starts], byte_ends])
            - words.text_starts[row_indices, None]
        )
        texts = self.texts.fill_null("").cast(pa.binary()).to_pylist()
        for row in np.unique(row_indices):
            edges = [
                0,
                *byte_ranges[offsets[row] : offsets[row + 1]].ravel().tolist(),
                None,
            ]
            texts[row] = b"".join(
                texts[row][start:stop] for start, stop in zip(edges[0::2], edges[1::2])
            )

        word_offsets = words.bounds[row_indices]
        intervals = pa.StructArray.from_arrays(
            [starts - word_offsets, stops - word_offsets], ["start", "stop"]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(stops - starts)[offsets]),
                "removed": to_list_array(intervals, offsets),
            }
        )

    def _merge(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the windows at ``starts`` into maximal word intervals and return their row indices, starts and stops."""
        row_indices = np.searchsorted(self.words.bounds, starts, side="right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self.width) | (np.diff(row_indices) > 0)
        return (
            row_indices[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            starts[is_boundary[1:]] + self.width,
        )
