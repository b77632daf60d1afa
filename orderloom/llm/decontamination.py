"""Detect benchmark contamination in training documents, tolerating a few word substitutions.

A *spaced seed* hashes the words at a fixed set of offsets and skips those in between (Ma, Tromp and Li,
"PatternHunter", 2002). Documents and benchmark items are joined on their seeds, and each hit is verified against its
surrounding words. A bounded-size bitmap of the benchmark's seeds filters out nearly all other seeds before the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
)

from orderloom.llm.arrays import GOLDEN_RATIO_64, from_binary, to_binary
from orderloom.llm.tasks import map_batches, map_texts
from orderloom.llm.words import TokenizedTexts
from orderloom.sources.scratch import materialize

# An overlap is ``WINDOW`` aligned words with at most ``SUBSTITUTIONS`` mismatches. For any mismatch positions, at least
# one mask fits in the window with all of its 1s on matching words, so the search is exact.
WINDOW, SUBSTITUTIONS = 13, 2
SEED_MASKS = ("1111111", "1110100111", "11001110101")
# Items too short for such an overlap must match in full. Items below this length are too short to show contamination.
MIN_ITEM_WORDS = 8

# A seed's context covers every window that contains the seed, so it starts this many words earlier.
_LEFT_CONTEXT_WORDS = WINDOW - min(map(len, SEED_MASKS))
_CONTEXT_WORDS = _LEFT_CONTEXT_WORDS + WINDOW
_SEEDS_SCHEMA = (
    "id bigint, n_words bigint, position bigint, seed bigint, context binary"
)
_SPANS_SCHEMA = "doc_id bigint, item_id bigint, shift bigint, start bigint, stop bigint"
# Caps the bitmap at 16 MB. A saturated bitmap only lets more false positives through to the join.
_MAX_BITMAP_BITS = 27


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``(doc_id, item_id, start, stop, item_start)`` for each overlap between a document and a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Word comparisons and offsets ignore case and punctuation.
    The overlap covers words ``[start, stop)`` of the document and begins at word ``item_start`` of the item.

    Null and blank texts never match. Rows with the same id are treated as one document or item, and null is treated as
    a regular id.
    """
    items = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
    item_seeds = materialize(map_texts(items, _extract_seeds, _SEEDS_SCHEMA))
    extract_candidates = partial(_extract_seeds, bitmap=_build_seed_bitmap(item_seeds))
    doc_seeds = map_texts(
        docs.select(col("doc_id").cast("bigint"), "text"),
        extract_candidates,
        _SEEDS_SCHEMA,
    )
    hits = doc_seeds.join(
        item_seeds.toDF(
            "item_id", "item_words", "item_position", "seed", "item_context"
        ),
        "seed",
    )
    spans = map_batches(hits, _verify_seed_hits, _SPANS_SCHEMA).groupBy(
        "doc_id", "item_id", "shift"
    )
    spans = spans.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return spans.select(
        "doc_id",
        "item_id",
        "start",
        "stop",
        (col("start") - col("shift")).alias("item_start"),
    )


def build_contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's ``contaminated`` flag, number of matching benchmark items and longest overlap."""
    length = col("stop") - col("start")
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark)
        .groupBy("doc_id", "item_id")
        .agg(F.max(length).alias("length"))
        .groupBy(col("doc_id").alias("found_id"))
        .agg(
            count("*").alias("n_items"),
            F.max(struct("length", "item_id")).alias("longest"),
        )
    )
    doc_ids = docs.select("doc_id")
    return doc_ids.join(
        materialize(overlap_stats), col("doc_id").eqNullSafe(col("found_id")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("longest.length", lit(0)).alias("overlap_words"),
        "longest.item_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    contaminated_ids = materialize(
        find_benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _extract_seeds(
    rows: pa.RecordBatch, bitmap: np.ndarray | None = None
) -> pa.RecordBatch:
    """Extract seeds and their context words from a batch of texts, optionally filtered by ``bitmap``."""
    words = TokenizedTexts.plain(rows["text"])
    starts, seeds = map(
        np.concatenate,
        zip(*(_hash_spaced_seeds(words, mask, bitmap) for mask in SEED_MASKS)),
    )
    row_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    context_idx = starts[:, None] + np.arange(-_LEFT_CONTEXT_WORDS, WINDOW)
    in_bounds = (context_idx >= words.bounds[row_idx, None]) & (
        context_idx < words.bounds[row_idx + 1, None]
    )
    # Pad positions outside the text with zero.
    context = np.where(
        in_bounds, words.hashes.take(context_idx, mode="clip").astype(np.uint32) | 1, 0
    )
    return pa.record_batch(
        {
            "id": rows.column(0).take(row_idx),
            "n_words": words.counts[row_idx],
            "position": starts - words.bounds[row_idx],
            "seed": seeds.view(np.int64),
            "context": to_binary(context, np.arange(len(context) + 1)),
        }
    )


def _hash_spaced_seeds(
    words: TokenizedTexts, mask: str, bitmap: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    seeds = np.full(max(len(words.hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset, digit in enumerate(mask):
        if digit == "1":
            seeds += words.hashes[offset : offset + len(seeds)]
            seeds *= GOLDEN_RATIO_64
    if bitmap is None:
        starts = np.arange(len(seeds))
    else:
        bit_idx = (seeds >> 64 - _bitmap_index_bits(bitmap)).view(np.int64)
        starts = np.flatnonzero(bitmap[bit_idx >> 6] >> (bit_idx & 63) & 1)
    text_ends = words.bounds[np.searchsorted(words.bounds, starts, side="right")]
    starts = starts[starts + len(mask) <= text_ends]
    return starts, seeds[starts]


def _build_seed_bitmap(item_seeds: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit words with one bit set per seed, sized for a fill ratio of about 0.1%."""
    index_bits = min(item_seeds.count().bit_length() + 10, _MAX_BITMAP_BITS)
    set_bits = item_seeds.select(
        shiftrightunsigned("seed", 64 - index_bits).alias("bit")
    )
    words = (
        set_bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << index_bits - 6, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap


def _bitmap_index_bits(bitmap: np.ndarray) -> int:
    return (64 * len(bitmap) - 1).bit_length()


def _verify_seed_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep hits that fall in an overlap window, and yield the span of matching words across those windows."""
    for hits in batches:
        doc_context, item_context = (
            from_binary(hits[name], np.uint32)[0]
            for name in ("context", "item_context")
        )
        is_match = ((doc_context == item_context) & (doc_context != 0)).reshape(
            -1, _CONTEXT_WORDS
        )
        item_words = hits["item_words"].to_numpy()
        min_matches = np.clip(item_words, MIN_ITEM_WORDS, WINDOW - SUBSTITUTIONS)
        is_overlap = (
            sliding_window_view(is_match, WINDOW, axis=1).sum(axis=2)
            >= min_matches[:, None]
        )

        covered = np.zeros_like(is_match)
        for offset in range(is_overlap.shape[1]):
            covered[:, offset : offset + WINDOW] |= is_overlap[:, offset, None]
        covered &= is_match
        position = hits["position"].to_numpy()
        spans = {
            "doc_id": hits["id"],
            "item_id": hits["item_id"],
            "shift": position - hits["item_position"].to_numpy(),
            "start": position - _LEFT_CONTEXT_WORDS + covered.argmax(axis=1),
            "stop": position + WINDOW - covered[:, ::-1].argmax(axis=1),
        }
        yield pa.record_batch(spans).filter(is_overlap.any(axis=1))
