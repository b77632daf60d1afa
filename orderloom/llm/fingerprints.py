"""Fixed-size weighted MinHash fingerprints for estimating the weighted Jaccard similarity of documents.

Each position in a fingerprint is one *consistent weighted sample* of the text's word counts (Ioffe, "Improved
Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). The probability that two texts produce the same sample
is exactly the sum of the per-word minimum counts divided by the sum of the maximums. Each word's random values are
derived from its hash, so fingerprints are comparable across runs and machines.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from orderloom.llm.arrays import KeyGroups, lengths_to_offsets, from_binary, mix64
from orderloom.llm.tasks import ship_library, iter_text_slices, apply_text_udf
from orderloom.llm.words import TokenizedTexts

NUM_SAMPLES = 64

_FIELD_BITS = 21


def fingerprint(text: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Return the fingerprint of a text's ASCII-lowercased words, encoded as eight hex digits per sample.

    Null or blank text gets an all-zero fingerprint. Similarity estimates have an error of about
    ``0.5 / sqrt(samples)``.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, samples=samples), text, "string"
    )


def fingerprint_columns(
    texts: Mapping[str, Column | str], samples: int = NUM_SAMPLES
) -> Column:
    """Return a struct of fingerprints for several text columns, such as the two sides of a pair.

    The same text often appears in multiple pairs, so each distinct text is fingerprinted only once per batch.
    """

    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        encoded = (
            pa.chunked_array(columns).dictionary_encode(null_encoding="encode").chunks
        )
        distinct = encoded[-1].dictionary
        fingerprints = pa.concat_arrays(
            [
                _compute_fingerprints(distinct[s], samples)
                for s in iter_text_slices(distinct)
            ]
        )
        return pa.StructArray.from_arrays(
            [fingerprints.take(column.indices) for column in encoded], field_names
        )

    field_names = list(texts)
    ship_library(SparkSession.active())
    return arrow_udf(
        fingerprint_batch, ", ".join(f"{name} string" for name in field_names)
    )(*texts.values())


def fingerprint_documents(docs: DataFrame, samples: int = NUM_SAMPLES) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row. Ids are passed through, so they may be null or duplicated."""
    return docs.select("doc_id", fingerprint("text", samples).alias("fingerprint"))


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the fraction of matching samples in two equal-length fingerprints, or null if either is null."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        both_valid = np.logical_and(left.is_valid(), right.is_valid())
        left_samples, offsets = from_binary(left.filter(both_valid), np.uint64)
        right_samples, right_offsets = from_binary(right.filter(both_valid), np.uint64)
        if not np.array_equal(offsets, right_offsets):
            raise ValueError(
                "fingerprints with different numbers of samples can't be compared"
            )
        scores = np.zeros(len(left))
        scores[both_valid] = np.diff(
            lengths_to_offsets(left_samples == right_samples)[offsets]
        ) / np.diff(offsets)
        return pa.array(scores, mask=~both_valid)

    ship_library(SparkSession.active())
    return arrow_udf(compute_similarity, "double")(left_col, right_col)


def compute_weighted_minhash(
    terms: np.ndarray, weights: np.ndarray, counts: np.ndarray, samples: int
) -> np.ndarray:
    """Return a row of 32-bit samples per bag, where bag ``i`` has ``counts[i]`` distinct, positively weighted terms."""
    signatures = np.zeros((len(counts), samples), np.uint32)
    nonempty_rows = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[nonempty_rows]
    # A (term, weight) pair gets the same random values in every bag, so compute them once per distinct pair.
    groups = KeyGroups.of(terms ^ mix64(weights.astype(np.float64).view(np.uint64)))
    terms = terms[groups.examples()]
    log_weights = np.log(weights[groups.examples()], dtype=np.float32)
    term_idx = np.arange(len(terms))
    inverse_idx = groups.spread(term_idx)

    for sample_idx, seed in enumerate(mix64(np.arange(1, samples + 1))):
        u1, u2, u3 = _bits_to_uniforms(bits := mix64(terms ^ seed))
        u4, beta, _ = _bits_to_uniforms(mix64(bits))
        # The sum of two exponential variables follows a Gamma(2, 1) distribution.
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights / r + beta)
        cost = c * np.exp(-r * (level - beta + 1))
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum cost and its term index.
        packed_costs = cost.view(np.uint32).astype(np.int64) << 32 | term_idx
        min_idx = np.minimum.reduceat(packed_costs[inverse_idx], starts) & 0xFFFFFFFF
        signatures[nonempty_rows, sample_idx] = mix64(
            terms[min_idx] + level[min_idx].astype(np.uint64)
        )
    return signatures


def _bits_to_uniforms(bits: np.ndarray) -> list[np.ndarray]:
    """Convert each random 64-bit value into three uniform values in the open interval (0, 1)."""
    fields = [
        (bits >> _FIELD_BITS * i).astype(np.int32) & (1 << _FIELD_BITS) - 1
        for i in range(3)
    ]
    return [(field.astype(np.float32) + 0.5) / (1 << _FIELD_BITS) for field in fields]


def _compute_fingerprints(texts: pa.Array, samples: int) -> pa.Array:
    words = TokenizedTexts.lower_case(texts)
    term_groups = KeyGroups.within(words.owners, words.hashes)
    weights = np.zeros(len(words.hashes), np.int64)
    weights[term_groups.examples()] = term_groups.sizes()
    distinct_idx = np.flatnonzero(weights)
    counts = np.diff(np.searchsorted(distinct_idx, words.bounds))
    signatures = compute_weighted_minhash(
        words.hashes[distinct_idx], weights[distinct_idx], counts, samples
    )
    return pa.array(
        [signature.tobytes().hex() for signature in signatures.astype(">u4")],
        pa.string(),
    )
