"""Collect a bounded sample of labelled texts for training a classifier in a single process."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)


class Fold(NamedTuple):
    """A hash-based split containing the documents where ``crc32(str(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def holds(self, id_col: str = "doc_id") -> Column:
        """Return whether each row belongs to this fold. Rows with a null id never do."""
        return (crc32(col(id_col).cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


class LabelledSample(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, max_bytes: int
) -> LabelledSample:
    """Return a deterministic random sample of up to ``max_docs`` labelled texts, totalling at most ``max_bytes``.

    Labels other than 0 and 1 are ignored, and an id with both is labelled 1. Duplicate rows are sampled at most once,
    texts are never truncated, and null text is treated as empty.
    """
    doc_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("lot", xxhash64("doc_id", "text"))

    # Sample on ids and sizes so that only the selected texts are shuffled.
    sizes = texts.select("doc_id", "lot", octet_length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    candidates = (
        sizes.distinct()
        .join(doc_labels, "doc_id")
        .orderBy("lot", "doc_id")
        .limit(max_docs)
    )
    candidates = candidates.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("lot", "doc_id"))
    )
    sampled_ids = candidates.filter(col("so_far") <= max_bytes).select(
        "doc_id", "lot", "label"
    )
    sample = (
        texts.join(broadcast(sampled_ids), ["doc_id", "lot"])
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    return LabelledSample(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
