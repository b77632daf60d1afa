"""Score text quality from simple character, word and repetition statistics.

The model is fitted on a bounded sample and consists of a few small tables, so scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from orderloom.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from orderloom.llm.arrays import KeyGroups, lengths_to_parent_indices
from orderloom.llm.labelled import sample_labelled_documents
from orderloom.llm.tasks import iter_text_slices, apply_text_udf
from orderloom.llm.words import TokenizedTexts

SAMPLE_DOCS = 20_000
SAMPLE_BYTES = 48 << 20

_SENTENCE_MARKS = ".,;:?'\"()-"
_CHAR_CLASSES = {
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "sentence_mark": _SENTENCE_MARKS.encode(),
    "symbol": string.punctuation.encode().translate(None, _SENTENCE_MARKS.encode()),
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to ``labels.quality`` on at most ``sample_docs`` labelled texts and ``sample_bytes`` total bytes.

    Null labels are ignored, and conflicting labels resolve to 1. With no labels, every text scores 0.5.
    """
    texts, targets = sample_labelled_documents(
        docs, labels, "quality", sample_docs, sample_bytes
    )
    features = [
        _build_feature_matrix(texts[batch_slice])
        for batch_slice in iter_text_slices(texts)
    ]
    return fit_additive_model(
        np.concatenate(features) if features else np.empty((0, 0)),
        targets,
        boosting_config,
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that the full text is high quality, based on the text alone. Null is treated as empty."""
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        text,
        "double",
    )


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the features keyed by name, in the order that the model's terms index them."""
    words = TokenizedTexts(texts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_starts)

    def mean_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / n_words

    def max_by_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.maximum.at(maxima := np.zeros(len(texts), np.int64), text_indices, values)
        return maxima

    char_classes = np.frombuffer(
        words.content.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    last_bytes = words.content[words.ends - 1]
    repeats_previous = np.zeros(len(words.hashes), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    features = {
        "words": words.counts,
        "words_per_line": words.counts
        / (pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1),
        "mean_word_length": mean_by_text(words.lengths),
        "longest_word": max_by_text(words.owners, words.lengths),
        "one_letter_words": mean_by_text(words.lengths == 1),
        "short_words": mean_by_text(words.lengths <= 3),
        "long_words": mean_by_text(words.lengths >= 15),
        "sentence_ends": mean_by_text(last_bytes == ord(".")),
        "echoed_words": mean_by_text(repeats_previous),
    }
    for class_id, name in enumerate(_CHAR_CLASSES, 1):
        positions = np.flatnonzero(char_classes == class_id)
        features[f"{name}_share"] = (
            np.diff(np.searchsorted(positions, words.text_starts)) / n_bytes
        )
        features[f"{name}_initials"] = mean_by_text(
            char_classes[words.starts] == class_id
        )
    for width in (1, 3):
        shingles, counts = words.shingles(width)
        ngram_groups = KeyGroups.within(
            text_indices := lengths_to_parent_indices(counts), shingles
        )
        text_indices, total = text_indices[ngram_groups.examples()], np.maximum(
            counts, 1
        )
        features[f"distinct_{width}_grams"] = (
            np.bincount(text_indices, minlength=len(texts)) / total
        )
        features[f"commonest_{width}_gram"] = (
            max_by_text(text_indices, ngram_groups.sizes()) / total
        )
    return features


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))
