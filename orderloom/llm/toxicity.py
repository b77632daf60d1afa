"""Score text toxicity with a recurrent network applied to overlapping windows that cover the whole text.

Each word is represented by two learned embeddings: one for the word itself and one for its character n-grams, which
generalizes to unseen word forms. A text's score is the maximum over its windows, so a slur at the end of a long text
counts as much as one at the start. Labels are per document, so training likewise backpropagates through each document's
highest-scoring window. The model is fitted on a bounded sample; scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyGroups,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from orderloom.llm.labelled import LabelledSample, sample_labelled_documents, sigmoid
from orderloom.llm.recurrent import Adam, ForwardPass, Weights
from orderloom.llm.tasks import iter_text_slices, apply_text_udf
from orderloom.llm.words import TokenizedTexts

SAMPLE_DOCS = 20_000
SAMPLE_BYTES = 48 << 20
THRESHOLD = 0.5
WINDOW_WORDS, STRIDE_WORDS = 128, 96

# Character n-gram sizes in bytes, including the spaces around the word.
_CHAR_NGRAM_SIZES = (5, 8)
# Longer words, such as sentences in scripts without spaces, are split into several.
_MAX_WORD_LENGTH = 48
_TABLE_BITS = 19
_WIDTH, _HIDDEN = 4, 12
_WINDOWS_PER_BATCH = 384


class TrainingConfig(NamedTuple):
    """Training hyperparameters.

    Each step trains on ``batch`` documents. Small samples train for fewer steps, but at least ``least_steps``.
    """

    steps: int = 400
    least_steps: int = 120
    batch: int = 32
    rate: float = 0.02
    table_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed embedding tables for words and character n-grams, plus the network weights."""

    word_table: np.ndarray
    run_table: np.ndarray
    network: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        windows = _SlidingWindows(texts)
        return sigmoid(
            np.maximum.reduceat(windows.logits(self), windows.bounds[:-1]).astype(
                np.float64
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to ``labels.toxic`` on at most ``sample_docs`` labelled texts totalling at most ``sample_bytes``.

    Null labels are ignored, and conflicting labels resolve to 1. Unless both classes are present, every text gets the
    same score: the smoothed fraction of toxic documents, which is below 0.5 if there are none.
    """
    return train(
        sample_labelled_documents(docs, labels, "toxic", sample_docs, sample_bytes),
        config,
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. It depends only on that text, and null is treated as empty."""
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(texts)), text, "double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``. Each row is scored independently."""
    return docs.filter(toxicity_score("text", model) < threshold)


def train(
    sample: LabelledSample, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    rng = np.random.default_rng(config.seed)
    tables = np.zeros((2, 1 << _TABLE_BITS, _WIDTH), np.float32)
    model = ToxicityModel(*tables, Weights.random(2 * _WIDTH, _HIDDEN, rng))
    n_toxic = int(sample.labels.sum())
    n_docs = len(sample.labels)
    model.network.intercept[:] = np.log((n_toxic + 0.1) / (n_docs - n_toxic + 1))
    if not 0 < n_toxic < n_docs:
        model.network.output[:] = 0
        return model

    _init_embeddings_from_counts(model, sample)
    steps = int(np.clip(n_docs // config.batch, config.least_steps, config.steps))
    # Oversample the minority class, and shift the logits by the log sampling ratio to keep them calibrated.
    weights = 1 / np.sqrt(np.bincount(sample.labels))
    logit_shift = np.log(weights[1] / weights[0])
    weights = weights[sample.labels]
    optimizer = Adam(model.network)
    for step, rows in enumerate(
        rng.choice(n_docs, (steps, config.batch), p=weights / weights.sum())
    ):
        windows = _SlidingWindows(sample.texts.take(rows))
        lookup = windows.read(windows.worst(model))
        forward = ForwardPass(model.network, lookup.vectors(model), lookup.is_real)
        logit_grads = (
            sigmoid(forward.logits + logit_shift) - sample.labels[rows]
        ).astype(np.float32) / len(rows)
        weight_grads, input_grads = forward.gradients(logit_grads)
        lr_decay = min(2 * (1 - step / steps), 1)
        optimizer.step(weight_grads, config.rate * lr_decay)
        lookup.move_vectors(model, -config.table_rate * lr_decay * input_grads)
    return model


class _SlidingWindows:
    """Overlapping word windows over a batch of texts. Each text has at least one, and the last is aligned to its end."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts.plain(texts).cut(_MAX_WORD_LENGTH)
        max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = -(-max_starts // STRIDE_WORDS) + 1
        self.bounds = lengths_to_offsets(counts)
        self._owners = lengths_to_parent_indices(counts)
        self._firsts = words.bounds[self._owners] + np.minimum(
            concat_ranges(0, counts) * STRIDE_WORDS, max_starts[self._owners]
        )

    def read(self, windows: np.ndarray | slice) -> _EmbeddingLookup:
        """Build the embedding lookup for the selected windows, with one column per window."""
        positions = self._firsts[windows] + np.arange(WINDOW_WORDS)[:, None]
        return _EmbeddingLookup(
            self.words,
            np.where(
                positions < self.words.bounds[self._owners[windows] + 1], positions, -1
            ),
        )

    def logits(self, model: ToxicityModel) -> np.ndarray:
        starts = range(0, len(self._firsts), _WINDOWS_PER_BATCH)
        lookups = (
            self.read(slice(start, start + _WINDOWS_PER_BATCH)) for start in starts
        )
        return np.concatenate(
            [
                ForwardPass(model.network, lookup.vectors(model), lookup.is_real).logits
                for lookup in lookups
            ]
        )

    def worst(self, model: ToxicityModel) -> np.ndarray:
        return np.lexsort([self.logits(model), self._owners])[self.bounds[1:] - 1]


class _EmbeddingLookup:
    """Maps word positions to the embedding table rows of each distinct word. Position -1 marks padding."""

    def __init__(self, words: TokenizedTexts, positions: np.ndarray):
        self.is_real = positions >= 0
        groups = KeyGroups.of(words.hashes[positions[self.is_real]])
        distinct = positions[self.is_real][groups.examples()]
        self.numbers = np.full(positions.shape, -1)
        self.numbers[self.is_real] = groups.spread(np.arange(len(distinct)))
        self.word_rows = _hash_to_buckets(words.hashes[distinct])

        padded_lengths = words.lengths[distinct] + 2
        self.run_counts = np.maximum(padded_lengths - min(_CHAR_NGRAM_SIZES) + 1, 1)
        offsets = concat_ranges(words.starts[distinct] - 1, self.run_counts)
        remaining = np.repeat(words.ends[distinct] + 1, self.run_counts) - offsets
        self.run_rows = np.array(
            [
                _hash_to_buckets(words.bytes_at(offsets, np.minimum(remaining, n)))
                for n in _CHAR_NGRAM_SIZES
            ]
        )
        self._run_weights = (
            len(_CHAR_NGRAM_SIZES) * self.run_counts[:, None].astype(np.float32)
        ) ** -0.5

    def vectors(self, model: ToxicityModel) -> np.ndarray:
        """Return the input embedding at each position, with zeros for padding."""
        ngram_embeddings = model.run_table.take(self.run_rows, axis=0).sum(axis=0)
        char_embeddings = (
            np.add.reduceat(ngram_embeddings, lengths_to_offsets(self.run_counts)[:-1])
            * self._run_weights
        )
        embeddings = np.hstack(
            [model.word_table.take(self.word_rows, axis=0), char_embeddings]
        )
        return np.pad(embeddings, ((0, 1), (0, 0))).take(self.numbers, axis=0)

    def move_vectors(self, model: ToxicityModel, updates: np.ndarray) -> None:
        """Scatter-add each position's update into the corresponding rows of the word and n-gram embedding tables."""
        sums = [
            np.bincount(self.numbers[self.is_real], component, len(self.word_rows))
            for component in updates[self.is_real].T
        ]
        word_updates, char_updates = np.split(np.array(sums, np.float32), 2)
        ngram_updates = np.repeat(
            char_updates * self._run_weights.T, self.run_counts, axis=1
        )
        for dim in range(_WIDTH):
            np.add.at(model.word_table[:, dim], self.word_rows, word_updates[dim])
            for rows in self.run_rows:
                np.add.at(model.run_table[:, dim], rows, ngram_updates[dim])


def _hash_to_buckets(values: np.ndarray) -> np.ndarray:
    return (
        (values ^ values >> 29) * np.uint64(GOLDEN_RATIO_64) >> 64 - _TABLE_BITS
    ).astype(np.intp)


def _init_embeddings_from_counts(model: ToxicityModel, sample: LabelledSample) -> None:
    """Initialize each embedding from a lower bound on how far its word's or n-gram's toxic rate exceeds the base rate.

    With random initialization, finding the few predictive words among the hundred or so in a window takes many epochs.
    """
    doc_counts = np.zeros((2, 2, 1 << _TABLE_BITS))
    for row_slice in iter_text_slices(sample.texts):
        words = _SlidingWindows(sample.texts[row_slice]).words
        distinct = KeyGroups.within(words.owners, words.hashes).examples()
        lookup = _EmbeddingLookup(words, distinct)
        labels = sample.labels[row_slice][words.owners[distinct]]
        for label, (word_counts, ngram_counts) in enumerate(doc_counts):
            counts = np.bincount(lookup.numbers, labels == label, len(lookup.word_rows))
            np.add.at(word_counts, lookup.word_rows, counts)
            for rows in lookup.run_rows:
                np.add.at(ngram_counts, rows, np.repeat(counts, lookup.run_counts))

    # Lower bound of the Wilson score interval for the fraction of toxic documents, with z = 3.
    n_toxic = doc_counts[1]
    n_total = np.maximum(doc_counts.sum(axis=0), 1)
    base_rate = sample.labels.mean()
    lower_bound = (
        n_toxic + 4.5 - 3 * np.sqrt(n_toxic * (1 - n_toxic / n_total) + 2.25)
    ) / (n_total + 9)
    model.word_table[:, 0], model.run_table[:, 0] = 4 * np.maximum(
        lower_bound - base_rate, 0
    )
