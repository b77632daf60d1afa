import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from orderloom.llm.arrays import mix64
from orderloom.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_columns,
    fingerprint_similarity,
    compute_weighted_minhash,
)
from tests.compare import collect_sorted
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    edge_case_texts,
    random_words,
)


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    weights = np.random.default_rng(1).gamma(1, 3, (6, 12))
    weights[1] = 2 * weights[0]
    signatures = compute_weighted_minhash(
        np.tile(mix64(np.arange(12)), 6), weights.ravel(), np.full(6, 12), 6_000
    )
    for i in range(1, 6):
        similarity = (
            np.minimum(weights[0], weights[i]).sum()
            / np.maximum(weights[0], weights[i]).sum()
        )
        assert (signatures[0] == signatures[i]).mean() == pytest.approx(
            similarity, abs=0.025
        )


def test_fingerprint_similarity_estimates_weighted_jaccard_of_word_counts(spark):
    rng = random.Random(9)
    base = random_words(rng, 900)
    variants = [
        apply_random_edits(rng, base, num_edits, ["new", "word"])
        for num_edits in (0, 50, 300, 600, 900)
    ] + [base * 4]
    pairs_df = spark.createDataFrame(
        [(n, " ".join(base), " ".join(variant)) for n, variant in enumerate(variants)],
        list("nab"),
    )
    estimates = collect_sorted(
        pairs_df.select(
            "n", fingerprint_similarity(fingerprint("a", 1024), fingerprint("b", 1024))
        )
    )
    word_counts = [(Counter(base), Counter(variant)) for variant in variants]
    expected = [
        (left & right).total() / (left | right).total() for left, right in word_counts
    ]
    assert [similarity for _, similarity in estimates] == pytest.approx(
        expected, abs=0.05
    ) and (estimates[0][1], estimates[4][1]) == (1, 0)


def test_edge_case_fingerprints_are_independent_of_batching(spark):
    texts = edge_case_texts()
    single_row_fingerprints = [
        fingerprint_documents(make_dataframe(spark, [(None, text)])).first().fingerprint
        for text in texts
    ]
    batched_df = fingerprint_documents(make_dataframe(spark, [*enumerate(texts)] * 2))
    assert collect_sorted(batched_df) == sorted(
        [*enumerate(single_row_fingerprints)] * 2
    )
    assert (
        set(single_row_fingerprints[:3]) == {"0" * 512}
        and len(set(single_row_fingerprints)) == 6
    )
    pairs_df = spark.createDataFrame(
        zip(texts, texts[::-1]), "a string, b string"
    ).coalesce(1)
    assert pairs_df.select(fingerprint_columns({"a": "a", "b": "b"})).collect() == [
        (pair,) for pair in zip(single_row_fingerprints, single_row_fingerprints[::-1])
    ]
    nullable_fingerprint = when(col("doc_id") > 0, col("fingerprint"))
    assert collect_sorted(
        batched_df.select(
            fingerprint_similarity("fingerprint", nullable_fingerprint)
        ).distinct()
    ) == [(1.0,), (None,)]
    assert fingerprint_documents(make_dataframe(spark, [])).collect() == []
