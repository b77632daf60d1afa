import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderloom.llm.jobs import round_robin_weights
from orderloom.llm.mixing import (
    plan_mixture,
    resample_documents,
    compute_source_targets,
)
from tests.brute_force import group_by_key
from tests.compare import collect_sorted
from tests.llm.corpora import make_dataframe, edge_case_texts, split_words

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def targets_by_spark(spark, sizes, weights, **options):
    sizes = make_dataframe(spark, sizes.items(), "source string, source_size bigint")
    return dict(
        compute_source_targets(sizes, weights, **options)
        .select("source", "target")
        .collect()
    )


def targets_by_redistribution(sizes, weights, word_budget):
    total_weight = sum(Fraction(weights[source]) for source in sizes)
    targets = {
        source: word_budget * Fraction(weights[source]) / total_weight
        for source in sizes
    }
    if not (
        capped_targets := {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
    ):
        return {source: float(target) for source, target in targets.items()}
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped_targets
    }
    return capped_targets | targets_by_redistribution(
        uncapped_sizes, weights, word_budget - sum(capped_targets.values())
    )


def test_redistributes_shortfall_from_small_sources(spark):
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert targets_by_spark(spark, sizes, weights) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert targets_by_spark(spark, {"a": 50, None: 50}, {"a": 2, None: 1}) == {
        "a": 200 / 3,
        None: 100 / 3,
    }
    assert targets_by_spark(spark, {"a": 10, "b": 90}, {"a": 1}) == {"a": 30, "b": 0}
    assert targets_by_spark(spark, {"a": 10}, {}) == {"a": 0}


@pytest.mark.parametrize("share", [0.25, 2.5, 4])
def test_targets_match_recursive_redistribution(spark, many_tasks, share):
    rng = random.Random(18)
    sizes = {f"host {n}": int(rng.paretovariate(0.7)) for n in range(300)}
    weights = {source: size**0.3 for source, size in sizes.items()}
    expected = targets_by_redistribution(
        sizes, weights, Fraction(share) * sum(sizes.values())
    )
    assert targets_by_spark(
        spark, sizes, F.pow("source_size", 0.3), share=share
    ) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("weight", [-1, float("inf"), float("nan")])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError):
        targets_by_spark(spark, {"a": 1}, lit(weight))


def test_handles_skewed_high_cardinality_sources_without_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'a b c d' AS text", "string(least(id, 120000)) AS source"
    )
    mixture = plan_mixture(docs, round_robin_weights(), share=2.5, block_words=8)
    sampled_totals_df = mixture.documents.groupBy("source_size").agg(F.sum("taken"))
    assert collect_sorted(sampled_totals_df) == [(4, 1_440_000), (320_000, 560_000)]
    assert resample_documents(docs, mixture).count() == 500_000


def test_blocks_are_equal_sized_and_interleaved_by_weight(spark, many_tasks):
    rng = random.Random(10)
    sources = ["hot"] * 6 + ["b", "b", "Z", "é", None]
    docs = make_dataframe(
        spark,
        [(n, "word " * rng.randint(0, 90), rng.choice(sources)) for n in range(400)],
        SOURCED_DOCS_SCHEMA,
    )
    mixture = plan_mixture(docs, round_robin_weights(), block_words=20)
    documents = mixture.documents.collect()
    segments = mixture.pieces.orderBy("slot", "position").collect()

    targets = {row.source: row.target for row in documents}
    assert targets["b"] == targets[None] == pytest.approx(2 * targets["hot"])
    for source, rows in group_by_key((row.source, row) for row in documents).items():
        assert sum(row.taken for row in rows) == round(targets[source])
        assert sum(row.size for row in rows) == rows[0].source_size
        epochs = [row.taken / row.size for row in rows if row.size]
        assert max(epochs) <= 3 and max(epochs) - min(epochs) <= 1

    sampled_words = Counter(
        (row.doc_id, row.epoch, row.first_word + offset)
        for row in segments
        for offset in range(row.n_words)
    )
    assert set(sampled_words.values()) == {1}
    assert Counter(doc_id for doc_id, _, _ in sampled_words) == {
        row.doc_id: row.taken for row in documents if row.taken
    }
    blocks = list(group_by_key((row.slot, row) for row in segments).values())
    assert sum(sum(row.n_words for row in block) != 20 for block in blocks) <= len(
        targets
    )
    schedule = [block[0].source for block in blocks]
    for end in range(0, len(schedule), 25):
        for source in targets:
            assert (
                abs(
                    schedule[:end].count(source)
                    - end * schedule.count(source) / len(schedule)
                )
                < 5
            )

    assert collect_sorted(
        plan_mixture(docs.repartition(7), round_robin_weights(), block_words=20).pieces
    ) == collect_sorted(mixture.pieces)
    assert collect_sorted(
        plan_mixture(docs, round_robin_weights(), seed=1).documents
    ) != collect_sorted(mixture.documents)


def test_resampling_repeats_or_drops_whole_documents(spark):
    rows = [(n, "one two", "large") for n in range(9)] + [
        (None, "one two", "small"),
        (10, None, "small"),
    ]
    docs = make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)
    resampled_df = resample_documents(
        docs, plan_mixture(docs, {"large": 1, "small": 1})
    )
    assert resampled_df.columns == docs.columns
    assert collect_sorted(resampled_df.groupBy("source", "text").count()) == [
        ("large", "one two", 7),
        ("small", "one two", 3),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (n % 3 or None, text, None if text else "blank")
        for n, text in enumerate(edge_case_texts())
    ] * 2
    documents = plan_mixture(
        make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA), round_robin_weights()
    ).documents
    sizes = sorted(len(split_words(text)) for _, text, _ in rows)
    assert collect_sorted(documents, "size", "taken") == [
        (size, size) for size in sizes
    ]
    assert (
        plan_mixture(
            make_dataframe(spark, [], SOURCED_DOCS_SCHEMA), round_robin_weights()
        ).documents.collect()
        == []
    )
