import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from orderloom.llm.prefix_tree import PrefixTree
from tests import brute_force
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    edge_case_texts,
    random_words,
    split_words,
)


def groups_by_brute_force(rows, width=5, threshold=Fraction(4, 5)):
    def extract_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [extract_shingles(text) for _, text in rows]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    groups = [group for _, group, _ in brute_force.components(range(len(rows)), edges)]
    doc_ids_by_group = brute_force.group_by_key(
        (group, row[0]) for group, row in zip(groups, rows) if row[0] is not None
    )
    return sort_rows(
        (
            row[0],
            len(shingle_sets[i]),
            min(doc_ids_by_group[groups[i]], default=None),
            sum(i in edge for edge in edges),
        )
        for i, row in enumerate(rows)
    )


def test_prefix_tree_search_matches_brute_force():
    rng = random.Random(3)
    indexed_sets, probe_sets = (
        [set(rng.sample(range(12), rng.randint(1, 10))) for _ in range(200)]
        for _ in range(2)
    )
    probe_sets[0] |= {99}
    arrays = [
        [np.array(sorted(elements)) for elements in sets]
        for sets in (indexed_sets, probe_sets)
    ]
    # The size of every third indexed set includes an extra element that no probe can contain.
    sizes = np.array(
        [
            len(elements) + (set_id % 3 == 0)
            for set_id, elements in enumerate(indexed_sets)
        ]
    )
    matches = PrefixTree(arrays[0], sizes).matches(
        arrays[1], np.array(list(map(len, probe_sets))), Fraction(2, 3)
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, indexed_set in enumerate(indexed_sets)
        for probe_id, probe_set in enumerate(probe_sets)
        if 3 * len(indexed_set & probe_set)
        >= 2 * (sizes[set_id] + len(probe_set - indexed_set))
    ]


@pytest.mark.parametrize(
    "block_shingles",
    [2_000, 1_000_000],
    ids=["families cut into blocks", "whole families"],
)
def test_exact_near_and_transitive_duplicates_match_brute_force(
    spark, many_tasks, block_shingles
):
    rng = random.Random(4)
    base, revision, shared_prefix = (
        random_words(rng, 110),
        random_words(rng, 90),
        random_words(rng, 30),
    )
    texts = [base] * 20 + [
        apply_random_edits(rng, base, rng.randint(1, 3), ["x", "y"]) for _ in range(90)
    ]
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(40)]
    texts += [
        shared_prefix + random_words(rng, rng.randint(0, 8)) for _ in range(50)
    ] + [random_words(rng, 20) for _ in range(20)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    groups_df = find_near_duplicate_groups(
        make_dataframe(spark, rows), shard_bytes=2_000, block_shingles=block_shingles
    )
    assert collect_sorted(groups_df) == groups_by_brute_force(rows)


def test_custom_shingle_size_and_threshold(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.choices("abcdeF", k=rng.randint(1, 9))))
        for doc_id in range(150)
    ]
    groups_df = find_near_duplicate_groups(
        make_dataframe(spark, rows),
        shingle_words=2,
        threshold=0.5,
        block_shingles=1_000,
    )
    assert collect_sorted(groups_df) == groups_by_brute_force(rows, 2, Fraction(1, 2))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    texts = edge_case_texts()
    rows = [
        *enumerate(texts),
        *enumerate(texts[:5]),
        (20, texts[5] + " more"),
        (None, "X"),
        (None, "alone"),
        (3, "É"),
    ]
    rows += [
        (30, "a b c d e f g h"),
        (31, "A b c d e f g h i"),
        (32, "b c d e f g h i j"),
        (33, "é"),
        (34, "a b"),
    ]
    assert collect_sorted(
        find_near_duplicate_groups(make_dataframe(spark, rows))
    ) == groups_by_brute_force(rows)
    assert find_near_duplicate_groups(make_dataframe(spark, [])).collect() == []


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    docs = make_dataframe(
        spark,
        [
            (5, "same words"),
            (2, "Same\nwords"),
            (7, None),
            (8, None),
            (None, "other words"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted(
        deduplicated_df, "doc_id"
    ) == [(2,), (7,), (8,), (None,)]
