import random
from itertools import combinations

from orderloom.llm import decontamination
from orderloom.llm.decontamination import (
    SEED_MASKS,
    MIN_ITEM_WORDS,
    SUBSTITUTIONS,
    WINDOW,
)
from tests.compare import collect_sorted
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    edge_case_texts,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def overlaps(doc, item):
    min_matches = min(max(len(item), MIN_ITEM_WORDS), WINDOW - SUBSTITUTIONS)
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= i + shift < len(doc) and doc[i + shift] == word
            for i, word in enumerate(item)
        ]
        if any(
            sum(matches[start : start + WINDOW]) >= min_matches
            for start in range(len(item))
        ):
            return True
    return False


def test_seed_masks_tolerate_all_allowed_substitutions():
    seed_positions = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(WINDOW), SUBSTITUTIONS):
        assert any(
            positions.isdisjoint(substituted_positions) for positions in seed_positions
        )


def test_benchmark_overlaps_match_brute_force(spark):
    rng = random.Random(6)
    items = [
        random_words(rng, length) for length in (5, 7, 8, 10, 11, 12, 13, 14, 20, 30)
    ]
    docs = []
    for _ in range(200):
        item = rng.choice(items)
        excerpt = apply_random_edits(rng, item, rng.randint(0, len(item) // 4))[
            rng.choice([0, 0, 2]) :
        ]
        docs.append(
            random_words(rng, rng.randint(0, 3))
            + excerpt
            + random_words(rng, rng.randint(0, 3))
        )
    input_dfs = make_dataframe(spark, enumerate(map(" ".join, docs))), make_dataframe(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    expected = [
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if overlaps(doc, item)
    ]
    assert (
        collect_sorted(
            decontamination.find_benchmark_overlaps(*input_dfs), "doc_id", "item_id"
        )
        == expected
    )
    assert 50 < len(expected) < 150


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = random_words(random.Random(7), 30)
    excerpt = ", ".join(item[5:12] + ["CHANGED"] + item[13:25]).upper()
    docs = make_dataframe(
        spark,
        [
            (1, f"Two words: “{excerpt}!” The end."),
            (2, " ".join(item[:7])),
            (3, " ".join(item[7:14])),
        ],
    )
    overlaps_df = decontamination.find_benchmark_overlaps(
        docs.coalesce(1), make_dataframe(spark, [(9, " ".join(item))], ITEMS_SCHEMA)
    )
    assert collect_sorted(overlaps_df) == [(1, 9, 2, 22, 5)]


def test_handles_edge_case_rows(spark):
    texts = edge_case_texts()
    suffix = " ".join(texts[5].split()[-20:])
    docs = make_dataframe(spark, [*enumerate(texts), (3, "x"), (None, suffix)])
    benchmark = make_dataframe(
        spark,
        [(1, suffix), (1, suffix), (None, "again " * 13), (2, None), (3, ""), (4, "x")],
        ITEMS_SCHEMA,
    )
    report = collect_sorted(decontamination.build_contamination_report(docs, benchmark))
    assert [row for row in report if row[1]] == [
        (5, True, 1, 20, 1),
        (7, True, 1, 13, None),
        (None, True, 1, 20, 1),
    ]
    assert len(report) == 10
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_sorted(clean_df, "doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
        (6,),
    ]
    assert (
        decontamination.drop_contaminated(
            docs, make_dataframe(spark, [], ITEMS_SCHEMA)
        ).count()
        == 10
    )
    assert (
        decontamination.build_contamination_report(
            make_dataframe(spark, []), benchmark
        ).collect()
        == []
    )
