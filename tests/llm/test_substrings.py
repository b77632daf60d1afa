import math
import random

import pytest

from orderloom.llm.substrings import remove_repeated_passages
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpora import make_dataframe, edge_case_texts, split_words


def deduplicate_by_brute_force(rows, width):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_id_by_ngram, results = {}, []
    for doc_id, text in rows:
        for ngram in extract_ngrams(text):
            min_id_by_ngram[ngram] = min(
                min_id_by_ngram.get(ngram, math.inf),
                math.inf if doc_id is None else doc_id,
            )
    for doc_id, text in rows:
        rank = math.inf if doc_id is None else doc_id
        removed_positions = {
            start + offset
            for start, ngram in enumerate(extract_ngrams(text))
            if min_id_by_ngram[ngram] < rank
            for offset in range(width)
        }
        words = split_words(text)
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return sort_rows(results)


def deduplicate_by_spark(spark, rows, width, **options):
    results = remove_repeated_passages(
        make_dataframe(spark, rows), width, **options
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in results
    )


@pytest.mark.parametrize("width", [1, 6])
def test_substring_deduplication_matches_brute_force(spark, many_tasks, width):
    rng = random.Random(2)
    doc_ids = rng.sample(range(-(2**40), 2**40), 150)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "A", "b", "ü"], k=rng.randint(0, 40))))
        for doc_id in doc_ids
    ]
    assert deduplicate_by_spark(
        spark, rows, width, shard_bytes=100
    ) == deduplicate_by_brute_force(rows, width)


def test_merges_removed_intervals_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d - x y z"),
        (2, " é\ta b c d x y z\n\nkeep\nthis a b c"),
        (3, "p q r p q r"),
    ]
    actual = collect_sorted(
        remove_repeated_passages(make_dataframe(spark, rows), window=3),
        "doc_id",
        "text",
        "removed",
    )
    assert actual == [
        (1, rows[0][1], []),
        (2, " é\tkeep\nthis ", [(1, 8), (10, 13)]),
        (3, rows[2][1], []),
    ]


def test_handles_edge_case_rows(spark):
    texts = edge_case_texts()
    rows = [
        *enumerate(texts),
        *enumerate(texts[:5]),
        (None, texts[-1]),
        (None, "z " * 60),
        (None, "z " * 60),
    ]
    rows.append((99, "new " + texts[5][-600:]))
    assert deduplicate_by_spark(spark, rows, 50) == deduplicate_by_brute_force(rows, 50)
    assert deduplicate_by_spark(spark, [], 50) == []


def test_plan_reuses_text_shuffle_exchange(spark, samples, capsys):
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
    )
    deduplicated_df.collect()
    deduplicated_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
