import random

import pyarrow as pa
import pytest

from orderloom.llm import licenses
from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.license_templates import TEMPLATES, LicenseTemplate
from orderloom.llm.words import TokenizedTexts
from tests.compare import collect_sorted
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    edge_case_texts,
    random_words,
)


def test_lsh_band_count_meets_target_false_negative_rate():
    for similarity in (0.6, 0.8, 1):
        assert (1 - similarity**2) ** licenses.required_band_count(
            similarity, 1e-4
        ) <= 1e-4
    assert (
        licenses.similarity_lower_bound(5, 4, 0.8) == 0.6
        and licenses.similarity_lower_bound(1, 1, 0.8) == 1
    )


def test_retrieval_finds_all_fuzzy_matches_and_skips_unrelated_texts():
    def compute_containment(text, template):
        text_shingles, template_shingles = (
            list(zip(words, words[1:], words[2:])) for words in (text, template)
        )
        windows = (
            text_shingles[start : start + len(template_shingles) * 3 // 2]
            for start in range(len(text_shingles))
        )
        return max(
            (
                len(set(window) & set(template_shingles)) / len(set(template_shingles))
                for window in windows
            ),
            default=0,
        )

    rng = random.Random(8)
    templates = [random_words(rng, length) for length in (3, 6, 9, 17, 18, 25, 40, 90)]
    variants = [
        apply_random_edits(rng, words, rng.randint(0, 1 + len(words) // 15))
        for words in rng.choices(templates, k=200)
    ]
    texts = [
        random_words(rng, rng.randint(0, 20))
        + variant
        + random_words(rng, rng.randint(0, 20))
        for variant in variants
    ]
    index = licenses.TemplateIndex(
        [LicenseTemplate(str(n), " ".join(words)) for n, words in enumerate(templates)]
    )
    actual = [
        {(m.license, m.containment) for m in matches}
        for matches in index.scan(pa.array(map(" ".join, texts)))
    ]
    containment_scores = [
        [compute_containment(text, template) for template in templates]
        for text in texts
    ]
    assert actual == [
        {(str(n), score) for n, score in enumerate(row) if score >= 0.8}
        for row in containment_scores
    ]

    unrelated_texts = TokenizedTexts.plain(
        pa.array(" ".join(random_words(rng, 300)) for _ in range(100))
    )
    assert (
        len(licenses.TemplateIndex().candidates(*unrelated_texts.shingles(3)))
        == 0
        < lengths_to_offsets(unrelated_texts.counts)[-1]
    )


def test_each_built_in_template_matches_only_its_own_license():
    texts = pa.array(
        [f"Some prose.\n{template.text.upper()}\nMore prose." for template in TEMPLATES]
    )
    detected_licenses = [
        [match.license for match in matches]
        for matches in licenses.TemplateIndex().scan(texts)
    ]
    assert detected_licenses == [[template.license] for template in TEMPLATES]


def test_handles_edge_case_rows(spark):
    texts = edge_case_texts()
    notice = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    rows = [
        *enumerate(texts),
        (None, notice),
        (None, notice),
        (9, f"{texts[5]} {notice}"),
    ]
    actual = collect_sorted(licenses.scan_licenses(make_dataframe(spark, rows)))
    assert actual[:8] == [(doc_id, [], []) for doc_id in range(8)]
    assert (
        actual[9:]
        == [
            (
                None,
                ["CC-BY-NC-4.0", "MIT"],
                [("MIT", 1.0, 1, 5), ("CC-BY-NC-4.0", 1.0, 7, 12)],
            )
        ]
        * 2
    )
    assert actual[8][2][0] == ("MIT", 1.0, 120_001, 120_005)
    assert licenses.scan_licenses(make_dataframe(spark, [])).collect() == []


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="3 words"):
        licenses.TemplateIndex([LicenseTemplate("MIT", "MIT")])
