import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.arrays import GOLDEN_RATIO_64, mix64, rolling_hash
from orderloom.llm.tasks import iter_text_slices
from orderloom.llm.words import TokenizedTexts
from tests.llm.corpora import edge_case_texts, split_words


def test_splits_words_on_ascii_whitespace():
    texts = edge_case_texts()
    words = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    assert words.strings() == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@pytest.mark.parametrize("texts", [[None], ["", " "]])
def test_batch_without_words_has_no_shingles(texts):
    shingles, counts = TokenizedTexts.plain(pa.array(texts, pa.string())).shingles(3)
    assert len(shingles) == 0 and counts.tolist() == [0] * len(texts)


def test_plain_lowercases_and_strips_punctuation():
    texts = pa.array(["“ÉTÉ”, it's—a\xa0TEST."])
    assert TokenizedTexts.plain(texts).strings() == ["été", "it", "s", "a", "test"]
    assert TokenizedTexts.lower_case(texts).strings() == ["“ÉtÉ”,", "it's—a\xa0test."]


def test_splits_long_words_without_losing_bytes():
    words = TokenizedTexts(pa.array(["abcdefg hi", None, "abc abcd"])).cut(3)
    assert words.strings() == [
        "abc",
        "def",
        "g",
        "hi",
        "abc",
        "abc",
        "d",
    ] and words.counts.tolist() == [4, 0, 3]


def test_word_hashes_are_consistent_and_collision_free():
    rng = random.Random(1)
    words = [
        "".join(rng.choices("a\0", weights=[9, 1], k=rng.randint(1, 40)))
        for _ in range(20_000)
    ]
    hashes = TokenizedTexts(pa.array([" ".join(words)])).hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize("width", [1, 2, 5, 50, 60, 61])
def test_rolling_hash_matches_polynomial_hash_of_each_window(width):
    values = mix64(np.arange(60))
    windows = [values[start : start + width].tolist() for start in range(61 - width)]
    expected = [
        sum(value * GOLDEN_RATIO_64**power for power, value in enumerate(window[::-1]))
        % 2**64
        for window in windows
    ]
    assert rolling_hash(values, width).tolist() == expected


def test_slices_cover_every_row_once():
    texts = pa.array(edge_case_texts() * 2)
    assert [
        text for row_slice in iter_text_slices(texts, 1000) for text in texts[row_slice]
    ] == list(texts)
    assert list(iter_text_slices(texts[:0])) == []
