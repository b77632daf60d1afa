import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm.range_coder import (
    BLOCK_TOKENS,
    MAX_VOCAB_SIZE,
    decode_blocks,
    encode_blocks,
)
from orderloom.llm.token_files import (
    CorruptFileError,
    read_token_files,
    unpack_file,
    write_token_files,
)
from orderloom.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    make_dataframe,
    edge_case_texts,
    random_words,
    tokenizer_file,
)


def reference_token_ids(texts, name="word_bpe_49k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("vocabulary", "steps"),
    [(1, 1), (2, 33), (300, 700), (MAX_VOCAB_SIZE, BLOCK_TOKENS)],
)
def test_blocks_round_trip_independently(vocabulary, steps):
    rng = np.random.default_rng(2)
    shape = (12, steps)
    samples = [
        rng.integers(vocabulary, size=shape),
        rng.zipf(1.3, shape) % vocabulary,
        np.full(shape, vocabulary - 1),
    ]
    blocks = np.concatenate([*samples, np.zeros(shape, int)])
    encoded = encode_blocks(blocks, vocabulary)
    assert np.array_equal(decode_blocks(encoded[::-1], steps, vocabulary), blocks[::-1])
    assert encode_blocks(blocks[13:14], vocabulary) == encoded[13:14]


def test_each_context_order_compresses_its_pattern():
    rng = np.random.default_rng(3)
    ids = rng.choice(50_000, 64, replace=False)
    fibonacci = [1, 2]
    while len(fibonacci) < BLOCK_TOKENS:
        fibonacci.append((fibonacci[-1] + fibonacci[-2]) % 10)
    patterns = [
        rng.integers(64, size=BLOCK_TOKENS),
        np.arange(BLOCK_TOKENS) % 64,
        fibonacci,
    ]
    blocks = np.array(
        [
            rng.integers(50_000, size=BLOCK_TOKENS),
            *(ids[pattern] for pattern in patterns),
        ]
    )
    noise, order_0, order_1, order_2 = (
        8 * len(encoded) / BLOCK_TOKENS for encoded in encode_blocks(blocks, 50_000)
    )
    # With only lower-order contexts, the patterns would need at least 15.6, 6 and 2 bits per token.
    assert noise < 15.8 and order_0 < 6.7 and order_1 < 1 and order_2 < 1


@pytest.mark.parametrize(
    ("name", "by_piece"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoding_matches_reference_tokenizer(name, by_piece):
    # Synthetic text built from fragments that could make a piece's tokens depend on its neighbours.
    fragments = [
        *"aJIsT'.,!<=1 \n\t\x00\x01\x1c\x85\xa0 ̸́̌ΣİßÉ語😀",
        "'ll",
        "'S",
        "<|endoftext|>",
    ]
    rng = random.Random(11)
    encoder = TextEncoder(
        Path(tokenizer_file(name)).read_text("utf-8"), most_pieces=4_000
    )
    assert encoder.by_piece == by_piece
    for _ in range(6):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 25)))
                for _ in range(600)
            ),
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(texts, name)


def test_edge_case_rows_round_trip_in_order_across_files(spark, many_tasks, tmp_path):
    rng = random.Random(12)
    texts = (
        edge_case_texts()
        + ["# has the id of the end"]
        + [" ".join(random_words(rng, rng.randint(1, 60))) for _ in range(60)]
    )
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *zip(range(0, 2**60, 2**50), texts),
    ]
    write_token_files(
        make_dataframe(spark, rng.sample(rows, len(rows))),
        f"{tmp_path}/a b",
        tokenizer_file(),
        2,
        500,
    )
    paths = list(tmp_path.glob("*/*.tokr"))
    # A failed task may leave an orphan file that is not listed in the manifest.
    shutil.copy(paths[0], paths[0].with_name("part-0000000-00000-lost.tokr"))

    actual = read_token_files(spark, f"{tmp_path}/a b").collect()
    actual.sort(key=lambda row: row.start)
    expected = [ids + [2] for ids in reference_token_ids(text for _, text in rows)]
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in actual
    ] == expected and len(paths) > 5
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    assert [tuple(row[:3]) for row in actual] == list(
        zip([doc_id for doc_id, _ in rows], offsets, map(len, expected))
    )


def test_detects_corruption_and_refuses_to_overwrite(spark, tmp_path):
    docs_df = make_dataframe(spark, [(1, "a few words"), (2, "and a few more")])
    write_token_files(docs_df, tmp_path, tokenizer_file(), 2)
    content = next(tmp_path.glob("*.tokr")).read_bytes()
    # Deliberately corrupt the content at every offset, by truncating it and by flipping one bit.
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :],
        ):
            with pytest.raises(CorruptFileError):
                unpack_file(corrupted)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tmp_path, tokenizer_file(), 2)


def test_empty_input_round_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, tmp_path)
    write_token_files(make_dataframe(spark, []), tmp_path, tokenizer_file(), 2)
    assert read_token_files(spark, tmp_path).collect() == []
