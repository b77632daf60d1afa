"""Build small test corpora. All text is synthetic, including the toxic words."""

from __future__ import annotations

import os
import random
import re
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ta", "ne", "mo", "ri", "lu", "sa", "ké", "do"], repeat=3)
]
TOXIC_WORDS = ["grobnix", "vuzzwig", "blorphead"]

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    shard lot row size score copies document seed position offset stream block slot key payload sha1 content matches
    digest family n_words start label fingerprint name taken_id found_id component_id item_id _slice _group
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int) -> list[str]:
    return rng.choices(VOCABULARY, k=length)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, replacements=VOCABULARY
) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(replacements)
    return words


def edge_case_texts() -> list[str | None]:
    """Return edge-case texts, including null, blank, unusual whitespace, very long text and a single huge word."""
    long_text = " ".join(random_words(random.Random(0), 120_000))
    mixed_whitespace_text = "\tone\x0btwo\x0c\r\nthree\xa0four five \x1c\x85 É😀\x00 "
    return [
        None,
        "",
        " \n\t ",
        "x",
        mixed_whitespace_text,
        long_text,
        "y" * 70_000,
        "again " * 3_000,
    ]


def make_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns to catch name collisions with the operators' internal columns."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def tokenizer_file(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def write_corpus(folder: Path, documents=(), labels=(), benchmark=(), pages=()) -> str:
    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    tables = {
        "documents": (
            documents,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "labels": (labels, {"doc_id": int64, "quality": int32, "toxic": int32}),
        "benchmark": (benchmark, {"item_id": int64, "text": string}),
        "pages": (pages, {"page_id": int64, "url": string, "html": string}),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
