"""Jobs that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from orderloom.llm import (
    decontamination,
    jaccard,
    licenses,
    mixing,
    quality,
    substrings,
    token_files,
    toxicity,
    warc,
)
from orderloom.llm.fingerprints import fingerprint_documents
from orderloom.llm.labelled import Fold
from orderloom.llm.words import WHITESPACE_PATTERN
from orderloom.sources.scratch import freeing_shuffles, materialize, output_folder

TOKENIZER_NAME, END_ID = "word_bpe_49k.json", 2
# These folds are held out from training so that the classifiers can be evaluated on them.
QUALITY_FOLD = Fold(4, 2)
TOXICITY_FOLD = Fold(5, 0)
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, tolerating a few word substitutions."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.build_contamination_report(docs, benchmark)


def tokenized_documents(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    return store_tokens(read_table(spark, folder, "documents"), output_dir)


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files and summarize their contents. By default, the tokenizer is loaded from ``$TOKENIZER_DIR``."""
    spark = docs.sparkSession
    path = f"{output_folder(docs.sparkSession, output_dir)}/tokens"
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    with freeing_shuffles(spark):
        token_files.write_token_files(docs, path, tokenizer_file, END_ID)
    tokenized_docs = token_files.read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect license notices and license text in each document, and report their positions."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return the removed word count and a hash of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    digest = sha2(trim(regexp_replace("text", WHITESPACE_PATTERN, " ")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = quality.fit_quality_model(docs, labels.filter(~QUALITY_FOLD.holds()))
    return _score_documents(
        docs, quality.quality_score("text", model), QUALITY_FOLD, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the toxicity classifier and score every document."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~TOXICITY_FOLD.holds()))
    return _score_documents(
        docs, toxicity.toxicity_score("text", model), TOXICITY_FOLD, toxicity.THRESHOLD
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a similarity fingerprint for each document."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a weighted mixture of the sources and return the number of words taken from each document."""
    return mixing.plan_mixture(
        read_table(spark, folder, "documents"), round_robin_weights()
    ).documents.drop("lot")


def round_robin_weights() -> Column:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, ordered by name."""
    return get(
        lit(list(SOURCE_WEIGHTS)),
        (col("source_number") % len(SOURCE_WEIGHTS)).cast("int"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard.find_near_duplicate_groups(read_table(spark, folder, "documents"))


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back their payload metadata and the original page of each revisit."""
    path = f"{output_folder(spark, output_dir)}/warc"
    with freeing_shuffles(spark):
        warc.write_warc(read_table(spark, folder, "pages"), path)
    size = length("payload").cast("bigint")
    records = materialize(
        warc.read_warc(spark, path)
        .withColumn("payload_bytes", size)
        .drop("payload", "url", "date")
    )

    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        "record_id",
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.filter(col("record_type") == "revisit")
    revisits = revisits.select(
        "page_id", "record_type", col("refers_to").alias("record_id")
    )
    pages = responses.drop("refers_to").unionByName(
        revisits.join(originals, "record_id", "left"), True
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _score_documents(
    docs: DataFrame, score: Column, holdout_fold: Fold, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", holdout_fold.holds().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
