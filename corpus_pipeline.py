"""From raw documents to token files for training a language model.

Each stage consumes the full output of the previous one. Results are materialized as Parquet, so no stage is
recomputed and an executor failure only reruns that executor's tasks. All stages but the last preserve the input schema.
Null and blank texts pass the filters but are dropped by source mixing, which samples by word count. Stages that compare
documents keep or drop all rows with the same id together, including null ids.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import decontamination, jaccard, jobs, mixing, toxicity
from orderloom.session import build_session
from orderloom.sources.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    labels = jobs.read_table(spark, sf_dir, "labels").filter(
        ~jobs.TOXICITY_FOLD.holds()
    )
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_model(
            jobs.read_table(spark, sf_dir, "documents"), labels
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target weight."""
    return mixing.resample_documents(
        docs, mixing.plan_mixture(docs, jobs.round_robin_weights())
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return a manifest of each document's location in them."""
    return jobs.store_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Token files go to scratch space unless ``output_dir`` is set."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, transform in transform_stages:
        previous_docs = docs
        docs = materialize(transform(spark, docs, sf_dir))
        release(previous_docs)
    manifest = materialize(write_stage(spark, docs, sf_dir, output_dir))
    release(docs)
    return manifest


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="receives the token files, under tokens")
    arguments = parser.parse_args()
    stored = run(build_session(), arguments.folder, arguments.output_dir)
    stored.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
