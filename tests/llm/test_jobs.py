"""Integration tests for the corpus jobs and pipeline, run against folders of Parquet tables."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from orderloom.llm import jobs
from orderloom.llm.__main__ import main
from orderloom.llm.token_files import read_token_files
from orderloom.plain_sql import plain_sql
from tests.compare import assert_matches_sql, collect_sorted
from tests.landings import read_rows
from tests.llm.corpora import (
    TOXIC_WORDS,
    apply_random_edits,
    make_dataframe,
    edge_case_texts,
    random_words,
    write_corpus,
)
from tests.llm.test_token_files import reference_token_ids


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.near_duplicates, jobs.archived_pages]
)
def test_job_matches_reference_sql(spark, samples, tmp_path, job):
    texts = list(enumerate([text and text[-3_000:] for text in edge_case_texts()] * 2))
    edge_case_folder = write_corpus(
        tmp_path, documents=texts, pages=[(n, None, text) for n, text in texts]
    )
    for folder in (f"{samples}/sf0.001", edge_case_folder):
        assert_matches_sql(job(spark, folder), plain_sql(job), folder)


def test_cli_runs_job(spark, tmp_path):
    folder = write_corpus(tmp_path, [(1, "All rights reserved.")])
    main(["document_licenses", folder, "--save-to", f"{tmp_path}/found"], spark)
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/found"), "licenses") == [
        (["LicenseRef-All-Rights-Reserved"],)
    ]


def test_token_files_contain_every_document(spark, samples):
    docs = sorted(
        read_rows(samples / "sf0.001", "documents"), key=lambda row: row["doc_id"]
    )
    token_ids = [
        np.array(doc_tokens + [2], "<u4")
        for doc_tokens in reference_token_ids(row["text"] for row in docs)
    ]
    expected = zip(
        [row["doc_id"] for row in docs],
        np.cumsum([0, *map(len, token_ids)]),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted(
        jobs.tokenized_documents(spark, f"{samples}/sf0.001")
    ) == list(expected)


@pytest.mark.parametrize(
    ("job", "label", "fold"),
    [(jobs.quality_scores, "quality", (4, 2)), (jobs.toxicity_scores, "toxic", (5, 0))],
)
def test_classifiers_have_high_per_class_recall_on_held_out_rows(
    spark, samples, job, label, fold
):
    labels = {
        row["doc_id"]: row[label] for row in read_rows(samples / "sf0.1", "labels")
    }
    scored_rows = job(spark, f"{samples}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in scored_rows
    )
    for true_class in (0, 1):
        held_out = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == true_class
        ]
        assert np.mean([row.predicted == true_class for row in held_out]) > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(16)
    docs = [
        (
            n,
            " ".join(
                apply_random_edits(rng, random_words(rng, 20), n % 2, TOXIC_WORDS)
            ),
        )
        for n in range(60)
    ]
    for job, (num_folds, held_out_fold) in [
        (jobs.quality_scores, (4, 2)),
        (jobs.toxicity_scores, (5, 0)),
    ]:
        results = []
        for flip in (0, 1):
            labels = [
                n % 2 ^ flip * (zlib.crc32(b"%d" % n) % num_folds == held_out_fold)
                for n in range(60)
            ]
            results.append(
                collect_sorted(
                    job(
                        spark,
                        write_corpus(tmp_path, docs, zip(range(60), labels, labels)),
                    )
                )
            )
        assert results[0] == results[1]


def test_pipeline_keeps_only_clean_documents(spark, tmp_path):
    rng = random.Random(17)
    benchmark_item = random_words(rng, 25)
    clean_docs = [random_words(rng, 120) for _ in range(150)]
    toxic_docs = [
        apply_random_edits(rng, random_words(rng, 120), 3, TOXIC_WORDS)
        for _ in range(40)
    ]
    duplicate_or_contaminated_docs = [
        clean_docs[0],
        apply_random_edits(rng, clean_docs[1], 1),
        random_words(rng, 50) + apply_random_edits(rng, benchmark_item, 1),
    ]
    texts = [
        *map(" ".join, clean_docs + toxic_docs + duplicate_or_contaminated_docs),
        None,
        "",
    ]
    documents = [(n, text, None, None, None) for n, text in enumerate(texts)]
    folder = write_corpus(
        tmp_path,
        documents,
        [(n, 1, int(n >= 150)) for n in range(180)],
        [(1, " ".join(benchmark_item))],
    )

    manifest_df = corpus_pipeline.run(spark, folder, f"{tmp_path}/output")
    assert collect_sorted(manifest_df, "doc_id") == [(n,) for n in range(150)]
    assert collect_sorted(
        read_token_files(spark, f"{tmp_path}/output/tokens"), "doc_id", "start"
    ) == collect_sorted(manifest_df, "doc_id", "start")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [(n or None, text, None) for n, text in enumerate(edge_case_texts())]
    docs = make_dataframe(
        spark, [*rows, rows[3]], "doc_id bigint, text string, source string"
    )
    result_df = stage(spark, docs, write_corpus(tmp_path))
    assert result_df.count() == (6 if name == "source_mix" else 9)
    assert name == "token_files" or result_df.dtypes == docs.dtypes


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
