"""Run a corpus job from the command line: ``python -m orderloom.llm JOB FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.llm import jobs
from orderloom.session import build_session

JOBS = (
    jobs.archived_pages,
    jobs.benchmark_contamination,
    jobs.document_fingerprints,
    jobs.document_licenses,
    jobs.near_duplicates,
    jobs.quality_scores,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.tokenized_documents,
    jobs.toxicity_scores,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="orderloom.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="holds documents.parquet and whatever else the job reads"
        )
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result as Parquet into a new folder",
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output-dir",
                metavar="FOLDER",
                help="where to keep the files that the job writes",
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    result = job(spark or build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
