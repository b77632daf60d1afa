"""Run any job from the command line: ``python -m orderloom JOB SOURCE [options]``.

A job's options are generated from its function's keyword parameters, which keeps the two in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom import streaming
from orderloom.jobs import JOBS
from orderloom.loading.dataset import open_dataset
from orderloom.loading.dumps import load_dumps
from orderloom.loading.statements import insert_each, update_each
from orderloom.model import TABLES
from orderloom.reports.returns import ImpactThresholds
from orderloom.session import build_session
from orderloom.streaming.runner import StreamOptions

# Maps the type of a parameter's default value to the option's parser and metavar.
_ARG_PARSERS: dict[type, tuple[Callable[[str], object], str]] = {
    type(None): (str, "TEXT"),
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    Fraction: (Fraction, "SHARE"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    timedelta: (lambda text: timedelta(minutes=float(text)), "MINUTES"),
    tuple: (lambda text: tuple(text.split(",")), "A,B"),
    ImpactThresholds: (
        lambda text: ImpactThresholds(*map(int, text.split(","))),
        "REFUND,UNITS",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, source, output_path, num_rows = (
        options.pop(name) for name in ("job", "source", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = spark or build_session()
    if options.pop("loaded", False):
        source = open_dataset(spark, source)
    if parsed_dir := options.pop("parse_dumps_to", None):
        source = load_dumps(spark, source, parsed_dir)
    if job in streaming.__all__:
        options["pace"] = StreamOptions(
            options.pop("max_files"), options.pop("every"), options.pop("most_pieces")
        )

    result = (JOBS | _DML_COMMANDS)[job](spark, source, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def _insert(
    spark: SparkSession,
    source: str,
    table: str,
    rows: str,
    by: str | None,
    tag: str | None,
) -> DataFrame:
    """Insert rows into a loaded table, enforcing its constraints, and report the outcome of each statement."""
    input_df = spark.read.parquet(rows)
    if not by:
        input_df = input_df.withColumn("statement", lit(1))
        by = "statement"
    return insert_each(open_dataset(spark, source), table, input_df, by, tag)


def _update(
    spark: SparkSession,
    source: str,
    table: str,
    rows: str,
    sequence: str,
    upsert: bool,
    tag: str | None,
) -> DataFrame:
    """Update a loaded table by primary key, enforcing its constraints, and report the outcome of each statement."""
    return update_each(
        open_dataset(spark, source),
        table,
        spark.read.parquet(rows),
        sequence,
        upsert=upsert,
        tag=tag,
    )


_DML_COMMANDS = {"insert": _insert, "update": _update}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order and fulfilment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, handler: Callable, source_help: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(handler).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.add_argument("source", help=source_help)
        command.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result as Parquet into a new folder",
        )
        command.add_argument(
            "--show", type=int, default=25, metavar="N", help="rows to print otherwise"
        )
        return command

    insert_parser, update_parser = (
        add_command(name, handler, "the output folder of a load")
        for name, handler in _DML_COMMANDS.items()
    )
    for command in (insert_parser, update_parser):
        command.add_argument("table", choices=TABLES, metavar="table")
        command.add_argument("rows", help="a Parquet file or folder")
        command.add_argument(
            "--tag",
            help="a name under which the command may be repeated without effect",
        )
    insert_parser.add_argument(
        "--by",
        metavar="COLUMN",
        help="an id that groups the rows into statements; otherwise one",
    )
    update_parser.add_argument(
        "--sequence",
        required=True,
        metavar="COLUMN",
        help="the id that orders the statements",
    )
    update_parser.add_argument(
        "--upsert", action="store_true", help="insert the rows that aren't there"
    )

    for name, job in JOBS.items():
        command = add_command(name, job, "the landing folder")
        if name in streaming.__all__:
            command.add_argument(
                "--max-files",
                type=int,
                default=StreamOptions.max_files,
                help="files per micro-batch",
            )
            command.add_argument(
                "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
            )
            command.add_argument(
                "--most-pieces",
                type=int,
                default=StreamOptions.most_pieces,
                help="merges between rewrites",
            )
        else:
            loaded_help = "the source is a load's output folder, which holds no feed history and no updates"
            source_group = command.add_mutually_exclusive_group()
            source_group.add_argument("--loaded", action="store_true", help=loaded_help)
            source_group.add_argument(
                "--parse-dumps-to",
                metavar="FOLDER",
                help="first load the source's CSV deliveries",
            )
        for parameter in inspect.signature(job).parameters.values():
            if type(parameter.default) in _ARG_PARSERS:
                parse_value, metavar = _ARG_PARSERS[type(parameter.default)]
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag,
                    type=parse_value,
                    default=parameter.default,
                    metavar=metavar,
                    help="[%(default)s]",
                )
    return parser
