import re
from pathlib import Path

import pytest

from orderloom import analytics, reports
from orderloom.cli import main
from orderloom.jobs import JOBS
from orderloom.sources.landing import delivery_schema
from orderloom.sources.text import write_dump
from tests.compare import collect_sorted
from tests.landings import parse_timestamp, customer


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, odd_landing, tmp_path):
    main(
        [
            "receivables_aging",
            str(odd_landing),
            "--as-of",
            "2025-01-15",
            "--save-to",
            f"{tmp_path}/aging",
        ],
        spark,
    )
    expected_df = analytics.receivables_aging(
        spark, odd_landing, as_of=parse_timestamp("2025-01-15").date()
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/aging")) == collect_sorted(
        expected_df
    )


def test_job_reads_upstream_job_output(spark, landing, tmp_path, capsys):
    main(
        [
            "write_dataset",
            str(landing(customers=[customer(1)])),
            "--output-dir",
            str(tmp_path),
        ],
        spark,
    )
    main(["customer_directory", str(tmp_path), "--loaded"], spark)
    assert "Ada Quill" in capsys.readouterr().out


@pytest.mark.parametrize("job", [["low_stock", "--loaded"], ["stream_low_stock"]])
def test_missing_input_directory_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        main([*job, f"{tmp_path}/nowhere"], spark)


def test_accepts_csv_dumps_as_input(spark, odd_landing, tmp_path):
    for name in ("master_data", "products", "inventory"):
        df = spark.read.schema(delivery_schema(name)).parquet(
            f"{odd_landing}/{name}.parquet"
        )
        write_dump(df, f"{tmp_path}/text/{name}.csv")
    options = [
        "--parse-dumps-to",
        f"{tmp_path}/parsed",
        "--save-to",
        f"{tmp_path}/report",
    ]
    main(["low_stock", f"{tmp_path}/text", *options], spark)
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/report"))
        == collect_sorted(reports.low_stock(spark, odd_landing))
        != []
    )


def test_jobs_md_lists_every_job():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parent.parent / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(JOBS)
