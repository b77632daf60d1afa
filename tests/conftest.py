from __future__ import annotations

import os
from pathlib import Path

import pytest

from orderloom.session import build_session
from orderloom.sources.folders import Folder
from tests.landings import write_landing
from tests.odd_rows import generate_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Make Spark reject plans with an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Use a time zone with daylight saving time to expose unintended time zone dependence.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample landings sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_landing(tmp_path_factory) -> Path:
    return write_landing(
        tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_landing(tmp_path_factory) -> Path:
    return write_landing(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def landing(tmp_path_factory):
    """Return a factory that writes a landing folder from per-table rows; omitted tables are empty."""
    return lambda **rows_by_table: write_landing(
        tmp_path_factory.mktemp("landing"), rows_by_table
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def stop_at(monkeypatch):
    """Crash the next write to a table whose path contains the given substring, after its files are written."""
    original_touch = Folder.touch

    def inject_crash(path_substring: str) -> None:
        def touch_or_crash(folder: Folder, name: str) -> None:
            if path_substring in folder.path:
                monkeypatch.setattr(Folder, "touch", original_touch)
                raise SimulatedCrash(f"stopped while writing {folder.path}")
            original_touch(folder, name)

        monkeypatch.setattr(Folder, "touch", touch_or_crash)

    return inject_crash
