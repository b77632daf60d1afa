"""Tests for stored tables, scratch storage and delimited text dumps."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from orderloom.loading.dumps import load_dump, open_corrupt_records
from orderloom.operators.keyed import BLOCK_IDS, latest
from orderloom.sources.merged import History, MergedTable
from orderloom.sources.scratch import materialize, release, shared_folder
from orderloom.sources.stored import StoredTable
from orderloom.sources.text import write_dump
from tests.compare import sort_rows, collect_sorted
from tests.conftest import SimulatedCrash

SCHEMA = "id int, month string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_appends_accumulate_until_table_is_replaced(spark, tmp_path, rows):
    table = StoredTable(spark, f"{tmp_path}/with space", SCHEMA)
    assert (
        table.read().dtypes == [("id", "int"), ("month", "string")]
        and table.read().isEmpty()
    )
    table.append(rows((1, "a")))
    table.append(rows((2, "b")).select("month", "id"))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"))
    assert collect_sorted(table.read()) == [(2, "b")]
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]


def test_writes_are_atomic_and_tagged_writes_are_idempotent(
    spark, tmp_path, rows, stop_at
):
    table = StoredTable(spark, f"{tmp_path}/table", SCHEMA)
    table.append(rows((1, "a")))
    stop_at("table")
    with pytest.raises(SimulatedCrash):
        table.replace(rows((2, "b")), tag="second")
    assert collect_sorted(table.read()) == [(1, "a")]
    for _ in range(2):
        table.append(rows((3, "c")), tag="second")
    assert collect_sorted(table.read()) == [(1, "a"), (3, "c")]


def test_partitions_are_read_and_overwritten_independently(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by="month")
    table.replace(rows((1, "jan"), (2, "feb"), (3, "mar")))
    table.restate(rows((4, "feb")), ["feb", "mar"])
    table.append(rows((6, "feb"), (7, None)))
    assert collect_sorted(table.read()) == [
        (1, "jan"),
        (4, "feb"),
        (6, "feb"),
        (7, None),
    ]
    assert collect_sorted(table.read([None])) == [(7, None)]
    assert (
        collect_sorted(table.read(["jan"])) == [(1, "jan")]
        and len(table.read(["jan"]).inputFiles()) == 1
    )


def test_history_appends_only_new_ids(spark, tmp_path, rows):
    table = History(spark, str(tmp_path), SCHEMA, "id")
    table.add_new(rows((1, "a"), (1, "a"), (5, "b")))
    assert collect_sorted(table.add_new(rows((5, "b"), (3, "c")))) == [(3, "c")]
    assert collect_sorted(table.read()) == [(1, "a"), (3, "c"), (5, "b")]


def test_late_record_lookup_reads_only_matching_partitions(spark, tmp_path, rows):
    history = History(spark, str(tmp_path), SCHEMA, "id")
    history.merge(
        rows(
            *[
                (block * BLOCK_IDS + offset, "old")
                for block in range(6)
                for offset in (1, 2)
            ]
        )
    )
    candidates_df = history.near(rows((1, "straggler"), (5 * BLOCK_IDS + 2, "recent")))
    assert collect_sorted(candidates_df, "id") == [(1,), (5 * BLOCK_IDS + 2,)]
    assert sorted(file.split("/")[-2] for file in candidates_df.inputFiles()) == [
        "partition=0",
        "partition=5",
    ]


@pytest.mark.parametrize(
    ("partition_by", "pieces"), [(None, {None: 2}), ("month", {"jan": 1, "feb": 2})]
)
def test_merged_table_compacts_only_fragmented_partitions(
    spark, tmp_path, rows, partition_by, pieces
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by)
    merged_table = MergedTable(
        table, lambda df: latest(df, ["month"], "id"), most_pieces=2
    )
    for batch in [[(5, "jan"), (1, "feb")], [(3, "jan")], [(4, "jan")], [(2, "feb")]]:
        merged_table.merge(rows(*batch))
    assert {
        partition: len(paths) for partition, paths in table.pieces().items()
    } == pieces
    assert collect_sorted(merged_table.read()) == [(2, "feb"), (5, "jan")]
    table.compact()
    assert collect_sorted(merged_table.read()) == [(2, "feb"), (5, "jan")]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(TypeError, match="id:int"):
        StoredTable(spark, str(tmp_path), SCHEMA).append(
            spark.createDataFrame([("1", "a")], "id string, month string")
        )


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/kept")
    dfs = materialize(spark.range(3)), spark.read.parquet(f"{tmp_path}/kept")
    files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
    release(*dfs)
    assert [file.exists() for file in files] == [False, True]


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_dump_round_trip_preserves_values(spark, tmp_path, delimiter):
    # Build synthetic strings from characters that commonly break CSV parsing.
    tokens = [
        *",;\t\"'\\\n\r\0 #Nnr0",
        "\r\n",
        '""',
        r"\N",
        chr(0xFEFF),
        "\x85",
        chr(0x2028),
        "\x1a",
        "😀",
        "null",
    ]
    rng = random.Random(5)
    texts = [None, "", *tokens, "long " * 300_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 7))) for _ in range(3000)]
    timestamps = [
        None,
        datetime(2024, 3, 31, 2, 30, 0, 1),
        datetime(1500, 1, 1),
        datetime.max,
    ]
    amounts = [None, Decimal("0.00"), Decimal("-9999999999999999.99")]
    input_rows = [
        (text, n, *map(rng.choice, (timestamps, amounts, texts[:20])))
        for n, text in enumerate(texts)
    ]
    schema = (
        "text string, id bigint, time timestamp_ntz, amount decimal(18,2), last string"
    )
    df = spark.createDataFrame(input_rows, schema)
    write_dump(df, f"{tmp_path}/dump", delimiter)
    assert collect_sorted(
        load_dump(spark, f"{tmp_path}/dump", df.schema, str(tmp_path), delimiter)
    ) == sort_rows(input_rows)


def test_corrupt_records_are_quarantined(spark, tmp_path):
    # Synthetic malformed records.
    corrupt_lines = [
        "x,2025-01-01,a",
        "3,2025-02-30,a",
        "4,2025-01-01",
        "5,2025-01-01,a,b",
        '"6,2025-01-01,a',
    ]
    (tmp_path / "dump.csv").write_text(
        "\n".join(["id,time,note", "1,2025-01-01,a", *corrupt_lines, r'2,\N,"b,c"'])
    )
    schema = StructType.fromDDL("id int, time timestamp_ntz, note string")
    loaded_df = load_dump(spark, f"{tmp_path}/dump.csv", schema, str(tmp_path))
    assert collect_sorted(loaded_df) == [
        (1, datetime(2025, 1, 1), "a"),
        (2, None, "b,c"),
    ]
    assert collect_sorted(open_corrupt_records(spark, str(tmp_path)).read()) == sorted(
        (line,) for line in corrupt_lines
    )
