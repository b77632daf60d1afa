"""Tests that streaming jobs match their batch results regardless of batching, arrival order and restarts."""

import os
import random
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from orderloom import integrity, streaming
from orderloom.functions.text import format_key
from orderloom.loading.deliveries import open_rejected_updates, split_updates
from orderloom.plain_sql import plain_sql
from orderloom.sources.landing import Landing, row_schema
from orderloom.sources.stored import StoredTable
from orderloom.streaming.runner import StreamOptions, run_batches
from tests.compare import assert_matches_sql, collect_sorted
from tests.landings import write_delivery_file, order, write_landing
from tests.odd_rows import generate_edge_case_rows

# Job name -> (streaming source tables, output table whose write is interrupted by a simulated crash).
STREAMS = {
    "stream_return_gate": (["returnitems"], "return_lines"),
    "stream_delivery_updates": (["shipment_updates"], "refused/shipment_updates"),
    "stream_delivery_alerts": (["shipment_updates"], "alerts"),
    "stream_monthly_performance": (["customer_orders"], "report"),
    "stream_low_stock": (["inventory"], "short_positions"),
    "stream_payment_totals": (["payments"], "totals"),
    "stream_order_payment_match": (["customer_orders", "payments"], "matches"),
    "stream_order_sessions": (["customer_orders"], "sessions"),
}


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_crash_and_replay(
    spark, tmp_path, stop_at, name
):
    job, (source_tables, failing_table) = getattr(streaming, name), STREAMS[name]
    rows = generate_edge_case_rows(seed=11)
    rng = random.Random(6)
    output_dir = tmp_path / "output"
    shuffled_rows = {
        table: rng.sample(rows[table], len(rows[table])) for table in source_tables
    }
    landing_dir = write_landing(
        tmp_path / "landing",
        rows | {table: shuffled_rows[table][0::4] for table in source_tables},
    )

    def write_chunk(chunk_index):
        for table in source_tables:
            write_delivery_file(
                landing_dir, table, shuffled_rows[table][chunk_index::4]
            )

    job(spark, landing_dir, output_dir)
    write_chunk(1)
    stop_at(f"{output_dir}/{failing_table}")
    with pytest.raises(StreamingQueryException, match="stopped while writing"):
        job(spark, landing_dir, output_dir)
    job(spark, landing_dir, output_dir)
    remove_last_commit(output_dir)
    write_chunk(2)
    write_chunk(3)
    assert_matches_sql(
        job(spark, landing_dir, output_dir, StreamOptions(max_files=1)),
        plain_sql(job),
        landing_dir,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_compaction_bounds_fragment_count_across_micro_batches(spark, tmp_path, name):
    job, (source_tables, _) = getattr(streaming, name), STREAMS[name]
    rows = generate_edge_case_rows(seed=12)
    num_chunks = 5
    landing_dir = write_landing(
        tmp_path / "landing",
        rows | {table: rows[table][0::num_chunks] for table in source_tables},
    )
    for chunk_index, table in product(range(1, num_chunks), source_tables):
        write_delivery_file(landing_dir, table, rows[table][chunk_index::num_chunks])
    result_df = job(
        spark,
        landing_dir,
        tmp_path / "output",
        StreamOptions(max_files=1, most_pieces=2),
    )
    assert_matches_sql(result_df, plain_sql(job), landing_dir)
    assert list((tmp_path / "output").glob("*/*-restate-*"))
    for table in {
        version.parent for version in (tmp_path / "output").glob("**/v000001-*")
    }:
        assert all(
            len(paths) <= 2
            for paths in StoredTable(spark, str(table), "id int").pieces().values()
        )


def test_update_applies_to_shipment_added_after_stream_start(
    spark, landing, tmp_path, monkeypatch
):
    def make_shipment(shipment_id):
        return {"shipment_id": shipment_id, "order_id": 1, "created_at": "2025-01-01"}

    def make_update(shipment_id):
        return {
            "update_id": shipment_id,
            "shipment_id": shipment_id,
            "delivered_at": f"2025-01-0{shipment_id + 1}",
        }

    def write_new_files_and_run(*args):
        write_delivery_file(landing_dir, "shipments", [make_shipment(2)])
        write_delivery_file(
            landing_dir, "shipment_updates", [make_update(2), make_update(3)]
        )
        run_batches(*args)

    landing_dir = landing(
        shipments=[make_shipment(1)], shipment_updates=[make_update(1)]
    )
    with monkeypatch.context() as patch:
        # NOTE: The patch target must match the name under which streaming.deliveries imports run_batches.
        patch.setattr(streaming.deliveries, "run_batches", write_new_files_and_run)
        updated_df = streaming.stream_delivery_updates(spark, landing_dir, tmp_path)
    assert collect_sorted(updated_df, "shipment_id", "days_in_transit") == [
        (1, 1),
        (2, 2),
    ]
    write_delivery_file(landing_dir, "shipments", [make_shipment(3)])
    updated_df = streaming.stream_delivery_updates(spark, landing_dir, tmp_path)
    assert collect_sorted(updated_df, "shipment_id", "days_in_transit") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_low_stock_stream_writes_only_changed_rows(spark, landing, tmp_path):
    def make_inventory_rows(*rows):
        records = (
            dict(zip(("write_id", "product_id", "quantity_on_hand"), row))
            for row in rows
        )
        return [{"warehouse_id": 1, "reorder_threshold": 5, **row} for row in records]

    landing_dir = landing(
        inventory=make_inventory_rows(
            (11, 1, 0), (12, 2, 0), (13, 3, 0), (14, 4, 9), (15, 5, 9)
        )
    )
    streaming.stream_low_stock(spark, landing_dir, tmp_path)
    write_delivery_file(
        landing_dir,
        "inventory",
        make_inventory_rows((1, 2, 9), (21, 3, 9), (22, 4, 8), (23, 5, 1)),
    )
    assert collect_sorted(
        streaming.stream_low_stock(spark, landing_dir, tmp_path), "write_id"
    ) == [(11,), (12,), (23,)]
    (second_version_dir,) = (tmp_path / "short_positions").glob("v000002-*")
    assert collect_sorted(spark.read.parquet(str(second_version_dir)), "write_id") == [
        (21,),
        (23,),
    ]


def test_file_with_old_modification_time_is_processed(spark, landing, tmp_path):
    landing_dir = landing(customer_orders=[order(1, created_at="2025-01-31 23:50")])
    streaming.stream_order_sessions(spark, landing_dir, tmp_path)
    late_file = write_delivery_file(
        landing_dir, "customer_orders", [order(2, created_at="2025-02-01 00:20")]
    )
    os.utime(late_file, (1e9, 1e9))
    assert collect_sorted(
        streaming.stream_order_sessions(spark, landing_dir, tmp_path), "order_count"
    ) == [(2,)]


def test_rejected_returns_match_batch_integrity_check(spark, odd_landing):
    rejected_df = streaming.stream_return_gate(spark, odd_landing).filter(
        "NOT accepted"
    )
    rejected_keys = collect_sorted(
        rejected_df.select(format_key(["return_id", "orderitem_id"])).distinct()
    )
    assert rejected_keys and rejected_keys == collect_sorted(
        integrity.check_return_quantity(spark, odd_landing), "row_key"
    )


def test_invalid_rows_are_quarantined_once(spark, odd_landing, tmp_path):
    tables = Landing(spark, odd_landing)
    streaming.stream_payment_totals(spark, odd_landing, tmp_path / "totals")
    undated_df = StoredTable(
        spark, f"{tmp_path}/totals/undated", row_schema("payments")
    ).read()
    assert (
        collect_sorted(undated_df)
        == collect_sorted(tables["payments"].filter("created_at IS NULL").distinct())
        != []
    )

    streaming.stream_delivery_updates(spark, odd_landing, tmp_path / "updates")
    rejected_df = open_rejected_updates(spark, tmp_path / "updates").read()
    assert (
        collect_sorted(rejected_df)
        == collect_sorted(split_updates(tables["shipment_updates"])[1])
        != []
    )
