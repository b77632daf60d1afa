"""Physical plan tests for column pruning, predicate pushdown and skew join handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from orderloom import analytics, integrity, listings, plans, reports
from orderloom.learning.recommendations import recommend
from orderloom.loading.dataset import find_duplicate_keys, with_validation_results
from orderloom.model import TABLES
from orderloom.operators import baskets
from orderloom.operators.combine import join_summary
from orderloom.plans.catalog import REPORTS
from orderloom.sources.landing import Landing
from orderloom.sources.stored import StoredTable


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_on_a_cluster(settings):
    """Simulate cluster-scale data by disabling auto-broadcast and lowering the AQE partition size thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_expand(
    spark, samples, plan_of, name
):
    plan = plan_of(REPORTS[name].compute(spark, samples / "sf0.001"))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop|Expand", plan)


def test_order_drilldown_pushes_filters_to_every_scan(spark, samples, plan_of):
    scans = re.findall(
        r"PushedFilters: \[(.*?)\]",
        plan_of(reports.order_drilldown(spark, samples / "sf0.001")),
    )
    pushed_filters = [
        ("EqualTo(order_id,26)" in scan, "EqualTo(customer_id,1)" in scan)
        for scan in scans
    ]
    assert pushed_filters == [(True, False), (True, True), (False, True)]


def test_monthly_report_prunes_unused_columns(spark, samples, plan_of):
    plan = plan_of(reports.monthly_performance(spark, samples / "sf0.001"))
    assert [
        re.findall(r"(\w+):", schema) for schema in re.findall("ReadSchema: (.*)", plan)
    ] == [
        ["order_id", "customer_id", "created_at", "current_status"],
        ["order_id", "quantity", "unit_price"],
    ]


def test_stock_cover_pushes_down_date_filter(spark, samples, plan_of):
    assert "GreaterThanOrEqual(created_at,2025-10-03" in plan_of(
        analytics.stock_cover(spark, samples / "sf0.001")
    )


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, samples, plan_of
):
    plan = plan_of(analytics.top_products_by_department(spark, samples / "sf0.001"))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        reports.delivery_outliers,
        analytics.revenue_reconciliation,
        listings.lines_with_department_and_city,
    ],
)
def test_joins_do_not_shuffle_on_low_cardinality_master_data_keys(
    spark, samples, settings, plan_of, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "40k"})
    shuffle_join_keys = set(
        re.findall(r"SortMergeJoin \[(\w+)", plan_of(job(spark, samples / "sf0.1")))
    )
    assert {"order_id"} <= shuffle_join_keys <= {"order_id", "product_id"}


def test_join_summary_uses_skew_join_for_hot_key(spark, plan_of, as_on_a_cluster):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.sum("id"), F.max("count")
    )
    assert joined_df.collect()[0][1] == 30_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("job", "hot_column"),
    [
        (listings.lines_with_live_order, "order_id"),
        (listings.department_assortment, "product_id"),
        (reports.regional_department_revenue, "product_id"),
        (integrity.check_foreign_key, "product_id"),
    ],
)
def test_hot_key_in_order_lines_triggers_skew_join(
    spark, samples, tmp_path, plan_of, as_on_a_cluster, job, hot_column
):
    tables = dict(Landing(spark, samples / "sf0.1"))
    skewed_key = when(col("orderitem_id") % 3 == 0, 26).otherwise(col(hot_column))
    tables["orderitems"].withColumn(hot_column, skewed_key).repartition(
        8
    ).write.parquet(f"{tmp_path}/lines")
    result_df = job(
        spark, tables | {"orderitems": spark.read.parquet(f"{tmp_path}/lines")}
    )
    digest_df = result_df.agg(F.max(xxhash64(*result_df.columns)))
    digest_df.collect()
    assert re.search(rf"skew=true\) \[{hot_column}", plan_of(digest_df))


@pytest.mark.parametrize(
    ("name", "payload"),
    [
        ("orderitems", "unit_price"),
        ("reviews", "review_comment"),
        ("customers", "address"),
    ],
)
def test_load_scans_and_shuffles_full_rows_once(
    spark, samples, capsys, as_on_a_cluster, name, payload
):
    tables = Landing(spark, samples / "sf0.001")
    with_validation_results(
        tables[name],
        TABLES[name],
        find_duplicate_keys(tables[name], TABLES[name]),
        tables,
    ).explain("formatted")
    nodes = re.findall(
        r"^\(\d+\) (Scan|Exchange).*\n(?:In|Out)put .*?: (.*)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert [
        node_type
        for node_type, columns in nodes
        if payload in columns or "valueSet" in columns
    ] == ["Scan", "Exchange"]


def test_sales_facts_month_rebuild_pushes_filters_to_both_scans(
    spark, samples, plan_of, monkeypatch
):
    write_plans = []
    monkeypatch.setattr(
        StoredTable,
        "restate",
        lambda table, df, months: write_plans.append(plan_of(df)),
    )
    plans.write_sales_facts(spark, samples / "sf0.001", months=["2024-12"])
    assert (
        "GreaterThanOrEqual(created_at,2024-12-01" in write_plans[0]
        and "LessThan(created_at,2025-01-01" in write_plans[0]
    )
    assert "LessThanOrEqual(order_id" in write_plans[0]


def test_recommend_uses_skew_join_for_top_rank(
    spark, plan_of, as_on_a_cluster, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    products_df = spark.range(400).selectExpr(
        "id AS product_id", "id % 200 AS department_id"
    )
    purchases_df = spark.range(40_000).selectExpr(
        "id AS customer_id", "id % 400 AS product_id"
    )
    count_df = recommend(
        purchases_df.join(products_df, "product_id"), products_df, slots=1
    ).agg(count("*"))
    assert count_df.collect() == [(40_000,)] and re.search(
        r"skew=true\) \[list#\d+, place", plan_of(count_df)
    )


def test_extend_itemset_matches_uses_skew_join_for_hot_pair(
    spark, plan_of, as_on_a_cluster
):
    matches_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "array(if(id % 3 = 0, 0, id % 900), 1000L)"
    )
    candidates_df = spark.range(900).selectExpr("array(id, 1000L, 1001L) AS items")
    basket_items_df = spark.range(0, 90_000, 2).selectExpr(
        "id AS basket", "1001L AS item"
    )
    count_df = baskets.extend_itemset_matches(
        matches_df, candidates_df, basket_items_df
    ).agg(count("*"))
    assert count_df.collect() == [(45_000,)] and re.search(
        r"skew=true\) \[start", plan_of(count_df)
    )
