"""Recommend products that a customer hasn't bought, based on department affinity and product popularity.

A product's score is the probability that the customer's next purchase is in its department, times the product's share
of that department's buyers. Affinity is the customer's distribution over departments, smoothed with a global prior.

The exact top k is found without scoring the full catalogue for any customer. Scores follow the popularity ranking
within a department, and also across all departments that the customer hasn't bought from. For a customer with
n purchases in such a ranking, only its first n + k products need to be considered as candidates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from orderloom import facts
from orderloom.functions.money import coalesce_zero
from orderloom.learning.training import CUTOFF, split_by_cutoff
from orderloom.operators.ordered import with_preceding_sum
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize, output_folder
from orderloom.sources.stored import StoredTable

# Weight of the global department prior, as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 200
# Candidates are generated in blocks of this size to limit skew: a very long candidate list is spread across tasks.
_BLOCK_SIZE = 1024

_RECOMMENDATIONS_SCHEMA = (
    "customer_id bigint, slot int, product_id bigint, score double"
)


def product_recommendations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    slots: int = 10,
) -> DataFrame:
    """Save and return the top ``slots`` unpurchased products for each customer with a purchase before ``cutoff``."""
    tables = open_tables(spark, source)
    train_df, _ = split_by_cutoff(facts.get_active_order_lines(tables), cutoff)
    catalogue = facts.get_product_departments(tables)
    purchases = materialize(
        train_df.select("customer_id", "product_id")
        .distinct()
        .join(catalogue, "product_id")
    )
    output_table = StoredTable(
        spark,
        f"{output_folder(spark, output_dir)}/recommendations",
        _RECOMMENDATIONS_SCHEMA,
    )
    output_table.replace(recommend(purchases, catalogue, slots))
    return output_table.read()


def recommend(purchases: DataFrame, catalogue: DataFrame, slots: int) -> DataFrame:
    """Compute ``(customer_id, slot, product_id, score)`` from distinct purchases. Ties go to the lower product id."""
    rankings = _rank_by_popularity(purchases, catalogue)
    purchase_counts = purchases.select(
        "customer_id", _ranking_groups().alias("list")
    ).groupBy("customer_id", "list")
    purchase_counts = materialize(
        purchase_counts.agg(
            count("*").alias("bought"), (count("*") + slots - 1).alias("last_place")
        )
    )

    # The global ranking alone can fill every slot, so its last candidate's weight is a lower bound for pruning.
    prior_weight = PRIOR_PURCHASES * col("overall_share")
    customers = (
        purchase_counts.filter(col("list") == "all")
        .join(
            rankings.withColumnRenamed("place", "last_place"),
            ["list", "last_place"],
            "left",
        )
        .select(
            "customer_id",
            col("bought").alias("all_bought"),
            coalesce_zero(prior_weight).alias("least_weight"),
        )
    )
    # A product that is a candidate in both rankings gets its full weight from the department ranking.
    weight = (
        when(col("list") != "all", col("bought") * col("department_share")).otherwise(0)
        + prior_weight
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        _explode_ranks(purchase_counts.join(customers, "customer_id"))
        .join(rankings, ["list", "place"])
        .filter(weight >= col("least_weight"))
        .groupBy("customer_id", "product_id")
        .agg(F.max(weight / (col("all_bought") + PRIOR_PURCHASES)).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .withColumn("slot", row_number().over(score_window))
        .filter(col("slot") <= slots)
    )


def _ranking_groups() -> Column:
    """Explode each product into its two ranking groups: its department and the global 'all' group."""
    return explode(array(col("department_id").cast("string"), lit("all")))


def _rank_by_popularity(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each product's zero-based rank (``place``) and purchase share, within its department and overall."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    products = materialize(
        catalogue.join(buyer_counts, "product_id", "left").fillna(0, "buyers")
    )
    departments = products.groupBy("department_id").agg(
        F.sum("buyers").alias("department_buyers")
    )
    shares = products.join(materialize(departments), "department_id").withColumns(
        {
            "department_share": coalesce_zero(
                try_divide("buyers", "department_buyers")
            ),
            "overall_share": try_divide(
                "buyers", products.agg(F.sum("buyers")).scalar()
            ),
        }
    )
    exploded_df = shares.withColumn("list", _ranking_groups())
    return materialize(
        with_preceding_sum(
            exploded_df, "place", lit(1), [desc("buyers"), "product_id"], ["list"]
        )
    )


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per rank (``place``), from 0 to ``last_place`` inclusive."""
    blocks = df.withColumn(
        "block", explode(sequence(lit(0), "last_place", lit(_BLOCK_SIZE)))
    )
    ranks = sequence("block", least(col("block") + _BLOCK_SIZE - 1, "last_place"))
    return blocks.repartition("customer_id", "block").withColumn(
        "place", explode(ranks)
    )
