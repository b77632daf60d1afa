"""Tests for the ML models on holdout data, edge-case data and small inputs with known results."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom import learning
from orderloom.learning.delivery_time import predict_transit_days
from orderloom.learning.ratings import predict_ratings
from orderloom.learning.recommendations import PRIOR_PURCHASES, recommend
from orderloom.learning.segments import assign_segments
from orderloom.learning.sentiment import score_comments
from orderloom.plain_sql import load_sql
from orderloom.sources.landing import Landing
from tests.brute_force import group_by_key
from tests.compare import (
    run_named_sql,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
)
from tests.landings import parse_timestamp, lines, order, product

# Maps each prediction job to the SQL query for the rows it must score and its valid prediction range.
SCORED_ROWS = {
    "return_risk_model": ("learning/orders_to_score", (0, 1)),
    "delivery_time_model": ("learning/shipments_to_score", (-10, 100)),
    "rating_prediction": ("learning/ratings_to_score", (1, 5)),
    "review_sentiment_model": ("learning/comments_to_score", (0, 1)),
    "demand_forecast": ("learning/days_to_forecast", (0, 10_000)),
}


def auc(rows):
    """Return the ROC AUC: the fraction of (positive, negative) pairs that the scores rank correctly."""
    pdf = pd.DataFrame(rows, columns=["label", "score"])
    positives = pdf.label.sum()
    negatives = (~pdf.label).sum()
    return (pdf.score.rank()[pdf.label].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, samples):
    return samples / request.param


@pytest.mark.parametrize("name", SCORED_ROWS)
def test_every_edge_case_row_gets_a_prediction(spark, odd_landing, name):
    query_name, (low, high) = SCORED_ROWS[name]
    scored_df = getattr(learning, name)(spark, odd_landing)
    assert_matches_sql(
        scored_df.select(scored_df.columns[:-1]), load_sql(query_name), odd_landing
    )
    assert all(low <= row[-1] <= high for row in scored_df.collect())


@pytest.mark.parametrize(
    "name", [name for name in SCORED_ROWS if name != "demand_forecast"]
)
def test_rows_are_scored_without_training_data(spark, odd_landing, name):
    low, high = SCORED_ROWS[name][1]
    scored = getattr(learning, name)(
        spark, odd_landing, cutoff=date(2000, 1, 1)
    ).collect()
    assert scored and all(low <= row[-1] <= high for row in scored)


def test_return_risk_model_meets_auc_threshold(spark, sample):
    assert (
        auc(
            collect_sorted(
                learning.return_risk_model(spark, sample), "was_returned", "risk"
            )
        )
        >= 0.6
    )


def test_return_risk_model_does_not_leak_holdout_returns(spark, odd_landing):
    tables = dict(Landing(spark, odd_landing))
    train_orders_df = tables["customer_orders"].where(
        "created_at < TIMESTAMP_NTZ '2025-07-01'"
    )
    filtered_tables = tables | {
        "order_returns": tables["order_returns"].join(
            train_orders_df, "order_id", "left_semi"
        )
    }
    scored_dfs = [
        learning.return_risk_model(spark, source)
        for source in (tables, filtered_tables)
    ]
    risks = [collect_sorted(df, "order_id", F.round("risk", 6)) for df in scored_dfs]
    assert risks[0] == risks[1]


def test_delivery_time_model_beats_mean_baseline(spark, sample, tmp_path):
    scored = collect_sorted(
        learning.delivery_time_model(spark, sample, tmp_path),
        "actual_days",
        "predicted_days",
    )
    ((mean,),) = run_named_sql(sample, "learning/mean_training_days")
    assert sum(abs(actual - predicted) for actual, predicted in scored) <= 0.9 * sum(
        abs(actual - mean) for actual, _ in scored
    )
    unseen_df = spark.createDataFrame(
        [(-5, parse_timestamp("2026-02-03"))],
        "warehouse_id bigint, created_at timestamp_ntz",
    )
    assert (
        abs(predict_transit_days(unseen_df, tmp_path).first().predicted_days - mean) < 1
    )


def test_rating_prediction_beats_mean_baseline(spark, sample, tmp_path):
    scored = collect_sorted(
        learning.rating_prediction(spark, sample, tmp_path),
        "rating",
        "predicted_rating",
    )
    ((mean,),) = run_named_sql(sample, "learning/mean_training_rating")
    ratings, predictions = zip(*scored)
    assert math.dist(ratings, predictions) <= 0.97 * math.dist(
        ratings, [mean] * len(ratings)
    )
    unseen_df = spark.createDataFrame([(-5, -5)], ["customer_id", "product_id"])
    assert predict_ratings(
        unseen_df, tmp_path
    ).first().predicted_rating == pytest.approx(mean)


def test_sentiment_model_scores_negative_comments_higher(spark, sample, tmp_path):
    assert (
        auc(
            collect_sorted(
                learning.review_sentiment_model(spark, sample, tmp_path),
                "is_negative",
                "score",
            )
        )
        >= 0.85
    )
    comments = [
        "Leider mäßig, smells awful",
        "LEIDER MÄSSIG, SMELLS AWFUL",
        "zzz " * 50_000 + "smells awful",
        "zzz",
    ]
    scores = dict(
        score_comments(
            spark.createDataFrame(zip(comments), ["review_comment"]), tmp_path
        ).collect()
    )
    assert (
        scores[comments[0]] == scores[comments[1]]
        and scores[comments[2]] > scores["zzz"]
    )


def test_demand_forecast_beats_recent_mean_baseline(spark, samples):
    landing_dir = samples / "sf0.1"
    recent_means = dict(run_named_sql(landing_dir, "learning/recent_daily_units"))
    rows = learning.demand_forecast(spark, landing_dir).collect()
    baseline_error = sum(
        abs(row.actual_units - recent_means.get(row.department_id, 0)) for row in rows
    )
    assert (
        sum(abs(row.actual_units - row.forecast_units) for row in rows)
        <= 0.9 * baseline_error
    )


def test_demand_forecast_does_not_leak_future_orders(spark, samples):
    tables = dict(Landing(spark, samples / "sf0.001"))
    filtered_tables = tables | {
        "customer_orders": tables["customer_orders"].where(
            "created_at < TIMESTAMP_NTZ '2025-10-01'"
        )
    }
    forecast_dfs = [
        learning.demand_forecast(spark, source).drop("actual_units")
        for source in (tables, filtered_tables)
    ]
    assert_same_rows(forecast_dfs[0].collect(), forecast_dfs[1].collect())


def test_recommendation_precision_is_comparable_to_popularity_baseline(spark, sample):
    purchases = group_by_key(
        (is_training, tuple(pair))
        for is_training, *pair in run_named_sql(sample, "learning/purchases")
    )
    train = purchases[True]
    holdout = set(purchases[False])
    buyer_counts = Counter(item for _, item in train)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = set()
    for customer_id, items in group_by_key(train).items():
        purchased = set(items)
        candidates = [
            item for item in popular_items[: len(items) + 10] if item not in purchased
        ]
        baseline |= {(customer_id, item) for item in candidates[:10]}
    recommended = set(
        collect_sorted(
            learning.product_recommendations(spark, sample), "customer_id", "product_id"
        )
    )
    assert len(recommended) == len(baseline) and len(
        recommended & holdout
    ) >= 0.8 * len(baseline & holdout)


def test_recommendations_match_brute_force_top_k(spark):
    departments = {item: item % 4 for item in range(1500)} | {1500: 9}
    baskets = {
        1: range(1497),
        2: range(1501),
        3: [0],
        4: range(1, 400, 4),
        5: range(3, 90, 4),
        6: range(0, 1400, 7),
    }
    purchases = [
        (customer_id, item, departments[item])
        for customer_id, items in baskets.items()
        for item in items
    ]
    departments |= {2000: 1, 2001: 8}
    buyer_counts = Counter(item for _, item, _ in purchases)
    department_counts = Counter(department for *_, department in purchases)
    shares = {
        item: buyer_counts[item] / max(department_counts[department], 1)
        for item, department in departments.items()
    }

    expected = []
    for customer_id, items in baskets.items():
        affinity = Counter(departments[item] for item in items)
        scores = {
            item: (
                affinity[dept] * shares[item]
                + PRIOR_PURCHASES * (buyer_counts[item] / len(purchases))
            )
            / (len(items) + PRIOR_PURCHASES)
            for item, dept in departments.items()
            if item not in items
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:10]
        expected += [
            (customer_id, slot, item, scores[item])
            for slot, item in enumerate(top_items, 1)
        ]

    catalogue_df = spark.createDataFrame(
        departments.items(), ["product_id", "department_id"]
    )
    result_df = recommend(
        spark.createDataFrame(purchases, ["customer_id", *catalogue_df.columns]),
        catalogue_df,
        slots=10,
    )
    assert_same_rows(
        collect_sorted(result_df, "customer_id", "slot", "product_id", "score"),
        expected,
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, samples, tmp_path, size
):
    segmented_df = learning.customer_segments(spark, samples / size, tmp_path)
    rows = collect_sorted(segmented_df)
    features = np.array(
        [
            (days, math.log(orders), math.log1p(max(spent, 0)))
            for _, days, orders, spent, _ in rows
        ]
    )
    features, segments = (features - features.mean(0)) / features.std(0), np.array(
        [row[-1] for row in rows]
    )
    assert set(segments) == set(range(5))
    distances = np.stack(
        [((features - features[segments == n].mean(0)) ** 2).sum(1) for n in range(5)],
        axis=1,
    )
    assert distances[np.arange(len(rows)), segments].sum() <= 0.35 * (features**2).sum()
    assert (distances.argmin(1) == segments).mean() >= 0.95
    assert (
        collect_sorted(assign_segments(segmented_df.drop("segment"), tmp_path)) == rows
    )


def test_fewer_customers_than_segments(spark, landing):
    landing_dir = landing(
        customer_orders=[order(1, 1), order(2, 2)],
        orderitems=lines((1, 1, 1, "-5"), (2, 1, 1, "0")),
    )
    assert collect_sorted(learning.customer_segments(spark, landing_dir)) == [
        (1, 0, 1, -5, 0),
        (2, 0, 1, 0, 0),
    ]


def test_complaint_topics_exclude_phrases_common_in_positive_reviews(spark, landing):
    # Synthetic review comments and return reasons.
    comments = [
        (1, 1, f"The {part} SMELLS awful! Came on time")
        for part in ("lid", "cord", "box")
    ]
    comments += [
        (2, 2, "Came on time. " * 3 + "and it smells awful"),
        (2, 1, None),
        (2, 1, "😞"),
        (2, 1, "Just once"),
    ]
    comments += [
        (1, 5, f"The {part} is fine. Came on time")
        for part in ("lid", "cord", "box") * 3
    ]
    landing_dir = landing(
        products=[product(1, department_id=10), product(2, department_id=20)],
        orderitems=lines((1, 2, 1, "5")),
        reviews=[
            {
                "customer_id": n,
                "product_id": product_id,
                "rating": rating,
                "review_comment": text,
                "write_id": n,
            }
            for n, (product_id, rating, text) in enumerate(comments)
        ],
        returnitems=[
            {"return_id": n, "orderitem_id": 1, "reason": " Broken ", "write_id": n}
            for n in (1, 2, 3, 3)
        ],
    )
    topics_df = learning.complaint_topics(spark, landing_dir, evidence=5)
    assert collect_sorted(
        topics_df,
        "department_id",
        "topic",
        "review_mentions",
        "return_mentions",
        "share",
    ) == [
        (10, "smells awful", 3, 0, 1.0),
        (20, "broken", 0, 3, 0.75),
        (20, "smells awful", 1, 0, 0.25),
    ]


def test_complaint_topics_ignore_rare_neutral_phrases_and_keep_long_phrases_intact(
    spark, landing
):
    # Synthetic review comments.
    complaint = "phoned the help desk and was kept waiting for over an hour before the line went dead"
    comments = [
        (1, f"{prefix} {complaint}") for prefix in ("I", "We", "My aunt", "Then")
    ] * 5
    comments += [(1, "The lid does the job")] * 3 + [(5, "Lovely")] * 60
    reviews = [
        {
            "customer_id": n,
            "product_id": 1,
            "rating": rating,
            "review_comment": text,
            "write_id": n,
        }
        for n, (rating, text) in enumerate(comments)
    ]
    topics_df = learning.complaint_topics(
        spark, landing(products=[product(1)], reviews=reviews)
    )
    assert collect_sorted(topics_df, "topic", "mentions") == [(complaint, 20)]


def test_churn_model_meets_auc_and_brier_score_thresholds(spark, sample):
    scored = collect_sorted(
        learning.customer_churn_model(spark, sample), "churned", "churn_risk"
    )
    churned, risks = np.array(scored).T
    assert (
        auc(scored) >= 0.75 and np.mean((churned - risks) ** 2) <= 0.8 * churned.var()
    )


def test_churn_model_does_not_leak_future_orders(spark, odd_landing):
    tables = dict(Landing(spark, odd_landing))
    filtered_tables = tables | {
        "customer_orders": tables["customer_orders"].where(
            "created_at < TIMESTAMP_NTZ '2025-10-01'"
        )
    }
    scored_dfs = [
        learning.customer_churn_model(spark, source)
        for source in (tables, filtered_tables)
    ]
    risks = [
        collect_sorted(df, "customer_id", F.round("churn_risk", 6)) for df in scored_dfs
    ]
    assert risks[0] == risks[1] != []


def test_churn_label_counts_only_non_cancelled_orders_with_items_within_90_days(
    spark, landing
):
    future_orders = [
        (1, "2025-10-01"),
        (2, "2025-12-29 23:59"),
        (3, "2025-12-30"),
        (4, "2025-11-01", "Cancelled"),
    ]
    orders = [order(n, n, "2025-09-30 23:59") for n in range(1, 6)] + [
        order(10 + row[0], *row) for row in future_orders
    ]
    order_items = lines(*[(row["order_id"], 1, 1, "5") for row in orders])
    landing_dir = landing(
        customer_orders=[*orders, order(20, 5, "2025-11-01")], orderitems=order_items
    )
    assert collect_sorted(learning.customer_churn_model(spark, landing_dir)) == [
        (n, n > 2, 0.5) for n in range(1, 6)
    ]


def test_payment_anomalies_use_per_customer_baseline(spark, landing):
    normal_purchases = [
        (customer_id, 20 + n % 5) for customer_id in range(1, 11) for n in range(60)
    ] + [(11, 900 + n) for n in range(60)]
    purchases = dict(enumerate([*normal_purchases, (1, 900), (2, 22), (3, 22)], 1))
    large_order_id, overpaid_order_id, over_refunded_order_id = list(purchases)[-3:]
    payment_amounts = [
        *[(n, price) for n, (_, price) in purchases.items()],
        (overpaid_order_id, 22),
        (None, 5000),
    ]
    payments = [
        {
            "payment_id": n,
            "order_id": order_id,
            "amount": amount,
            "current_status": "Paid",
            "created_at": "2025-01-10",
        }
        for n, (order_id, amount) in enumerate(payment_amounts)
    ]
    landing_dir = landing(
        customer_orders=[
            order(n, customer_id) for n, (customer_id, _) in purchases.items()
        ],
        orderitems=lines(*[(n, 1, 1, price) for n, (_, price) in purchases.items()]),
        payments=payments + payments[:50],
        order_returns=[
            {
                "return_id": 1,
                "order_id": over_refunded_order_id,
                "return_status": "Refunded",
                "refund_amount": 60,
            }
        ],
    )
    anomalies = learning.payment_anomalies(spark, landing_dir).collect()
    assert {row.order_id: row.reasons for row in anomalies} == {
        large_order_id: "large_payment",
        overpaid_order_id: "overpaid",
        over_refunded_order_id: "refund_above_payment",
    }
    assert [row.anomaly_score for row in anomalies] == sorted(
        (row.anomaly_score for row in anomalies), reverse=True
    )


@pytest.mark.parametrize(
    "name", ["complaint_topics", "payment_anomalies", "product_recommendations"]
)
def test_edge_case_rows_produce_no_missing_values(spark, odd_landing, name):
    rows = getattr(learning, name)(spark, odd_landing).collect()
    assert rows and not any(pd.isna(value) for row in rows for value in row)
