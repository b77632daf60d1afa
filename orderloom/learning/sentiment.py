"""Detect negative reviews with a logistic regression on hashed unigrams and bigrams.

Feature hashing needs no vocabulary, so the model size is fixed regardless of the languages or the number of reviews.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract_all, trim

from orderloom import facts
from orderloom.functions.text import fold_case
from orderloom.learning.training import (
    CUTOFF,
    get_model_path,
    save_model,
    split_by_cutoff,
    ensure_both_classes,
)
from orderloom.sources.landing import Source, open_tables
from orderloom.sources.scratch import materialize, output_folder

# A token is a symbol such as an emoji, one Han character (the script has no spaces), or a run of letters and digits.
_TOKEN_PATTERN = r"[\p{So}\p{IsHan}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
_HASH_BUCKETS = 2**17


def review_sentiment_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on review comments before ``cutoff`` to predict a rating of 1 or 2, and score those on or after it."""
    output_dir = output_folder(spark, output_dir)
    reviews = (
        facts.get_latest_reviews(open_tables(spark, source), "created_at")
        .filter(trim("review_comment") != "")
        .select(
            "customer_id",
            "product_id",
            "created_at",
            "review_comment",
            facts.is_low_rating().alias("is_negative"),
        )
    )
    train_df, test_df = split_by_cutoff(materialize(reviews), cutoff)

    labeled_df = train_df.select(
        "review_comment", col("is_negative").cast("double").alias("label")
    )
    classifier = LogisticRegression(family="binomial", regParam=0.1, maxIter=15)
    save_model(
        spark,
        output_dir,
        classifier.fit(_with_features(ensure_both_classes(labeled_df, blank=""))).save,
    )
    return score_comments(test_df, output_dir).select(
        "customer_id", "product_id", "is_negative", "score"
    )


def score_comments(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Add ``score``, the probability that ``review_comment`` is negative, using the model saved in ``output_dir``."""
    model = LogisticRegressionModel.load(
        get_model_path(reviews.sparkSession, output_dir)
    )
    scored_df = model.transform(_with_features(reviews))
    return scored_df.select(
        *reviews.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    comment = fold_case(coalesce("review_comment", lit("")))
    tokenized_df = reviews.withColumn(
        "words", regexp_extract_all(comment, lit(_TOKEN_PATTERN), 0)
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized_df)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", concat("words", "pairs"))
    )
