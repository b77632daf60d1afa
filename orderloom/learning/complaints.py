"""Mine recurring complaint phrases without a lexicon, in any language that has word delimiters.

Low-rated reviews and return reasons are split into clauses. A phrase is a complaint if it is frequent in these clauses
and much rarer in high-rated reviews, with statistical significance. A clause's topic is its most frequent complaint
phrase, with ties going to the longest, so "the lid smells awful" and "this thing smells awful" map to "smells awful".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    lit,
    log,
    md5,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from orderloom import facts
from orderloom.analytics.returns import get_return_items_with_department
from orderloom.functions.money import coalesce_zero
from orderloom.functions.text import fold_case
from orderloom.operators.combine import join_summary, union_all
from orderloom.sources.landing import Source, Tables, open_tables
from orderloom.sources.scratch import materialize, release

_CLAUSE_DELIMITER_PATTERN = r"[.!?;\n\r\p{So}]+|\s-\s"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:['’]\p{L}+)?"
# Number of n-gram lengths searched per pass. Phrases have at least two words, unless the whole clause is one word.
_LENGTHS_PER_PASS = 6

_ORIGINS = ("low_review", "return", "high_review")


def complaint_topics(
    spark: SparkSession,
    source: Source,
    min_mentions: int = 3,
    contrast: float = 4.0,
    evidence: float = 15.0,
) -> DataFrame:
    """Count each complaint topic's mentions per department, in low-rated reviews and in return reasons.

    A phrase needs at least ``min_mentions`` and must be ``contrast`` times as frequent in either source as in high-rated
    reviews. The G-test statistic for that difference must reach ``evidence``; the default corresponds to about p = 0.0001.
    ``share`` is the topic's fraction of the department's mentions; ``lift`` divides it by the topic's overall share.
    """
    clauses = materialize(_extract_clauses(open_tables(spark, source)))
    mentions = _mention_count()
    clause_topics = _assign_clause_topics(clauses, min_mentions, contrast, evidence)
    topics = materialize(
        join_summary(clauses.filter(mentions > 0), clause_topics, "clause_id")
        .groupBy("department_id", "topic")
        .agg(
            F.sum(mentions).alias("mentions"),
            F.sum("low_review").alias("review_mentions"),
            F.sum("return").alias("return_mentions"),
            F.max(struct(mentions, "clause"))["clause"].alias("example"),
        )
    )
    totals_df = topics.withColumn(
        "all_mentions", topics.agg(F.sum("mentions")).scalar()
    )
    for key in ("topic", "department_id"):
        totals_df = totals_df.join(
            materialize(
                topics.groupBy(key).agg(F.sum("mentions").alias(f"{key}_mentions"))
            ),
            key,
        )
    share = col("mentions") / col("department_id_mentions")
    lift = share / (col("topic_mentions") / col("all_mentions"))
    topic_metrics = totals_df.select(
        *topics.columns, share.alias("share"), lift.alias("lift")
    )
    return topic_metrics.orderBy("department_id", desc("mentions"), "topic")


def _extract_clauses(tables: Tables) -> DataFrame:
    """Return each department's distinct clauses with occurrence counts per origin. Texts are not truncated."""
    origin = when(facts.is_low_rating(), "low_review").when(
        col("rating") >= 4, "high_review"
    )
    reviews = facts.get_latest_reviews(tables).filter(origin.isNotNull())
    reviews = reviews.join(facts.get_product_departments(tables), "product_id")
    texts = reviews.select(
        "department_id", origin.alias("origin"), col("review_comment").alias("text")
    )
    texts = texts.union(
        get_return_items_with_department(tables).select(
            "department_id", lit("return"), "reason"
        )
    )
    return (
        texts.select(
            "department_id",
            "origin",
            explode(split(fold_case(col("text")), _CLAUSE_DELIMITER_PATTERN)).alias(
                "piece"
            ),
        )
        .withColumn(
            "clause",
            array_join(regexp_extract_all("piece", lit(_WORD_PATTERN), 0), " "),
        )
        .groupBy("department_id", "clause")
        .agg(*[count_if(col("origin") == name).alias(name) for name in _ORIGINS])
        .filter(col("clause") != "")
        .withColumn("clause_id", unhex(md5("clause")))
    )


def _assign_clause_topics(
    clauses: DataFrame, min_mentions: int, contrast: float, evidence: float
) -> DataFrame:
    """Return ``(clause_id, topic)`` for each clause that contains a complaint phrase."""
    totals = {
        origin: count or 1
        for origin, count in clauses.agg(*_origin_count_aggs()).first().asDict().items()
    }

    def is_overrepresented(origin: str) -> Column:
        rates = {group: col(group) / totals[group] for group in (origin, "high_review")}
        pooled_rate = (col(origin) + col("high_review")) / (
            totals[origin] + totals["high_review"]
        )
        g_statistic = 2 * sum(
            coalesce_zero(col(group) * log(try_divide(rate, pooled_rate)))
            for group, rate in rates.items()
        )
        return (rates[origin] >= contrast * rates["high_review"]) & (
            g_statistic >= evidence
        )

    complaints = _find_frequent_phrases(clauses, min_mentions).filter(
        is_overrepresented("low_review") | is_overrepresented("return")
    )
    top_phrase = F.max(struct(_mention_count(), F.length("topic"), "topic"))["topic"]
    return complaints.groupBy("clause_id").agg(top_phrase.alias("topic"))


def _find_frequent_phrases(clauses: DataFrame, min_mentions: int) -> DataFrame:
    """Return each clause's occurrences of phrases with at least ``min_mentions``, with their counts over all clauses.

    Uses Apriori-style pruning: a phrase can be frequent only if its prefix is. Each pass tries the next few lengths only
    where the previous pass's longest phrase was shared by multiple clauses. Whole clauses are always candidates.
    """
    unique_clauses = clauses.groupBy("clause_id", "clause").agg(*_origin_count_aggs())
    unique_clauses = materialize(
        unique_clauses.withColumn("words", split("clause", " "))
    )
    candidates = unique_clauses.withColumn("starts", sequence(lit(1), size("words")))
    pass_results, min_length = [], 2
    while not pass_results or not candidates.isEmpty():
        lengths = range(min_length, min_length + _LENGTHS_PER_PASS)
        ngrams = materialize(
            candidates.select("clause_id", *_ORIGINS, inline(_extract_ngrams(lengths)))
        )
        ngram_counts = (
            ngrams.drop("start")
            .distinct()
            .groupBy("topic")
            .agg(*_origin_count_aggs(), F.count("*").alias("clauses"))
        )
        frequent_ngrams = join_summary(
            ngrams.drop(*_ORIGINS),
            ngram_counts.filter(_mention_count() >= min_mentions),
            "topic",
        )
        pass_results.append(materialize(frequent_ngrams))
        release(ngrams)
        prefixes = pass_results[-1].filter(
            (col("length") == lengths[-1]) & (col("clauses") > 1)
        )
        candidates = unique_clauses.join(
            prefixes.groupBy("clause_id").agg(collect_list("start").alias("starts")),
            "clause_id",
        )
        min_length = lengths.stop

    phrases = union_all(pass_results).select("clause_id", "topic", *_ORIGINS)
    frequent_clauses = unique_clauses.filter(_mention_count() >= min_mentions).select(
        "clause_id", col("clause").alias("topic"), *_ORIGINS
    )
    return phrases.unionByName(
        frequent_clauses.join(phrases, ["clause_id", "topic"], "left_anti")
    )


def _origin_count_aggs() -> list[Column]:
    return [F.sum(origin).alias(origin) for origin in _ORIGINS]


def _mention_count() -> Column:
    return col("low_review") + col("return")


def _extract_ngrams(lengths: range) -> Column:
    """Extract the n-grams of the given lengths from ``words`` at each position in ``starts``."""

    def build_ngrams(length: Column) -> Column:
        def build_ngram_at(start: Column) -> Column:
            phrase = array_join(F.slice("words", start, length), " ")
            return struct(
                start.alias("start"), length.alias("length"), phrase.alias("topic")
            )

        return transform(
            F.filter("starts", lambda start: start + length - 1 <= size("words")),
            build_ngram_at,
        )

    return flatten(transform(lit(list(lengths)), build_ngrams))
