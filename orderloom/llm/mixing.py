"""Mix a corpus's sources to target weights, in an order that keeps to those weights all along.

Each source's documents are shuffled into one stream of words, which starts over for every further epoch and is cut
into blocks of equal size. The *schedule* says which source fills each slot of the mix: the van der Corput points,
which cover the unit interval as evenly as any sequence can, are mapped through the sources' cumulative weights. A
source's n-th slot then gets its n-th block. Only ids and sizes are shuffled. A source of any size is spread over
many tasks, and there may be any number of sources, such as one for each web host.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    bround,
    call_function,
    coalesce,
    col,
    conv,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.tasks import choose_task_count
from orderloom.llm.words import WORD_PATTERN
from orderloom.operators.ordered import (
    RunningAggregate,
    with_preceding_aggregates,
    with_preceding_sum,
)
from orderloom.sources.scratch import materialize

BLOCK_WORDS = 2048
MAX_EPOCHS = 3
# How many points of the schedule one row is expanded to.
_POINTS_PER_BATCH = 1 << 16

Weights = Mapping[str | None, float] | Column


class MixturePlan(NamedTuple):
    """What a mix takes.

    ``documents`` has ``(doc_id, size, source_size, target, taken, source, lot)`` for each row: its words, those of
    its source, the source's target, how many of its words the mix takes, repeats counted, and its place in the shuffle.
    ``pieces`` has ``(slot, position, source, doc_id, epoch, first_word, n_words)``; sorted by the first two, it is the
    mix.
    """

    documents: DataFrame
    pieces: DataFrame
    seed: int


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixturePlan:
    """A mix with ``share`` times the words of ``docs``, in which each ``source`` gets its target to the nearest word.

    See ``source_targets`` for ``weights``. No word is taken more than ``most_epochs`` times, and the same seed gives
    the same mix.

    Null is a source like any other. A null or blank text has no words to take. Every row counts by itself, so ids may
    be null or repeated.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    rows = docs.select(
        "doc_id", "source", size.alias("size"), _sampling_hash(seed).alias("lot")
    )
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = compute_source_targets(sizes, weights, share, most_epochs).withColumn(
        "goal", bround("target").cast("bigint")
    )
    sources = sources.withColumnsRenamed({"source": "name", "source_number": "stream"})
    rows = rows.join(sources, col("source").eqNullSafe(col("name")))
    rows = materialize(
        with_preceding_sum(
            rows, "offset", col("size"), ["lot", "doc_id", "row"], ["stream"]
        )
    )

    pieces = _blocks(rows, block_words).join(
        _build_interleave_schedule(sources, block_words), ["stream", "block"]
    )
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = rows.join(taken, "row", "left").fillna({"taken": 0})
    return MixturePlan(
        documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "lot"
        ),
        pieces.select(
            "slot", "position", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
        seed,
    )


def resample_documents(docs: DataFrame, mix: MixturePlan) -> DataFrame:
    """Each row of ``docs`` as often as ``mix`` takes it, uncut: one that is half taken or more counts whole.

    A source's documents are all taken equally often, except that those up to some lot are taken once more. So one row
    per source decides, and no text is shuffled while those fit a broadcast. Repeated rows have the same lot and fare
    alike.
    """
    copies = F.round(col("taken") / col("size")).cast("int").alias("copies")
    by_source = mix.documents.filter(col("size") > 0).groupBy(
        col("source").alias("name")
    )
    quotas = materialize(by_source.agg(F.max(struct(copies, "lot")).alias("most")))

    rows = docs.filter(col("text").rlike(WORD_PATTERN))
    rows = rows.select(
        "source", _sampling_hash(mix.seed).alias("lot"), struct("*").alias("document")
    )
    rows = rows.join(quotas, col("source").eqNullSafe(col("name")))
    times = col("most.copies") - (col("lot") > col("most.lot")).cast("int")
    return rows.select(inline(array_repeat("document", times)))


def compute_source_targets(
    sizes: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """The words to take of each source: its share by weight, plus a share of what other sources can't supply.

    ``sizes`` has one ``(source, source_size)`` per source. The result adds ``source_number``, which counts from 0 in
    code point order with null last, and ``target``. ``weights`` lists the sources or is an expression over the first
    three columns, such as ``pow(source_size, 0.3)``. A source that isn't listed, or whose weight is null, gets nothing.
    """
    size = col("source_size")
    weight = col("weight")
    numbered = with_preceding_sum(
        sizes.select("source", size),
        "source_number",
        lit(1),
        [asc_nulls_last("source")],
    )
    sources = materialize(_with_weights(numbered, weights))
    is_unfit = (weight < 0) | (weight >= math.inf)
    words, supply, unfit = sources.agg(
        F.sum(size), F.sum(when(weight > 0, size)), count_if(is_unfit)
    ).first()
    if unfit or share < 0:
        raise ValueError(
            "weights must be finite, and neither they nor the share can be negative"
        )

    words_left, weight_left = 0.0, 1.0
    if supply:
        spare = most_epochs * supply - share * words
        words_left, weight_left = _compute_remaining_budget(
            sources.filter(weight > 0), spare, most_epochs
        )
    target = least(words_left * weight / weight_left, most_epochs * size)
    return sources.select("source", size, "source_number", target.alias("target"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [(name, float(weight)) for name, weight in weights.items() if weight]
        listed = sources.sparkSession.createDataFrame(
            pairs, "name string, weight double"
        )
        sources, weights = sources.join(
            listed, col("source").eqNullSafe(col("name")), "left"
        ), col("weight")
    return sources.withColumn("weight", coalesce(weights.cast("double"), lit(0.0)))


def _compute_remaining_budget(
    sources: DataFrame, spare: float, most_epochs: int
) -> tuple[float, float]:
    """The words and weight of the sources that don't run dry, if together all could supply ``spare`` words too many.

    Those that last are the first so many by size per weight. Taking too many or too few of them for that gives each
    unit of weight fewer words than it should have, so the right choice is the one that gives it most.
    """
    # Summed as decimals, the weights come to the same however the rows are sliced.
    own = {
        "supplies": most_epochs * col("source_size"),
        "weights": col("weight").cast("decimal(38, 20)"),
    }
    order = [(col("source_size") / col("weight")).desc(), "source_number"]
    summed = with_preceding_aggregates(
        sources,
        {name: RunningAggregate(F.sum, value) for name, value in own.items()},
        order,
    )
    words = zeroifnull("supplies") + own["supplies"] - spare
    weight = zeroifnull("weights").cast("double") + col("weight")
    return summed.agg(F.max(struct(words / weight, words, weight))).first()[0][1:]


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _build_interleave_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """``(slot, stream, block)``: the slots of the mix, of which each stream gets exactly as many as its goal needs.

    Slot n's point is n with its k binary digits reversed, in units of 2 ** -k, so the first 2 ** k slots have every
    point once. A stream owns the points in its stretch of the cumulative weights, and reversing those gives its slots
    without a range join. Slots with a point beyond the last stretch are left empty.
    """
    blocks, first, last = map(col, ("blocks", "first", "last"))
    streams = sources.select(
        "stream", _int_div(col("goal") + block_words - 1, block_words).alias("blocks")
    )
    total = streams.agg(F.sum(blocks)).first()[0] or 0
    stretches = with_preceding_sum(
        streams.filter(blocks > 0), "first", blocks, ["stream"]
    )
    points = (
        stretches.withColumn("last", first + blocks - 1)
        .withColumn("first", explode(sequence(first, last, lit(_POINTS_PER_BATCH))))
        .repartition(
            choose_task_count(
                sources.sparkSession, math.ceil(total / _POINTS_PER_BATCH)
            ),
            first,
        )
        .withColumn(
            "point",
            explode(sequence(first, least(first + _POINTS_PER_BATCH - 1, last))),
        )
    )
    digits = lpad(F.bin("point"), max(total - 1, 1).bit_length(), "0")
    slots = points.select(
        conv(reverse(digits), 2, 10).cast("bigint").alias("slot"), "stream"
    )
    return with_preceding_sum(slots, "block", lit(1), ["slot"], ["stream"])


def _blocks(rows: DataFrame, block_words: int) -> DataFrame:
    """The pieces into which the blocks of their stream cut the documents, up to the stream's goal."""
    offset, goal, start, stop = map(col, ("offset", "goal", "start", "stop"))
    epochs = sequence(lit(0), _int_div(goal - 1 - offset, col("source_size")))
    passes = (
        rows.filter((col("size") > 0) & (offset < goal))
        .withColumn("epoch", explode(epochs))
        .withColumn("start", col("epoch") * col("source_size") + offset)
        .withColumn("stop", least(start + col("size"), goal))
        .withColumn(
            "block",
            explode(
                sequence(_int_div(start, block_words), _int_div(stop - 1, block_words))
            ),
        )
    )
    block_start = col("block") * block_words
    first = greatest(start, block_start)
    last = least(stop, block_start + block_words)
    return passes.withColumns(
        {
            "position": first - block_start,
            "first_word": first - start,
            "n_words": last - first,
        }
    )
