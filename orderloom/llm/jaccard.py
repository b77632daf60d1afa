"""Find all near duplicates with an exact Jaccard similarity self-join on word shingles.

1. Compute each shingle's document frequency to define a global order, rarest first. A shingle unique to one document
   can't contribute to an overlap, so it is only counted. Most documents have too many of these to match anything.
2. Collapse documents with the same size and the same shared shingles into one *set*, since they have the same
   similarity to every other document. From here on, any number of duplicates is a single row.
3. Bucket sets into *families* by MinHash and index each family in a prefix tree. Similar sets must share one of their
   first few shingles (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006), so a set probes only its own family and
   those that contain one of its prefix shingles. Large families are partitioned into *pieces* and their probes into
   *lanes*, and each piece is paired with each lane in a block of bounded size. Every pair is compared exactly once.
4. Each tree emits a link count per set and just enough edges to preserve connectivity, so the full list of pairs is
   never materialized. The connected components of these edges are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from orderloom.llm.arrays import (
    KeyGroups,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_list_array,
)
from orderloom.llm.prefix_tree import PrefixTree, is_similar
from orderloom.llm.tallies import SHARD_BYTES, aggregate_corpus
from orderloom.llm.tasks import map_batches
from orderloom.llm.words import TokenizedTexts
from orderloom.operators.combine import join_summary
from orderloom.operators.components import component_leaders
from orderloom.sources.scratch import freeing_shuffles, materialize, release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target number of shingles per piece or lane. Each set counts as at least ``_MIN_LOAD`` shingles.
BLOCK_SHINGLES = 1 << 18
_MIN_LOAD = 256

# A shingle code packs its frequency bucket above this many hash bits, so that codes sort in the global order.
_HASH_BITS = 57
_BLOCK_KEY_COLUMNS = ("host", "piece", "lane")
_SHINGLE_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, shingles array<bigint>, digest binary, family bigint"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row.

    Two rows are linked if their sets of ASCII-lowercased shingles have a Jaccard similarity of at least ``threshold``.
    ``component_id`` is the smallest id in the row's connected component, including its own. Shingles are compared by
    hash.

    A text shorter than the shingle width yields one shingle. Null or blank text yields none and is never linked. Rows
    are treated individually, so duplicate rows link to each other. Rows with a null id can be linked, but are ignored
    when choosing the component id.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle has at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    shard_factory = partial(
        _ShingleShard, width=shingle_words, threshold=min_similarity
    )
    with freeing_shuffles(docs.sparkSession):
        # 32-bit keys are enough: a count inflated by a collision changes the shingle order but not the overlaps.
        doc_sets = materialize(
            aggregate_corpus(
                docs,
                shard_factory,
                np.add,
                _SHINGLE_SETS_SCHEMA,
                shard_bytes,
                np.uint32,
            )
        )
        grouped = doc_sets.dropna(subset="digest").groupBy(
            "digest", "family", "n_shingles", "shingles"
        )
        sets = grouped.agg(
            count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
        sets = materialize(sets.withColumn("set_id", monotonically_increasing_id()))
        edges = materialize(
            _find_similarity_edges(
                _blocks(sets, min_similarity, block_shingles), min_similarity
            )
        )
        components = materialize(
            _find_connected_components(sets, edges, min_similarity)
        )
        groups = materialize(_with_components(doc_sets, components))
    release(doc_sets, sets, edges, components)
    return groups


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the smallest id in each near-duplicate group. Rows with the same id are kept or dropped together."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    is_leader = bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("leads")
    # There are fewer ids to drop than to keep. Materializing them tells Spark if it can avoid shuffling the texts.
    duplicate_ids = materialize(
        groups.groupBy("doc_id").agg(is_leader).filter(~col("leads")).select("doc_id")
    )
    release(groups)
    return docs.join(
        duplicate_ids, docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"]), "left_anti"
    )


class _ShingleShard:
    """The distinct shingles of each document in a shard, aggregated across the corpus into document frequencies."""

    def __init__(
        self, doc_ids: pa.Array, texts: pa.Array, width: int, threshold: Fraction
    ):
        self.doc_ids, self.threshold = doc_ids, threshold
        shingles, counts = TokenizedTexts.lower_case(texts).shingles(width)
        row_idx = lengths_to_parent_indices(counts)
        distinct_idx = KeyGroups.within(row_idx, shingles).examples()
        self.owners = row_idx[distinct_idx]
        self.keys = self.routes = shingles[distinct_idx]
        self.amounts = np.ones(len(distinct_idx), np.int64)

    def conclude(self, totals: np.ndarray) -> pa.Table:
        sizes = np.bincount(self.owners, minlength=len(self.doc_ids))
        shared_counts = np.bincount(self.owners[totals > 1], minlength=len(sizes))
        shared_counts[
            shared_counts * self.threshold.denominator
            < sizes * self.threshold.numerator
        ] = 0

        is_candidate = (totals > 1) & (shared_counts[self.owners] > 0)
        freq_buckets = np.frexp(totals[is_candidate])[1].astype(np.int64)
        codes = freq_buckets << _HASH_BITS | (
            self.keys[is_candidate] >> 64 - _HASH_BITS
        ).astype(np.int64)
        codes = codes[np.argsort(self.owners[is_candidate])]
        offsets = lengths_to_offsets(shared_counts)

        digests = [None] * len(sizes)
        families = [None] * len(sizes)
        for i in np.flatnonzero(shared_counts):
            shingles = codes[offsets[i] : offsets[i + 1]]
            shingles.sort()
            digests[i] = xxhash.xxh3_128_digest(shingles, seed=int(sizes[i]))
            # Take the MinHash of the median frequency bucket, which avoids both rare edits and common boilerplate.
            families[i] = shingles[
                np.searchsorted(
                    shingles, shingles[len(shingles) // 2] >> _HASH_BITS << _HASH_BITS
                )
            ]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_shingles": sizes,
                "shingles": to_list_array(codes, offsets),
                "digest": pa.array(digests, pa.binary()),
                "family": pa.array(families, pa.int64()),
            }
        )


def _blocks(sets: DataFrame, threshold: Fraction, block_shingles: int) -> DataFrame:
    """Replicate each set to every ``(host, piece, lane)`` block where it is indexed (``is_stored``) or is a probe."""
    # Prefix filter: a similar set shares at least ``min_overlap`` shingles, so at least one must be in ``prefix``.
    min_overlap = expr(
        f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )
    prefix = F.slice("shingles", 1, (size("shingles") - min_overlap + 1).cast("int"))
    postings = sets.select(
        "set_id", "family", "n_shingles", explode(prefix).alias("shingle")
    )
    hosts = postings.select("shingle", col("family").alias("host")).distinct()
    probes = join_summary(postings, hosts, "shingle").filter(
        col("host") < col("family")
    )
    own_family_probes = sets.select(
        "set_id", "family", "n_shingles", col("family").alias("host")
    )
    probes = materialize(
        probes.drop("shingle").distinct().unionByName(own_family_probes)
    )

    def count_splits(condition: Column) -> Column:
        load = F.sum(when(condition, greatest("n_shingles", lit(_MIN_LOAD))))
        return least(ceil(load / block_shingles), count_if(condition))

    in_family = col("host") == col("family")
    splits = probes.groupBy("host").agg(
        count_splits(in_family).alias("pieces"), count_splits(lit(True)).alias("lanes")
    )
    splits = materialize(splits.filter(col("lanes") > 1))
    probes = (
        probes.select("set_id", "host")
        .join(splits, "host", "left")
        .fillna({"pieces": 1, "lanes": 1})
    )

    # Within its family, a set probes only its own piece and earlier ones. Sets in later pieces probe it instead.
    own_piece, own_lane = (
        pmod(xxhash64(lit(name), "digest"), col(name)) for name in ("pieces", "lanes")
    )
    pieces = sequence(lit(0), when(in_family, own_piece).otherwise(col("pieces") - 1))
    is_stored = in_family & (col("piece") == own_piece)
    lanes = when(is_stored, sequence(lit(0), col("lanes") - 1)).otherwise(
        array(own_lane)
    )
    exploded = (
        sets.join(probes, "set_id")
        .withColumn("piece", explode(pieces))
        .withColumn("lane", explode(lanes))
    )
    return exploded.withColumns(
        {"is_stored": is_stored, "is_probe": col("lane") == own_lane}
    ).select(*_ShingleSet._fields)


class _ShingleSet(NamedTuple):
    host: int
    piece: int
    lane: int
    is_stored: bool
    is_probe: bool
    set_id: int
    copies: int
    n_shingles: int
    shingles: np.ndarray


def _find_similarity_edges(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges from sets to a ``partner`` in their component, with partial counts of inter-set ``links``."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_block = groupby(
            chain.from_iterable(map(_iter_shingle_sets, batches)),
            attrgetter(*_BLOCK_KEY_COLUMNS),
        )
        edges = chain.from_iterable(
            _search_block(list(block), threshold) for _, block in by_block
        )
        while rows := list(islice(edges, 10_000)):
            yield pa.record_batch(
                list(np.array(rows, np.int64).T), names=["set_id", "partner", "links"]
            )

    sorted_blocks = blocks.repartition(*_BLOCK_KEY_COLUMNS).sortWithinPartitions(
        *_BLOCK_KEY_COLUMNS
    )
    return map_batches(
        sorted_blocks, search_partition, "set_id bigint, partner bigint, links bigint"
    )


def _iter_shingle_sets(batch: pa.RecordBatch) -> Iterator[_ShingleSet]:
    codes = batch["shingles"].values.to_numpy()
    shingles = (
        codes[start:stop]
        for start, stop in pairwise(batch["shingles"].offsets.to_pylist())
    )
    return map(
        _ShingleSet,
        *(batch[name].to_pylist() for name in _ShingleSet._fields[:-1]),
        shingles,
    )


def _search_block(
    block: list[_ShingleSet], threshold: Fraction
) -> Iterator[tuple[int, int, int]]:
    indexed_sets = [row for row in block if row.is_stored]
    probes = [row for row in block if row.is_probe]
    if indexed_sets and probes and len(block) > 1:
        tree = PrefixTree(
            [row.shingles for row in indexed_sets],
            np.array([row.n_shingles for row in indexed_sets]),
        )
        for start in range(0, len(probes), tree.most_probes):
            yield from _probe_prefix_tree(
                tree, indexed_sets, probes[start : start + tree.most_probes], threshold
            )


def _probe_prefix_tree(
    tree: PrefixTree,
    indexed_sets: list[_ShingleSet],
    probes: list[_ShingleSet],
    threshold: Fraction,
) -> Iterator[tuple[int, int, int]]:
    *_, is_stored, _, set_ids, copies, sizes = np.array(
        [probe[:-1] for probe in probes], np.int64
    ).T
    link_counts = np.zeros(len(probes), np.int64)
    partners = set_ids.copy()
    for set_idx, match_idx in tree.matches(
        [probe.shingles for probe in probes], sizes, threshold
    ):
        indexed_set = indexed_sets[set_idx]
        match_idx = match_idx[set_ids[match_idx] != indexed_set.set_id]
        if len(match_idx):
            yield indexed_set.set_id, set_ids[match_idx[0]], copies[match_idx].sum()
            # Avoid double counting: a probe that is also indexed gets this link when the other set probes it.
            link_counts[match_idx] += indexed_set.copies * (1 - is_stored[match_idx])
            matched_partners = partners[match_idx]
            if matched_partners.min() < matched_partners.max():
                partners[np.isin(partners, matched_partners)] = matched_partners.min()
    should_emit = (link_counts > 0) | (partners != set_ids)
    yield from zip(
        set_ids[should_emit], partners[should_emit], link_counts[should_emit]
    )


def _find_connected_components(
    sets: DataFrame, edges: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(digest, component_id, n_links)`` for each set whose documents have at least one link."""
    leaders = component_leaders(edges.select("set_id", "partner")).toDF(
        "set_id", "leader"
    )
    external_links = edges.groupBy("set_id").agg(F.sum("links").alias("outward"))
    # Two documents in the same set overlap only in that set's shared shingles.
    copies_match = is_similar(
        size("shingles").cast("bigint"), col("n_shingles"), col("n_shingles"), threshold
    )
    n_links = when(copies_match, col("copies") - 1).otherwise(0) + coalesce(
        "outward", lit(0)
    )
    linked_sets = (
        sets.join(external_links, "set_id", "left")
        .join(leaders, "set_id", "left")
        .select(
            "digest",
            "first_id",
            coalesce("leader", "set_id").alias("leader"),
            n_links.alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    component_ids = linked_sets.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    return join_summary(linked_sets, component_ids, "leader").select(
        "digest", "component_id", "n_links"
    )


def _with_components(doc_sets: DataFrame, components: DataFrame) -> DataFrame:
    # Most rows have no digest. Exclude them from the join to avoid skew on the null key.
    joined = doc_sets.dropna(subset="digest").join(components, "digest", "left")
    return joined.unionByName(
        doc_sets.filter(isnull("digest")), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
