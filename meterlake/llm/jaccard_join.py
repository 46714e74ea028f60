"""Exact Jaccard similarity self-join of documents over their word shingles.

Identical shingle sets are deduplicated first. The distinct sets then go through two passes, each
partitioned into tiles by set size:

1. Candidate generation. Similar sets must share one of their rarest shingles (prefix filtering).
   Sets that share such a shingle are compared using only their bitmaps, whose bit counts give an
   upper bound on the overlap. The connected components of the surviving pairs form *candidate
   groups*, and no match crosses a group boundary. Most sets are in no group and skip the next pass.
2. Verification. Sets in a candidate group are compared using their shingles. Pairs are pruned by
   bitmap again, and the exact intersection is computed for the rest.

Each tile emits one row per set rather than per pair. A large cluster of near-duplicates therefore
needs many comparisons, which are spread across tiles, but no quadratic shuffle of edges.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length
produces one shingle. A text that is null or has no words produces none and never matches, even
against another such text. The similarity threshold is inclusive.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import frames
from meterlake.llm import arrays, batches, components, corpus, shingles, tiles
from meterlake.llm.corpus import KEY_COLUMNS
from meterlake.llm.shingles import SortedSets
from meterlake.sources import workspace
from meterlake.sources.workspace import Stage

_SIGNATURE_SCHEMA = (
    "size bigint, digest binary, bitmap array<bigint>, prefix array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = tiles.BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.
    It is null only if every id in the component is null. ``n_links`` is the number of other rows
    that directly match this one, including exact duplicates. Other input columns are ignored.
    """
    with workspace.staging(docs.sparkSession) as stage:
        clustered = _JaccardJoin(
            docs, shingle_words, threshold, block_sets, stage
        ).groups()
        component_id = F.col("leader.doc_id").alias("component_id")
        n_shingles = F.col("size").alias("n_shingles")
        return workspace.stage(
            clustered.select("doc_id", n_shingles, component_id, "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = tiles.BLOCK_SETS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, unchanged.

    Null ids sort last. Ties are broken by row contents, and only one copy of identical rows is
    kept. Rows with no words are always kept.
    """
    with workspace.staging(docs.sparkSession) as stage:
        clustered = _JaccardJoin(
            docs, shingle_words, threshold, block_sets, stage
        ).groups()
        is_leader = F.struct(*KEY_COLUMNS) == F.struct(
            *(f"leader.{name}" for name in KEY_COLUMNS)
        )
        duplicate_keys = (
            clustered.filter(F.col("n_links") > 0)
            .groupBy(*KEY_COLUMNS, is_leader.alias("leads"))
            .count()
        )
        duplicate_keys = workspace.stage(
            duplicate_keys.filter(~F.col("leads") | (F.col("count") > 1))
        )

    keyed_docs = docs.select(*corpus.key_columns(), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicate_keys, KEY_COLUMNS, "anti")
    if not (tied_keys := duplicate_keys.filter("leads")).isEmpty():
        tied_docs = keyed_docs.join(tied_keys, KEY_COLUMNS, "semi")
        deduplicated = deduplicated.union(
            frames.first_per_key(tied_docs, KEY_COLUMNS, [F.to_json("row")])
        )
    return deduplicated.select("row.*")


class _JaccardJoin:
    """Runs a single similarity self-join and holds the DataFrames shared between its steps."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        block_sets: int,
        stage: Stage,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        self.threshold = exact_threshold = Fraction(threshold).limit_denominator(
            1_000_000
        )
        self.block_sets, self.stage = block_sets, stage
        self.texts = docs.select(
            "doc_id", *corpus.key_columns(), corpus.text().alias("text")
        )
        sc = docs.sparkSession.sparkContext
        broadcast_levels = sc.broadcast(
            shingles.word_frequency_levels(self.texts.select("text"))
        )

        def build_shingle_sets(texts: pa.Array) -> SortedSets:
            return SortedSets.of_texts(texts, shingle_words, broadcast_levels.value)

        def compute_signatures(texts: pa.Array) -> batches.Columns:
            shingle_sets = build_shingle_sets(texts)
            bitmaps = arrays.to_list_array(
                *shingle_sets.bitmaps(2 * shingle_sets.sizes)
            )
            return (
                shingle_sets.sizes,
                shingle_sets.digests(),
                bitmaps,
                shingle_sets.prefixes(exact_threshold),
            )

        self.sets_of = build_shingle_sets
        signatures = batches.with_computed_columns(
            self.texts, F.col("text"), compute_signatures, _SIGNATURE_SCHEMA
        )
        # Sorts documents by id, nulls last, and carries the join keys for looking up their text.
        sort_key = F.struct(
            F.isnull("doc_id").alias("lacks_id"), "doc_id", *KEY_COLUMNS
        )
        self.docs = stage(signatures.drop("text").withColumn("own", sort_key))
        distinct_sets = (
            self.docs.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.count("*").alias("copies"),
                F.min("own").alias("first"),
                *(F.first(name).alias(name) for name in ("bitmap", "prefix")),
            )
        )
        self.sets = stage(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
        )

    def groups(self) -> DataFrame:
        """Return the documents with ``n_links`` and their cluster representative, ``leader``."""
        edges = self.stage(self._links(self._families()))
        roots = components.connected_components(
            edges.filter(F.col("node") != F.col("parent")), self.stage
        )
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        clustered_sets = self.stage(
            self.sets.withColumnRenamed("set_id", "node")
            .join(roots, "node", "left")
            .join(degrees, "node", "left")
            .select(
                "digest",
                "first",
                F.coalesce("root", "node").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            )
        )
        leaders = self.stage(
            clustered_sets.groupBy("root").agg(F.min("first").alias("leader"))
        )
        cluster_lookup = self.stage(
            clustered_sets.join(leaders, "root").select("digest", "leader", "n_links")
        )
        clustered = self.docs.join(cluster_lookup, "digest", "left").fillna(
            0, ["n_links"]
        )
        return clustered.withColumn("leader", F.coalesce("leader", "own"))

    def _families(self) -> DataFrame:
        """Assign a candidate ``group`` to every ``set_id`` that may have a match."""
        threshold = self.threshold
        postings = self.sets.select(
            "set_id", "size", F.explode("prefix").alias("group")
        )
        # Near-duplicates share many shingles, so keep only one shingle per distinct posting list.
        blocking_keys = (
            postings.groupBy("group")
            .agg(
                F.count("*").alias("sets"),
                F.bit_xor(F.xxhash64("set_id")).alias("which"),
            )
            .filter(F.col("sets") > 1)
            .groupBy("sets", "which")
            .agg(F.min("group").alias("group"))
        )
        blocking_keys = _never_broadcast(self.stage(blocking_keys.select("group")))
        members = self.stage(postings.join(blocking_keys, "group", "semi"))

        def generate_candidate_edges(
            partition: batches.Batches,
        ) -> Iterator[batches.Columns]:
            for batch in batches.rebatch_by_key(
                batches.slice_batches(partition, "bitmap"), "tile"
            ):
                for sub_batch, bitmaps in tiles.group_by_bitmap_width(batch):
                    yield _find_candidate_edges(sub_batch, bitmaps, threshold)

        tiled = self._seated(members, self.sets.select("set_id", "bitmap"))
        edges = batches.transform(
            tiled, generate_candidate_edges, "node bigint, parent bigint"
        )
        roots = components.connected_components(edges, self.stage)
        return roots.union(roots.select("root", "root").distinct()).toDF(
            "set_id", "group"
        )

    def _links(self, candidate_groups: DataFrame) -> DataFrame:
        """Return each matched node's link count and the smallest set id in its component, per tile."""
        threshold = self.threshold
        build_shingle_sets = self.sets_of
        members = candidate_groups.join(self.sets, "set_id")
        members = self.stage(
            members.select("group", "set_id", "size", "copies", "first.*")
        )

        def compute_shingles(texts: pa.Array) -> batches.Columns:
            shingle_sets = build_shingle_sets(texts)
            return [arrays.to_list_array(shingle_sets.values, shingle_sets.offsets)]

        def verify_candidates(partition: batches.Batches) -> Iterator[batches.Columns]:
            for batch in batches.rebatch_by_key(
                batches.slice_batches(partition, "shingles"), "tile"
            ):
                tile_edges = [
                    _find_exact_edges(tile, threshold)
                    for tile in batches.groups([batch], "tile")
                ]
                yield list(map(np.concatenate, zip(*tile_edges)))

        texts = (
            _never_broadcast(members)
            .join(self.texts.drop("doc_id"), KEY_COLUMNS)
            .dropDuplicates(KEY_COLUMNS)
        )
        shingled = batches.with_computed_columns(
            texts, F.col("text"), compute_shingles, "shingles array<bigint>"
        )
        tiled = self._seated(members, shingled.select("set_id", "copies", "shingles"))
        return batches.transform(
            tiled, verify_candidates, "node bigint, parent bigint, links bigint"
        )

    def _seated(self, members: DataFrame, payloads: DataFrame) -> DataFrame:
        members = members.select("group", "set_id", "size")
        tile_assignments = tiles.assign_tiles(
            members, self.threshold, self.block_sets, self.stage
        )
        return tiles.partition_by_tile(tile_assignments.join(payloads, "set_id"))


def _never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a join side that has unique keys and grows with the corpus.

    This gives the same plan at any scale and avoids a sort. Spark would otherwise estimate the
    side's size from its compressed files, which are a tenth of its in-memory size.
    """
    return df.hint("shuffle_hash")


def _find_candidate_edges(
    batch: pa.RecordBatch, bitmaps: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list that connects all pairs of sets passing the bitmap filter."""
    nodes = batch["set_id"].to_numpy()
    sizes = batch["size"].to_numpy()
    labels = np.arange(len(batch))
    for left, right in tiles.candidate_pairs(batch, threshold):
        is_disconnected = labels[left] != labels[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        max_diff = tiles.max_symmetric_difference(sizes[left], sizes[right], threshold)
        is_candidate = tiles.min_symmetric_difference(bitmaps, left, right) <= max_diff
        components.merge_components(labels, left[is_candidate], right[is_candidate])
    parents = components.min_node_per_component(nodes, labels)
    return nodes[nodes != parents], parents[nodes != parents]


def _find_exact_edges(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    deltas = SortedSets(*arrays.from_list_array(tile["shingles"])).departures()
    delta_sizes = deltas.sizes
    bitmaps = deltas.bitmaps(np.full(len(tile), 8 * delta_sizes.mean()))[0].reshape(
        len(tile), -1
    )
    labels = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    for left, right in tiles.candidate_pairs(tile, threshold):
        max_diff = tiles.max_symmetric_difference(sizes[left], sizes[right], threshold)
        is_candidate = tiles.min_symmetric_difference(bitmaps, left, right) <= max_diff
        left = left[is_candidate]
        right = right[is_candidate]
        max_diff = max_diff[is_candidate]
        is_match = (
            delta_sizes[left] + delta_sizes[right] - 2 * deltas.overlaps(left, right)
            <= max_diff
        )
        left, right = left[is_match], right[is_match]
        degrees[left] += copies[right]
        degrees[right] += copies[left]
        components.merge_components(labels, left, right)
    has_match = degrees > 0
    return (
        nodes[has_match],
        components.min_node_per_component(nodes, labels)[has_match],
        degrees[has_match],
    )
