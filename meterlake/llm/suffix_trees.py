"""A distributed word-level suffix tree, built as independent subtrees.

Suffixes that share a prefix descend from the same node, so their subtree can be built on its own.
Each prefix starts at one word and is extended until its suffixes fit in a task. The prefixes are
then hash-partitioned into task-sized groups, and each group builds its subtrees.

A subtree is stored compactly as a suffix array and a longest common prefix (LCP) array: the leaves
in sorted order, and the depth at which each branches from the previous one. The LCP values
represent the internal nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays, batches
from meterlake.sources.workspace import Stage

GROUP_BYTES = 8 << 20

# Multiple groups per partition balance out the uneven group sizes produced by hashing.
_GROUPS_PER_PARTITION = 4
_MIN_GROUP_BYTES = 1 << 18
# Number of 8-byte windows compared per step, split across all adjacent leaf pairs that still match.
_WINDOWS_PER_STEP = 1 << 17


def find_deep_leaves(
    suffixes: DataFrame, min_depth: int, stage: Stage, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the suffixes whose parent node is at least ``min_depth`` words deep.

    ``suffix`` must have at least that many words, joined by single spaces. ``is_repeated`` marks a
    row that represents several equal suffixes, which makes its end an internal node. The other
    columns are returned with ``depth``: the length of the longest repeat starting at the suffix.
    """
    schema = suffixes.drop("suffix", "is_repeated").schema

    def search_group(record_batches: batches.Batches) -> batches.Columns:
        group = pa.concat_batches(list(record_batches))
        is_repeated = group["is_repeated"].to_numpy(zero_copy_only=False)
        depths = parent_depths(group["suffix"], is_repeated)
        deep_indices = np.flatnonzero(depths >= min_depth)
        return (
            *group.select(schema.names).take(deep_indices).columns,
            depths[deep_indices],
        )

    grouped = partition(suffixes, min_depth, stage, group_bytes)
    return batches.apply_per_group(
        grouped, "group", search_group, f"{schema.toDDL()}, depth int"
    )


def partition(
    suffixes: DataFrame, min_depth: int, stage: Stage, group_bytes: int
) -> DataFrame:
    """Assign each suffix a ``group``, capping per-prefix and mean group size at ``group_bytes``."""
    suffix_bytes = F.sum(F.octet_length("suffix"))

    def hash_prefix(n_words: int) -> Column:
        return F.xxhash64(F.substring_index("suffix", " ", n_words))

    df = suffixes.withColumns({"prefix": F.lit(0), "is_crowded": F.lit(True)})
    total_bytes = suffixes.agg(suffix_bytes).first()[0] or 1
    target_bytes = total_bytes / (
        _GROUPS_PER_PARTITION * batches.get_shuffle_partitions(suffixes)
    )
    max_bytes = min(group_bytes, max(target_bytes, _MIN_GROUP_BYTES))
    for n_words in _prefix_lengths(min_depth):
        extended_prefix = F.when(F.col("is_crowded"), hash_prefix(n_words)).otherwise(
            F.col("prefix")
        )
        df = df.withColumn("prefix", extended_prefix)
        is_oversized = ((suffix_bytes > max_bytes) & (F.count("*") > 1)).alias(
            "is_crowded"
        )
        prefixes = df.filter("is_crowded").groupBy("prefix").agg(is_oversized)
        oversized_prefixes = stage(prefixes.filter("is_crowded"))
        df = df.drop("is_crowded").join(oversized_prefixes, "prefix", "left")
        if oversized_prefixes.isEmpty():
            break

    # A prefix still oversized at min_depth is a known repeat, so its leaves need not be co-located.
    is_oversized = F.col("is_crowded").isNotNull()
    partition_key = F.when(is_oversized, F.xxhash64(*suffixes.columns)).otherwise(
        F.col("prefix")
    )
    columns = {
        "group": F.pmod(partition_key, math.ceil(total_bytes / max_bytes)),
        "is_repeated": F.col("is_repeated") | is_oversized,
    }
    return df.withColumns(columns).select("group", *suffixes.columns)


def parent_depths(suffixes: pa.Array, is_repeated: np.ndarray) -> np.ndarray:
    """Build a tree from the suffixes and return the depth, in words, of each one's parent node."""
    terminated = pc.binary_join_element_wise(suffixes.cast(pa.string()), "", " ")
    data, offsets = arrays.from_string_array(terminated)
    suffix_array = pc.sort_indices(terminated).to_numpy()
    starts = offsets[:-1][suffix_array]
    lengths = np.diff(offsets)[suffix_array]

    lcp = np.zeros(len(suffix_array) + 1, np.int64)
    lcp[1:-1] = _common_prefix_lengths(
        data, starts, np.minimum(lengths[:-1], lengths[1:])
    )
    match_lengths = np.where(
        is_repeated[suffix_array], lengths, np.maximum(lcp[:-1], lcp[1:])
    )

    match_ends = np.empty_like(match_lengths)
    match_ends[suffix_array] = starts + match_lengths
    word_ends = np.flatnonzero(data == ord(" "))
    return word_ends.searchsorted(match_ends) - word_ends.searchsorted(offsets[:-1])


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP in bytes of each adjacent leaf pair. Steps grow as fewer pairs still match."""
    windows = arrays.uint64_windows(data)
    lcp = np.zeros(len(max_lengths), np.int64)
    active_pairs = np.arange(len(max_lengths))
    while len(active_pairs):
        max_remaining = (max_lengths - lcp)[active_pairs].max()
        step = min(_WINDOWS_PER_STEP // len(active_pairs), max_remaining // 8) + 1
        window_offsets = lcp[active_pairs, None] + 8 * np.arange(step)
        left, right = (
            windows[
                np.minimum(starts[leaf_indices, None] + window_offsets, len(data))
            ].view(np.uint8)
            for leaf_indices in (active_pairs, active_pairs + 1)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lcp[active_pairs] += np.where(has_mismatch, mismatches.argmax(axis=1), 8 * step)
        active_pairs = active_pairs[~has_mismatch & (lcp < max_lengths)[active_pairs]]
    return np.minimum(lcp, max_lengths)


def _prefix_lengths(max_words: int) -> Iterator[int]:
    n_words = 1
    while n_words < max_words:
        yield n_words
        n_words *= 4
    yield max_words
