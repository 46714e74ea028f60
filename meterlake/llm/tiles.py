"""Size-banded tiles: bounded work units that cover each candidate pair in a group exactly once.

Similar sets must have similar sizes. Sizes are bucketed into geometric bands just wide enough that
similar sets fall in the same or adjacent bands, and each set is replicated to the next lower band
(``is_guest``). A band too large for one task is hashed into blocks, with one tile per block pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays, batches
from meterlake.sources.workspace import Stage

# Upper bounds on the average number of sets and shingles per block.
BLOCK_SETS = 1024
_BLOCK_SHINGLES = 400_000


def assign_tiles(
    members: DataFrame, threshold: Fraction, sets_per_block: int, stage: Stage
) -> DataFrame:
    """Assign each ``set_id`` to tiles within its ``group``, based on its ``size``."""
    # The margin stops rounding errors from separating sizes whose ratio is exactly the threshold.
    band = F.floor(F.log("size") / math.log(1.001 / threshold))
    banded = members.select(
        "*", F.posexplode(F.array(band, band - 1)).alias("is_guest", "band")
    )
    num_blocks = F.ceil(
        F.greatest(F.count("*") / sets_per_block, F.sum("size") / _BLOCK_SHINGLES)
    )
    has_pairs = (F.count("*") > 1) & (F.min("is_guest") == 0)
    bands = (
        banded.groupBy("group", "band")
        .agg(F.when(has_pairs, num_blocks).alias("blocks"))
        .dropna()
    )

    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other_block = F.col("other")
    return (
        banded.join(stage(bands), ["group", "band"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64(
                "group",
                "band",
                F.least(block, other_block),
                F.greatest(block, other_block),
            ).alias("tile"),
            F.signum(block - other_block).cast("tinyint").alias("side"),
            F.col("is_guest").cast("tinyint"),
            "set_id",
            "size",
        )
    )


def partition_by_tile(assignments: DataFrame) -> DataFrame:
    """Repartition by tile and sort each tile's rows by ascending set size."""
    partitioned = assignments.repartition(
        batches.get_shuffle_partitions(assignments), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "size")


def candidate_pairs(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs assigned to each tile that pass the size filter.

    The batch must contain complete tiles. Each iteration pairs rows a fixed distance apart,
    vectorised across all tiles.
    """
    tile, side, is_replica = (
        batch[name].to_numpy() for name in ("tile", "side", "is_guest")
    )
    sizes = batch["size"].to_numpy()
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    left = np.arange(len(batch))
    for distance in range(1, len(batch)):
        left = left[: left.searchsorted(len(batch) - distance)]
        right = left + distance
        left = left[
            (tile[left] == tile[right]) & (sizes[right] <= max_match_sizes[left])
        ]
        if not len(left):
            return
        right = left + distance
        belongs_to_tile = (side[left] == -side[right]) & (
            is_replica[left] & is_replica[right] == 0
        )
        yield left[belongs_to_tile], right[belongs_to_tile]


def max_symmetric_difference(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference at which two sets still meet the Jaccard threshold.

    Sets that differ in ``d`` values have an intersection of size ``(size + other_size - d) / 2``.
    """
    ratio = (1 - threshold) / (1 + threshold)
    return (sizes + other_sizes) * ratio.numerator // ratio.denominator


def min_symmetric_difference(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's bitmap Hamming distance, a lower bound on its symmetric difference.

    A bit set in only one bitmap implies a value missing from the other set. The distance therefore
    also gives an upper bound on the intersection size.
    """
    differing_bits = bitmaps.take(left, axis=0) ^ bitmaps.take(right, axis=0)
    return np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1, dtype=np.int64)


def group_by_bitmap_width(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield complete tiles grouped by minimum bitmap width, with bitmaps OR-folded to that width."""
    words, offsets = arrays.from_list_array(batch["bitmap"])
    widths = np.diff(offsets)
    tile_offsets = arrays.run_offsets(batch["tile"].to_numpy())
    min_widths = np.repeat(widths[tile_offsets[:-1]], np.diff(tile_offsets))
    for width in np.unique(min_widths):
        indices = np.flatnonzero(min_widths == width)
        segment_counts = widths[indices] // width
        segments = words[
            arrays.concat_ranges(offsets[indices], widths[indices])
        ].reshape(-1, width)
        folded = np.bitwise_or.reduceat(
            segments, arrays.lengths_to_offsets(segment_counts)[:-1]
        )
        yield batch.drop_columns("bitmap").take(indices), folded
