"""Near-duplicate detection for 64-bit fingerprints using the anchor points of a covering code.

Every bit string is within the covering radius of a codeword, its *home* anchor. Any near duplicate
is therefore within the radius plus the distance threshold of that anchor. Each fingerprint is
replicated to all anchors within that distance, and each anchor compares its home fingerprints with
all fingerprints assigned to it (Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman,
"Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014).

A code over all 64 bits would either replicate each fingerprint to thousands of anchors or have too
few anchors for a large corpus. However, if two fingerprints differ by at most three bits, one of
their halves differs by at most one. Each half is therefore covered separately, with half the
threshold, by the perfect Hamming code of length 31 and radius 1. This gives 2^27 anchors, 31 per
fingerprint, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import row_sums
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators import Keep
from tillhouse.operators.skew import skew_aware_join
from tillhouse.sources.frames import create_local_dataframe

TILE_ROWS = 1024

# Expected number of sampled rows per full tile when estimating grid sizes.
_SAMPLES_PER_TILE = 32
_CHECK_BITS = 5
_CODE_BITS = (1 << _CHECK_BITS) - 1
_COVERING_RADIUS = 1
# Larger distances would replicate each fingerprint to tens of thousands of anchors.
_MAX_SUPPORTED_DISTANCE = 7


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    checkpoint: Keep,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    The output columns are ``left`` and ``right``. The ``fingerprint`` values must be distinct.
    Each anchor emits one edge per component member rather than one per pair. Skewed anchors are
    split into tiles that are processed by multiple tasks.
    """
    grids = checkpoint(_plan_skewed_anchor_grids(fingerprints, max_distance, tile_rows))
    tiles = _assign_tiles(assign_anchors(fingerprints, max_distance), grids)
    partitioned = tiles.repartition("anchor", "tile").sortWithinPartitions(
        *tiles.columns
    )
    return map_batches(
        partitioned,
        partial(_generate_edge_batches, max_distance),
        "left long, right long",
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and nearby ``anchor``; ``at_home`` flags home anchors."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits"
        )
    # XORing a word with a mask that has the same syndrome produces a codeword.
    masks = [
        (reduce(xor, (bit + 1 for bit in bits), 0), sum(1 << bit for bit in bits))
        for distance in range(_COVERING_RADIUS + max_distance // 2 + 1)
        for bits in combinations(range(_CODE_BITS), distance)
    ]
    mask_lookup = create_local_dataframe(
        fingerprints.sparkSession, masks, "syndrome int, flips long"
    )
    word = F.expr("fingerprint >>> 32 * half").bitwiseAND((1 << _CODE_BITS) - 1)
    return (
        fingerprints.select("fingerprint", F.explode(F.lit([0, 1])).alias("half"))
        .withColumn("syndrome", _compute_syndrome(word))
        .join(F.broadcast(mask_lookup), "syndrome")
        .select(
            (2 * word.bitwiseXOR(F.col("flips")) + F.col("half")).alias("anchor"),
            "fingerprint",
            (F.bit_count("flips") <= _COVERING_RADIUS).alias("at_home"),
        )
    )


def _compute_syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the one-based positions of all set bits."""

    def compute_parity(check_bit: int) -> Column:
        mask = sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        return F.bit_count(word.bitwiseAND(mask)) % 2

    return sum(
        compute_parity(check_bit) * (1 << check_bit) for check_bit in range(_CHECK_BITS)
    )


def _plan_skewed_anchor_grids(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Estimate the grid ``height`` and ``width`` for each ``anchor`` that needs multiple tiles.

    A grid of any size covers all of an anchor's comparisons, so the estimates do not affect
    correctness. Sampling the fingerprints avoids a second shuffle of all anchor assignments.
    """
    sample_factor = max(tile_rows // _SAMPLES_PER_TILE, 1)
    sample = fingerprints.filter(F.hash("fingerprint") % sample_factor == 0)
    home_count = F.count_if("at_home") * sample_factor
    total_count = F.count("*") * sample_factor
    return (
        assign_anchors(sample, max_distance)
        .groupBy("anchor")
        .agg(
            F.greatest(F.ceil(home_count / tile_rows), F.lit(1)).alias("height"),
            F.ceil(total_count / tile_rows).alias("width"),
        )
        .filter("width > 1")
    )


def _assign_tiles(assignments: DataFrame, grids: DataFrame) -> DataFrame:
    """Tile each anchor's comparisons: home fingerprints by row, all fingerprints by column."""
    joined = skew_aware_join(assignments, grids, ["anchor"], "left")
    height = F.col("height")
    width = F.col("width")
    salt = F.xxhash64("fingerprint")
    row_start = F.pmod(salt, height) * width
    row_end = row_start + width - 1
    column_tiles = F.sequence(F.pmod(salt, width), height * width - 1, width)
    tiles = (
        F.when(width.isNull(), F.array(F.lit(0)))
        .when(
            F.col("at_home"),
            F.array_union(column_tiles, F.sequence(row_start, row_end)),
        )
        .otherwise(column_tiles)
    )
    is_home = F.col("at_home") & (
        width.isNull() | F.col("tile").between(row_start, row_end)
    )
    return joined.withColumn("tile", F.explode(tiles)).select(
        "anchor", "tile", "fingerprint", is_home.cast("byte").alias("at_home")
    )


def _generate_edge_batches(max_distance: int, batches: Batches) -> Iterator[dict]:
    for (_, _, fingerprints, is_home), offsets in _rebatch_by_tile(batches):
        has_pairs = (np.diff(offsets) > 1) & (row_sums(is_home, offsets) > 0)
        edges = [
            _find_tile_edges(
                fingerprints[start:end],
                np.flatnonzero(is_home[start:end]),
                max_distance,
            )
            for start, end in zip(
                offsets[:-1][has_pairs], offsets[1:][has_pairs], strict=True
            )
        ]
        if edges:
            yield dict(zip(("left", "right"), np.hstack(edges), strict=True))


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans two batches, yielding columns and tile offsets."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack((buffer, [column.to_numpy() for column in batch.columns]))
        offsets = np.append(0, np.flatnonzero(np.diff(buffer[:2]).any(axis=0)) + 1)
        yield buffer[:, : offsets[-1]], offsets
        buffer = buffer[:, offsets[-1] :]
    yield buffer, np.array([0, buffer.shape[1]])


def _find_tile_edges(
    fingerprints: np.ndarray, home_indices: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link each of a tile's sorted fingerprints to the minimum of its connected component."""
    bits = fingerprints.view(np.uint64)
    home_rows, dst = np.nonzero(
        np.bitwise_count(bits[home_indices, None] ^ bits) <= max_distance
    )
    src = home_indices[home_rows]
    roots = np.arange(len(bits))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    edges = np.stack((fingerprints, fingerprints[roots]))
    return edges[:, edges[0] != edges[1]]
