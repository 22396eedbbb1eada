"""Split pairwise comparisons within arbitrarily large groups into bounded-size tasks, without materializing pairs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ("left_chunk", "right_chunk")


def with_tiles(
    df: DataFrame, is_active: Column, n_left: Column, n_right: Column
) -> DataFrame:
    """Replicate a group's rows across tiles so that each active row is paired with each row in exactly one tile.

    Rows matching ``is_active`` are hash-partitioned by ``id`` into ``n_left`` chunks, and all rows into ``n_right``
    chunks. A tile pairs one left chunk with one right chunk, and ``is_left`` and ``is_right`` flag which sides a row
    belongs to. A group with one chunk per side is not replicated.
    """
    left = F.when(is_active, F.pmod(F.xxhash64("id"), n_left))
    right = F.pmod(F.xxhash64("id", F.lit(1)), n_right)

    def build_tile_key(left_chunk: Column, right_chunk: Column) -> Column:
        return F.struct(
            left_chunk.alias("left_chunk"), right_chunk.alias("right_chunk")
        )

    left_tiles = F.transform(
        F.sequence(F.lit(0), n_right - 1), lambda chunk: build_tile_key(left, chunk)
    )
    right_tiles = F.transform(
        F.sequence(F.lit(0), n_left - 1), lambda chunk: build_tile_key(chunk, right)
    )
    tiles = F.when(is_active, F.array_union(left_tiles, right_tiles)).otherwise(
        right_tiles
    )
    side_flags = {
        "is_left": left.eqNullSafe(F.col("left_chunk")),
        "is_right": right == F.col("right_chunk"),
    }
    return df.select("*", F.inline(tiles)).withColumns(side_flags)


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find over the edges, updating ``roots`` in place to map each node to its component's smallest node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots[:] = compressed_roots
