"""Group near-duplicate embeddings using an exact pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. After rotating them and
splitting their coordinates into m blocks, at least one block has a squared distance of at most (2 - 2t) / m. Each
block is range-joined, using a grid to partition across tasks and a Z-order tree within each task.

The range join replicates each row to many cells, so it uses quantised codes of one byte per coordinate, with distance
thresholds widened so that rounding causes no false negatives. Full vectors are shuffled only to the tiles where they
have a candidate, and are verified there. A pair is counted only in the first block where it is close, so tasks return
link counts and spanning forests instead of the pairs themselves.
"""

import functools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.components import with_component_id
from packhouse.distributed.joins import null_safe_join, broadcast_if_small
from packhouse.llm.frames import column, semi_join_ids, prepare_workers
from packhouse.llm.tiles import TILE_KEY, union_components, with_tiles

# Grid cut points, indexed by block and then by coordinate.
Grid = Sequence[Sequence[np.ndarray]]
# A boolean pair mask, followed by the tile row indices for its rows and for its columns.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Quantisation steps per root mean square of a unit vector's coordinates.
_STEPS = 64
_GRID_SAMPLE = 4_096
_LEFT_AT_ONCE, _RIGHT_AT_ONCE = 80, 8_192
_CELL = ("dimensions", "block", "cell")
_FINGERPRINT_COLS = ("first_hash", "second_hash")


@dataclass(frozen=True)
class SubspaceConfig:
    """The cosine similarity threshold for links, dimensions per block, and target number of vectors per grid cell."""

    min_cosine: float = 0.95
    block_dims: int = 8
    cell_rows: int = 16_384

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise vectors to int8. Clipping can only reduce the distance between codes."""
        size = math.ceil(vectors.shape[1] / self.block_dims) * self.block_dims
        rotated = (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ _rotation_matrix(size)[: vectors.shape[1]]
        )
        return (
            np.rint(rotated * _STEPS * math.sqrt(size)).clip(-127, 127).astype(np.int8)
        )

    def blocks(self, codes: np.ndarray) -> np.ndarray:
        """Reshape codes to (block, vector, coordinate). Squared distances are integers, so all tasks agree on them."""
        return np.ascontiguousarray(
            codes.reshape(len(codes), -1, self.block_dims).swapaxes(0, 1), np.float32
        )

    def budget(self, n_coordinates: int) -> int:
        """Return the squared code distance threshold for ``n_coordinates``, allowing for worst-case rounding error."""
        return (
            math.ceil(
                n_coordinates * (_STEPS * math.sqrt(2 - 2 * self.min_cosine) + 1) ** 2
            )
            + 1
        )


def group_near_embeddings(
    embeddings: DataFrame,
    subspaces: SubspaceConfig = SubspaceConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components, returning one row per id.

    ``n_links`` counts direct links, ``component_id`` is the smallest id in the component, and ``kept`` marks that id.

    Cosine similarity is computed in double precision. A vector has no links if it is null, empty or zero, contains a
    null or non-finite value, or has a null id. Vectors of different lengths are never linked. Identical vectors are
    deduplicated before the join and link to each other. Duplicate ids use their greatest valid vector. Other columns
    are ignored, and empty input produces an empty result.
    """
    prepare_workers(embeddings.sparkSession)
    inputs = embeddings.select(
        column(id_col).alias("id"), column(vector_col).alias("vector")
    )
    rows = inputs.groupBy("id").agg(
        F.max(F.when(_is_valid_embedding(), F.col("vector"))).alias("vector")
    )
    # Group exact duplicates and join their results back on a 128-bit hash to avoid shuffling full vectors.
    rows = checkpoint(
        rows.withColumns(
            {name: F.xxhash64(F.lit(name), "vector") for name in _FINGERPRINT_COLS}
        )
    )
    distinct = checkpoint(_distinct_codes(rows.dropna(), subspaces))

    candidates = checkpoint(_join_blocks(distinct.drop(*_FINGERPRINT_COLS), subspaces))
    verified = checkpoint(_verify(candidates, rows.select("id", "vector"), subspaces))
    link_counts = distinct.join(
        verified.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
    )
    results = with_component_id(
        link_counts, "id", verified.select("id", "root"), "root"
    ).select(
        *_FINGERPRINT_COLS,
        "root",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    component = F.coalesce("root", "id")
    return null_safe_join(
        rows, results.hint("merge"), _FINGERPRINT_COLS, "left"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return (
        F.col("id").isNotNull()
        & all_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _distinct_codes(rows: DataFrame, subspaces: SubspaceConfig) -> DataFrame:
    """Return one row per distinct vector, with its smallest ``id``, number of ``copies`` and quantised ``code``."""

    @F.arrow_udf("binary")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        codes = np.empty(len(vectors), object)
        for _, indices in _group_indices_by_value(vectors.value_lengths()):
            codes[indices] = [
                code.tobytes()
                for code in subspaces.codes(_to_scaled_matrix(vectors.take(indices)))
            ]
        return pa.array(codes, pa.binary())

    encoded = rows.withColumns(
        {"dimensions": F.size("vector"), "code": encode_vectors("vector")}
    )
    return encoded.groupBy(*_FINGERPRINT_COLS, "dimensions").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.min("code").alias("code"),
    )


def _join_blocks(distinct: DataFrame, subspaces: SubspaceConfig) -> DataFrame:
    """Range-join each block, returning each row with its tile assignment once per tile where it has a candidate."""
    grids = _fit_grids(distinct, subspaces)

    @F.arrow_udf("array<struct<block: long, cell: long, resident: boolean>>")
    def assign_cells(lengths: pa.Array, codes: pa.Array) -> pa.Array:
        return _place(lengths, codes, grids, subspaces)

    assigned = distinct.select("*", F.inline(assign_cells("dimensions", "code")))
    # Split skewed cells, such as those with a large group of near-duplicates, into tiles.
    n_left = F.ceil(F.count_if("resident") / (2 * subspaces.cell_rows))
    n_right = F.ceil(F.count("*") / (4 * subspaces.cell_rows))
    cells = (
        assigned.groupBy(*_CELL)
        .agg(n_left.alias("n_left"), n_right.alias("n_right"))
        .filter("n_left > 0")
    )
    with_counts = null_safe_join(assigned, broadcast_if_small(checkpoint(cells)), _CELL)
    tiles = with_tiles(
        with_counts, F.col("resident"), F.col("n_left"), F.col("n_right")
    ).drop("n_left", "n_right")
    schema = tiles.schema.toNullable()
    return tiles.groupBy(*_CELL, *TILE_KEY).applyInArrow(
        lambda tile: _prefilter_tile(tile, subspaces), schema
    )


def _verify(
    candidates: DataFrame, vectors: DataFrame, subspaces: SubspaceConfig
) -> DataFrame:
    """Verify candidates against the full vectors, returning ``id, n_links, root`` per linked vector and tile."""
    tiles = candidates.join(
        semi_join_ids(vectors, "id", candidates.select("id")).hint("merge"), "id"
    )
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_links long, root {id_type}"
    return tiles.groupBy(*_CELL, *TILE_KEY).applyInArrow(
        lambda tile: _verify_tile(tile, subspaces), schema
    )


def _fit_grids(distinct: DataFrame, subspaces: SubspaceConfig) -> dict[int, Grid]:
    """Fit a quantile grid for each vector length that overflows one cell. Cuts affect load balance, not results."""
    grids = {}
    large_groups = (
        distinct.groupBy("dimensions")
        .count()
        .filter(F.col("count") > subspaces.cell_rows)
    )
    for dimensions, count in large_groups.collect():
        is_sampled = F.pmod(F.xxhash64("id"), F.lit(count)) < _GRID_SAMPLE
        sample = (
            distinct.filter((F.col("dimensions") == dimensions) & is_sampled)
            .select("code")
            .limit(_GRID_SAMPLE)
        )
        n_bins = np.ones(subspaces.block_dims, np.int64)
        while n_bins.prod() * subspaces.cell_rows < count:
            n_bins[n_bins.argmin()] += 1
        grids[dimensions] = [
            [
                np.quantile(values, np.arange(1, n) / n).round()
                for values, n in zip(block.T, n_bins)
            ]
            for block in subspaces.blocks(_code_matrix(sample.toArrow()["code"]))
        ]
    return grids


def _place(
    lengths: pa.Array,
    codes: pa.Array,
    grids: Mapping[int, Grid],
    subspaces: SubspaceConfig,
) -> pa.ListArray:
    """Return each code's cells in every block: its home cell (``resident``) and those it is replicated to."""
    assignments = []
    for dimensions, rows in _group_indices_by_value(lengths):
        for block, points in enumerate(
            subspaces.blocks(_code_matrix(codes.take(rows)))
        ):
            cuts = grids[dimensions][block] if dimensions in grids else ()
            point_idx, cell, is_home = _find_cells_in_radius(
                points, cuts, subspaces.budget(subspaces.block_dims)
            )
            assignments.append(
                (rows[point_idx], np.full(len(point_idx), block), cell, is_home)
            )
    row_idx, *fields = map(np.concatenate, zip(*assignments))
    order = np.argsort(row_idx, kind="stable")
    cells = pa.StructArray.from_arrays(
        [field[order] for field in fields], ["block", "cell", "resident"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx[order], np.arange(len(codes) + 1)), cells
    )


def _find_cells_in_radius(
    points: np.ndarray, cuts: Sequence[np.ndarray], max_sq_dist: int
) -> tuple[np.ndarray, ...]:
    """Return each point's home cell and the higher-numbered cells in range, so each close pair is compared once."""
    point_idx = np.arange(len(points))
    home_cell = np.zeros_like(point_idx)
    cell = np.zeros_like(point_idx)
    sq_dist = np.zeros(len(points))
    for values, edges in zip(points.T, cuts):
        home_cell = home_cell * (len(edges) + 1) + np.searchsorted(
            edges, values, side="right"
        )
        coords = values[point_idx, None]
        deltas = coords - np.clip(
            coords, np.append(-np.inf, edges), np.append(edges, np.inf)
        )
        bin_sq_dist = sq_dist[:, None] + deltas**2
        rows, bins = np.nonzero(bin_sq_dist <= max_sq_dist)
        point_idx = point_idx[rows]
        cell = cell[rows] * (len(edges) + 1) + bins
        sq_dist = bin_sq_dist[rows, bins]
    mask = cell >= home_cell[point_idx]
    return point_idx[mask], cell[mask], (cell == home_cell[point_idx])[mask]


def _prefilter_tile(tile: pa.Table, subspaces: SubspaceConfig) -> pa.Table:
    """Keep only rows in a candidate pair. `_iter_candidate_pairs` finds the same pairs in the filtered tile."""
    tile = _sort_by_z_order(tile, subspaces)
    has_candidate = np.zeros(len(tile), bool)
    for _, left, right in _iter_candidate_pairs(tile, subspaces):
        has_candidate[left] = has_candidate[right] = True
    return tile.filter(has_candidate)


def _verify_tile(tile: pa.Table, subspaces: SubspaceConfig) -> pa.Table:
    tile = _sort_by_z_order(tile, subspaces)
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs, left, right in _iter_candidate_pairs(tile, subspaces):
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero(pairs & (cosines >= subspaces.min_cosine))
        src, dst = left[rows], right[columns]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        union_components(roots, src, dst)
    linked, ids = np.flatnonzero(n_links), tile["id"]
    return pa.table(
        {
            "id": ids.take(linked),
            "n_links": n_links[linked],
            "root": ids.take(roots[linked]),
        }
    )


def _sort_by_z_order(tile: pa.Table, subspaces: SubspaceConfig) -> pa.Table:
    """Sort ``resident`` rows first, then by the Z-order of the block's coordinates, then by id.

    Any two rows have the same relative order in every tile, so each row only needs comparing with later rows. Z-order
    also keeps nearby points together.
    """
    points = subspaces.blocks(_code_matrix(tile["code"]))[tile["block"][0].as_py()]
    z_keys = pa.array(
        [key.tobytes() for key in np.packbits(_interleave_bits(points), axis=1)],
        pa.binary(),
    )
    order = [("resident", "descending"), ("place", "ascending"), ("id", "ascending")]
    return tile.append_column("place", z_keys).sort_by(order).drop_columns("place")


def _interleave_bits(points: np.ndarray) -> np.ndarray:
    """Interleave each point's coordinate bits, most significant first, to form its Morton code."""
    return np.unpackbits((points + 128).astype(np.uint8)[:, None], axis=1).reshape(
        len(points), -1
    )


def _iter_candidate_pairs(tile: pa.Table, subspaces: SubspaceConfig) -> Iterator[Pairs]:
    """Yield bounded batches of candidate pairs between left rows and later right rows.

    A pair qualifies if its full codes are within range and this is the first block in which it is within range.
    """
    codes = _code_matrix(tile["code"])
    blocks = subspaces.blocks(codes)
    block = tile["block"][0].as_py()
    block_threshold = subspaces.budget(subspaces.block_dims)
    full_threshold = subspaces.budget(codes.shape[1])
    sides = (np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right"))

    for left, right in _iter_nearby_strips(blocks[block], *sides, block_threshold):
        block_match = _within_distance(
            blocks[block, left], blocks[block, right], block_threshold
        )
        pairs, left, right = _drop_unpaired(
            block_match & (left[:, None] < right), left, right
        )
        # Near-duplicates match in most blocks, so checking block 0 prunes most of them before comparing full codes.
        if block > 0:
            pairs, left, right = _drop_unpaired(
                pairs
                & ~_within_distance(blocks[0, left], blocks[0, right], block_threshold),
                left,
                right,
            )
        full_match = _within_distance(
            codes[left].astype(np.float64),
            codes[right].astype(np.float64),
            full_threshold,
        )
        pairs, left, right = _drop_unpaired(pairs & full_match, left, right)
        if pairs.size:
            for earlier_block in blocks[1:block]:
                pairs &= ~_within_distance(
                    earlier_block[left], earlier_block[right], block_threshold
                )
            yield _drop_unpaired(pairs, left, right)


def _iter_nearby_strips(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small batches of left rows, each with batches of the later right rows in range of its bounding box.

    A large left batch is split at the first Z-order bit where its rows differ, and each half keeps the rows in range.
    """
    bits = _interleave_bits(points)
    stack = [(left, right, np.ascontiguousarray(points[right].T))] * bool(len(left))
    while stack:
        batch, candidates, coords = stack.pop()
        offset = np.searchsorted(candidates, batch[0], side="right")
        batch_coords = points[batch].T
        candidates, coords = candidates[offset:], coords[:, offset:]
        deltas = coords - np.minimum(
            np.maximum(coords, batch_coords.min(axis=1)[:, None]),
            batch_coords.max(axis=1)[:, None],
        )
        in_range = np.flatnonzero(np.einsum("ij,ij->j", deltas, deltas) <= max_sq_dist)
        candidates = candidates[in_range]
        if len(batch) > _LEFT_AT_ONCE:
            split_bits = bits[batch, (bits[batch[0]] != bits[batch[-1]]).argmax()]
            split = np.searchsorted(split_bits, split_bits[-1]) or len(batch) // 2
            coords = coords.take(in_range, axis=1)
            stack += [
                (batch[:split], candidates, coords),
                (batch[split:], candidates, coords),
            ]
        else:
            yield from (
                (batch, candidates[i : i + _RIGHT_AT_ONCE])
                for i in range(0, len(candidates), _RIGHT_AT_ONCE)
            )


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> np.ndarray:
    """Return a mask of the left-right pairs whose squared distance is at most ``max_sq_dist``."""
    products = (2 * left) @ right.T
    products -= (right**2).sum(axis=1)
    return products >= (left**2).sum(axis=1, keepdims=True) - max_sq_dist


def _drop_unpaired(pairs: np.ndarray, left: np.ndarray, right: np.ndarray) -> Pairs:
    """Drop the rows and columns of the mask that contain no pair."""
    rows = pairs.any(axis=1)
    columns = pairs.any(axis=0)
    return pairs[rows].compress(columns, axis=1), left[rows], right[columns]


def _group_indices_by_value(values: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    array = values.to_numpy()
    return ((int(value), np.flatnonzero(array == value)) for value in np.unique(array))


def _code_matrix(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(codes.to_numpy(zero_copy_only=False)), np.int8
    ).reshape(len(codes), -1)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


@functools.lru_cache(maxsize=4)
def _rotation_matrix(size: int) -> np.ndarray:
    """Return a deterministic orthogonal matrix: a DCT of permuted coordinates with random sign flips."""
    rng = np.random.default_rng(size)
    basis = np.cos(
        np.pi / size * np.outer(rng.permutation(size) + 0.5, np.arange(size))
    )
    return rng.choice([-1, 1], (size, 1)) * basis / np.linalg.norm(basis, axis=0)
