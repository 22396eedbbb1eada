"""Vector compression to one byte per subvector, using integer product quantisation.

Follows Jégou et al., "Product Quantization for Nearest Neighbor Search" (2011). Codebooks are trained on all vectors with
Lloyd's algorithm. In each iteration, every task assigns its vectors with `dual_tree.assign` and emits one partial sum per
centroid, so vectors are never shuffled. Integer sums are exact, so the result does not depend on the partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.llm import dual_tree
from packhouse.llm.frames import (
    column,
    literal_table,
    prepare_workers,
    with_struct_fields,
)

# Approximate number of vector components a training task buffers per tree. Larger trees assign more nodes in bulk.
_BLOCK_COMPONENTS = 1 << 22
# Ids are hashed into several times more bins than the maximum codebook size, so that few seeds collide.
_ID_BINS = 1_024
_CODEBOOKS_SCHEMA = (
    "shape array<int>, components array<long>, dimensions int, scale long"
)


@dataclass(frozen=True)
class QuantiserConfig:
    """Quantiser settings: subvectors per vector, centroids per codebook, training iterations and fixed-point scale."""

    n_parts: int = 16
    n_entries: int = 64
    n_rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.n_entries <= 256:
            raise ValueError(
                "a part's code is one byte, so a codebook has from 1 to 256 entries"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for vectors of length ``dimensions``. ``entries`` is indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    dimensions: int
    scale: int

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into integer subvectors indexed by (subspace, vector, component), zero-padding at the end."""
        n_subspaces, _, subspace_dim = self.entries.shape
        # Beyond this limit, a vector's squared distance could overflow int64.
        limit = math.isqrt(np.iinfo(np.int64).max // (4 * n_subspaces * subspace_dim))
        values = (
            vectors.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(vectors), self.dimensions)
        )
        integers = (
            np.floor(values.clip(-limit, limit) * self.scale)
            .clip(-limit, limit)
            .astype(np.int64)
        )
        padded = np.pad(
            integers, ((0, 0), (0, n_subspaces * subspace_dim - self.dimensions))
        )
        return np.ascontiguousarray(
            padded.reshape(len(vectors), n_subspaces, subspace_dim).swapaxes(0, 1)
        )

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """Return the centroids for codes indexed by (subspace, vector), in the same shape as `parts`."""
        return self.entries[np.arange(len(codes))[:, None], codes]


def train_codebooks(
    embeddings: DataFrame,
    config: QuantiserConfig = QuantiserConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train codebooks with Lloyd's algorithm, seeded from the vectors with the smallest ids.

    Each iteration moves every centroid to the floored mean of its subvectors. Centroids of empty clusters do not move.
    Vectors that are null or contain a null or non-finite value are ignored, as are those not of the most common length
    (the longer on a tie). Duplicate rows all count. Seeds are ordered by id with nulls last, then by vector. If there
    are fewer vectors than requested centroids, each codebook has one centroid per vector, possibly none.
    """
    prepare_workers(embeddings.sparkSession)
    selected = embeddings.select(
        column(id_col).alias("id"), column(vector_col).alias("vector")
    )
    finite_vectors = selected.filter(_is_finite(F.col("vector")))
    dimensions, seed_filter = _get_dimensions_and_seed_filter(
        finite_vectors, config.n_entries
    )
    vectors = finite_vectors.filter(F.size("vector") == dimensions)

    shape = (config.n_parts, 0, math.ceil(dimensions / config.n_parts))
    codebooks = Codebooks(np.empty(shape, np.int64), dimensions, config.scale)
    seeds = (
        vectors.filter(seed_filter)
        .orderBy(F.asc_nulls_last("id"), "vector")
        .take(config.n_entries)
    )
    if seeds:
        codebooks = replace(
            codebooks,
            entries=codebooks.parts(pa.array([seed.vector for seed in seeds])),
        )
        for _ in range(config.n_rounds):
            codebooks = _run_lloyd_iteration(vectors.select("vector"), codebooks)
    return codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, *, vector_col: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` (one byte per subvector) and squared ``error`` in fixed-point units, without a shuffle.

    Each subvector maps to its nearest centroid, the first on a tie. Rows whose vector is null or contains a null or
    non-finite value are dropped. A vector whose length does not match the codebooks gets a null code and error.
    Components are clipped so the error cannot overflow: at about 741,000 for 64 dimensions and a scale of 256.
    Duplicate rows are kept and get identical results. Other columns are preserved unless an output column has the same name.
    """
    prepare_workers(embeddings.sparkSession)

    @F.arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        is_encodable = (vectors.value_lengths().to_numpy() == codebooks.dimensions) & (
            codebooks.entries.size > 0
        )
        codes = np.full(len(vectors), None)
        errors = np.zeros(len(vectors), np.int64)
        if is_encodable.any():
            subvectors = codebooks.parts(vectors.filter(is_encodable))
            nearest = np.stack(
                [
                    dual_tree.assign(*pair).nearest
                    for pair in zip(subvectors, codebooks.entries)
                ]
            )
            codes[is_encodable] = np.fromiter(
                (code.tobytes() for code in nearest.T.astype(np.uint8)), object
            )
            errors[is_encodable] = dual_tree.squared_norms(
                subvectors - codebooks.look_up(nearest)
            ).sum(axis=0)
        fields = {
            "code": pa.array(codes, pa.binary()),
            "error": pa.array(errors, mask=~is_encodable),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    vector = column(vector_col)
    return with_struct_fields(
        embeddings.filter(_is_finite(vector)), encode.asNondeterministic()(vector)
    )


def decode_vectors(
    encoded: DataFrame,
    codebooks: Codebooks,
    *,
    code_col: str = "code",
    vector_col: str = "embedding",
) -> DataFrame:
    """Add the vector reconstructed from each code, at the midpoint of each quantisation step. Null codes decode to null."""
    prepare_workers(encoded.sparkSession)

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        n_subspaces, _, subspace_dim = codebooks.entries.shape
        valid_codes = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, n_subspaces)
        quantised = (
            codebooks.look_up(valid_codes.T)
            .swapaxes(0, 1)
            .reshape(-1, n_subspaces * subspace_dim)[:, : codebooks.dimensions]
        )
        end_offsets = (
            np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False))
            * codebooks.dimensions
        )
        values = (quantised.ravel() + 0.5) / codebooks.scale
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), values, mask=codes.is_null()
        )

    return encoded.withColumn(vector_col, decode(column(code_col)))


def save_codebooks(spark: SparkSession, codebooks: Codebooks, folder: str) -> None:
    """Write the codebooks to a new folder as a single Parquet row. Codes cannot be decoded without them."""
    centroid_fields = {
        "shape": list(codebooks.entries.shape),
        "components": codebooks.entries.ravel().tolist(),
    }
    row = {
        **centroid_fields,
        "dimensions": codebooks.dimensions,
        "scale": codebooks.scale,
    }
    literal_table(spark, [row], _CODEBOOKS_SCHEMA).write.parquet(folder)


def load_codebooks(spark: SparkSession, folder: str) -> Codebooks:
    """Load codebooks written by `save_codebooks`, to decode stored codes or encode new vectors consistently."""
    row = spark.read.parquet(folder).first()
    return Codebooks(
        np.array(row.components, np.int64).reshape(row.shape), row.dimensions, row.scale
    )


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf))


def _get_dimensions_and_seed_filter(
    finite_vectors: DataFrame, n_seeds: int
) -> tuple[int, Column]:
    """Return the most common length, and an id filter matching the first ``n_seeds`` vectors of that length and few others.

    Each bin's minimum id comes from a different row, so the n-th smallest minimum is an upper bound on seed ids. The filter
    is pushed down to the scan. Without it, all vectors would be read again and every task would send seeds to the driver.
    """
    bins = finite_vectors.groupBy(
        F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(_ID_BINS))
    )
    bin_stats = bins.agg(F.count("*").alias("n"), F.min("id").alias("id")).filter(
        "length > 0"
    )
    upper_bound = F.get(F.sort_array(F.collect_list("id")), n_seeds - 1)
    length_stats = bin_stats.groupBy("length").agg(
        F.sum("n").alias("n"), upper_bound.alias("last_id")
    )
    length, _, last_id = length_stats.orderBy(
        F.desc("n"), F.desc("length")
    ).first() or (1, 0, None)
    return length, F.lit(True) if last_id is None else F.col("id") <= last_id


def _run_lloyd_iteration(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Update the centroids in one pass. Each task emits, and the driver collects, at most one row per codebook component."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(codebooks.entries)
        counts = np.zeros_like(codebooks.entries)
        for block in _iter_blocks(
            codebooks.parts(batch.column(0)) for batch in batches
        ):
            for subspace, centroids in enumerate(codebooks.entries):
                assignment = dual_tree.assign(block[subspace], centroids)
                sums[subspace] += assignment.sums
                counts[subspace] += assignment.counts[:, None]
        used_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "place": used_indices,
                "total": sums.flat[used_indices],
                "n": counts.flat[used_indices],
            }
        )

    partial_sums = vectors.mapInArrow(
        aggregate_partition, "place long, total long, n long"
    )
    totals = partial_sums.groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(28)")), F.sum("n")
    )
    centroids = codebooks.entries.copy()
    for flat_index, total, count in totals.collect():
        centroids.flat[flat_index] = int(total) // count
    return replace(codebooks, entries=centroids)


def _iter_blocks(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in batches:
        buffer, size = [*buffer, batch], size + batch.size
        if size >= _BLOCK_COMPONENTS:
            yield np.concatenate(buffer, axis=1)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, axis=1)
