"""Test product quantisation against a brute-force implementation of Lloyd's algorithm."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from packhouse.llm import dual_tree, queries
from packhouse.llm.frames import literal_table
from packhouse.llm.vector_codes import (
    QuantiserConfig,
    decode_vectors,
    encode_vectors,
    load_codebooks,
    save_codebooks,
    train_codebooks,
)
from tests.comparing import get_physical_plan as formatted_plan
from tests.llm.corpora import index_by_id, plan_of, read_table_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def embeddings(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    labels = (None, 1, 1, 2)
    rows = [
        {"vec_id": vec_id, "embedding": vectors[i], "label": labels[i % 4]}
        for i, vec_id in enumerate(ids)
    ]
    return literal_table(spark, rows, SCHEMA)


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_codes(rows: list[dict]) -> dict:
    def is_finite(vector):
        return vector is not None and all(
            value is not None and math.isfinite(value) for value in vector
        )

    rows = sorted(
        (row for row in rows if is_finite(row["embedding"])),
        key=lambda row: row["vec_id"],
    )
    scaled_vectors = np.array(
        [[math.floor(256 * value) for value in row["embedding"]] for row in rows]
    )
    codes, errors, codebook_values = [], 0, []
    for subvectors in np.split(scaled_vectors, 16, axis=1):
        centroids = subvectors[:64].copy()
        for _ in range(2):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codes.append(pairwise_squared_distances(subvectors, centroids).argmin(axis=1))
        errors = errors + pairwise_squared_distances(subvectors, centroids).min(axis=1)
        codebook_values += centroids.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    return {
        row["vec_id"]: (
            row["vec_id"],
            bytes(code).hex(),
            error,
            error_by_label[row["label"]],
            digest,
        )
        for row, code, error in zip(rows, zip(*codes), errors)
    }


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 999),
    st.integers(1, 300),
    st.integers(1, 70),
    st.integers(1, 5),
    st.sampled_from([1, 3, 10**8]),
)
def test_dual_tree_assignment_matches_brute_force_including_ties(
    seed, n_points, n_centroids, n_dims, bound
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-bound, bound, (n, n_dims)) for n in (n_points, n_centroids)
    )
    assignment = dual_tree.assign(points, centroids, 1 + seed % 20)
    nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
    assert assignment.nearest.tolist() == nearest.tolist()
    assert (
        assignment.counts.tolist()
        == np.bincount(nearest, minlength=n_centroids).tolist()
    )
    assert assignment.sums.tolist() == [
        points[nearest == cluster].sum(axis=0).tolist()
        for cluster in range(n_centroids)
    ]


def test_pruning_skips_most_distance_computations_and_all_for_separated_clusters():
    rng = np.random.default_rng(0)
    points = np.rint(rng.normal(0, 32, (50_000, 4))).astype(np.int64)
    assert dual_tree.assign(points, points[:64]).n_distances < 0.15 * 64 * len(points)
    centroids = 1_000 * np.indices((4, 4)).reshape(2, -1).T
    assert (
        dual_tree.assign(
            centroids.repeat(256, axis=0) + rng.integers(0, 9, (4_096, 2)), centroids
        ).n_distances
        == 0
    )


def test_query_matches_reference(spark, medium_tables):
    assert index_by_id(
        queries.embedding_codes(spark, medium_tables), "vec_id"
    ) == reference_codes(read_table_rows(medium_tables, "embeddings"))


@pytest.mark.parametrize("n_vectors", [3, 400])
def test_handles_edge_case_vectors_ties_and_duplicates_across_partitions(
    spark_at_scale, tmp_path, n_vectors
):
    coarse_vectors = (
        np.random.default_rng(1).integers(-2, 2, (n_vectors, 32)) / 300
    ).tolist()
    invalid_vectors = [
        None,
        *([value] + [0.5] * 31 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    vectors = [
        *invalid_vectors,
        *coarse_vectors,
        *coarse_vectors[:1] * n_vectors,
        [0.0] * 32,
        [-1e-30] * 32,
        [9_000.0, -9_000.0] * 16,
    ]
    df = embeddings(
        spark_at_scale, vectors, [(i * 37) % 1_009 - 9 for i in range(len(vectors))]
    )
    df.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.embedding_codes(spark_at_scale, str(tmp_path))
    assert index_by_id(result_df, "vec_id") == reference_codes(
        read_table_rows(str(tmp_path), "embeddings")
    )


def test_centroid_initialisation_pushes_down_filter_on_lowest_ids(
    spark, output, monkeypatch
):
    vectors = [
        *[[math.nan, 0.0]] * 50,
        *[[1.0]] * 50,
        *([vec_id / 256, 0.0] for vec_id in range(100, 5_000)),
    ]
    embeddings(spark, vectors).repartition(3).write.parquet(output)
    df, plans = spark.read.parquet(output), []
    original_take = type(df).take
    monkeypatch.setattr(
        type(df),
        "take",
        lambda self, n: plans.append(formatted_plan(self)) or original_take(self, n),
    )
    codebooks = train_codebooks(df, QuantiserConfig(n_parts=1, n_rounds=0))
    assert codebooks.entries[0, :, 0].tolist() == list(range(100, 164))
    assert (
        163
        <= int(
            re.search(r"PushedFilters: .*LessThanOrEqual\(vec_id,(\d+)\)", plans[-1])[1]
        )
        < 180
    )


def test_reported_error_matches_reconstruction_error(spark):
    vectors = np.random.default_rng(2).normal(0, 0.2, (200, 10)).tolist()
    df = embeddings(spark, [*vectors, [1.0], []])
    codebooks = train_codebooks(
        df, QuantiserConfig(n_parts=4, n_entries=16, n_rounds=3)
    )
    encoded_df = encode_vectors(df, codebooks)
    assert "Exchange" not in plan_of(encoded_df)
    *rows, short, empty = (
        decode_vectors(encoded_df, codebooks, vector_col="decoded")
        .orderBy("vec_id")
        .collect()
    )
    for row in rows:
        residuals = np.floor(256 * np.array(row.embedding)) - np.floor(
            256 * np.array(row.decoded)
        )
        assert len(row.code) == 4 and (residuals**2).sum() == row.error
    assert (
        (short.code, short.error, short.decoded)
        == (empty.code, empty.error, empty.decoded)
        == (None, None, None)
    )


@pytest.mark.parametrize("n_vectors", [0, 50])
def test_codebooks_round_trip_through_save_and_load(spark, output, n_vectors):
    df = embeddings(
        spark, np.random.default_rng(3).normal(0, 0.2, (n_vectors, 10)).tolist()
    )
    codebooks = train_codebooks(
        df, QuantiserConfig(n_parts=4, n_entries=8, n_rounds=1, scale=100)
    )
    save_codebooks(spark, codebooks, output)
    loaded = load_codebooks(spark, output)
    assert np.array_equal(loaded.entries, codebooks.entries)
    assert (loaded.dimensions, loaded.scale) == (codebooks.dimensions, 100)
    assert (
        encode_vectors(df, loaded).collect() == encode_vectors(df, codebooks).collect()
    )


def test_handles_null_and_duplicate_ids_extreme_values_and_column_collisions(spark):
    df = embeddings(spark, [[0.5], [3e38], [0.25], [0.25], [-3e38]], [None, 7, 7, 7, 8])
    df = df.withColumns({"code": F.lit("old"), "vector": F.lit("mine")})
    codebooks = train_codebooks(df, QuantiserConfig(n_parts=1, n_rounds=1))
    clip_limit = math.isqrt(2**61 - 1)
    assert codebooks.entries.ravel().tolist() == [64, 64, clip_limit, -clip_limit, 128]
    rows = encode_vectors(df, codebooks).collect()
    assert [(row.code[0], row.error, row.vector) for row in rows] == [
        (code, 0, "mine") for code in (4, 2, 0, 0, 3)
    ]


@pytest.mark.parametrize("vectors", [[], [None, [math.nan]]])
def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_codes(spark, str(tmp_path)).collect() == []
