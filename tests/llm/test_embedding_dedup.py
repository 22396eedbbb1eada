"""Tests for near-duplicate embedding detection, checked against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.llm import embedding_dedup, queries
from packhouse.llm.embedding_dedup import SubspaceConfig, group_near_embeddings
from packhouse.llm.frames import literal_table
from tests.llm.corpora import components, read_table_rows


def embeddings(spark, vectors, ids=None):
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in zip(ids or range(len(vectors)), vectors)
    ]
    return literal_table(spark, rows, "vec_id long, embedding array<double>")


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (node, adjacency[node].sum() - 1, root, node == root)
        for node, root in roots.items()
    ]


def generate_near_duplicate_vectors(dimensions):
    """Generate random vectors, pairs just above and below the threshold, a chain, and one large cluster.

    The cluster contains about a third of all rows.
    """
    rng = np.random.default_rng(dimensions)

    def rotate_and_scale(vector, cosine):
        parallel, orthogonal = np.linalg.qr(
            np.array([vector, rng.normal(size=dimensions)]).T
        )[0].T
        return (
            cosine * parallel * np.sign(parallel @ vector)
            + math.sqrt(1 - cosine**2) * orthogonal
        ) * rng.uniform(0.1, 9)

    random_vectors = list(rng.normal(size=(300, dimensions)))
    borderline = [
        rotate_and_scale(vector, 0.95 + rng.choice([-1e-9, 1e-9]))
        for vector in random_vectors[:200]
    ]
    chain = [random_vectors[-1]]
    for _ in range(30):
        chain.append(rotate_and_scale(chain[-1], 0.96))
    cluster = [
        rotate_and_scale(random_vectors[-2], rng.uniform(0.96, 1)) for _ in range(200)
    ]
    return rng.permutation(
        [*random_vectors, *borderline, *chain, *cluster, *cluster[:3] * 25]
    )


@pytest.mark.parametrize(
    ("dimensions", "cell_rows"), [(64, 16_384), (64, 40), (19, 25)]
)
def test_link_counts_and_components_match_brute_force(
    spark_at_scale, dimensions, cell_rows
):
    vectors = generate_near_duplicate_vectors(dimensions)
    groups = group_near_embeddings(
        embeddings(spark_at_scale, vectors.tolist()),
        SubspaceConfig(cell_rows=cell_rows),
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_dedup(vectors)


@pytest.mark.parametrize("dimensions", [2, 19, 64, 1_536])
def test_near_duplicate_codes_stay_within_distance_bounds(dimensions):
    vectors = generate_near_duplicate_vectors(dimensions)
    config = SubspaceConfig()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = config.codes(vectors)
    blocks = config.blocks(codes)
    for row, is_neighbor in enumerate(unit_vectors @ unit_vectors.T >= 0.95):
        distances = ((blocks[:, is_neighbor] - blocks[:, [row]]) ** 2).sum(axis=2)
        assert distances.min(axis=0).max() <= config.budget(config.block_dims)
        assert distances.sum(axis=0).max() <= config.budget(codes.shape[1])


def test_full_vectors_are_shuffled_only_for_candidates(spark, monkeypatch):
    random_vectors = np.random.default_rng(1).normal(size=(600, 64))
    verify = embedding_dedup._verify
    candidate_ids = []

    def verify_spy(candidates, *args):
        candidate_ids.extend(row.id for row in candidates.collect())
        return verify(candidates, *args)

    monkeypatch.setattr(embedding_dedup, "_verify", verify_spy)
    df = embeddings(
        spark, [*random_vectors.tolist(), (random_vectors[7] + 0.1).tolist()]
    )
    assert group_near_embeddings(df, SubspaceConfig(cell_rows=100)).filter(
        "NOT kept"
    ).collect() == [(600, 1, 7, False)]
    assert sorted(candidate_ids) == [7, 600]


def test_query_matches_brute_force(spark, small_tables):
    rows = sorted(
        read_table_rows(small_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert (
        sorted(map(tuple, queries.embedding_duplicates(spark, small_tables).collect()))
        == expected
    )


def test_query_finds_injected_near_duplicates(spark, tmp_path):
    vectors = generate_near_duplicate_vectors(64)
    embeddings(spark, vectors.tolist()).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = brute_force_dedup(vectors)
    assert sum(n_links for _, n_links, *_ in expected) > 10_000
    assert (
        sorted(map(tuple, queries.embedding_duplicates(spark, str(tmp_path)).collect()))
        == expected
    )


def test_full_cell_needs_fewer_comparisons_across_all_blocks_than_brute_force():
    config, n_comparisons = SubspaceConfig(), 0
    indices = np.arange(config.cell_rows)
    for points in config.blocks(
        config.codes(np.random.default_rng(3).normal(size=(len(indices), 64)))
    ):
        sorted_points = points[
            np.lexsort(embedding_dedup._interleave_bits(points).T[::-1])
        ]
        strips = embedding_dedup._iter_nearby_strips(
            sorted_points, indices, indices, config.budget(config.block_dims)
        )
        n_comparisons += sum(len(left) * len(right) for left, right in strips)
    assert n_comparisons < math.comb(len(indices), 2)


def test_id_with_multiple_vectors_uses_max_vector(spark):
    df = embeddings(
        spark, [[0.0, 1.0], [1.0, 0.0], [0.0, 2.0], [2.0, 0.0]], [1, 2, 3, 3]
    )
    assert sorted(group_near_embeddings(df).collect()) == [
        (1, 0, 1, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]


def test_handles_edge_case_vectors_duplicate_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
        [1.0, 1.0],
    ]
    df = embeddings(
        spark,
        [*invalid_vectors, *valid_vectors],
        [*range(12), 20, 21, 22, 22, 23, 24, None],
    )
    groups = group_near_embeddings(
        df.withColumns({"id": F.lit(0), "vector": F.lit("x"), "kept": F.lit(1)})
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, 24, None)]
    near_duplicates = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert sorted(map(tuple, groups.collect()), key=str) == sorted(
        singletons + near_duplicates, key=str
    )


def test_exact_duplicates_are_grouped_regardless_of_signed_zeros(spark):
    vectors = [
        [1.0, 0.0],
        [1.0, -0.0],
        [0.0, 1.0],
        [-0.0, 1.0],
        [0.0, 1.0],
        [1.0, 0.0, 0.0],
    ]
    groups = (
        group_near_embeddings(embeddings(spark, vectors)).orderBy("vec_id").collect()
    )
    assert [(row.n_links, row.component_id) for row in groups] == [
        (1, 0),
        (1, 0),
        (2, 2),
        (2, 2),
        (2, 2),
        (0, 5),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_embeddings(embeddings(spark, [])).isEmpty()
