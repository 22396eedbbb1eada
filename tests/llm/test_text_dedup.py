"""Test near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.llm import queries
from packhouse.llm.sketches import EMPTY_SENTINEL, sketch
from packhouse.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    generate_text,
    read_table_rows,
)


def brute_force_dedup(texts, shingle_words):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_words]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingles.items(), 2
        )
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    component_ids = components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def generate_near_duplicate_texts():
    """Generate transitive matches, pairs at the threshold, a large near-duplicate cluster and boilerplate-heavy texts."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    at_threshold = [" ".join(f"t{i}" for i in range(size)) for size in (103, 83, 66)]
    original_words = generate_text(2, 120).split()
    near_duplicates = [
        " ".join(
            f"e{rng.random()}" if rng.random() < 0.025 else word
            for word in original_words
        )
        for _ in range(150)
    ]
    boilerplate = generate_text(3, 90, "sk")
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed // 2, 20, 'lu')} {generate_text(seed, rng.randint(0, 16))}"
        for seed in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        *chain,
        *at_threshold,
        *near_duplicates,
        *boilerplate_texts,
        *[boilerplate.upper()] * 40,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(shingle_words=4),
        SimilarityConfig(shingle_words=4, n_bands=10, band_rows=1, tile_docs=16),
    ],
    ids=["usual bands", "crowded buckets in small tiles"],
)
def test_groups_match_brute_force(spark_at_scale, similarity):
    texts = generate_near_duplicate_texts()
    groups_df = group_near_duplicates(documents(spark_at_scale, texts), similarity)
    assert sorted(map(tuple, groups_df.collect())) == brute_force_dedup(
        dict(enumerate(texts)), 4
    )


def test_query_matches_brute_force(spark, medium_tables):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(medium_tables, "documents")
    }
    assert sorted(
        map(tuple, queries.document_duplicates(spark, medium_tables).collect())
    ) == brute_force_dedup(texts, 4)


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_sketches_have_no_empty_bins_and_match_minhash_accuracy(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=(200, size), dtype=np.uint64
    )
    full_sketches = sketch(list(elements), 160)
    subset_sketches = sketch(list(elements[:, : size * 4 // 5]), 160)
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert not (full_sketches == EMPTY_SENTINEL).any()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / 160) ** 0.5


def test_sketches_are_independent_of_batching():
    sets = [np.arange(size, dtype=np.uint64) for size in (1, 0, 3_000, 40)]
    assert np.array_equal(
        sketch(sets, 32), np.concatenate([sketch([elements], 32) for elements in sets])
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [text, text, f"{text} end", f"{text} end", text, None, None],
        [1, 1, 2, 2, None, 3, 4],
    )
    docs = docs.withColumns(
        {"id": F.lit("x"), "kept": F.lit(False), "size": F.lit(None).cast("int")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.doc_id or 0, row.id, row.kept) for row in deduplicated_df.collect()
    ) == [(doc_id, "x", False) for doc_id in (0, 1, 1, 3, 4)]


def test_rows_with_same_id_form_one_graph_node(spark):
    first_text = generate_text(1, 50)
    second_text = generate_text(2, 50)
    docs = documents(
        spark,
        [first_text, second_text, first_text, second_text, "", generate_text(3, 50)],
        [1, 2, 5, 5, 5, 6],
    )
    groups_df = group_near_duplicates(docs).select("doc_id", "component_id", "kept")
    assert sorted(groups_df.collect()) == [
        (1, 1, True),
        (2, 1, False),
        *[(5, 1, False)] * 3,
        (6, 6, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
