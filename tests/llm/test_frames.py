"""Tests for the helpers shared by several corpus operators."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from packhouse.llm import frames
from packhouse.llm.array_functions import running
from packhouse.llm.frames import filter_docs, semi_join_ids, anti_join_ids
from packhouse.llm.sampling import sample_labelled_documents
from packhouse.llm.segment_cache import SegmentCache
from packhouse.llm.text_arrays import NON_SPACE, tokenize
from packhouse.llm.tiles import union_components, with_tiles
from tests.llm.corpora import components, documents


@given(st.lists(st.text("ab\x00é \n", max_size=60), min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    tokens = tokenize(encoded, NON_SPACE)
    words = [word for text in encoded for word in text.split()]
    assert tokens.counts().tolist() == [len(text.split()) for text in encoded]
    assert (
        len(set(zip(words, tokens.hashes)))
        == len(set(words))
        == len(set(tokens.hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_incremental_union_finds_connected_components(edges):
    roots = np.arange(20)
    for batch in (edges[::2], edges[1::2]):
        union_components(roots, *np.array(batch, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == components(range(20), edges)


def test_cache_eviction_does_not_change_results():
    cache = SegmentCache(
        lambda segments: [segment.upper().encode() for segment in segments],
        max_bytes=500,
    )
    for start in range(20):
        words = [f"w{number}".encode() for number in range(start, start + 9)]
        assert cache.encode(pa.array([words, []])) == [b"".join(words).upper(), b""]


def test_each_active_row_is_paired_with_every_row_in_exactly_one_small_tile(spark):
    tiles = with_tiles(spark.range(120), F.col("id") < 50, F.lit(3), F.lit(4)).groupBy(
        "left_chunk", "right_chunk"
    )
    sides = tiles.agg(
        *(
            F.collect_list(F.when(F.col(side), F.col("id")))
            for side in ("is_left", "is_right")
        )
    ).collect()
    pair_counts = Counter(
        pair for *_, left, right in sides for pair in itertools.product(left, right)
    )
    assert pair_counts == Counter(itertools.product(range(50), range(120)))
    assert max(len(right) for *_, right in sides) < 50


@pytest.mark.parametrize("filter_words", [1_000, 10_000, 1_000_000])
def test_id_filters_are_exact_and_preserve_duplicate_and_null_ids(
    spark_at_scale, filter_words, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)
    docs = (
        documents(spark_at_scale, "abc", [None, 3, 4])
        .drop("text")
        .union(spark_at_scale.range(200_000))
    )
    ids = spark_at_scale.range(0, 300_000, 2).select(F.col("id").cast("int"))
    agg_exprs = (F.count("*"), F.sum(F.col("doc_id") % 2))
    assert tuple(semi_join_ids(docs, "doc_id", ids).agg(*agg_exprs).first()) == (
        100_001,
        0,
    )
    assert tuple(anti_join_ids(docs, "doc_id", ids).agg(*agg_exprs).first()) == (
        100_002,
        100_001,
    )


def test_filter_preserves_input_column_with_same_name_as_flag_column(spark):
    docs = documents(spark, ["a", "bb"]).withColumns(
        {"kept": F.lit("mine"), "a.b": F.lit(1)}
    )
    filtered = filter_docs(
        docs, lambda df: df.withColumn("kept", F.length("text") > 1), "kept"
    )
    assert [row.asDict() for row in filtered.collect()] == [
        {"doc_id": 1, "text": "bb", "kept": "mine", "a.b": 1}
    ]


def test_running_sums_match_accumulate_for_small_arrays(spark):
    values = F.slice(F.sequence(F.lit(1), F.lit(40)), 1, F.col("id").cast("int"))
    for size, sums in (
        spark.range(35).select("id", running(values, lambda acc, x: acc + x)).collect()
    ):
        assert sums == list(itertools.accumulate(range(1, size + 1)))


def test_sample_is_bounded_retains_rare_labels_and_is_independent_of_partitioning(
    spark,
):
    docs = spark.range(5_000).select(
        "id", F.lit("text").alias("text"), (F.col("id") < 20).alias("label")
    )
    columns = {"id_col": "id", "text_col": "text", "label_col": "label"}
    first, second = (
        sample_labelled_documents(df, df, max_rows=100, **columns)
        for df in (docs, docs.repartition(7))
    )
    assert first.label_counts == {True: 20, False: 4_980}
    assert sorted(first.rows.collect()) == sorted(second.rows.collect())
    assert 70 <= first.rows.count() <= 100
    assert first.rows.filter("label").count() >= 18
