"""Tests for quality scoring: parity with reference counts, and noise only the likelihood ratio detects."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.llm import quality, queries
from packhouse.llm.quality import fit_log_ratios, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    plan_of,
    generate_text,
    read_table_rows,
)

ZERO_WEIGHTS = np.zeros(16)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_match_reference_on_edge_case_texts(spark):
    half_repeated = " ".join(
        [*map(str, range(15)), *map(str, range(100, 130)), *map(str, range(15))]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated.replace(" 110", ""),
    ]
    scored = index_by_id(score_quality(documents(spark, texts), ZERO_WEIGHTS))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= scored[doc_id].asDict().items()
    assert [
        scored[doc_id].kept for doc_id in range(len(EDGE_CASE_TEXTS), len(texts))
    ] == [False, True, True, False]


def test_query_matches_reference_counts_and_labels(spark, medium_tables):
    scored = index_by_id(queries.document_quality(spark, medium_tables))
    for doc in read_table_rows(medium_tables, "documents"):
        assert (
            reference_counts(doc["text"]).items()
            <= scored[doc["doc_id"]].asDict().items()
        )
    for label in read_table_rows(medium_tables, "labels"):
        row = scored[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_keeps_unseen_prose_and_rejects_noise_at_any_length(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(60)] + [
        generate_text(99, 20_000)
    ]
    noisy_texts = [
        generate_text(seed, n_words).replace(" ", separator)
        for seed, n_words in ((70, 60), (71, 3_000))
        for separator in (" | ", "!! ")
    ]
    corpus = documents(spark, clean_texts + noisy_texts)
    scored = index_by_id(
        score_quality(corpus, fit_log_ratios(corpus.filter("doc_id < 30"), corpus))
    )
    assert [scored[doc_id].kept for doc_id in sorted(scored)] == [True] * len(
        clean_texts
    ) + [False] * len(noisy_texts)


def test_trusted_sample_is_bounded_and_uses_broadcast_join(spark_at_scale, monkeypatch):
    docs = spark_at_scale.range(3_000).selectExpr("id AS doc_id", "string(id) AS text")
    fit_args = []
    monkeypatch.setattr(
        quality, "fit_log_ratios", lambda *dfs: fit_args.extend(dfs) or ZERO_WEIGHTS
    )
    queries.score_quality_from_labels(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"), max_examples=200
    )
    trusted, corpus = fit_args
    assert (
        150 < trusted.count() == trusted.filter("doc_id % 2 = 1").count() <= 200
        and corpus.count() == 3_000
    )
    assert "BroadcastHashJoin" in plan_of(trusted) and "SortMergeJoin" not in plan_of(
        trusted
    )


def test_log_ratios_match_hand_computed_values(spark):
    corpus = documents(spark, ["a", "a", "a", "b"])
    log_ratios = fit_log_ratios(corpus.filter("doc_id < 2"), corpus, smoothing=1.0)
    scored = index_by_id(score_quality(documents(spark, ["a", "b", "a b"]), log_ratios))
    expected_a = np.log(3 / 2.5)
    expected_b = np.log(1 / 1.5)
    assert [scored[doc_id].log_ratio for doc_id in range(3)] == pytest.approx(
        [expected_a, expected_b, (expected_a + expected_b) / 3]
    )


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["some words", None])
    assert not fit_log_ratios(empty_docs, docs).any()
    assert score_quality(empty_docs, fit_log_ratios(empty_docs, empty_docs)).isEmpty()


def test_handles_duplicate_rows_and_column_collisions(spark):
    docs = documents(spark, [generate_text(1, 80)] * 3, [7, 7, None]).withColumns(
        {"kept": F.lit("x"), "a.b": F.lit(1)}
    )
    scored = score_quality(docs, ZERO_WEIGHTS)
    assert [(row.doc_id, row.kept, row["a.b"]) for row in scored.collect()] == [
        (7, True, 1)
    ] * 2 + [(None, True, 1)]
    assert "Exchange" not in plan_of(scored)
