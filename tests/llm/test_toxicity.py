"""Test toxicity scoring on held-out documents."""

import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.llm import queries, toxicity
from packhouse.llm.toxicity import (
    FtrlConfig,
    ToxicityModel,
    fit_ftrl,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_table_rows,
)


def made_up_text(doc_id):
    """Generate synthetic text where "grok" and the skip-gram "you _ snarl" are toxic, but not "you" or "snarl" alone."""
    rng = random.Random(doc_id)
    toxic = rng.choice(["GROK!", f"you x{doc_id} snarl"])
    non_toxic = rng.choice(
        ["", f"snarl x{doc_id} you", f"you x{doc_id} y{doc_id} snarl"]
    )
    return f"{generate_text(doc_id, 30)} {non_toxic if doc_id % 5 else toxic} {generate_text(-doc_id, 30)}"


def make_labels_df(docs):
    return docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [made_up_text(doc_id) for doc_id in range(1_200)])


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity(
        corpus, make_labels_df(corpus).filter("doc_id < 1000"), max_examples=600
    )


def test_learns_unigrams_and_skip_grams_with_sparse_weights(corpus, model):
    scored = score_toxicity(corpus.filter("doc_id >= 1000"), model).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scored)
    assert len(model.weights) < 30


def test_detects_single_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(5, 50_000, "sk")
    scored = index_by_id(
        score_toxicity(documents(spark, [long_text, f"{long_text} grok"]), model)
    )
    assert (scored[0].predicted, scored[1].predicted) == (0, 1)


@pytest.mark.parametrize(("label", "n_copies"), [(0, 200), (1, 30)])
@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_learns_rare_insults_despite_duplicated_long_text(
    spark, ending, label, n_copies
):
    # "grok0" to "grok19" are synthetic insults.
    texts = [
        f"{generate_text(doc_id, 30)} {'' if doc_id % 5 else f'grok{doc_id // 5 % 20}'}"
        for doc_id in range(1_200)
    ]
    long_text = " ".join(f"w{i}" for i in range(8_000))
    docs = documents(
        spark, [*texts, *(long_text + ending.format(i) for i in range(n_copies))]
    )
    labels_df = make_labels_df(docs).withColumn(
        "toxic", F.when(F.col("doc_id") < 1_200, F.col("toxic")).otherwise(label)
    )
    fitted_model = train_toxicity(docs, labels_df.filter("doc_id >= 200"))
    scored = score_toxicity(docs.filter("doc_id < 200"), fitted_model).collect()
    assert sorted(row.doc_id for row in scored if row.predicted) == list(
        range(0, 200, 5)
    )


def test_training_sample_deduplicates_identical_texts(spark, corpus, model):
    duplicates_df = documents(spark, [made_up_text(1)] * 3_000, range(2_001, 17_001, 5))
    labels_df = (
        make_labels_df(corpus)
        .filter("doc_id < 1000")
        .union(make_labels_df(duplicates_df))
    )
    fitted_model = train_toxicity(
        corpus.union(duplicates_df), labels_df, max_examples=600
    )
    assert fitted_model.features.tolist() == model.features.tolist()
    assert [*fitted_model.weights, fitted_model.intercept] == pytest.approx(
        [*model.weights, model.intercept]
    )


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=600)
    rows = [
        np.append(rng.choice(np.arange(1, 200), 5, replace=False), [0] * label).astype(
            int
        )
        for label in labels
    ]
    with_l1 = FtrlConfig(monotone=False)
    without_l1 = FtrlConfig(monotone=False, l1=0, l1_per_noise=0)
    (features, sparse_weights, _), (_, dense_weights, _) = (
        fit_ftrl(lambda: zip(rows, labels), config) for config in (with_l1, without_l1)
    )
    assert features[0] == 0 and sparse_weights[0] > 4
    assert np.count_nonzero(sparse_weights) < 20 < 190 < np.count_nonzero(dense_weights)


def reference_ngrams(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return {
        *zip(words),
        *zip(words, words[1:]),
        *((a, None, b) for a, b in zip(words, words[2:])),
        "intercept",
    }


def test_scores_match_reference_ftrl_on_unhashed_ngrams(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_PIECE_BYTES", 2_000)
    # The insults are synthetic test data.
    texts = [
        f"{generate_text(i, 6)} {'' if i % 5 else f'grok{i % 3}'}" for i in range(120)
    ]
    docs = documents(spark, texts)
    config = FtrlConfig()
    linear_terms = defaultdict(float)
    squared_gradients = defaultdict(float)

    def compute_weight(ngram):
        gradient_norm = math.sqrt(squared_gradients[ngram])
        numerator = (
            -linear_terms[ngram]
            if ngram == "intercept"
            else max(
                -linear_terms[ngram] - config.l1 - config.l1_per_noise * gradient_norm,
                0,
            )
        )
        return numerator / ((config.beta + gradient_norm) / config.alpha + config.l2)

    def predict_proba(text, correction=0.0):
        return 1 / (
            1 + math.exp(-sum(map(compute_weight, reference_ngrams(text))) - correction)
        )

    for doc_id, text in (
        docs.orderBy(F.shiftrightunsigned(F.xxhash64("doc_id"), 11)).collect()
        * config.epochs
    ):
        gradient = predict_proba(text) - (doc_id % 5 == 0)
        for ngram in reference_ngrams(text):
            sigma = (
                math.sqrt(squared_gradients[ngram] + gradient**2)
                - math.sqrt(squared_gradients[ngram])
            ) / config.alpha
            linear_terms[ngram] += gradient - sigma * compute_weight(ngram)
            squared_gradients[ngram] += gradient**2

    scored = score_toxicity(docs, train_toxicity(docs, make_labels_df(docs))).collect()
    prior_correction = math.log((24 + 1) / (96 + 2) * 96 / 24)
    assert [row.score for row in scored] == pytest.approx(
        [predict_proba(row.text, prior_correction) for row in scored], abs=1e-4
    )


def test_learns_insult_from_few_examples(spark):
    # The insults are synthetic test data.
    insults = ["", "grok"] * 195 + ["", "snarl"] * 5
    docs = documents(
        spark,
        [
            f"{generate_text(doc_id, 20)} {insult}"
            for doc_id, insult in enumerate(insults)
        ],
    )
    fitted_model = train_toxicity(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    )
    assert [
        row.predicted
        for row in score_toxicity(
            documents(spark, ["kaki", "snarl"]), fitted_model
        ).collect()
    ] == [0, 1]


def test_score_at_decision_threshold_predicts_toxic(spark):
    empty_model = ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    assert score_toxicity(documents(spark, ["any text"]), empty_model).select(
        "score", "predicted"
    ).first() == (0.5, 1)


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": F.lit("x"), "label": F.lit(1)}
    )
    scored = score_toxicity(docs.union(docs), model).collect()
    assert len(scored) == 2 * len(set(scored)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 and row.label == 1 for row in scored)
    assert scored[0].score == pytest.approx(1 / (1 + np.exp(-model.intercept)))


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs = documents(spark, [None, "a", "b", "b"], [1, 2, 3, 3])
    non_toxic_labels_df = make_labels_df(documents(spark, "abcd", [1, 2, 3, None]))
    for labels_df, prior in (
        (non_toxic_labels_df.limit(0), 1 / 3),
        (non_toxic_labels_df, 1 / 6),
    ):
        fitted_model = train_toxicity(docs, labels_df)
        assert [
            row.score for row in score_toxicity(docs, fitted_model).collect()
        ] == pytest.approx([prior] * 4)
    assert score_toxicity(
        docs.limit(0), train_toxicity(docs.limit(0), non_toxic_labels_df)
    ).isEmpty()


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, medium_tables, tmp_path
):
    scored = index_by_id(queries.document_toxicity(spark, medium_tables))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    held_out = [
        label
        for label in read_table_rows(medium_tables, "labels")
        if scored[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [scored[label["doc_id"]].predicted == label["toxic"] for label in held_out]
        )
        > 0.93
    )

    is_held_out = F.col("doc_id").isin([label["doc_id"] for label in held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = queries.read_table(spark, medium_tables, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_table(spark, medium_tables, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert index_by_id(queries.document_toxicity(spark, str(tmp_path))) == scored


def test_query_has_high_recall_and_low_false_positive_rate_on_large_holdout(
    spark, large_tables
):
    scored = index_by_id(
        queries.document_toxicity(spark, large_tables).filter("held_out")
    )
    held_out = [
        label
        for label in read_table_rows(large_tables, "labels")
        if label["doc_id"] in scored
    ]
    positive_rates = [
        np.mean(
            [
                scored[row["doc_id"]].predicted
                for row in held_out
                if row["toxic"] == true_label
            ]
        )
        for true_label in (0, 1)
    ]
    assert positive_rates[0] < 0.005 and positive_rates[1] > 0.85
