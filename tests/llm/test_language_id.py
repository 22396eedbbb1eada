"""Tests for language identification: held-out accuracy and rejection of unreliable predictions."""

import functools
import itertools
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.llm import queries
from packhouse.llm.language_id import identify_language, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    documents,
    plan_of,
    generate_text,
    read_table_rows,
)

LANGUAGES = list(SYLLABLES)


def make_labelled_docs(spark, seeds, n_words):
    docs = documents(
        spark,
        [generate_text(seed, n_words, LANGUAGES[seed % 3]) for seed in seeds],
        seeds,
    )
    return docs.withColumn("lang", F.lit(LANGUAGES)[F.col("doc_id") % 3])


@pytest.fixture(scope="module")
def model(spark):
    invalid = documents(spark, [None, "123", "words"], [-1, -2, None]).withColumn(
        "lang", F.lit("xx")
    )
    unlabelled = documents(spark, ["words"], [-3]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    return train_language_model(
        make_labelled_docs(spark, range(300), 60).union(invalid).union(unlabelled)
    )


def test_unseen_texts_are_classified_correctly_and_accepted(spark, model):
    assert model.languages == tuple(sorted(LANGUAGES))
    predictions = identify_language(
        make_labelled_docs(spark, range(1_000, 1_090), 25), model
    )
    assert all(
        row.lang_pred == row.lang and row.accepted and row.score > 0.99
        for row in predictions.collect()
    )
    assert "Exchange" not in plan_of(predictions)


def reference_ngram_buckets(text):
    """Yield the hash bucket of every character 2- to 4-gram of each word, including its boundary markers."""
    for is_word, letters in itertools.groupby(text.lower(), str.isalpha):
        symbols = [1, *(ord(letter) + 1 for letter in letters), 1] * is_word
        for ngram in (
            symbols[start : start + size]
            for size in (2, 3, 4)
            for start in range(len(symbols) - size + 1)
        ):
            yield functools.reduce(
                lambda acc, symbol: (acc ^ symbol) * 0x9E3779B1 % 2**32, ngram, 0
            ) >> 14


def test_predictions_match_mean_subword_embedding_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[3:6],
        *EDGE_CASE_TEXTS[7:12],
        *(generate_text(seed, 1 + seed % 2, LANGUAGES[seed % 3]) for seed in range(60)),
    ]
    for row in identify_language(documents(spark, texts), model).collect():
        vectors = model.embeddings[list(reference_ngram_buckets(row.text))].astype(
            float
        )
        exp_logits = np.exp(
            model.output
            @ vectors.mean(axis=0)
            * model.sharpness
            * len(vectors) ** model.length_power
        )
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-5)


def test_breaks_ties_alphabetically(spark, model):
    prediction = identify_language(
        make_labelled_docs(spark, [1], 9),
        replace(model, output=np.zeros_like(model.output)),
    ).first()
    assert (prediction.lang_pred, prediction.score, prediction.accepted) == (
        min(LANGUAGES),
        pytest.approx(1 / 3),
        False,
    )


def test_single_word_scores_are_calibrated(spark, model):
    rows = identify_language(
        make_labelled_docs(spark, range(2_000, 2_900), 1), model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)


def test_unknown_languages_are_rejected_but_still_get_a_known_label(spark, model):
    texts = [
        "это совсем другой язык " * 200,
        "日本語のテキスト",
        "what a wholly bewildering hypothesis " * 50,
    ]
    for row in identify_language(documents(spark, texts), model).collect():
        assert row.lang_pred in LANGUAGES and not row.accepted


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3_000, 'ka')} {generate_text(2, 30_000, 'lu')}"
    assert identify_language(documents(spark, [text]), model).first().lang_pred == "lu"


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": F.lit("x"), "views": F.lit(1)}
    )
    rows = identify_language(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert (
            0 <= row.score <= 1 and row.views == 1 and (has_letter or not row.accepted)
        )


def test_empty_and_single_language_models(spark):
    single_doc = make_labelled_docs(spark, [0], 200)
    predictions = [
        identify_language(single_doc, train_language_model(docs)).first()
        for docs in (single_doc.limit(0), single_doc.union(single_doc))
    ]
    assert [(row.lang_pred, row.score, row.accepted) for row in predictions] == [
        ("und", 0, False),
        ("ka", 1, True),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert identify_language(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_split(spark, medium_tables):
    predictions = index_by_id(queries.document_languages(spark, medium_tables))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        doc
        for doc in read_table_rows(medium_tables, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.99
    )


def test_training_fetches_sample_in_batches_and_is_batch_size_invariant(
    spark, monkeypatch
):
    docs = make_labelled_docs(spark, range(30), 20)
    monkeypatch.setattr(type(docs), "toArrow", None)
    baseline = train_language_model(docs, max_examples=30)
    monkeypatch.setattr("packhouse.llm.language_id._DOCUMENTS_AT_ONCE", 7)
    assert np.array_equal(
        train_language_model(docs, max_examples=30).embeddings, baseline.embeddings
    )
