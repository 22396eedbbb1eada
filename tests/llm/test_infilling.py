"""Tests for fill-in-the-middle: parity with a pure-Python reference and round-trip restoration."""

import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from packhouse.llm import queries
from packhouse.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    plan_of,
    read_table_rows,
)

SENTINEL_EDGE_CASES = (
    "<",
    "<S",
    "S>",
    "<P",
    "a<M",
    "><",
    "<S<M<P",
    "M>P>S>",
    "<s> <p>",
    "a <M> b",
    "<P>",
    "ends in <S>",
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infilling(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if h4 % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


def test_edge_case_texts_match_reference_and_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *SENTINEL_EDGE_CASES * 20, *EDGE_CASE_TEXTS[:12] * 10]
    infilled = fill_in_middle(documents(spark, texts, range(-50, len(texts) - 50)))
    rows = infilled.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"))
    ).collect()
    assert len(rows) == len(texts) and {row.form for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    assert any(row.middle_chars == 0 for row in rows)
    for row in rows:
        assert row[2:] == (*reference_infilling(row.doc_id, row.text), row.text or "")


def test_query_hashes_full_documents_without_shuffle(spark, medium_tables):
    result = queries.infilled_documents(spark, medium_tables)
    expected = {}
    for doc in read_table_rows(medium_tables, "documents"):
        *metadata, output = reference_infilling(doc["doc_id"], doc["text"])
        expected[doc["doc_id"]] = (
            doc["doc_id"],
            *metadata,
            sha256(output),
            sha256(doc["text"] or ""),
        )
    assert index_by_id(result) == expected
    assert "Exchange" not in plan_of(result)


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["one two three"] * 4, [None, None, 3, 3])
    docs = docs.withColumns({"form": F.lit(7), "cuts": F.lit("mine"), "a.b": F.lit(1)})
    rows = fill_in_middle(docs).collect()
    assert [(row.form, row.output) for row in rows] == [
        reference_infilling(row.doc_id, row.text)[1::3] for row in rows
    ]
    assert [(row.cuts, row["a.b"]) for row in rows] == [("mine", 1)] * 4
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text, deliberately corrupted for this test.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"ab\xff cd").cast("string").alias("text")
    )
    assert fill_in_middle(docs).select(
        "n", restore_text(F.col("output"), F.col("form"))
    ).first() == (4, "ab� cd")


def test_supports_custom_units_sentinels_and_rates(spark):
    config = InfillingConfig(
        7, 100, 50, r"[^\n]+\n?|\n", "<|pre|>", "<|suf|>", "<|mid|>"
    )
    text = "def f():\n    return '<P>'\n\nf()"
    infilled = fill_in_middle(
        documents(spark, [text] * 60).toDF("key", "body"),
        config,
        id_col="key",
        text_col="body",
    )
    rows = infilled.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"), config)
    ).collect()
    assert {(row.n, row.restored) for row in rows} == {(4, text)}
    assert {row.form for row in rows} == {"psm", "spm"}
    assert {row.prefix_chars + row.middle_chars for row in rows} <= {0, 9, 26, 27, 30}


@pytest.mark.parametrize("mark", ["", "<S>", "<S>>", "@@", "x<M"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(prefix_mark=mark)


def test_raises_when_unit_pattern_skips_characters(spark):
    with pytest.raises(PythonException, match="does not cover"):
        fill_in_middle(
            documents(spark, ["a b"]), InfillingConfig(unit="[a-z]+")
        ).collect()
