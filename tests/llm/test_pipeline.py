"""Tests for each stage of the corpus pipeline."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from packhouse.llm.frames import materialize_parquet
from packhouse.llm.queries import EOS_TOKEN_ID, build_packing_manifest, read_table
from tests.llm.corpora import index_by_id, documents, generate_text

CLEAN_TEXTS = [generate_text(seed, 150, ("ka", "lu")[seed % 2]) for seed in range(60)]
INJECTED_TEXTS = {
    100: None,
    102: "too short",
    104: generate_text(104, 400).replace(" ", " | "),
    106: " ".join(str(number) for number in range(100)),
    108: CLEAN_TEXTS[0],
    110: f"{CLEAN_TEXTS[2]} and one more",
    # Dummy password, for testing only.
    112: f"{generate_text(112, 150)} password=not-a-real-one {generate_text(113, 9)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [*CLEAN_TEXTS, *INJECTED_TEXTS.values()],
        [*range(len(CLEAN_TEXTS)), *INJECTED_TEXTS],
    )
    language = F.when(F.col("doc_id") != 7, F.lit(["ka", "lu"])[F.col("doc_id") % 2])
    colliding_columns = dict.fromkeys(
        ("kept", "score", "accepted", "secrets", "length"), F.lit("mine")
    )
    docs = docs.withColumns(
        {
            "lang": language,
            "n_chars": F.length("text").cast("long"),
            **colliding_columns,
        }
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    docs.filter("doc_id < 30").select(
        "doc_id", F.lit(1).alias("quality")
    ).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_or_redacts_expected_rows_and_preserves_schema(
    spark, data_dir
):
    docs = original = read_table(spark, data_dir, "documents")
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_by_id = index_by_id(docs)
        docs = materialize_parquet(stage(spark, docs, data_dir), name)
        assert docs.dtypes == original.dtypes
        dropped_ids.append(sorted(input_by_id.keys() - index_by_id(docs).keys()))
    assert dropped_ids == [[100, 102, 104], [106], [108, 110], []]

    (redacted_row,) = docs.subtract(original).collect()
    assert redacted_row.text == INJECTED_TEXTS[112].replace(
        "password=not-a-real-one", "[REDACTED]"
    )
    assert (redacted_row.n_chars, redacted_row.kept) == (len(redacted_row.text), "mine")
    assert (
        index_by_id(corpus_pipeline.run(spark, data_dir)).keys()
        == index_by_id(docs).keys()
    )


def test_main_writes_token_ids_matching_final_stage_output(spark, data_dir, output):
    corpus_pipeline.main([data_dir, output])
    sequences = index_by_id(spark.read.parquet(f"{output}/sequences"), "sequence_id")
    packed = corpus_pipeline.run(spark, data_dir)
    assert sorted(spark.read.parquet(f"{output}/pieces").collect()) == sorted(
        packed.drop("ids", "ids_crc32").collect()
    )
    for chunk in packed.collect():
        ids = sequences[chunk.sequence_id].ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32
        assert ids == chunk.ids


def test_final_stage_preserves_token_ids_and_matches_manifest(
    spark, data_dir, tokenizer_path
):
    texts = [generate_text(1, 6_000), CLEAN_TEXTS[0], ""]
    docs = documents(spark, texts)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    chunks = packed.orderBy("start").collect()
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
    manifest = build_packing_manifest(docs)
    assert sorted(packed.select(*manifest.columns).collect()) == sorted(
        manifest.collect()
    )


def test_stages_handle_empty_input(spark, data_dir):
    empty_docs = read_table(spark, data_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_docs, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_stages_handle_empty_and_long_texts_without_adding_columns(spark, data_dir):
    # Dummy password, for testing only.
    long_text = f"{generate_text(7, 80_000)} password=not-a-real-one"
    docs = documents(spark, ["", long_text]).withColumn("lang", F.lit("ka"))
    *filtered, packed = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.columns == docs.columns for result in filtered)
    texts = [sorted(row.text for row in result.collect()) for result in filtered]
    redacted = long_text.replace("password=not-a-real-one", "[REDACTED]")
    assert texts == [[long_text], [long_text], ["", long_text], ["", redacted]]
    empty_doc_row, long_doc_row = sorted(
        packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length")).collect()
    )
    assert empty_doc_row == (0, 1, 1) and long_doc_row[1] == long_doc_row[2] > 80_000


def test_stages_handle_null_and_duplicate_rows(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").filter("doc_id = 1")
    null_docs = docs.select(
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in docs.dtypes)
    )
    counts = [
        stage(spark, docs.union(docs).union(null_docs), data_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [2, 2, 3, 3, 3]
