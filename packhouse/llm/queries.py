"""Queries that apply the corpus operators, with production settings, to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding, label). Tokenizer files are loaded from ``TOKENIZER_DIR`` unless a path is given.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import look_up
from packhouse.llm import (
    embedding_dedup,
    infilling,
    language_id,
    licenses,
    line_dedup,
    packing,
    piece_coding,
    quality,
    secrets,
    toxicity,
    vector_codes,
)
from packhouse.llm.frames import materialize_parquet
from packhouse.llm.sampling import sample_labels
from packhouse.llm.text_dedup import SimilarityConfig, group_near_duplicates

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
PAD_TOKEN_ID = 0

# DuckDB SQL equivalent of `document_lines`, using the line keys directly instead of their hashes.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(found, 1) AS place, unnest(found) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS found FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), verdicts AS (
    SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM keyed JOIN verdicts USING (key)
GROUP BY doc_id
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95 and its group's representative."""
    return embedding_dedup.group_near_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids with library parity and round-trip flags."""
    model_path = model_path or _get_tokenizer_path(PIECE_MODEL)
    return piece_coding.encode_pieces(
        _read_texts(spark, data_dir), model_path, round_trip=True
    ).drop("text")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document."""
    return licenses.summarize_licenses(
        licenses.find_licenses(_read_texts(spark, data_dir))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are flagged ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(3) == 1
    )
    model = language_id.train_language_model(docs.filter("NOT held_out"))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (80% four-word shingle similarity) and the group's representative."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token sequences."""
    return build_packing_manifest(_read_texts(spark, data_dir), tokenizer_path)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and other random-looking tokens in each document."""
    return secrets.summarize_secrets(
        secrets.find_secrets(_read_texts(spark, data_dir))
    ).drop("text", "secrets")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, similarity to documents labelled high quality, and filter flags."""
    scored_df = score_quality_from_labels(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth are flagged ``held_out`` and their labels excluded from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's 16-byte code, quantisation error, per-label total error and codebook digest."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(embeddings_df)
    encoded_df = vector_codes.encode_vectors(embeddings_df, codebooks)
    encoded_df = materialize_parquet(
        encoded_df.select("vec_id", "label", "code", "error"), "vector-codes"
    )
    label_errors_df = checkpoint(
        encoded_df.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return look_up(encoded_df, label_errors_df, ["label"], salt_by="vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, returning per-document line counts and a digest of the cleaned text."""
    deduped_df = line_dedup.dedup_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and restored text."""
    restored = infilling.restore_text(F.col("output"), F.col("form"))
    digests = (
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
    infilled_df = infilling.fill_in_middle(_read_texts(spark, data_dir))
    return infilled_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_quality_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Score quality, using at most ``max_examples`` documents labelled with quality 1 as the trusted set.

    Only the sampled ids are broadcast, so no text is shuffled at any scale. Raw corpus counts cover all documents.
    """
    sample_df, _ = sample_labels(
        labels.filter("quality = 1"),
        max_rows=max_examples,
        id_col="doc_id",
        label_col="quality",
    )
    trusted_df = docs.select("doc_id", "text").join(
        F.broadcast(sample_df), F.col("doc_id") == F.col("id"), "left_semi"
    )
    return quality.score_quality(docs, quality.fit_log_ratios(trusted_df, docs))


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per chunk, with a checksum instead of its token ids."""
    chunks = _tokenize_and_chunk(docs, tokenizer_path)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def build_packed_chunks(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per chunk, with the `build_packing_manifest` columns and token ``ids``."""
    return packing.pack_chunks(_tokenize_and_chunk(docs, tokenizer_path)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def build_training_sequences(packed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the padded token sequences and the chunk placements for the output of `build_packed_chunks`."""
    return packing.assemble_sequences(packed_df, pad_id=PAD_TOKEN_ID), packed_df.drop(
        "ids", "ids_crc32"
    )


def _tokenize_and_chunk(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    tokenizer_path = tokenizer_path or _get_tokenizer_path(PACKING_TOKENIZER)
    return packing.chunk_documents(
        docs, tokenizer_path, end_id=EOS_TOKEN_ID, by_word=True
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
