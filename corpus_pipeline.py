"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their input
columns, even if an operator produces a column of the same name. Every stage processes full texts of any length, and
empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.llm import language_id, queries, secrets, text_dedup
from packhouse.llm.frames import filter_docs, materialize_parquet
from packhouse.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those labelled as good.

    Null and empty texts count as too short. Duplicate rows get the same result. If no document is labelled as good, only
    the length and repetition filters apply.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    return filter_docs(
        docs, lambda texts: queries.score_quality_from_labels(texts, labels), "kept"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be classified as one of the corpus's labelled languages.

    Null texts and texts without letters are dropped, as are all texts if there are no ``lang`` labels to train on. Rows
    with a null ``lang`` or id are still classified by their text. Duplicate rows get the same result.
    """
    model = language_id.train_language_model(docs)
    return filter_docs(
        docs, lambda texts: language_id.identify_language(texts, model), "accepted"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Rows with null or blank text, or a null id, never match and are kept. Rows sharing an id are kept or dropped together.
    """
    return text_dedup.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and random tokens, and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. A null text stays null and has a null length.
    """
    length_cols = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return secrets.redact_secrets(docs).withColumns(length_cols)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and its position in a 4,096-token sequence.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are each packed separately.
    Input columns other than ``doc_id`` and ``text`` are dropped.
    """
    return queries.build_packed_chunks(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training ``sequences`` of token ids, and the ``pieces`` that map them to their source documents."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences and the list of their pieces"
    )
    args = parser.parse_args(argv)
    sequences, pieces = queries.build_training_sequences(
        run(build_session("corpus-pipeline"), args.data_dir)
    )
    sequences.write.parquet(f"{args.output}/sequences")
    pieces.write.parquet(f"{args.output}/pieces")


if __name__ == "__main__":
    main()
