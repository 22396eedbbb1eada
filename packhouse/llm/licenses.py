"""License detection by n-gram matching and diagonal voting, using only Spark SQL functions.

Each word trigram is hashed and joined to its positions in the templates. A match votes for a diagonal, defined as the
document position minus the template position. An exact match puts all its votes on one diagonal. Each inserted or
deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are merged before a span is verified.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse.llm.frames import column, literal_table, text_or_empty
from packhouse.llm.license_templates import TEMPLATES, LicenseTemplate

NGRAM_SIZE = 3

# Digits, lowercase ASCII letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_COLS = ("id", "text_hash", "n_words")


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = 0.7,
    max_drift: int = 6,
) -> DataFrame:
    """Return each document's id, ``n_words`` and the ``licenses`` found in its full text, ordered by position.

    Each match has a ``start`` and exclusive ``end`` as zero-based word offsets, a ``label``, a ``base`` phrase flag,
    and a ``score``: the number of matched template words divided by the length of the template or the span, whichever
    is longer. A phrase must score 1 and a notice at least ``min_score``. A single edit to a notice may insert or delete
    up to ``max_drift`` words. ASCII letters are lowercased, and non-alphanumeric ASCII characters separate words.

    A null or empty text has no words and no licenses. Rows are deduplicated by id and text, and a null id is treated as
    a regular value. Other columns are ignored, and empty input gives empty output. Texts are never shuffled.
    """
    template_ngrams, template_metadata = _build_template_tables(
        docs.sparkSession, templates
    )
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    diagonals = (
        _match_ngrams(texts, template_ngrams)
        .groupBy(
            *_DOCUMENT_COLS,
            "template",
            (F.col("at") - F.col("place")).alias("diagonal"),
        )
        .agg(
            F.collect_set("place").alias("votes"),
            F.min("at").alias("start"),
            F.max("at").alias("last"),
        )
        .join(F.broadcast(template_metadata), "template", "left")
    )
    spans = _verify(
        _merge_nearby_diagonals(diagonals.repartition(*_DOCUMENT_COLS), max_drift),
        min_score,
    )
    doc_licenses = spans.groupBy(*_DOCUMENT_COLS).agg(
        F.sort_array(F.collect_list("license")).alias("licenses")
    )
    return doc_licenses.select(F.col("id").alias(id_col), "n_words", "licenses")


def summarize_licenses(doc_licenses: DataFrame) -> DataFrame:
    """Replace the ``licenses`` column with summary columns.

    ``n_base`` counts base phrase matches, and ``first_word`` and ``last_word`` are their minimum and maximum start
    offsets. ``base_labels`` and ``labels`` list the distinct labels of base matches and of all matches, respectively.
    ``score`` is the highest score, or 0 if nothing matched.
    """
    all_matches = F.col("licenses")
    base_matches = F.filter(all_matches, lambda span: span["base"])

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    summary_cols = {
        "n_base": F.size(base_matches).cast("long"),
        "first_word": F.array_min(base_matches["start"]),
        "last_word": F.array_max(base_matches["start"]),
        "base_labels": format_labels(base_matches),
        "labels": format_labels(all_matches),
        "score": F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)),
    }
    return doc_licenses.withColumns(summary_cols).drop("licenses")


def _match_ngrams(texts: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return one row per template n-gram match, keeping each text's first n-gram even if it is unmatched."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.select(
        "id",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words"),
    )
    positions = tokenized.withColumn(
        "at",
        F.explode(
            F.sequence(F.lit(0), F.greatest(F.size("words") - NGRAM_SIZE, F.lit(0)))
        ),
    )
    ngram = [F.get("words", F.col("at") + offset) for offset in range(NGRAM_SIZE)]
    doc_ngrams = positions.select(
        "id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.col("at").cast("long").alias("at"),
        F.xxhash64(*ngram).alias("hash"),
        *(word.alias(f"word_{offset}") for offset, word in enumerate(ngram)),
    )
    # Also compare the words to rule out hash collisions.
    words_match = F.array(*(f"word_{offset}" for offset in range(NGRAM_SIZE))) == F.col(
        "gram"
    )
    joined = doc_ngrams.join(
        F.broadcast(template_ngrams),
        (F.col("hash") == F.xxhash64("gram")) & F.when(words_match, True),
        "left",
    )
    return joined.filter(F.col("template").isNotNull() | (F.col("at") == 0))


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge each chain of nearby diagonals of a notice into one candidate span. Phrase diagonals stay separate."""
    window = Window.partitionBy(*_DOCUMENT_COLS, "template").orderBy("diagonal")
    continues_chain = ~F.col("wording.exact") & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift
    )
    return (
        diagonals.withColumn("opens", F.when(continues_chain, 0).otherwise(1))
        .withColumn("chain", F.sum("opens").over(window))
        .groupBy(*_DOCUMENT_COLS, "template", "chain")
        .agg(
            F.first("wording").alias("wording"),
            F.array_distinct(F.flatten(F.collect_list("votes"))).alias("votes"),
            F.min("start").alias("start"),
            (F.max("last") + NGRAM_SIZE).alias("end"),
        )
    )


def _verify(candidates: DataFrame, min_score: float) -> DataFrame:
    """Add ``license``, which is null unless the span has all required n-grams and scores at least ``min_score``."""
    metadata = F.col("wording")
    matched_positions = F.array_distinct(
        F.flatten(
            F.transform("votes", lambda pos: F.sequence(pos, pos + NGRAM_SIZE - 1))
        )
    )
    score = F.size(matched_positions) / F.greatest(
        metadata["n_words"], F.col("end") - F.col("start")
    )
    is_match = (F.size(F.array_except(metadata["required"], "votes")) == 0) & (
        score >= min_score
    )
    span = F.struct(
        "start", "end", "wording.label", "wording.base", score.alias("score")
    )
    return candidates.withColumn("license", F.when(is_match, span))


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, DataFrame]:
    """Build two lookup tables: template n-grams with their positions, and template metadata with match criteria."""
    ngram_rows, metadata_rows = [], []
    for template_id, template in enumerate(templates):
        ngrams = _word_ngrams(template.text)
        ngram_rows += [
            {"template": template_id, "place": pos, "gram": ngram}
            for pos, ngram in enumerate(ngrams)
        ]
        required = [
            ngrams.index(ngram) for key in template.keys for ngram in _word_ngrams(key)
        ] or list(range(len(ngrams)))
        metadata = {
            "label": template.label,
            "base": template.base,
            "exact": not template.keys,
            "required": required,
        }
        metadata_rows.append(
            {
                "template": template_id,
                "wording": {**metadata, "n_words": len(ngrams) + NGRAM_SIZE - 1},
            }
        )
    metadata_type = "struct<label: string, base: boolean, exact: boolean, required: array<int>, n_words: int>"
    return (
        literal_table(spark, ngram_rows, "template int, place int, gram array<string>"),
        literal_table(spark, metadata_rows, f"template int, wording {metadata_type}"),
    )


def _word_ngrams(text: str) -> list[list[str]]:
    words = re.findall(_WORD, text.encode().lower().decode())
    if len(words) < NGRAM_SIZE:
        raise ValueError(f"{text!r} has fewer than {NGRAM_SIZE} words")
    return [
        words[start : start + NGRAM_SIZE]
        for start in range(len(words) - NGRAM_SIZE + 1)
    ]
