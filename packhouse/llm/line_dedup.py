"""Remove boilerplate lines shared by many documents, such as menus and footers, using only Spark SQL functions.

Lines are compared by a normalized key: the line with ASCII whitespace trimmed and ASCII letters lowercased. Only key
hashes are counted and joined. Each text is shuffled once, to join it with the positions of the lines to drop.
"""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import new_checkpoint_path
from packhouse.distributed.joins import null_safe_join, salted_join
from packhouse.llm.array_functions import let
from packhouse.llm.frames import (
    column,
    materialize_parquet,
    text_or_empty,
    with_struct_fields,
)
from packhouse.llm.line_runs import LINE_HASH_COLUMNS, LineRuns

_WHITE_SPACE = " \t\n\v\f\r"
_ROW_HASH_COLS = ("row_high", "row_low")


def dedup_lines(
    docs: DataFrame,
    *,
    min_docs: int = 10,
    n_batches: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` input documents.

    Lines are hashed once and counted into a new `LineRuns` store in ``n_batches`` batches. The batch count does not
    affect the result. Every row counts as a document, including duplicates, and a key is counted once per document.
    See `drop_frequent_lines` for the output.
    """
    runs = LineRuns(
        docs.sparkSession, new_checkpoint_path(docs.sparkSession, "line-runs"), min_docs
    )
    lines = materialize_parquet(
        _explode_hashed_lines(docs, id_col, text_col), "line-hashes"
    )
    for batch_no in range(n_batches):
        in_batch = F.pmod(_ROW_HASH_COLS[0], F.lit(n_batches)) == batch_no
        runs.add_batch(lines.filter(in_batch & F.col("is_first")), batch_no)
    return _remove_frequent_lines(docs, lines, runs.frequent_hashes(), id_col, text_col)


def dedup_batch(
    docs: DataFrame,
    runs: LineRuns,
    batch_no: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Combine `count_lines` and `drop_frequent_lines` for one batch or streaming micro-batch, hashing lines only once.

    Drops lines that are frequent across this batch and all earlier ones combined. Replaying a batch before the next
    one is idempotent: nothing is double-counted and the same rows are returned.
    """
    lines = materialize_parquet(
        _explode_hashed_lines(docs, id_col, text_col), "line-hashes"
    )
    runs.add_batch(lines.filter("is_first"), batch_no)
    return _remove_frequent_lines(
        docs, lines, runs.frequent_among(lines), id_col, text_col
    )


def count_lines(
    docs: DataFrame,
    runs: LineRuns,
    batch_no: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Add the line counts of a new batch, such as a crawl or a streaming micro-batch, to the persistent runs."""
    runs.add_batch(
        _explode_hashed_lines(docs, id_col, text_col).filter("is_first"), batch_no
    )


def drop_frequent_lines(
    docs: DataFrame, runs: LineRuns, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the lines that are frequent in ``runs`` from each full text, and add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds, and lines with an empty key are always kept. A null text counts as one empty line and
    is returned empty, as is a text whose lines are all dropped. Ids may be null or non-unique. Duplicate rows are kept
    and get identical results, and empty input gives empty output. Other columns are preserved unless an output column
    of the same name overwrites them. The runs are not shuffled.
    """
    lines = materialize_parquet(
        _explode_hashed_lines(docs, id_col, text_col), "line-hashes"
    )
    return _remove_frequent_lines(
        docs, lines, runs.frequent_among(lines), id_col, text_col
    )


def _hash_columns(names: tuple[str, str], *values: Column) -> list[Column]:
    return [
        F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(names)
    ]


def _explode_hashed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per non-blank line, with its document hash, line hash, zero-based ``place`` and ``is_first``."""

    def hash_line(key: Column, pos: Column) -> Column:
        return F.when(
            key != "",
            F.struct(*_hash_columns(LINE_HASH_COLUMNS, key), pos.alias("place")),
        )

    def flag_first_occurrences(sorted_lines: Column) -> Column:
        def flag_line(line: Column, index: Column) -> Column:
            previous = F.get(sorted_lines, index - 1)
            is_duplicate = previous["high"].eqNullSafe(line["high"]) & previous[
                "low"
            ].eqNullSafe(line["low"])
            return line.withField("is_first", ~is_duplicate)

        return F.transform(sorted_lines, flag_line)

    text = text_or_empty(text_col)
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    keys = F.transform(
        F.split(lowercased, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    lines = let(
        F.sort_array(F.array_compact(F.transform(keys, hash_line))),
        flag_first_occurrences,
    )
    hashed_docs = docs.select(
        *_hash_columns(_ROW_HASH_COLS, column(id_col), text), lines.alias("lines")
    )
    return hashed_docs.select(*_ROW_HASH_COLS, F.inline_outer("lines")).filter(
        "place IS NOT NULL"
    )


def _remove_frequent_lines(
    docs: DataFrame,
    lines: DataFrame,
    frequent_hashes: DataFrame,
    id_col: str,
    text_col: str,
) -> DataFrame:
    join_keys = tuple(f"_{uuid.uuid4().hex}" for _ in _ROW_HASH_COLS)
    drop_positions_col = f"_{uuid.uuid4().hex}"
    frequent_lines = salted_join(
        lines.drop("is_first"),
        frequent_hashes,
        LINE_HASH_COLUMNS,
        salt_by=_ROW_HASH_COLS[0],
    )
    # The row hash includes the text, so each set is bounded by that text's line count, regardless of duplicate rows.
    drop_positions = (
        frequent_lines.groupBy(*_ROW_HASH_COLS)
        .agg(F.collect_set("place"))
        .toDF(*join_keys, drop_positions_col)
    )

    def filter_lines(all_lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), drop_positions_col
        )
        retained_lines = F.coalesce(
            F.transform(retained_positions, lambda pos: all_lines[pos]), all_lines
        )
        return F.struct(
            F.array_join(retained_lines, "\n").alias(text_col),
            F.size(all_lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(drop_positions_col), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    text = text_or_empty(text_col)
    keyed_docs = docs.select("*", *_hash_columns(join_keys, column(id_col), text))
    joined = null_safe_join(keyed_docs, drop_positions.hint("merge"), join_keys, "left")
    return with_struct_fields(joined, let(F.split(text, "\n"), filter_lines)).drop(
        *join_keys, drop_positions_col
    )
