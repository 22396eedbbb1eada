"""Ingest downloads: quarantine the rejected ones and stage each round's latest download in long format."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.form import FIXED_FIELDS, DEFAULT_SETTINGS, Settings
from packhouse.operators import downloads
from packhouse.sources.stored_table import StoredTable
from packhouse.sources.tables import string_columns_ddl


def validation_results_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of validation results for all downloads seen, with the layout and header spellings used."""
    schema = """export_id bigint, round_id bigint, downloaded_at timestamp_ntz, layout string, file_name string,
        spellings string, columns array<string>, status string, header string, n_rows bigint, csv_text string"""
    return StoredTable(
        spark, f"{output}/verdicts", schema, key=["export_id"], bucket_by="export_id"
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return the rejected downloads with their CSV text and rejection reason."""
    rejected = downloads.filter_rejected(validation_results_table(spark, output).read())
    return rejected.select("export_id", "round_id", "status", "header", "csv_text")


def staged_cells_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of current snapshots, bucketed by round: one row per submission and item, including blanks."""
    schema = f"""round_id bigint, export_id bigint, row_no bigint, {string_columns_ddl(FIXED_FIELDS)},
        item_no int, header string, resp string"""
    return StoredTable(
        spark, f"{output}/staged_cells", schema, key=["round_id"], bucket_by="round_id"
    )


def read_snapshots(rounds: DataFrame, output: str) -> DataFrame:
    """Return the staged cells for the given rounds, reading only their buckets."""
    return staged_cells_table(rounds.sparkSession, output).read_matching(
        rounds.select("round_id")
    )


def staged_rounds_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table that tracks the source download of each round's snapshot, including snapshots with no cells."""
    schema = "round_id bigint, export_id bigint, downloaded_at timestamp_ntz, n_rows bigint, n_items bigint"
    return StoredTable(spark, f"{output}/staged_rounds", schema, key=["round_id"])


def filter_by_titles(
    exports: DataFrame, rounds: DataFrame, *titles: str
) -> tuple[DataFrame, DataFrame]:
    """Return the downloads and rounds whose sheet title exactly matches one of ``titles``."""
    matching_rounds = rounds.filter(F.col("title").isin(*titles))
    return exports.join(matching_rounds, "round_id", "left_semi"), matching_rounds


def validate_and_quarantine(
    exports: DataFrame,
    rounds: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the downloads, quarantine the rejected ones and return the validation results.

    A download's text is read only if it has no stored result for the same layout and header spellings.
    """
    table = validation_results_table(exports.sparkSession, output)

    def validate_and_store(unvalidated: DataFrame) -> DataFrame:
        results = downloads.validate_exports(unvalidated, rounds, settings)
        table.write(results.withColumn("spellings", _header_spellings_json(settings)))
        return results

    if not table.exists():
        return validate_and_store(exports)
    existing = read_validation_results(exports, rounds, output, settings)
    new_ids = checkpoint(
        exports.select("export_id").subtract(existing.select("export_id"))
    )
    return (
        existing
        if new_ids.isEmpty()
        else existing.unionByName(
            validate_and_store(downloads.filter_by_export_ids(exports, new_ids))
        )
    )


def read_validation_results(
    exports: DataFrame,
    rounds: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the downloads' stored validation results that match their rounds' current layout and header spellings."""
    table = validation_results_table(exports.sparkSession, output)
    forms = rounds.select("round_id", "layout", "file_name")
    keys = null_safe_join(
        exports.select("export_id", "round_id"), forms, ["round_id"], "left"
    )
    return checkpoint(
        table.read_matching(
            keys.withColumn("spellings", _header_spellings_json(settings))
        ).drop("spellings")
    )


def select_candidate_files(
    files: DataFrame,
    rounds: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the files that reports could be built from: new files and each round's latest accepted file."""
    if not validation_results_table(files.sparkSession, output).exists():
        return files
    existing = read_validation_results(files, rounds, output, settings)
    excluded_ids = existing.select("export_id").subtract(
        downloads.get_latest_accepted(existing).select("export_id")
    )
    return files.join(excluded_ids, "export_id", "left_anti")


def quarantine_unreadable(results: DataFrame, output: str) -> None:
    """Quarantine the downloads rejected by `downloads.validate_files`, which does not check rounds or headers."""
    null_cols = dict.fromkeys(("layout", "file_name", "spellings"), F.lit(None))
    validation_results_table(results.sparkSession, output).write(
        downloads.filter_rejected(results).withColumns(null_cols)
    )


def stage_rounds(
    exports: DataFrame, rounds: DataFrame, output: str, title: str | None = None
) -> None:
    """Replace the snapshots of rounds that have a newer valid download, optionally filtered to one title."""
    if title is not None:
        exports, rounds = filter_by_titles(exports, rounds, title)
    results = validate_and_quarantine(exports, rounds, output)
    staged = staged_rounds_table(exports.sparkSession, output).read()
    latest = downloads.materialize_latest_downloads(
        downloads.filter_newer_downloads(results, staged)
    )
    if not latest.isEmpty():
        store_snapshots(exports, latest, output)


def store_snapshots(exports: DataFrame, latest: DataFrame, output: str) -> None:
    """Store the ``latest`` downloads as their rounds' snapshots.

    The cells are written first. If the job fails between the two writes, the rounds still appear stale
    and are staged again.
    """
    spark = latest.sparkSession
    cells = staged_cells_table(spark, output)
    cells.write(
        downloads.unpivot_downloads(exports, latest),
        clear=latest if cells.exists() else None,
        in_order=True,
    )
    staged_rounds_table(spark, output).write(
        latest.withColumn("n_items", F.size(F.array_compact("headers")))
    )


def describe_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per staged round with counts of stored and answered cells."""
    cells = staged_cells_table(spark, output).read()
    counts = cells.groupBy("round_id").agg(
        F.count("*").alias("n_cells"), F.count("resp").alias("n_answered")
    )
    rounds = staged_rounds_table(spark, output).read().drop("downloaded_at")
    return rounds.join(counts, "round_id", "left").fillna(
        {"n_cells": 0, "n_answered": 0}
    )


def _header_spellings_json(settings: Settings) -> Column:
    return F.lit(json.dumps(dict(settings.header_spellings), sort_keys=True))
