"""Ingest CSV downloads: validate them, select one per round and parse it into responses.

Validation reads each file once and produces a small result row per download. Selection uses only those
results, and only the selected files are split into cells.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import (
    null_safe_join,
    broadcast_if_small,
    fits_broadcast_threshold,
)
from packhouse.form import (
    FIXED_FIELDS,
    IDENTITY_HEADERS,
    LAYOUT_HEADERS,
    DEFAULT_SETTINGS,
    Settings,
)
from packhouse.functions import csv_text

ACCEPTED = "accepted"

# Sort key that orders snapshots from oldest to newest, regardless of arrival order.
SNAPSHOT_ORDER = ("downloaded_at", "export_id")

_CELLS_PER_TASK = 5_000_000


def validate_files(exports: DataFrame) -> DataFrame:
    """Validate each download's CSV text only and checkpoint the result: ``malformed``, ``empty`` or ``accepted``.

    Accepted downloads have their header record in ``columns`` and their data row count in
    ``n_rows``. Rejected downloads keep their ``csv_text``.
    """
    return _build_validation_results(
        _parse_file_structure(exports), F.col("problem"), F.lit(None).cast("string")
    )


def validate_exports(
    exports: DataFrame,
    rounds: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    loosely: bool = False,
) -> DataFrame:
    """Run the `validate_files` checks and also validate the round and each required ``header``.

    If ``loosely`` is set, header matching ignores case and tolerates corrupted accents, as in ``ENDERE??O``.
    If ``rounds`` is too large to broadcast, the CSV text is replaced by its hash for the join and re-read
    only for rejected downloads.
    """
    required_headers = F.array_compact(_fixed_headers())
    header_errors = {
        "missing": F.get(F.array_except(required_headers, "columns"), 0),
        "repeated": F.get(
            F.filter(
                required_headers, lambda header: _count_header_occurrences(header) > 1
            ),
            0,
        ),
    }
    error = F.coalesce(
        F.when(F.isnull("layout"), "unknown_round"),
        "problem",
        *(
            F.when(F.isnotnull(error_type), f"{error_type}_header")
            for error_type in header_errors
        ),
    )
    files = _parse_file_structure(exports)
    round_metadata = rounds.select("round_id", "layout", "file_name")
    if can_broadcast := fits_broadcast_threshold(round_metadata):
        files = null_safe_join(files, F.broadcast(round_metadata), ["round_id"], "left")
    else:
        files = null_safe_join(
            files.withColumn("csv_text", F.xxhash64("csv_text")),
            round_metadata,
            ["round_id"],
            "left",
        )
    if settings.header_spellings:
        files = files.withColumn(
            "columns", _normalize_header_spellings(settings, required_headers)
        )
    if loosely:
        files = files.withColumn("columns", _repair_required_headers(required_headers))
    header = F.when(F.isnotnull("layout"), F.coalesce(*header_errors))
    validation_results = _build_validation_results(
        files.withColumns(header_errors), error, header, "layout", "file_name"
    )
    return (
        validation_results
        if can_broadcast
        else _restore_rejected_texts(validation_results, exports)
    )


def accepted(validation_results: DataFrame) -> DataFrame:
    """Return the downloads that passed validation."""
    return validation_results.filter(F.col("status") == ACCEPTED).drop(
        "status", "header", "csv_text"
    )


def filter_rejected(validation_results: DataFrame) -> DataFrame:
    """Return the downloads that failed validation."""
    return validation_results.filter(F.col("status") != ACCEPTED)


def get_latest_accepted(validation_results: DataFrame) -> DataFrame:
    """Return the latest accepted download for each round, with its item ``headers``."""
    latest = F.max_by(F.struct("*"), F.struct(*SNAPSHOT_ORDER)).alias("download")
    return with_item_headers(
        accepted(validation_results)
        .groupBy("round_id")
        .agg(latest)
        .select("download.*")
    )


def materialize_latest_downloads(validation_results: DataFrame) -> DataFrame:
    """Checkpoint the result of `get_latest_accepted`."""
    return checkpoint(get_latest_accepted(validation_results))


def with_item_headers(downloads: DataFrame) -> DataFrame:
    """Add item ``headers`` to accepted downloads, aligned with the ``answers`` from `bind_identity`."""
    return (
        _with_field_positions(downloads)
        .withColumn("headers", _item_cells("columns"))
        .drop("positions")
    )


def filter_newer_downloads(downloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep downloads that are newer than their round's stored snapshot, or whose round has none."""
    stored_versions = stored.select(
        "round_id", F.struct(*SNAPSHOT_ORDER).alias("_stored")
    )
    is_newer = F.isnull("_stored") | (F.struct(*SNAPSHOT_ORDER) > F.col("_stored"))
    return (
        null_safe_join(downloads, stored_versions, ["round_id"], "left")
        .filter(is_newer)
        .drop("_stored")
    )


def filter_by_export_ids(exports: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep downloads whose ``export_id`` is in the materialized DataFrame ``ids``.

    The range filter on the ids lets the scan skip older files.
    """
    ids = ids.select("export_id")
    min_id, max_id = ids.agg(F.min("export_id"), F.max("export_id")).first()
    in_range = exports.filter(F.col("export_id").between(F.lit(min_id), F.lit(max_id)))
    return in_range.join(broadcast_if_small(ids), "export_id", "left_semi")


def scan_records(
    exports: DataFrame, downloads: DataFrame, *extra_columns: str
) -> DataFrame:
    """Parse the records of the given accepted downloads into ``cells``, with the header as row 0.

    A single shuffle deduplicates repeated downloads and distributes their records across the cluster,
    so the largest file does not cause a straggler task during the expensive cell splitting.
    """
    records = _split_records(
        _join_texts_with_metadata(exports, downloads, *extra_columns)
    )
    repartitioned = records.repartition(
        _estimate_task_count(downloads), "export_id", "row_no"
    )
    return _split_cells(repartitioned.distinct()).select(
        "export_id", "row_no", "cells", *extra_columns
    )


def bind_identity(exports: DataFrame, downloads: DataFrame) -> DataFrame:
    """Parse accepted downloads into submissions, with fixed fields mapped by header and other cells as ``answers``."""
    return _extract_submissions(
        scan_records(exports, _with_field_positions(downloads), "round_id", "positions")
    )


def unpivot_downloads(exports: DataFrame, latest_downloads: DataFrame) -> DataFrame:
    """Unpivot one download per round into one row per submission and named item, range-partitioned by round.

    The compact CSV text is shuffled once and unpivoted within each partition. A task gets at most one file per round.
    """
    texts = _join_texts_with_metadata(exports, latest_downloads, "round_id")
    # Headers are too large to broadcast and a join would shuffle all CSV text, so union and co-locate them by round.
    header_metadata = _with_field_positions(latest_downloads).select(
        "round_id", "positions", "headers"
    )
    combined = texts.unionByName(
        header_metadata, allowMissingColumns=True
    ).repartitionByRange(_estimate_task_count(latest_downloads), "round_id")
    first_non_nulls = (
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.drop("round_id").columns
    )
    files = combined.groupBy("round_id").agg(*first_non_nulls)
    submissions = _extract_submissions(_split_cells(_split_records(files)), "headers")
    return (
        submissions.select("*", F.posexplode("headers").alias("index", "header"))
        .filter("header IS NOT NULL")
        .withColumns({"item_no": F.col("index") + 1, "resp": F.get("answers", "index")})
        .drop("headers", "answers", "index")
    )


def parse_responses(exports: DataFrame, latest_downloads: DataFrame) -> DataFrame:
    """Parse the submissions of one download per round, using row numbers as response ids."""
    return bind_identity(exports, latest_downloads).withColumnRenamed(
        "row_no", "response_id"
    )


def _estimate_task_count(downloads: DataFrame) -> int:
    """Estimate the task count from the number of cells, rounded up to a multiple of the core count.

    Spark cannot infer the number of cells from the size of the CSV text.
    """
    n_cells = downloads.agg(F.sum(F.col("n_rows") * F.size("columns"))).first()[0] or 1
    n_cores = downloads.sparkSession.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_cells / _CELLS_PER_TASK / n_cores)


def _join_texts_with_metadata(
    exports: DataFrame, downloads: DataFrame, *extra_columns: str
) -> DataFrame:
    metadata = downloads.select(
        "export_id", F.size("columns").alias("width"), *extra_columns
    )
    return exports.select("export_id", "csv_text").join(
        broadcast_if_small(metadata), "export_id"
    )


def _split_records(files: DataFrame) -> DataFrame:
    records = F.posexplode(csv_text.split_records("text")).alias("row_no", "record")
    return _with_text(files).select(*files.drop("csv_text").columns, records)


def _split_cells(records: DataFrame) -> DataFrame:
    cells = csv_text.pad_or_truncate(csv_text.split_cells("record"), "width")
    return records.withColumns(
        {"row_no": F.col("row_no").cast("bigint"), "cells": cells}
    )


def _extract_submissions(records: DataFrame, *extra_columns: str) -> DataFrame:
    fields = [
        F.expr(f"get(cells, positions[{index}]) AS {name}")
        for index, name in enumerate(FIXED_FIELDS)
    ]
    answers = _item_cells("cells").alias("answers")
    return records.filter("row_no > 0").select(
        "export_id", "row_no", "round_id", *fields, answers, *extra_columns
    )


def _with_text(exports: DataFrame) -> DataFrame:
    return exports.withColumn(
        "text", csv_text.strip_bom(F.coalesce("csv_text", F.lit("")))
    )


def _parse_file_structure(exports: DataFrame) -> DataFrame:
    """Add each file's ``columns`` and ``n_rows``, or the ``problem`` that prevents parsing it."""
    n_records = F.array_size("records")
    return (
        _with_text(exports)
        .withColumn(
            "records",
            F.when(csv_text.is_well_formed("text"), csv_text.split_records("text")),
        )
        .select(
            *exports.columns,
            F.when(n_records.isNull(), "malformed")
            .when(n_records == 0, "empty")
            .alias("problem"),
            csv_text.split_cells(F.get("records", 0)).alias("columns"),
            (n_records - 1).cast("bigint").alias("n_rows"),
        )
    )


def _build_validation_results(
    files: DataFrame, error: Column, header: Column, *extra_columns: str
) -> DataFrame:
    validation_results = files.select(
        "round_id",
        *SNAPSHOT_ORDER,
        *extra_columns,
        "columns",
        F.coalesce(error, F.lit(ACCEPTED)).alias("status"),
        header.alias("header"),
        F.when(error.isNull(), F.col("n_rows")).alias("n_rows"),
        F.when(error.isNotNull(), F.col("csv_text")).alias("csv_text"),
    )
    return checkpoint(validation_results.distinct())


def _restore_rejected_texts(
    validation_results: DataFrame, exports: DataFrame
) -> DataFrame:
    """Replace the hash in ``csv_text`` with the original text for rejected rows of checkpointed validation results."""
    join_key = ["export_id", "_hash"]
    validation_results = validation_results.withColumnRenamed("csv_text", "_hash")
    texts = exports.select(
        "export_id", F.xxhash64("csv_text").alias("_hash"), "csv_text"
    )
    rejected_texts = null_safe_join(
        texts,
        broadcast_if_small(filter_rejected(validation_results).select(*join_key)),
        join_key,
        "left_semi",
    ).distinct()
    rejected = checkpoint(
        null_safe_join(
            filter_rejected(validation_results),
            rejected_texts.hint("merge"),
            join_key,
            "left",
        )
    )
    return (
        validation_results.filter(F.col("status") == ACCEPTED)
        .unionByName(rejected, allowMissingColumns=True)
        .drop("_hash")
    )


def _fixed_headers() -> Column:
    """Return the header of each fixed field, or null for fields that are not in the row's layout."""
    optional_headers = [
        F.when(F.col("layout") == layout, header)
        for layout, header in LAYOUT_HEADERS.values()
    ]
    return F.array(*map(F.lit, IDENTITY_HEADERS.values()), *optional_headers)


def _normalize_header_spellings(settings: Settings, required: Column) -> Column:
    """Return the header record with hub-specific spellings of required headers mapped to their canonical form."""
    canonical = F.create_map(
        *(F.lit(text) for pair in settings.header_spellings.items() for text in pair)
    )

    def normalize_spelling(header: Column) -> Column:
        return F.when(
            F.array_contains(required, canonical[header]), canonical[header]
        ).otherwise(header)

    return F.transform("columns", normalize_spelling)


def _repair_required_headers(required: Column) -> Column:
    """Restore required headers in the header record, ignoring case, ``?`` and non-ASCII characters when matching."""

    def to_match_key(header: Column) -> Column:
        return F.lower(F.regexp_replace(header, r"[?\P{ASCII}]", ""))

    canonical = F.map_from_arrays(F.transform(required, to_match_key), required)
    return F.transform(
        "columns", lambda header: F.coalesce(canonical[to_match_key(header)], header)
    )


def _count_header_occurrences(header: Column) -> Column:
    return F.size("columns") - F.size(F.array_remove("columns", header))


def _with_field_positions(downloads: DataFrame) -> DataFrame:
    """Add ``positions``: the 0-based column index of each fixed field, or -1 if it is not in the layout."""

    def find_position(header: Column) -> Column:
        return F.coalesce(F.array_position("columns", header), F.lit(0)).cast("int") - 1

    return downloads.withColumn(
        "positions", F.transform(_fixed_headers(), find_position)
    )


def _item_cells(cells: str) -> Column:
    """Return all cells except the fixed fields. Slicing around them is much cheaper than filtering cell by cell."""
    fixed_positions = (
        f"sort_array(positions)[{index}]" for index in range(len(FIXED_FIELDS))
    )
    bounds = pairwise(["-1", *fixed_positions, f"size({cells})"])
    return F.concat(
        *(
            F.expr(f"slice({cells}, {low} + 2, greatest({high} - {low} - 1, 0))")
            for low, high in bounds
        )
    )
