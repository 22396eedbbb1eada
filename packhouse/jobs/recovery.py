"""Recover orders from downloads that were rejected for invalid identity headers or malformed quoting.

A rejected download is never billed, so a customer who appears only in that download gets no slip. The readable records
are stored separately from the snapshots for manual follow-up. Cells are cleaned as usual, but never repaired.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.distributed.joins import null_safe_join
from packhouse.form import FIXED_FIELDS, DEFAULT_SETTINGS, Settings
from packhouse.functions.csv_text import intact_records
from packhouse.jobs import intake
from packhouse.operators import downloads
from packhouse.sources.stored_table import StoredTable
from packhouse.sources.tables import string_columns_ddl

RECOVERABLE_STATUSES = ("malformed", "missing_header")

# Sheets have no row IDs, so these columns form a submission's natural key.
_SUBMISSION_KEY = ("round_id", "ts", "nome")


def orders_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of recovered submissions and their item ``headers``. ``missed`` flags those with no slip."""
    schema = f"""export_id bigint, row_no bigint, round_id bigint, {string_columns_ddl(FIXED_FIELDS)},
        answers array<string>, missed boolean, headers array<string>"""
    return StoredTable(spark, f"{output}/recovered_orders", schema, key=["export_id"])


def unrecovered_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of rejected downloads from which no submission was recovered.

    ``status`` is the original rejection reason, and ``obstacle`` is the reason recovery failed.
    """
    schema = "export_id bigint, round_id bigint, status string, obstacle string, header string"
    return StoredTable(
        spark, f"{output}/unrecovered_downloads", schema, key=["export_id"]
    )


def recover_orders(
    exports: DataFrame,
    rounds: DataFrame,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Parse downloads in `RECOVERABLE_STATUSES` up to the first malformed record, matching identity headers leniently.

    Pass all of a round's downloads together. Rerunning replaces their stored results, so an order is no longer
    flagged as missed once it appears in a valid download.
    """
    spark = exports.sparkSession
    results = intake.validate_and_quarantine(exports, rounds, output, settings)
    rejected = downloads.filter_rejected(results)
    recoverable = rejected.filter(F.col("status").isin(*RECOVERABLE_STATUSES)).select(
        "export_id",
        "round_id",
        "downloaded_at",
        intact_records("csv_text").alias("csv_text"),
    )
    retry_results = downloads.validate_exports(
        recoverable, rounds, settings, loosely=True
    )
    readable = downloads.accepted(retry_results).filter("n_rows > 0")

    latest = downloads.materialize_latest_downloads(
        results.join(readable.select("round_id"), "round_id", "left_semi")
    )
    billed = (
        downloads.bind_identity(exports, latest)
        .select(*_SUBMISSION_KEY, F.lit(False).alias("missed"))
        .distinct()
    )
    recovered = null_safe_join(
        downloads.bind_identity(recoverable, readable), billed, _SUBMISSION_KEY, "left"
    ).fillna({"missed": True})
    headers = downloads.with_item_headers(readable).select("export_id", "headers")

    reason = F.when(F.col("status") == downloads.ACCEPTED, "no_submission").otherwise(
        F.col("status")
    )
    retry_errors = retry_results.select(
        "export_id", F.struct(reason.alias("obstacle"), "header").alias("left")
    )
    final_error = F.coalesce(
        "left", F.struct(F.col("status").alias("obstacle"), "header")
    ).alias("left")
    unrecovered = rejected.join(readable, "export_id", "left_anti").join(
        retry_errors, "export_id", "left"
    )
    unrecovered = unrecovered.select(
        "export_id", "round_id", "status", final_error
    ).select("*", "left.*")

    for table, df in (
        (
            orders_table(spark, output),
            null_safe_join(recovered, headers, ["export_id"]),
        ),
        (unrecovered_table(spark, output), unrecovered),
    ):
        stale_ids = (
            table.read()
            .select("export_id")
            .join(results, "export_id", "left_semi")
            .distinct()
        )
        table.write(df, clear=stale_ids)
