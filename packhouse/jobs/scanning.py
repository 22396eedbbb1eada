"""Load landed files into a stored table of records. Each file is opened and profiled only once."""

from pyspark.sql import SparkSession

from packhouse.distributed.checkpoints import checkpoint
from packhouse.jobs import intake, landing
from packhouse.operators import downloads, sheets
from packhouse.sources.stored_table import StoredTable


def files_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of scanned files, with each file's status and, if readable, its header and row count."""
    schema = "export_id bigint, round_id bigint, status string, columns array<string>, n_rows bigint"
    return StoredTable(spark, f"{output}/scanned_files", schema, bucket_by="export_id")


def records_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of records from all readable files, stored as cleaned cells. Row 0 is the header."""
    schema = "export_id bigint, row_no bigint, cells array<string>"
    return StoredTable(
        spark,
        f"{output}/scanned_records",
        schema,
        key=["export_id"],
        bucket_by="export_id",
    )


def columns_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of column names and inferred types, with one row per profiled file."""
    schema = "export_id bigint, described array<struct<col_no int, column_name string, guessed_type string>>"
    return StoredTable(
        spark, f"{output}/scanned_columns", schema, bucket_by="export_id"
    )


def scan_new_files(spark: SparkSession, output: str) -> None:
    """Load records from the manifest's unscanned files, regardless of their headers, and quarantine unreadable files.

    Files are marked as scanned last. After a failure they are rescanned, and their records replace any stored earlier.
    """
    scanned = files_table(spark, output)
    unscanned = (
        landing.manifest_table(spark, output)
        .read()
        .join(scanned.read(), "export_id", "left_anti")
    )
    files = landing.open_downloads(unscanned, output)
    results = downloads.validate_files(files)
    if not results.isEmpty():
        intake.quarantine_unreadable(results, output)
        records_table(spark, output).write(
            downloads.scan_records(files, downloads.accepted(results))
        )
        scanned.write(results)


def profile_new_files(spark: SparkSession, output: str) -> None:
    """Profile the columns of scanned files that have no profile yet, reading only those files' records."""
    profiles = columns_table(spark, output)
    readable = downloads.accepted(files_table(spark, output).read())
    unprofiled = checkpoint(readable.join(profiles.read(), "export_id", "left_anti"))
    if not unprofiled.isEmpty():
        records = records_table(spark, output).read_matching(
            unprofiled.select("export_id")
        )
        profiles.write(sheets.describe_columns(records, unprofiled))
