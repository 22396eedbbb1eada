"""Land each download as a file and register it in a manifest that all downstream jobs use to locate it.

A run writes ``<output>/landed/version=<n>/load=run/export_id=<id>/part-*`` and verifies those files before adding them
to ``<output>/manifest``. No other directory is listed, and only the IDs of previously landed downloads are read.
Files orphaned by an interrupted run are not in the manifest and are never read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.operators.downloads import filter_by_export_ids
from packhouse.sources import whole_files
from packhouse.sources.folders import VersionedFolder
from packhouse.sources.stored_table import StoredTable

_METADATA_COLUMNS = ("export_id", "round_id", "downloaded_at")


def manifest_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the manifest table, with one row per landed download.

    Each row holds the size, checksum and ``path`` relative to the output directory. These are null if the text is null.
    """
    schema = """export_id bigint, round_id bigint, downloaded_at timestamp_ntz, landed_in_run int, n_bytes bigint,
        sha256 string, path string"""
    return StoredTable(spark, f"{output}/manifest", schema, bucket_by="export_id")


def land(exports: DataFrame, output: str, run_no: int | None = None) -> None:
    """Deduplicate and land the downloads missing from the manifest, without validating them.

    ``run_no`` defaults to the last run number plus one.
    """
    manifest = manifest_table(exports.sparkSession, output)
    last_run_no = 0
    if manifest.exists():
        landed = manifest.read()
        exports = filter_by_export_ids(
            exports,
            checkpoint(
                exports.select("export_id").join(landed, "export_id", "left_anti")
            ),
        )
        if run_no is None:
            last_run_no = landed.agg(F.max("landed_in_run")).first()[0] or 0
    for batch in whole_files.split_into_file_batches(
        exports.dropDuplicates(["export_id"]), "export_id"
    ):
        entries = _build_manifest_entries(batch, _write_files(batch, output))
        manifest.write(
            entries.withColumn(
                "landed_in_run", F.lit(last_run_no + 1 if run_no is None else run_no)
            )
        )


def open_downloads(entries: DataFrame, output: str) -> DataFrame:
    """Read the downloads for the given manifest entries. A checksum mismatch raises an error on evaluation."""
    files = whole_files.read_files(entries, output, "export_id")
    checksum_error = F.raise_error(
        F.concat(F.lit(f"a landed file has changed: {output}/"), "path")
    )
    text = F.when(_is_intact(), F.col("content").cast("string")).otherwise(
        checksum_error
    )
    return files.select(*_METADATA_COLUMNS, text.alias("csv_text"))


def remove_damaged_entries(spark: SparkSession, output: str) -> int:
    """Verify all checksums, remove missing or modified files from the manifest, and return the number removed.

    The next run that receives those downloads lands them again.
    """
    manifest = manifest_table(spark, output)
    entries = manifest.read()
    files = whole_files.read_files(entries, output, "export_id", skip_lost=True)
    intact = checkpoint(files.filter(_is_intact()).drop("content"))
    n_damaged = entries.count() - intact.count()
    if n_damaged:
        manifest.rewrite(intact)
    return n_damaged


def _is_intact() -> Column:
    return F.sha2("content", 256).eqNullSafe(F.col("sha256"))


def _write_files(batch: DataFrame, output: str) -> DataFrame:
    """Write the batch to a new directory and return each file's ``export_id``, ``path`` and ``length``.

    Spark appends a newline to every value, so a download's trailing newline is stripped first to keep the file
    identical to the download. A download with no trailing newline gains one extra byte, which is truncated on read.
    """
    spark = batch.sparkSession
    version_path = VersionedFolder(spark, f"{output}/landed").next_path()
    data = F.col("csv_text").cast("binary")
    text = F.substring(
        data, 1, F.length(data) - F.col("csv_text").endswith("\n").cast("int")
    ).cast("string")
    batch.filter("csv_text IS NOT NULL").select("export_id", text).write.partitionBy(
        "export_id"
    ).text(version_path, "none")

    reader = whole_files.build_small_files_session(spark).read.format("binaryFile")
    written = reader.option("recursiveFileLookup", True).load(version_path)
    path = F.concat(
        F.lit(f"{version_path.removeprefix(f'{output}/')}/"),
        F.substring_index("path", "/", -2),
    )
    export_id = F.regexp_extract("path", r"/export_id=(-?\d+)/[^/]+\z", 1).cast(
        "bigint"
    )
    return written.select(export_id.alias("export_id"), path.alias("path"), "length")


def _build_manifest_entries(batch: DataFrame, files: DataFrame) -> DataFrame:
    """Build the manifest entries for the batch. Evaluating them fails if a file is missing or truncated."""
    size = F.octet_length("csv_text")
    is_complete = size.isNull() | (F.col("length") >= size)
    incomplete_error = F.raise_error(
        F.concat(F.lit("no whole file was written for download "), "export_id")
    )
    return batch.join(F.broadcast(files), "export_id", "left").select(
        *_METADATA_COLUMNS,
        size.alias("n_bytes"),
        F.sha2("csv_text", 256).alias("sha256"),
        F.when(is_complete, F.col("path")).otherwise(incomplete_error).alias("path"),
    )
