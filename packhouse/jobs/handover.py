"""Export the selected sheets' reports for packers as single CSV files, along with a list of repeat submitters.

A run writes ``<output>/handover/version=<n>/load=run/round_id=<id>/report=<report>/<file name>`` and then updates the
selected rounds' index entries to point there. Each file is written by one task and holds data from at most one
download. On a local or mounted file system, the task also sets the file name. On other file systems Spark generates
the names, so each file is renamed afterwards, in addition to the rename Spark already performs on commit.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse import form
from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.ordering import POSITION_COL
from packhouse.functions.csv_text import join_cells
from packhouse.functions.formatting import fill_missing, report_target_name
from packhouse.jobs import intake, publishing
from packhouse.operators import downloads
from packhouse.operators.totals import audit_submissions
from packhouse.order_book import Forms, OrderBook
from packhouse.sources.csv_files import NO_SIDE_FILES
from packhouse.sources.folders import (
    VersionedFolder,
    supports_non_ascii_paths,
    get_local_path,
    mark_complete,
    name_part_file,
)
from packhouse.sources.local_files import write_lines
from packhouse.sources.stored_table import StoredTable
from packhouse.sources.whole_files import split_into_file_batches, read_files

_FILE_KEY = ("round_id", "report")
_MAX_CONCURRENT_RENAMES = 16
_REPEAT_COLUMNS = ("nome", "qt_dist_ts")


def files_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the index of each exported round's current files, with ``path`` relative to the output directory."""
    schema = """round_id bigint, report string, title string, file_name string, n_records bigint, n_bytes bigint,
        path string"""
    return StoredTable(spark, f"{output}/handover_index", schema, key=["round_id"])


def export_round_files(
    exports: DataFrame, forms: Forms, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write four files for each form with a valid download. Return the file entries and the repeat submitters."""
    spark = exports.sparkSession
    latest = downloads.materialize_latest_downloads(
        intake.validate_and_quarantine(exports, forms.rounds, output, forms.settings)
    )
    book = OrderBook.from_downloads(exports, latest, forms.baskets, forms.settings)
    titles = forms.rounds.select("round_id", "title")
    repeats = (
        audit_submissions(book.responses)
        .filter("qt_dist_ts > 1")
        .join(titles, "round_id")
    )
    records = checkpoint(
        _report_lines(book).unionByName(
            _repeat_lines(repeats, latest), allowMissingColumns=True
        )
    )

    version_path = VersionedFolder(spark, f"{output}/handover").next_path()
    files = checkpoint(
        _build_file_entries(
            latest.join(titles, "round_id"), records, output, version_path
        )
    )
    if root := get_local_path(spark, output):
        _write_in_place(records, files, root)
        mark_complete(spark, version_path)
    else:
        _write_and_rename(records, files, output, version_path)
    files_table(spark, output).write(files)
    return files, repeats.select("round_id", "title", *_REPEAT_COLUMNS)


def with_csv_text(files: DataFrame, output: str) -> DataFrame:
    """Add a ``csv_text`` column with the file contents to entries from `files_table`."""
    return (
        read_files(files, output, "path")
        .withColumn("csv_text", F.col("content").cast("string"))
        .drop("content")
    )


def find_missing_titles(files: DataFrame, titles: Sequence[str]) -> list[str]:
    """Return the requested titles that were not exported because they have no valid download."""
    exported = {
        row.title
        for row in files.filter(F.col("title").isin(*titles))
        .select("title")
        .distinct()
        .collect()
    }
    return [title for title in titles if title not in exported]


def find_file(spark: SparkSession, output: str, round_id: int, file_name: str) -> str:
    """Return the path of the current file for the given round and file name."""
    files = files_table(spark, output).read()
    entry = files.filter(
        (F.col("round_id") == round_id) & (F.col("file_name") == file_name)
    ).first()
    if entry is None:
        raise FileNotFoundError(
            f"{output} has no file {file_name!r} for round {round_id}"
        )
    return f"{output}/{entry.path}"


def _build_file_entries(
    rounds: DataFrame, records: DataFrame, output: str, version_path: str
) -> DataFrame:
    target = report_target_name("file_name", "report")
    extension = F.lit(".csv")
    file_stem = publishing.disk_label(
        target, keep_accents=supports_non_ascii_paths(rounds.sparkSession, output)
    )
    relative_dir = F.lit(version_path.removeprefix(f"{output}/"))
    path = F.format_string(
        "%s/round_id=%d/report=%s/%s.csv", relative_dir, *_FILE_KEY, file_stem
    )
    sizes = records.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("n_records"),
        F.sum(F.octet_length("text") + 1).alias("n_bytes"),
    )
    return (
        rounds.withColumn(
            "report", F.explode(F.lit([*form.REPORTS, form.REPEATS_REPORT]))
        )
        .select(
            *_FILE_KEY,
            "title",
            F.concat(target, extension).alias("file_name"),
            path.alias("path"),
        )
        .join(sizes, list(_FILE_KEY), "left")
        .fillna({"n_records": 0, "n_bytes": 0})
    )


def _write_in_place(records: DataFrame, files: DataFrame, root: str) -> None:
    """Write files directly. Each file's entry (null position and text) sorts first and supplies its records' path."""
    rows = records.unionByName(
        files.select(*_FILE_KEY, "path"), allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*_FILE_KEY)
        .orderBy(*_line_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_df = rows.withColumn(
        "path", F.first("path").over(window)
    ).sortWithinPartitions(*_FILE_KEY, *_line_order())
    write_lines(sorted_df, ["path"], F.col("text"), lambda path: f"{root}/{path}")


def _write_and_rename(
    records: DataFrame, files: DataFrame, output: str, version_path: str
) -> None:
    sorted_df = records.repartition(*_FILE_KEY).sortWithinPartitions(
        *_FILE_KEY, *_line_order()
    )
    writer = sorted_df.select(*_FILE_KEY, "text").write.options(
        maxRecordsPerFile=0, **NO_SIDE_FILES
    )
    writer.partitionBy(*_FILE_KEY).text(version_path, "none")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for batch in split_into_file_batches(files.select("path"), "path"):
            list(
                pool.map(
                    lambda file: name_part_file(
                        files.sparkSession, f"{output}/{file.path}"
                    ),
                    batch.collect(),
                )
            )


def _line_order() -> list[Column]:
    return [F.asc_nulls_first(POSITION_COL), F.asc_nulls_last("nome")]


def _report_lines(book: OrderBook) -> DataFrame:
    return publishing.report_records(book).select(
        *_FILE_KEY, POSITION_COL, publishing.as_line().alias("text")
    )


def _repeat_lines(repeats: DataFrame, rounds: DataFrame) -> DataFrame:
    """Build each round's repeat-submitter lines: the header at position 0 and the unsorted names at position 1."""
    header_line = join_cells(*map(F.lit, _REPEAT_COLUMNS))
    data_line = join_cells(fill_missing("nome"), F.col("qt_dist_ts").cast("string"))
    headers = rounds.select(
        "round_id",
        F.lit(0).alias(POSITION_COL),
        F.lit(None).alias("nome"),
        header_line.alias("text"),
    )
    lines = headers.union(repeats.select("round_id", F.lit(1), "nome", data_line))
    return lines.withColumn("report", F.lit(form.REPEATS_REPORT))
