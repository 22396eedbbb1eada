"""Change data capture for sheets: diff successive downloads and merge the changes into a responses table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.form import FIXED_FIELDS
from packhouse.operators import downloads
from packhouse.operators.downloads import SNAPSHOT_ORDER
from packhouse.sources.stored_table import StoredTable
from packhouse.sources.tables import EXPORTS_SCHEMA, string_columns_ddl

# Sheets have no row IDs, so rows are keyed by timestamp and name, with an occurrence number to break ties.
_ROW_KEY = ("round_id", "ts", "nome", "occurrence")
_CONTENT = (*(field for field in FIXED_FIELDS if field not in _ROW_KEY), "answers")


def responses_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of each round's submissions as of its latest merged download."""
    schema = f"round_id bigint, row_no bigint, occurrence int, {string_columns_ddl(FIXED_FIELDS)}, answers array<string>"
    return StoredTable(
        spark, f"{output}/merged_responses", schema, key=_ROW_KEY, bucket_by="round_id"
    )


def changes_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the change log table of rows inserted, updated or deleted by each merged download."""
    schema = """round_id bigint, export_id bigint, change string, old_row_no bigint, new_row_no bigint,
        ts string, nome string"""
    return StoredTable(
        spark,
        f"{output}/response_changes",
        schema,
        key=["export_id"],
        bucket_by="export_id",
    )


def merge_downloads(exports: DataFrame, rounds: DataFrame, output: str) -> None:
    """Incrementally merge new accepted downloads in snapshot order.

    A late-arriving download is diffed against its predecessor, and its successor is diffed again, so the
    change log matches that of a single run. Merged downloads are retained for this purpose and are
    committed last, so a rerun after an interruption detects and writes the same changes.
    """
    spark = exports.sparkSession
    merged_table = StoredTable(
        spark, f"{output}/merged_downloads", EXPORTS_SCHEMA, bucket_by="round_id"
    )
    merged = merged_table.read()
    new_exports = exports.join(merged.select("export_id"), "export_id", "left_anti")
    exports = new_exports.unionByName(
        merged.join(new_exports.select("round_id").distinct(), "round_id", "left_semi")
    )
    history = downloads.accepted(downloads.validate_exports(exports, rounds))
    snapshot_pairs = checkpoint(_select_downloads_to_diff(history, merged))

    ids_to_diff = snapshot_pairs.select(
        F.explode(F.array("export_id", "previous_id")).alias("export_id")
    )
    submissions = downloads.bind_identity(
        exports, history.join(ids_to_diff, "export_id", "left_semi")
    )
    diffs = checkpoint(_diff_snapshots(submissions, snapshot_pairs))
    changes_table(spark, output).write(
        diffs.filter("change IS NOT NULL"), clear=snapshot_pairs
    )

    diffs_to_apply = diffs.join(
        snapshot_pairs.filter("advances"), "export_id", "left_semi"
    )
    latest_row = F.max_by(
        F.struct(F.col("new_row_no").alias("row_no"), "new.*"),
        F.struct(*SNAPSHOT_ORDER),
    )
    latest = (
        diffs_to_apply.groupBy(*_ROW_KEY)
        .agg(latest_row.alias("row"))
        .select(*_ROW_KEY, "row.*")
    )
    responses_table(spark, output).write(
        latest.filter("row_no IS NOT NULL"), clear=latest.filter("row_no IS NULL")
    )
    merged_table.write(new_exports.join(history, "export_id", "left_semi").distinct())


def _select_downloads_to_diff(history: DataFrame, merged: DataFrame) -> DataFrame:
    """Select new downloads and their immediate successors. ``advances`` flags new ones with no later merged download.

    The window processes one row of three numbers per download, never the downloads' records.
    """
    round_window = Window.partitionBy("round_id").orderBy(*SNAPSHOT_ORDER)
    is_new = F.isnull("was_merged")
    flagged = history.join(
        merged.select("export_id", F.lit(True).alias("was_merged")), "export_id", "left"
    )
    return flagged.select(
        "round_id",
        *SNAPSHOT_ORDER,
        F.lag("export_id").over(round_window).alias("previous_id"),
        F.bool_or(is_new).over(round_window.rowsBetween(-1, 0)).alias("is_due"),
        F.bool_and(is_new)
        .over(round_window.rowsBetween(0, Window.unboundedFollowing))
        .alias("advances"),
    ).filter("is_due")


def _diff_snapshots(submissions: DataFrame, snapshot_pairs: DataFrame) -> DataFrame:
    """Join each snapshot to its predecessor on the row key and return the rows that differ.

    A row that has only moved is returned with a null ``change``, since its stored position must be updated.
    Each window partition is bounded by the size of a single source file.
    """
    occurrence = F.row_number().over(
        Window.partitionBy("export_id", "ts", "nome").orderBy("row_no")
    )
    keyed_rows = checkpoint(
        submissions.select(
            F.col("export_id").alias("source_id"),
            "ts",
            "nome",
            occurrence.alias("occurrence"),
            "row_no",
            F.struct(*_CONTENT).alias("content"),
        )
    )

    def build_join_side(side: str, id_column: str) -> DataFrame:
        snapshots = snapshot_pairs.select(
            "round_id", *SNAPSHOT_ORDER, F.col(id_column).alias("source_id")
        )
        return null_safe_join(keyed_rows, snapshots, ["source_id"]).select(
            F.struct(*SNAPSHOT_ORDER, *_ROW_KEY).alias("pair"),
            F.col("row_no").alias(f"{side}_row_no"),
            F.col("content").alias(side),
        )

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(F.col("old") != F.col("new"), "update")
    )
    return (
        build_join_side("old", "previous_id")
        .join(build_join_side("new", "export_id"), "pair", "full")
        .select(
            "pair.*", change_type.alias("change"), "old_row_no", "new_row_no", "new"
        )
        .filter("change IS NOT NULL OR old_row_no != new_row_no")
    )
