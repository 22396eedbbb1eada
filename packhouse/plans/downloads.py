"""Batch jobs for sheet exports, from file ingestion to report publishing."""

import warnings
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse import form
from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.jobs import (
    change_merge,
    consolidation,
    erasure,
    handover,
    intake,
    landing,
    publishing,
    rebilling,
    recovery,
    round_reports,
    scanning,
)
from packhouse.operators import corrections, downloads, sheets
from packhouse.order_book import Forms, OrderBook
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources.tables import Tables

# A Settings instance or the path to a JSON settings file.
SettingsLike = form.Settings | str | None

# Default settings for `rebill_with_settings`.
PROPOSED_SETTINGS = form.Settings(
    header_spellings={"Celular": "CELULAR"},
    basket_prices={
        "cesta_pequena": "74,90",
        "cesta_media": "99,50",
        "cesta_grande": "162,00",
    },
)

# Default price overrides for `reprice_reports`.
EDITED_PRICE_SETTINGS = form.Settings(basket_prices={"cesta_pequena": "74,90"})


def land_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write exports to the landing zone and return the manifest.

    Runs once on each round's first export, then twice on all exports.
    """
    output = resolve_output_folder(spark, data_dir, output)
    exports = Tables(spark, data_dir).exports
    first_exports = exports.join(
        _get_first_export_ids(exports), "export_id", "left_semi"
    )
    for run_no, run_exports in enumerate([first_exports, exports, exports], 1):
        landing.land(run_exports, output, run_no)
    return landing.manifest_table(spark, output).read().drop("path")


def scan_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land new exports as files, parse them into cleaned records, and return all stored records."""
    output = resolve_output_folder(spark, data_dir, output)
    landing.land(Tables(spark, data_dir).exports, output)
    scanning.scan_new_files(spark, output)
    return scanning.records_table(spark, output).read()


def validate_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or quarantine each export, reporting the missing or duplicate identity header."""
    tables = Tables(spark, data_dir)
    validation_results = intake.validate_and_quarantine(
        tables.exports, tables.rounds, resolve_output_folder(spark, data_dir, output)
    )
    return validation_results.select(
        "export_id", "round_id", "status", "header", "n_rows"
    )


def bind_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map submissions from all accepted exports to a common schema, regardless of identity column positions."""
    tables = Tables(spark, data_dir)
    validation_results = downloads.validate_exports(tables.exports, tables.rounds)
    return downloads.bind_identity(
        tables.exports, downloads.accepted(validation_results)
    )


def recover_rejected_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SettingsLike = None,
) -> DataFrame:
    """Recover readable submissions from malformed exports and flag those missing from the packing slips."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    recovery.recover_orders(
        tables.exports, tables.rounds, output, form.Settings.of(settings)
    )
    return recovery.orders_table(spark, output).read().drop("headers")


def stage_rounds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Stage each round's latest valid export in long format and return a summary of the snapshots."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    intake.stage_rounds(tables.exports, tables.rounds, output, title)
    return intake.describe_snapshots(spark, output)


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each round's latest valid export, showing where type inference would corrupt values."""
    tables = Tables(spark, data_dir)
    latest_exports = downloads.materialize_latest_downloads(
        downloads.validate_exports(tables.exports, tables.rounds)
    )
    return sheets.profile_columns(
        downloads.scan_records(tables.exports, latest_exports), latest_exports
    ).select(
        "round_id",
        "col_no",
        "header",
        "n_filled",
        "n_distinct",
        "max_length",
        "guessed_type",
        "n_leading_zero",
    )


def merge_export_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge successive exports into a responses table and return the inserted, updated and deleted rows."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    change_merge.merge_downloads(tables.exports, tables.rounds, output)
    return change_merge.changes_table(spark, output).read()


def consolidate_rounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate exports, loaded responses and the 104-column sheet into one table, using one source per round."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    consolidation.consolidate(
        tables.rounds, tables.exports, tables.responses, tables.wide_responses, output
    )
    responses = consolidation.responses_table(spark, output).read()
    return responses.select(
        "round_id", "row_no", "source", "ts", "nome", "cep", "n_answers"
    )


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-06-01",
) -> DataFrame:
    """Consolidate all rounds, then erase the PII of customers with no delivery since the cutoff."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    consolidation.consolidate(
        tables.rounds, tables.exports, tables.responses, tables.wide_responses, output
    )
    table = consolidation.responses_table(spark, output)
    if stale_folders := erasure.erase_lapsed(
        table, tables.rounds, date.fromisoformat(cutoff)
    ):
        warnings.warn(
            f"to finish the erasure, delete these folders of earlier runs: {stale_folders}",
            stacklevel=2,
        )
    return table.read().select(
        "round_id", "row_no", "source", "erased", *erasure.PERSONAL_FIELDS, "n_answers"
    )


def basket_round_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    title: str | None = None,
    settings: SettingsLike = None,
) -> DataFrame:
    """Build slips, product totals, customer totals and the audit from the exports of all ready-basket rounds."""
    return _build_layout_reports(
        Tables(spark, data_dir), form.BASKET_LAYOUT, output, title, settings
    )


def wide_round_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    title: str | None = None,
    settings: SettingsLike = None,
) -> DataFrame:
    """Build snapshots, the three reports and the audit from the exports of all 104-column rounds."""
    return _build_layout_reports(
        Tables(spark, data_dir), form.WIDE_LAYOUT, output, title, settings
    )


def window_round_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    title: str | None = None,
    settings: SettingsLike = None,
) -> DataFrame:
    """Build snapshots and the three reports from the exports of all delivery-window rounds."""
    return _build_layout_reports(
        Tables(spark, data_dir), form.WINDOW_LAYOUT, output, title, settings
    )


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SettingsLike = None,
) -> DataFrame:
    """Refresh reports from each round's first export, then twice from all exports. The last run is a no-op."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    resolved_settings = form.Settings.of(settings)
    # Exclude rounds built by an earlier call so they are not rolled back to their first export.
    pending_export_ids = _get_first_export_ids(tables.exports).join(
        publishing.index_table(spark, output).read(), "round_id", "left_anti"
    )
    first_exports = downloads.filter_by_export_ids(
        tables.exports, checkpoint(pending_export_ids)
    )
    for run_no, run_exports in enumerate(
        [first_exports, tables.exports, tables.exports], 1
    ):
        round_reports.refresh_reports(
            run_exports,
            tables.rounds,
            tables.baskets,
            output,
            run_no,
            resolved_settings,
        )
    return round_reports.describe_reports(spark, output)


def reprice_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SettingsLike = EDITED_PRICE_SETTINGS,
) -> DataFrame:
    """Refresh reports with default basket prices, then twice with overrides, and return the published records."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    resolved_settings = form.Settings.of(settings)
    index_table = publishing.index_table(spark, output)
    # Exclude rounds built by an earlier call so they are not rolled back to the default prices.
    pending_exports = tables.exports.join(index_table.read(), "round_id", "left_anti")
    runs = [
        (pending_exports, form.DEFAULT_SETTINGS),
        (tables.exports, resolved_settings),
        (tables.exports, resolved_settings),
    ]
    for run_no, (run_exports, run_settings) in enumerate(runs, 1):
        round_reports.refresh_reports(
            run_exports, tables.rounds, tables.baskets, output, run_no, run_settings
        )
    index_entries = index_table.read()
    join_keys = ["round_id", "report"]
    return null_safe_join(
        publishing.read_published(index_entries, output),
        index_entries.select(*join_keys, "built_in_run"),
        join_keys,
    )


def sheet_handover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SettingsLike = None,
) -> DataFrame:
    """Write each sheet's three reports and repeat submitters to one CSV file each, and return the file contents."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    forms = Forms(tables.rounds, tables.baskets, form.Settings.of(settings))
    files, _ = handover.export_round_files(tables.exports, forms, output)
    files_with_text = handover.with_csv_text(files, output)
    return files_with_text.select(
        "round_id", "report", "title", "file_name", "n_records", "csv_text"
    )


def rebill_with_settings(
    spark: SparkSession, data_dir: str, settings: SettingsLike = PROPOSED_SETTINGS
) -> DataFrame:
    """Return the bills that a hub's header aliases and basket price overrides would add, remove or change."""
    exports = Tables(spark, data_dir).exports
    return rebilling.find_changed_bills(
        exports, Forms.load(spark, data_dir), form.Settings.of(settings)
    )


def slips_to_reprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slips added, cancelled or changed between each round's two latest valid exports."""
    tables = Tables(spark, data_dir)
    validation_results = downloads.validate_exports(tables.exports, tables.rounds)
    latest_exports = downloads.materialize_latest_downloads(validation_results)
    previous_exports = downloads.materialize_latest_downloads(
        validation_results.join(latest_exports, "export_id", "left_anti")
    )
    previous_book = OrderBook.from_downloads(
        tables.exports, previous_exports, tables.baskets
    )
    latest_book = OrderBook.from_downloads(
        tables.exports,
        latest_exports.join(previous_exports, "round_id", "left_semi"),
        tables.baskets,
    )
    return corrections.find_changed_slips(
        previous_book.slips, previous_book.lines, latest_book.slips, latest_book.lines
    )


def _get_first_export_ids(exports: DataFrame) -> DataFrame:
    return exports.groupBy("round_id").agg(F.min("export_id").alias("export_id"))


def _build_layout_reports(
    tables: Tables,
    layout: str,
    output: str | None,
    title: str | None,
    settings: SettingsLike,
) -> DataFrame:
    output = resolve_output_folder(tables.spark, tables.folder, output)
    resolved_settings = form.Settings.of(settings)
    rounds = tables.rounds.filter(F.col("layout") == layout)
    landing.land(tables.exports.join(rounds, "round_id", "left_semi"), output)
    if title is not None:
        rounds = rounds.filter(F.col("title") == title)
    files = (
        landing.manifest_table(tables.spark, output)
        .read()
        .join(rounds, "round_id", "left_semi")
    )
    records = round_reports.build_reports(
        landing.open_downloads(
            intake.select_candidate_files(files, rounds, output, resolved_settings),
            output,
        ),
        rounds,
        tables.baskets if layout == form.BASKET_LAYOUT else (),
        output,
        audit=layout != form.WINDOW_LAYOUT,
        snapshots=layout != form.BASKET_LAYOUT,
        settings=resolved_settings,
    )
    return publishing.as_written(records)
