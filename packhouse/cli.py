"""Command-line interface: ``python -m packhouse <command>`` or ``spark-submit packhouse/__main__.py <command>``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from packhouse import form, plans
from packhouse.jobs import (
    consolidation,
    erasure,
    handover,
    intake,
    landing,
    publishing,
    round_reports,
)
from packhouse.jobs.kept_settings import Edit, apply_edit
from packhouse.order_book import Forms
from packhouse.session import build_session
from packhouse.sources.csv_files import list_sheets, open_sheets, read_basket_file
from packhouse.sources.folders import check_no_path_overlap
from packhouse.sources.tables import Tables

Query = Callable[..., DataFrame]

_ROWS_SHOWN = 60


def discover_queries() -> dict[str, Query]:
    """The public functions of `packhouse.plans` that take a folder of tables to a DataFrame, by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and inspect.signature(function).return_annotation is DataFrame
            ):
                queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if options.get("layout") == form.BASKET_LAYOUT and options["baskets"] is None:
        parser.error(
            "the basket layout needs --baskets, or chosen baskets would go uncharged"
        )
    try:
        if "prices" in options:
            path = options.pop("settings")
            options["edit"] = Edit(
                None if path is None else form.Settings.of(path),
                dict(options.pop("prices")),
            )
        command(build_session(), **options)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="packhouse", description="Order-form processing on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    summary = "Turn a folder of downloaded CSV sheets into slips, product totals and customer totals."
    reports_parser = subparsers.add_parser("reports", help=summary, description=summary)
    reports_parser.add_argument("input_dir", help="folder with one CSV file per round")
    reports_parser.add_argument("output", help="folder for the reports")
    reports_parser.add_argument("--layout", choices=form.LAYOUTS, required=True)
    reports_parser.add_argument(
        "--baskets",
        help="CSV or Parquet file of the ready baskets: basket, slot, choice_text",
    )
    mode_group = reports_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--single-files", action="store_true", help="write each report as one CSV file"
    )
    mode_group.add_argument(
        "--changed-only",
        action="store_true",
        help="open and build only new, edited or repriced sheets",
    )
    reports_parser.set_defaults(command=_reports)

    summary = "Land the new downloads in the input tables as files, and add them to the manifest."
    land_parser = subparsers.add_parser("land", help=summary, description=summary)
    land_parser.add_argument("data_dir", help="folder with the input tables")
    land_parser.add_argument("output", help="folder for the files and their manifest")
    land_parser.add_argument(
        "--repair",
        action="store_true",
        help="first check all files, and land damaged ones again",
    )
    land_parser.set_defaults(command=_land)

    summary = "Rebuild the reports of the rounds that have a new valid download, or whose basket prices have changed."
    refresh_parser = subparsers.add_parser("refresh", help=summary, description=summary)
    refresh_parser.add_argument("data_dir", help="folder with the input tables")
    refresh_parser.add_argument("output", help="folder for the reports")
    refresh_parser.add_argument(
        "--landed",
        action="store_true",
        help="read the downloads that land wrote to the output",
    )
    refresh_parser.set_defaults(command=_refresh)

    summary = "Write the reports of sheets in the input tables as one CSV file each, and show who submitted twice."
    handover_parser = subparsers.add_parser(
        "handover", help=summary, description=summary
    )
    handover_parser.add_argument("data_dir", help="folder with the input tables")
    handover_parser.add_argument("output", help="folder for the files")
    handover_parser.set_defaults(command=_handover)

    for subparser in (reports_parser, refresh_parser, handover_parser):
        subparser.add_argument(
            "--title",
            dest="titles",
            action="append",
            help="only sheets of this title; repeatable",
        )
        subparser.add_argument(
            "--settings",
            help="JSON file with header_spellings and basket_prices, from now on",
        )
        price_kwargs = {
            "nargs": 2,
            "metavar": ("BASKET", "PRICE"),
            "help": "a basket's price, from now on",
        }
        subparser.add_argument(
            "--price", dest="prices", action="append", default=[], **price_kwargs
        )

    summary = "Erase the details of lapsed customers from the responses that consolidate_rounds stored."
    erase_parser = subparsers.add_parser("erase", help=summary, description=summary)
    erase_parser.add_argument("data_dir", help="folder with the input tables")
    erase_parser.add_argument("output", help="the output folder of consolidate_rounds")
    erase_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="first delivery day that counts",
    )
    erase_parser.set_defaults(command=_erase)

    for name, query in sorted(discover_queries().items()):
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder, as Parquet",
        )
        subparser.add_argument(
            "--rows", type=int, default=_ROWS_SHOWN, help="rows to show when not saving"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            arg_type = int if parameter.annotation is int else str
            subparser.add_argument(
                f"--{parameter.name}", type=arg_type, default=parameter.default
            )
        subparser.set_defaults(command=_query, query=query)
    return parser


def _reports(
    spark: SparkSession,
    input_dir: str,
    output: str,
    layout: str,
    baskets: str | None,
    single_files: bool,
    changed_only: bool,
    titles: list[str] | None,
    edit: Edit,
) -> None:
    check_no_path_overlap(spark, output, [input_dir])
    settings = apply_edit(spark, output, edit)
    files, rounds = _apply_title_filter(*list_sheets(spark, input_dir, layout), titles)
    forms = Forms(
        rounds, () if baskets is None else read_basket_file(spark, baskets), settings
    )
    open_files = partial(open_sheets, folder=input_dir)
    index = publishing.index_table(spark, output)
    if single_files:
        _export_report_files(
            open_files(intake.select_candidate_files(files, rounds, output, settings)),
            forms,
            output,
            titles,
        )
    elif changed_only:
        run_no = round_reports.get_last_run_no(spark, output) + 1
        _show_rebuilt(
            round_reports.refresh_from_files(files, open_files, forms, output, run_no),
            output,
        )
        _show_published(index.read().filter(f"built_in_run = {run_no}"), rounds, output)
    else:
        exports = open_files(
            intake.select_candidate_files(files, rounds, output, settings)
        )
        round_reports.build_reports(
            exports, rounds, forms.baskets, output, snapshots=True, settings=settings
        )
        _show_published(
            index.read().join(exports, "export_id", "left_semi"), rounds, output
        )
    quarantined = intake.read_quarantine(spark, output).join(
        files, "export_id", "left_semi"
    )
    _show(
        "Set aside:",
        quarantined.join(rounds, "round_id").select("file_name", "status", "header"),
    )


def _land(spark: SparkSession, data_dir: str, output: str, repair: bool) -> None:
    tables = Tables(spark, data_dir)
    manifest = landing.manifest_table(spark, output)
    check_no_path_overlap(spark, output, tables.paths)
    if repair:
        print(f"Found {landing.remove_damaged_entries(spark, output)} damaged files.")
    n_before = manifest.read().count()
    landing.land(tables.exports, output)
    print(f"Landed {manifest.read().count() - n_before} new downloads below {output}.")


def _refresh(
    spark: SparkSession,
    data_dir: str,
    output: str,
    landed: bool,
    titles: list[str] | None,
    edit: Edit,
) -> None:
    tables = Tables(spark, data_dir)
    check_no_path_overlap(spark, output, tables.paths)
    settings = apply_edit(spark, output, edit)
    run_no = round_reports.get_last_run_no(spark, output) + 1
    if landed:
        files, rounds = _apply_title_filter(
            landing.manifest_table(spark, output).read(), tables.rounds, titles
        )
        open_files = partial(landing.open_downloads, output=output)
        forms = Forms(rounds, tables.baskets, settings)
        n_built = round_reports.refresh_from_files(
            files, open_files, forms, output, run_no
        )
    else:
        exports, rounds = _apply_title_filter(tables.exports, tables.rounds, titles)
        n_built = round_reports.refresh_reports(
            exports, rounds, tables.baskets, output, run_no, settings
        )
    _show_rebuilt(n_built, output)


def _handover(
    spark: SparkSession,
    data_dir: str,
    output: str,
    titles: list[str] | None,
    edit: Edit,
) -> None:
    tables = Tables(spark, data_dir)
    check_no_path_overlap(spark, output, tables.paths)
    settings = apply_edit(spark, output, edit)
    exports, rounds = _apply_title_filter(tables.exports, tables.rounds, titles)
    _export_report_files(
        exports, Forms(rounds, tables.baskets, settings), output, titles
    )


def _erase(spark: SparkSession, data_dir: str, output: str, cutoff: date) -> None:
    tables = Tables(spark, data_dir)
    responses_table = consolidation.responses_table(spark, output)
    check_no_path_overlap(spark, output, tables.paths)
    if not responses_table.exists():
        raise ValueError(f"{output} holds no consolidated responses")
    if stale_dirs := erasure.erase_lapsed(responses_table, tables.rounds, cutoff):
        raise SystemExit(
            "\n".join(
                [
                    "The erasure is not finished. Delete these folders of earlier runs:",
                    *stale_dirs,
                ]
            )
        )


def _apply_title_filter(
    exports: DataFrame, rounds: DataFrame, titles: list[str] | None
) -> tuple[DataFrame, DataFrame]:
    return (
        intake.filter_by_titles(exports, rounds, *titles)
        if titles
        else (exports, rounds)
    )


def _export_report_files(
    exports: DataFrame, forms: Forms, output: str, titles: list[str] | None
) -> None:
    files, duplicate_submissions = handover.export_round_files(exports, forms, output)
    _show(f"Written below {output}:", files.select("path"))
    _show("Submitted more than once:", duplicate_submissions)
    for title in handover.find_missing_titles(files, titles) if titles else ():
        print(f"No accepted download: {title}")


def _show_rebuilt(n_rounds: int, output: str) -> None:
    print(f"Rebuilt the reports of {n_rounds} rounds below {output}.")


def _show_published(entries: DataFrame, rounds: DataFrame, output: str) -> None:
    _show(f"Published below {output}:", entries.select("folder"))
    audit = round_reports.audit_table(entries.sparkSession, output).read_matching(
        entries.select("round_id")
    )
    duplicate_submissions = audit.filter("qt_dist_ts > 1").join(rounds, "round_id")
    _show(
        "Submitted more than once:",
        duplicate_submissions.select("title", "nome", "qt_dist_ts"),
    )


def _show(heading: str, rows: DataFrame) -> None:
    if not rows.isEmpty():
        print(heading)
        rows.orderBy(*rows.columns).show(_ROWS_SHOWN, truncate=False)


def _query(
    spark: SparkSession,
    query: Query,
    data_dir: str,
    save: str | None,
    rows: int,
    **parameters: object,
) -> None:
    result = query(spark, data_dir, **parameters)
    if save is None:
        result.orderBy(*result.columns).show(rows, truncate=False)
    else:
        result.write.parquet(save)
