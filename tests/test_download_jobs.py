"""Jobs on downloads, run again and again on one output as downloads arrive, and stopped half-way."""

import re
from pathlib import Path

import pytest

from packhouse import form
from packhouse.cli import main
from packhouse.jobs import change_merge, consolidation, intake, recovery, round_reports
from packhouse.jobs.kept_settings import Edit, apply_edit, load_settings
from packhouse.operators import downloads
from packhouse.sources.tables import WIDE_SCHEMA
from tests.builders import (
    HEADERS,
    make_response,
    make_round,
    make_sheet_csv,
    append_to_tables,
    make_export,
    make_csv,
    make_exports_df,
    make_df,
    make_responses_df,
    make_rounds_df,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.stopping import stopped_at

FIRST_EXPORT = make_export(
    1, 1, make_sheet_csv(["Ana", "1", ""], ["Bia", "", "2"]), hour=5
)
NEWER_EXPORT = make_export(
    2, 1, make_sheet_csv(["Bia", "", "3"], ["Caio", "1", "1"]), hour=7
)
OLDER_EXPORT = make_export(3, 1, make_sheet_csv(["Zoe", "9", "9"]), hour=1)
MALFORMED_EXPORT = make_export(4, 1, '"cut off', hour=9)
EMPTY_EXPORT = make_export(5, 1, make_sheet_csv(), hour=8)
OTHER_ROUND_EXPORT = make_export(6, 2, make_sheet_csv(["Davi", "4", ""]))


@pytest.fixture
def rounds(spark):
    return make_rounds_df(spark, make_round(1), make_round(2))


def test_staging_keeps_latest_valid_download_per_round(spark, rounds, output):
    def stage(*exports, title=None):
        intake.stage_rounds(make_exports_df(spark, *exports), rounds, output, title)
        return collect_sorted_rows(
            intake.describe_snapshots(spark, output),
            "round_id",
            "export_id",
            "n_cells",
            "n_answered",
        )

    assert stage(FIRST_EXPORT, OTHER_ROUND_EXPORT, title="Feira 2 (respostas)") == [
        (2, 6, 2, 1)
    ]
    assert (
        stage(FIRST_EXPORT)
        == stage(FIRST_EXPORT, OLDER_EXPORT, MALFORMED_EXPORT)
        == [(1, 1, 4, 2), (2, 6, 2, 1)]
    )
    with stopped_at("staged_rounds"):
        stage(NEWER_EXPORT)
    assert stage(NEWER_EXPORT) == [(1, 2, 4, 3), (2, 6, 2, 1)]
    assert stage(EMPTY_EXPORT) == [(1, 5, 0, 0), (2, 6, 2, 1)]
    assert collect_sorted_rows(intake.read_quarantine(spark, output)) == [
        (4, 1, "malformed", None, '"cut off')
    ]


def test_snapshot_read_and_compaction_are_pruned_to_round_bucket(spark, output):
    rounds_df = make_rounds_df(
        spark, make_round(1), make_round(300), make_round(70_000)
    )
    other_exports = [
        {**OTHER_ROUND_EXPORT, "export_id": round_id, "round_id": round_id}
        for round_id in (300, 70_000)
    ]
    for exports in ([FIRST_EXPORT, FIRST_EXPORT, *other_exports], [NEWER_EXPORT]):
        intake.stage_rounds(make_exports_df(spark, *exports), rounds_df, output)
    cells_df = intake.read_snapshots(rounds_df.filter("round_id = 300"), output)
    assert collect_sorted_rows(cells_df, "round_id", "nome", "resp") == [
        (300, "Davi", "4"),
        (300, "Davi", None),
    ]
    partition_filters = re.findall("PartitionFilters: .*", get_physical_plan(cells_df))
    assert partition_filters and all(
        re.search(r"_bucket#\d+L = 256", predicate) for predicate in partition_filters
    )

    table = intake.staged_cells_table(spark, output)
    table.compact()
    intake.stage_rounds(
        make_exports_df(spark, {**FIRST_EXPORT, "export_id": 9, "round_id": 300}),
        rounds_df,
        output,
    )
    table.compact()
    assert [
        bucket_dir.name for bucket_dir in Path(table.path).glob("version=5/*/_bucket=*")
    ] == ["_bucket=256"]
    snapshot_stats = collect_sorted_rows(
        intake.describe_snapshots(spark, output), "round_id", "export_id", "n_cells"
    )
    assert snapshot_stats == [(1, 2, 4), (300, 9, 4), (70_000, 70_000, 2)]


@pytest.fixture
def basket_tables(tmp_path) -> str:
    """Create input tables with a wide-layout round and a basket-layout round with one small basket order."""
    basket_sheet = make_csv(
        [
            [*form.IDENTITY_HEADERS.values(), "CESTAS PRONTAS"],
            ["", "Eva", *[""] * 6, "PEQUENA"],
        ]
    )
    return append_to_tables(
        tmp_path / "tables",
        form_rounds=[make_round(1), make_round(2, layout="basket")],
        basket_options=[("cesta_pequena", 1, "PEQUENA")],
        form_exports=[FIRST_EXPORT, make_export(2, 2, basket_sheet)],
    )


def test_price_edits_merge_into_stored_settings_and_full_edits_overwrite_them(
    spark, output
):
    custom_settings = form.Settings({"Telefone": "CELULAR"}, {"cesta_media": "99"})
    assert (
        apply_edit(spark, output, Edit()) == form.DEFAULT_SETTINGS
        and not Path(output).exists()
    )
    apply_edit(spark, output, Edit(custom_settings))
    apply_edit(spark, output, Edit(prices={"cesta família": "120"}))
    with pytest.raises(ValueError, match="not a price"):
        apply_edit(spark, output, Edit(prices={"cesta_media": "caro"}))
    expected_prices = {"cesta_media": "99", "cesta família": "120"}
    assert load_settings(spark, output) == form.Settings(
        custom_settings.header_spellings, expected_prices
    )
    assert (
        apply_edit(spark, output, Edit(form.DEFAULT_SETTINGS))
        == load_settings(spark, output)
        == form.DEFAULT_SETTINGS
    )


def test_recovered_orders_are_flagged_missed_until_present_in_valid_download(
    spark, rounds, output
):
    # These downloads are synthetic and deliberately corrupted.
    truncated = make_export(
        10,
        1,
        make_sheet_csv(["Ana", "1", ""], ["Caio", "1", "1"]) + ',Lia,"Rua\r\n,Rui',
        hour=6,
    )
    garbled_header = make_export(
        11, 2, make_sheet_csv(["Gil", "", "2"]).replace("ENDEREÇO", "Endere??o")
    )
    missing_header = make_export(
        12, 2, make_sheet_csv(["Ivo", "1", ""]).replace("CEP", "Código postal")
    )
    duplicate_header = make_export(
        13, 2, make_sheet_csv(["Ivo", "1", ""]).replace("CEP", "CEP,CEP")
    )
    no_rows = make_export(14, 2, make_sheet_csv() + 'stray"quote')

    def recover(*extra_exports):
        exports_df = make_exports_df(
            spark,
            FIRST_EXPORT,
            MALFORMED_EXPORT,
            truncated,
            truncated,
            garbled_header,
            missing_header,
            duplicate_header,
            no_rows,
            *extra_exports,
        )
        recovery.recover_orders(exports_df, rounds, output)
        return collect_sorted_rows(
            recovery.orders_table(spark, output).read(),
            "nome",
            "missed",
            "answers",
            "headers",
        )

    assert recover() == [
        ("Ana", False, ["1", None], HEADERS),
        ("Caio", True, ["1", "1"], HEADERS),
        ("Gil", True, [None, "2"], HEADERS),
    ]
    assert [row[:2] for row in recover(NEWER_EXPORT)] == [
        ("Ana", True),
        ("Caio", False),
        ("Gil", True),
    ]
    assert collect_sorted_rows(recovery.unrecovered_table(spark, output).read()) == [
        (4, 1, "malformed", "empty", None),
        (12, 2, "missing_header", "missing_header", "CEP"),
        (13, 2, "repeated_header", "repeated_header", "CEP"),
        (14, 2, "malformed", "no_submission", None),
    ]
    assert not intake.staged_cells_table(spark, output).exists()


def test_noop_refresh_skips_download_parsing(spark, rounds, output, monkeypatch):
    exports_df = make_exports_df(spark, FIRST_EXPORT, MALFORMED_EXPORT)
    assert round_reports.refresh_reports(exports_df, rounds, (), output, 1) == 1
    monkeypatch.delattr(downloads, "validate_exports")
    monkeypatch.delattr(downloads, "scan_records")
    assert round_reports.refresh_reports(exports_df, rounds, (), output, 2) == 0


def test_nothing_is_published_without_a_valid_download(spark, rounds, output):
    round_reports.refresh_reports(
        make_exports_df(spark, MALFORMED_EXPORT), rounds, (), output, 1
    )
    assert collect_sorted_rows(round_reports.describe_reports(spark, output)) == []


def test_merged_responses_match_latest_download(spark, rounds, output):
    def merge(*exports):
        change_merge.merge_downloads(make_exports_df(spark, *exports), rounds, output)
        return collect_sorted_rows(
            change_merge.responses_table(spark, output).read(),
            "round_id",
            "row_no",
            "nome",
            "answers",
        )

    merge(FIRST_EXPORT, OTHER_ROUND_EXPORT)
    with stopped_at("merged_downloads"):
        merge(NEWER_EXPORT)
    expected = [
        (1, 1, "Bia", [None, "3"]),
        (1, 2, "Caio", ["1", "1"]),
        (2, 1, "Davi", ["4", None]),
    ]
    assert (
        merge(NEWER_EXPORT)
        == merge(FIRST_EXPORT, NEWER_EXPORT, OLDER_EXPORT, MALFORMED_EXPORT)
        == expected
    )
    changes_df = (
        change_merge.changes_table(spark, output).read().filter("export_id = 2")
    )
    assert collect_sorted_rows(changes_df, "nome", "change") == [
        ("Ana", "delete"),
        ("Bia", "update"),
        ("Caio", "insert"),
    ]

    moved_row_export = make_export(7, 1, make_sheet_csv(["Caio", "1", "1"]), hour=8)
    assert merge(moved_row_export) == [(1, 1, "Caio", ["1", "1"]), expected[2]]


def test_consolidation_rerun_replaces_round_from_higher_priority_source(spark, output):
    rounds_df = make_rounds_df(spark, make_round(1, headers=["Figo"]))
    responses_df = make_responses_df(
        spark, *(make_response(response_id) for response_id in (7, 8, 9))
    )
    wide_df = make_df(spark, WIDE_SCHEMA, [])
    for exports in ([], [FIRST_EXPORT]):
        consolidation.consolidate(
            rounds_df, make_exports_df(spark, *exports), responses_df, wide_df, output
        )
    stored_df = consolidation.responses_table(spark, output).read()
    assert collect_sorted_rows(stored_df, "row_no", "source", "nome") == [
        (1, "export", "Ana"),
        (2, "export", "Bia"),
    ]
    assert collect_sorted_rows(consolidation.headers_table(spark, output).read()) == [
        (1, "export", HEADERS)
    ]
