"""Tests for shortage allocation, PII erasure, rebilling and single-file handover. All customer data is synthetic."""

import csv
import io
import random
import shutil
from collections import defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from packhouse import form
from packhouse.cli import main
from packhouse.jobs import consolidation, erasure, handover, history
from packhouse.plans import downloads, logistics
from packhouse.sources import folders
from packhouse.sources.tables import Tables
from tests.builders import (
    make_response,
    make_round,
    make_sheet_csv,
    append_to_tables,
    make_export,
    make_csv,
)
from tests.comparing import collect_sorted_rows


def test_shortage_allocation_matches_round_robin_reference(
    spark_at_scale, tmp_path, output
):
    rng = random.Random(1)
    supply_by_day = {1: "0", 2: "7.3", 3: "61.5", 4: "140", 5: "9000"}
    quantities = {"meio": Decimal("0.5"), "1": 1, "2": 2, "5": 5, "40": 40}
    orders = [
        (
            response_id,
            response_id % 6,
            rng.choice([*quantities]),
            rng.choice([1, 2, 99]),
        )
        for response_id in range(240)
    ]
    tables_dir = append_to_tables(
        tmp_path / "tables",
        form_rounds=[
            make_round(day, delivery_date=date(2024, 5, day + 1)) for day in range(6)
        ],
        form_responses=[
            make_response(
                response_id,
                answers=[text],
                round_id=day,
                ts=f"30/04/2024 {hour:02}:00:00",
            )
            for response_id, day, text, hour in orders
        ],
        harvest_lots=[
            (0, date(2024, 5, day + 1), " ALFACE", "Unidade ", quantity)
            for day in range(6)
            for quantity in (
                None,
                Decimal(-3),
                supply_by_day.get(day) and Decimal(supply_by_day[day]),
            )
        ],
    )
    expected = []
    for day in (1, 2, 3, 4):
        queue = sorted(
            (hour, response_id, quantities[text])
            for response_id, order_day, text, hour in orders
            if order_day == day
        )
        remaining, allocated = Decimal(supply_by_day[day]), defaultdict(int)
        while remaining:
            for _, response_id, ordered in queue:
                share = min(1, ordered - allocated[response_id], remaining)
                allocated[response_id], remaining = (
                    allocated[response_id] + share,
                    remaining - share,
                )
        expected += [
            (response_id, allocated[response_id], allocated[response_id] < ordered)
            for _, response_id, ordered in queue
        ]

    allocations_df = logistics.shortage_allocation(spark_at_scale, tables_dir, output)
    assert collect_sorted_rows(
        allocations_df, "response_id", "allocated", "notify"
    ) == sorted(expected)
    notices_df = history.notices_table(spark_at_scale, output).read()
    assert collect_sorted_rows(notices_df, "response_id") == sorted(
        (response_id,) for response_id, _, notify in expected if notify
    )


@pytest.fixture
def lapsing(spark, tmp_path) -> str:
    rounds = [
        make_round(1),
        make_round(2, delivery_date=date(2024, 6, 1)),
        make_round(3, hub_id=2),
    ]
    orders = [(1, "Ana"), (1, "Bia"), (1, None), (2, " Ana"), (2, None), (3, "Ana")]
    responses = [
        make_response(i, name, round_id=round_id, cep=f"cep {i}")
        for i, (round_id, name) in enumerate(orders)
    ]
    return append_to_tables(
        tmp_path / "tables", form_rounds=rounds, form_responses=responses
    )


def read_stored_postcodes(output: str) -> set:
    files = Path(output, "consolidated_responses").rglob("*.parquet")
    return {
        postcode
        for path in files
        for postcode in pq.ParquetFile(path).read()["cep"].to_pylist()
    } - {None}


def test_erasure_removes_lapsed_customer_pii_from_all_files_and_is_idempotent(
    spark, lapsing, output
):
    erased_df = downloads.erase_lapsed_customers(spark, lapsing, output)
    assert collect_sorted_rows(
        erased_df, "round_id", "row_no", "erased", "nome", "cep", "n_answers"
    ) == [
        (1, 1, False, "Ana", "cep 0", 1),
        (1, 2, True, None, None, 1),
        (1, 3, True, None, None, 1),
        (2, 1, False, "Ana", "cep 3", 1),
        (2, 2, False, None, "cep 4", 1),
        (3, 1, True, None, None, 1),
    ]
    assert read_stored_postcodes(output) == {"cep 0", "cep 3", "cep 4"}
    table = consolidation.responses_table(spark, output)
    rows_before = collect_sorted_rows(table.read())
    assert (
        erasure.erase_lapsed(table, Tables(spark, lapsing).rounds, date(2024, 6, 1))
        == []
    )
    assert collect_sorted_rows(table.read()) == rows_before


def test_erasure_reports_versions_from_earlier_runs_without_deleting_them(
    spark, lapsing, output, monkeypatch
):
    downloads.consolidate_rounds(spark, lapsing, output)
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    table = consolidation.responses_table(spark, output)
    stale_paths = erasure.erase_lapsed(
        table, Tables(spark, lapsing).rounds, date(2024, 6, 1)
    )
    assert stale_paths == [
        f"{table.path}/version=1/load=run"
    ] and "cep 1" in read_stored_postcodes(output)
    assert table.read().filter("erased").count() == 3


def test_erase_command_fails_until_stale_pii_files_are_deleted(
    spark, lapsing, output, monkeypatch
):
    def erase_in_new_run():
        monkeypatch.setattr(folders, "_made_in_this_run", set())
        main(["erase", lapsing, output, "--cutoff", "2024-06-01"])

    downloads.consolidate_rounds(spark, lapsing, output)
    with pytest.raises(SystemExit, match="not finished") as exc_info:
        erase_in_new_run()
    for stale_path in str(exc_info.value).splitlines()[1:]:
        shutil.rmtree(stale_path)
    erase_in_new_run()
    assert read_stored_postcodes(output) == {"cep 0", "cep 3", "cep 4"}


def test_reload_does_not_restore_erased_pii_when_rows_shift_or_customer_returns(
    spark, lapsing, output
):
    downloads.erase_lapsed_customers(spark, lapsing, output)
    prepended_response = make_response(-1, "Gil", round_id=3, cep="cep 6")
    append_to_tables(
        Path(lapsing),
        form_responses=[
            prepended_response,
            make_response(7, "Bia", round_id=2, cep="cep 7"),
        ],
    )
    assert downloads.consolidate_rounds(spark, lapsing, output).count() == 8
    assert read_stored_postcodes(output) == {"cep 0", "cep 3", "cep 4", "cep 7"}


def test_rebilling_with_settings_reports_added_dropped_and_changed_bills(
    spark, tmp_path
):
    basket_sheet = make_csv(
        [
            [*form.IDENTITY_HEADERS.values(), "CESTAS PRONTAS"],
            ["", "Eva", *[""] * 6, "PEQUENA"],
        ]
    )
    tables_dir = append_to_tables(
        tmp_path,
        form_rounds=[make_round(1), make_round(2, layout="basket"), make_round(3)],
        basket_options=[("cesta_pequena", 1, "PEQUENA")],
        form_exports=[
            make_export(1, 1, make_sheet_csv(["Ana", "1", ""], ["Bia", "2", ""])),
            make_export(
                2,
                1,
                make_sheet_csv(["Ana", "1", ""], ["", "uma", ""]).replace(
                    "CELULAR", "Celular"
                ),
                hour=1,
            ),
            make_export(3, 2, basket_sheet),
            make_export(
                4,
                3,
                make_sheet_csv(["Davi", "1", ""]).replace(
                    '"Tomate (kg) - R$ 7,00"', "Celular"
                ),
            ),
        ],
    )
    assert collect_sorted_rows(downloads.rebill_with_settings(spark, tables_dir)) == [
        (1, "Bia", "dropped", 1, 2, 5, None),
        (1, None, "added", 1, 2, None, None),
        (2, "Eva", "changed", 3, 3, Decimal("70.65"), Decimal("74.90")),
        (3, "Davi", "dropped", 4, None, 2.5, None),
    ]
    assert downloads.rebill_with_settings(spark, tables_dir, form.Settings()).isEmpty()


@pytest.mark.parametrize(
    "fault",
    [
        {"header_spellings": {"Fone": "FONE"}},
        {"basket_prices": {"cesta_media": "caro"}},
    ],
)
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError):
        form.Settings(**fault)
