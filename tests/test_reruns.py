"""Tests that rerunning a query on its existing output after appending input rows matches a fresh run."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from packhouse.cli import discover_queries
from tests.builders import (
    make_response,
    make_round,
    make_sheet_csv,
    append_to_tables,
    make_export,
)
from tests.comparing import collect_sorted_rows

QUERIES = discover_queries()

# Query names mapped to the options for their second run.
RERUNS = {
    "refresh_reports": {},
    "stream_hourly_intake": {},
    "stream_price_lines": {},
    "stream_round_snapshots": {},
    "merge_export_changes": {},
    "customer_directory": {"batches": 4},
    "scan_exports": {},
    "scan_responses": {},
    "wide_round_reports": {},
    "recover_rejected_orders": {},
    "stage_rounds": {},
    "purchase_facts": {},
    "unpriced_lines": {},
    "sheet_handover": {},
    "stream_product_totals": {},
    "stream_repeat_alerts": {},
    "stream_order_sessions": {},
}
INITIAL_ROWS = {
    "form_rounds": [make_round(1)],
    "form_responses": [
        make_response(1),
        make_response(2, "Bia", ["uma", "2"], round_id=2),
    ],
    "form_exports": [
        make_export(1, 1, make_sheet_csv(["Ana", "1", ""]), 1),
        make_export(2, 1, make_sheet_csv(["Ana", "2", ""]), 9),
        make_export(5, 2, make_sheet_csv(["Eva", "3", ""]), 3),
        make_export(
            6, 2, make_sheet_csv(["Eva", "3", ""], ["Gil", "1", ""]) + '"cut off', 4
        ),
    ],
}
# A late-arriving round for an existing response and download, a new customer, a repeat order, and out-of-order downloads.
INCREMENTAL_ROWS = {
    "form_rounds": [make_round(2)],
    "form_responses": [
        make_response(3, "Caio"),
        make_response(4, ts="30/04/2024 08:20:00"),
    ],
    "form_exports": [
        make_export(3, 1, make_sheet_csv(["Ana", "2", ""]), 5),
        make_export(4, 2, make_sheet_csv(["Davi", "", "1"])),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    base_dir = tmp_path_factory.mktemp("reruns")

    def run_query(name: str, output: str, **options) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[name](
                spark,
                str(base_dir / "tables"),
                str(base_dir / output / name),
                **options
            )
        )

    with ThreadPoolExecutor(len(RERUNS)) as pool:
        append_to_tables(base_dir / "tables", **INITIAL_ROWS)
        initial_results = dict(
            zip(RERUNS, pool.map(lambda name: run_query(name, "reused"), RERUNS))
        )
        append_to_tables(base_dir / "tables", **INCREMENTAL_ROWS)
        return {
            name: (
                initial_results[name],
                pool.submit(run_query, name, "reused", **options),
                pool.submit(run_query, name, "fresh"),
            )
            for name, options in RERUNS.items()
        }


@pytest.mark.parametrize("name", RERUNS)
def test_incremental_rerun_matches_fresh_run(results, name):
    initial_result, rerun_future, fresh_future = results[name]
    assert initial_result != rerun_future.result() == fresh_future.result()
