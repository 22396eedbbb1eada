"""Every query with an exact result must match its SQL reference implementation."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from packhouse.cli import discover_queries
from packhouse.distributed import joins
from packhouse.plans.plain_sql import build_sql_statement
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()

# Each streaming job's final output must match its equivalent batch SQL statement over the full table.
BATCH_EQUIVALENTS = {
    "stream_round_snapshots": "snapshot_values",
    "stream_price_lines": "line_destinations",
    "stream_product_totals": "product_sums",
    "stream_repeat_alerts": "repeat_alerts",
    "stream_hourly_intake": "hourly_intake",
    "stream_order_sessions": "order_sessions",
}
STATEMENTS = {
    **{
        name: name
        for name in QUERIES
        if files("packhouse.plans").joinpath("sql", f"{name}.sql").is_file()
    },
    **BATCH_EQUIVALENTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since small Spark jobs spend most of their time waiting."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, awkward_tables),
            build_sql_statement(STATEMENTS[name]),
            awkward_tables,
        )

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(compare, name) for name in selected_queries}


@pytest.mark.parametrize(
    "name",
    [
        "pick_lists",
        "late_submissions",
        "doubtful_quantities",
        "customer_value",
        "stage_rounds",
    ],
)
def test_salted_joins_and_split_groups_match_sql(
    spark_at_scale, awkward_tables, name, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    assert_matches_sql(
        QUERIES[name](spark_at_scale, awkward_tables),
        build_sql_statement(name),
        awkward_tables,
    )
