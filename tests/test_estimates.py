"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from packhouse.jobs.history import reach_table
from packhouse.operators.estimates import (
    estimate_order_quantiles,
    estimate_reach_between,
)
from packhouse.plans import estimates
from tests.builders import make_round, make_df, make_rounds_df
from tests.comparing import get_expected_rows, collect_sorted_rows


def test_reach_is_within_tolerance_per_month_overall_and_for_date_range(
    spark, medium_tables, output
):
    month_range = (date(2024, 3, 1), date(2024, 4, 1))
    customer_names = defaultdict(list)
    for line in get_expected_rows("monthly_purchases", medium_tables):
        month = line["delivery_month"]
        for period in (
            [month, None, *[month_range] * (month in month_range)]
            if line["nome"] is not None
            else []
        ):
            customer_names[line["product"], period].append(line["nome"])

    estimated_rows = collect_sorted_rows(
        estimates.approx_customer_reach(spark, medium_tables, output)
    )
    range_rows = collect_sorted_rows(
        estimate_reach_between(reach_table(spark, output).read(), *month_range)
    )
    estimated_rows += [
        (product, month_range, *metrics) for product, *metrics in range_rows
    ]
    assert len(estimated_rows) == len(customer_names)
    for product, period, n_lines, approx_count in estimated_rows:
        exact_count = len(set(customer_names[product, period]))
        assert n_lines == len(customer_names[product, period])
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, medium_tables):
    hub_by_round = {
        row["round_id"]: row["hub_id"]
        for row in get_expected_rows("round_calendar", medium_tables)
    }
    totals_by_hub = defaultdict(list)
    for order in get_expected_rows("order_totals", medium_tables):
        if order["n_lines"] and order["total"] is not None:
            totals_by_hub[None].append(order["total"])
            totals_by_hub[hub_by_round[order["round_id"]]].append(order["total"])

    estimated_rows = collect_sorted_rows(
        estimates.approx_order_quantiles(spark, medium_tables)
    )
    assert {hub: n_orders for hub, n_orders, *_ in estimated_rows} == {
        hub: len(values) for hub, values in totals_by_hub.items()
    }
    for hub, n_orders, *quantiles in estimated_rows:
        sorted_totals = sorted(totals_by_hub[hub])
        tolerance = 0.002 * n_orders + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in sorted_totals
            assert (
                bisect_left(sorted_totals, value) + 1 - tolerance
                <= probability * n_orders
                <= bisect_right(sorted_totals, value) + tolerance
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    small_total = Decimal("0.105")
    large_total = Decimal("999999999989000000000.015")
    orders_df = make_df(
        spark,
        "round_id bigint, n_lines bigint, total decimal(35,3)",
        [(1, 1, small_total), (1, 1, large_total)],
    )
    quantiles = collect_sorted_rows(
        estimate_order_quantiles(orders_df, make_rounds_df(spark, make_round(1))),
        "p50",
        "p99",
    )
    assert quantiles == [(small_total, large_total)] * 2


def test_common_answers_include_all_frequent_values_and_exclude_rare_ones(
    spark, medium_tables
):
    items = get_expected_rows("item_headers", medium_tables)
    basket_keys = {
        (item["round_id"], item["item_no"]) for item in items if item["is_basket"]
    }
    cells = get_expected_rows("answered_cells", medium_tables)
    exact_counts = Counter(
        cell["resp"]
        for cell in cells
        if (cell["round_id"], cell["item_no"]) not in basket_keys
    )

    estimated_rows = collect_sorted_rows(
        estimates.approx_common_answers(spark, medium_tables)
    )
    assert {answer for answer, *_ in estimated_rows} >= {
        answer
        for answer, count in exact_counts.items()
        if count >= exact_counts.total() / 1000
    }
    for answer, approx_count, total_count in estimated_rows:
        assert total_count == exact_counts.total()
        assert (
            exact_counts[answer]
            >= total_count / 2000
            >= abs(approx_count - exact_counts[answer])
        )
