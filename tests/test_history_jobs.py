"""Tests for history tables, covering reloads, late-arriving batches and replays."""

from datetime import date

from packhouse.jobs import history
from packhouse.order_book import Forms
from tests.builders import (
    make_response,
    make_round,
    make_order_book,
    make_responses_df,
    make_rounds_df,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.stopping import stopped_at


def test_reloading_a_round_replaces_only_its_purchases(spark, output):
    rounds = [make_round(round_id) for round_id in (1, 2, 3)]
    responses = [make_response(round_id, round_id=round_id) for round_id in (1, 2, 3)]
    history.load_purchases(make_order_book(spark, rounds, responses), output)
    postponed_round = make_round(1, delivery_date=date(2024, 6, 9))
    history.load_purchases(
        make_order_book(
            spark, [postponed_round, make_round(3)], [make_response(1, answers=["5"])]
        ),
        output,
    )

    stored_df = history.purchases_table(spark, output).read()
    assert collect_sorted_rows(stored_df, "round_id", "qt", "delivery_month") == [
        (1, 5, date(2024, 6, 1)),
        (2, 1, date(2024, 5, 1)),
    ]
    assert "PartitionFilters: [isnotnull(delivery_month" in get_physical_plan(
        stored_df.filter("delivery_month = DATE '2024-06-01'")
    )


def test_late_arriving_round_splits_and_merges_price_periods(spark, output):
    def merge(price_by_day: dict[int, int]):
        rounds = (
            make_round(
                day,
                delivery_date=date(2024, 5, day),
                headers=[f"Figo (kg) - R$ {price}"],
            )
            for day, price in price_by_day.items()
        )
        history.merge_prices(Forms(make_rounds_df(spark, *rounds)), output)
        return collect_sorted_rows(
            history.price_periods_table(spark, output).read(),
            "period_no",
            "preco",
            "n_days",
        )

    assert merge({1: 5, 3: 5}) == [(1, 5, 2)]
    with stopped_at("round_prices"):
        merge({2: 4})
    assert merge({2: 4}) == merge({2: 4}) == [(1, 5, 1), (2, 4, 1), (3, 5, 1)]
    assert merge({2: 5}) == [(1, 5, 3)]


def test_customer_upsert_ignores_stale_details_and_replayed_batches(spark, output):
    newer_df = make_responses_df(
        spark,
        make_response(1, ts="02/05/2024 10:00:00", celular="new", endereco="Rua Nova"),
    )
    older_df = make_responses_df(
        spark,
        make_response(
            2, celular="old", email="ana@example.com", endereco="Rua Velha", cep="1"
        ),
    )
    for batch_df, load_id in ((newer_df, "a"), (older_df, "b"), (older_df, "b")):
        history.upsert_customers(batch_df, output, load_id)
    customer_rows = collect_sorted_rows(
        history.read_customers(spark, output),
        "celular",
        "email",
        "endereco",
        "cep",
        "n_responses",
    )
    assert customer_rows == [("new", "ana@example.com", "Rua Nova", None, 2)]
