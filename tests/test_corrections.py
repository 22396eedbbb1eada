"""Tests for billing corrections, using synthetic orders and hand-computed results."""

from decimal import Decimal

from packhouse.operators.corrections import find_changed_slips
from packhouse.plans.checks import bill_corrections
from packhouse.sources.tables import BASKETS_SCHEMA
from tests.builders import (
    HEADERS,
    make_response,
    make_round,
    append_to_tables,
    make_order_book,
    make_df,
    make_responses_df,
    make_rounds_df,
)
from tests.comparing import collect_sorted_rows


def test_only_changed_slips_need_reprinting(spark):
    before = [
        make_response(1, "Ana"),
        make_response(2, "Bia"),
        make_response(3, None),
        make_response(4, "Davi"),
    ]
    after = [
        make_response(1, None, ["3"]),
        make_response(2, "Ana"),
        make_response(3, "Davi", bairro="Sul"),
    ]
    after.append(make_response(4, "Eva"))
    old, new = (
        make_order_book(spark, [make_round(1)], responses)
        for responses in (before, after)
    )
    assert collect_sorted_rows(
        find_changed_slips(old.slips, old.lines, new.slips, new.lines).drop("round_id")
    ) == [
        ("Bia", "cancelled", 2.5, None),
        ("Davi", "contact", 2.5, 2.5),
        ("Eva", "new", None, 2.5),
        (None, "order", 2.5, 7.5),
    ]


def test_each_misbilled_line_is_corrected_once(spark, tmp_path):
    responses = [
        make_response(1, "Ana", ["2", "1,5 kg"]),
        make_response(2, "Ana", ["2", "1,5 kg"]),
        make_response(3, "Bia", ["uma"], cesta="a cesta pequena, por favor"),
        make_response(4, "Caio", ["1", "1 kg"], cesta="CESTA GRANDE"),
    ]
    baskets = [
        ("cesta_pequena", 1, "CESTA PEQUENA"),
        ("cesta_grande", 2, "CESTA GRANDE"),
    ]
    tables = {
        "form_rounds": make_rounds_df(spark, make_round(1, layout="basket")),
        "form_responses": make_responses_df(spark, *responses),
        "basket_options": make_df(spark, BASKETS_SCHEMA, baskets),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    assert collect_sorted_rows(
        bill_corrections(spark, str(tmp_path)),
        "response_id",
        "product",
        "reason",
        "amount",
    ) == [
        (1, "tomate", "misread_quantity", Decimal("-94.50")),
        (2, "alface", "double_submission", Decimal("-5.00")),
        (2, "tomate", "double_submission", Decimal("-105.00")),
        (3, "alface", "misread_quantity", Decimal("2.50")),
        (3, "cesta pequena", "uncharged_basket", Decimal("70.65")),
    ]


def test_orders_differing_only_in_unpriced_field_are_not_duplicates(spark, tmp_path):
    notes = ["para a vizinha", "para mim", "para mim"]
    responses = [
        make_response(response_id, "Ana", ["2", None, note])
        for response_id, note in enumerate(notes)
    ]
    input_dir = append_to_tables(
        tmp_path,
        form_rounds=[make_round(1, headers=[*HEADERS, "Recado"])],
        form_responses=responses,
    )
    assert collect_sorted_rows(
        bill_corrections(spark, input_dir), "response_id", "reason", "amount"
    ) == [(2, "double_submission", -5)]


def test_ambiguous_quantities_are_flagged_for_review_and_not_charged(spark, tmp_path):
    answers = ["1 kg", "1 kg", "120 kg", "cancelar", "sim", "2 ou 3", "ligar antes"]
    responses = [
        make_response(response_id, f"Cliente {response_id}", [None, answer])
        for response_id, answer in enumerate(answers)
    ]
    input_dir = append_to_tables(
        tmp_path, form_rounds=[make_round(1)], form_responses=responses
    )
    assert collect_sorted_rows(
        bill_corrections(spark, input_dir), "response_id", "reason", "basis", "amount"
    ) == [
        (3, "misread_quantity", "refused", 0),
        (4, "unclear_quantity", "usual", None),
        (5, "unclear_quantity", "likelier", None),
        (6, "unclear_quantity", "unknown", None),
    ]
