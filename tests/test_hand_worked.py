"""Tests that compare query results on two small synthetic rounds with hand-computed rows."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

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
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
BASKET = "PEQUENA - Alface, Tomate"

ROUNDS = [
    make_round(
        1,
        layout="basket",
        closes_at=datetime(2024, 4, 30, 9),
        headers=[
            "Alface (un) - R$ 2,25",
            "Tomate (kg) - R$ 7,00",
            "Polpa de fruta (100 g) - R$ 2,00",
            "Recado",
        ],
    ),
    make_round(
        2,
        delivery_date=date(2024, 6, 5),
        headers=[
            "Alface (un) - PROMOÇÃO - R$ 1,80",
            "Tomate (kg) - R$ 7,00",
            "Figo - R$ 0",
        ],
    ),
]
RESPONSES = [
    make_response(
        1, "Ana", [None, "1 kg"], cep="11111-111", pagamento="Pix", bairro="Centro"
    ),
    make_response(
        2, "Ana", ["meio"], cep="22222-222", pagamento="Cartão", bairro="Centro"
    ),
    make_response(
        3, "Bia", ["meio", None, "Caju, Umbu"], ts="30/04/2024 09:00:30", cesta=BASKET
    )
    | {"cep": "11.111-111", "pagamento": "CARTÃO", "bairro": "centro"},
    make_response(
        4,
        None,
        ["uma", "1,5 kg"],
        ts="30/04/2024 08:30:00",
        bairro="Centro",
        celular="4",
    ),
    make_response(
        5, "Ana", ["2"], round_id=2, ts=None, cep="11111-111", pagamento="Pix"
    ),
    make_response(6, "Ana", [], round_id=2, ts="01/06/2024 10:00:00", pagamento="Pix"),
]
ZONES = [
    (1, 10**7, 3 * 10**7, Decimal(9)),
    (3, 22222222, 22222222, Decimal(4)),
    (2, 22222222, 22222222, Decimal(5)),
]

# Maps each query name to the columns to compare and all expected rows.
EXPECTED = {
    "order_totals": (
        "response_id n_lines n_unpriced priced_total total",
        [
            (1, 1, 0, 7, 7),
            (2, 1, 0, 1.125, 1.125),
            (3, 3, 0, 75.775, 75.775),
            (4, 2, 1, 105, None),
        ]
        + [(5, 1, 0, 3.6, 3.6), (6, 0, 0, 0, 0)],
    ),
    "delivery_fees": (
        "round_id nome zone_id goods_total amount_due",
        [
            (1, "Ana", 2, 8.13, 13.13),
            (1, "Bia", None, 75.78, None),
            (1, None, None, None, None),
        ]
        + [(2, "Ana", 1, 3.6, 12.6)],
    ),
    "payment_totals": (
        "*",
        [(1, "cartão", 2, 0, 83.91), (1, "na", 1, 1, 0), (2, "pix", 1, 0, 3.6)],
    ),
    "report_reconciliation": (
        "*",
        [
            (1, 7, 1, 188.9, 188.91, 83.91, 186.65, 1, 1),
            (2, 1, 0, 3.6, 3.6, 3.6, 3.6, 0, 0),
        ],
    ),
    "superseded_orders": (
        "*",
        [(1, "Ana", 2, 2, 1.125, 8.125, 7), (2, "Ana", 2, 6, 0, 3.6, 3.6)],
    ),
    "price_index": (
        "*",
        [(1, 1, 1, 0, 1, 100), (2, 1, 2, 2, 113.8 / 114.25, 11_380 / 114.25)],
    ),
    "unpriced_lines": (
        "response_id item_no celular reason n_held",
        [(4, 1, "4", "no_quantity", 1)],
    ),
    "doubtful_quantities": (
        "response_id qt median_qt reason",
        [(4, 15, 8, "joined_digits")],
    ),
    "header_defects": (
        "round_id item_no defect",
        [(1, 4, "no_price"), (2, 3, "no_unit"), (2, 3, "zero_price")],
    ),
    "contact_conflicts": (
        "round_id field n_values slip_value stale",
        [(1, "cep", 2, "22222-222", False), (1, "pagamento", 2, "Cartão", False)],
    ),
    "late_submissions": (
        "response_id seconds_after_close seconds_behind",
        [(3, 30, None), (4, None, 1_830)],
    ),
    "postcode_repair": (
        "response_id proposed basis",
        [(3, "11111111", "digits"), (4, "11111111", "district"), (6, None, "none")],
    ),
    "harvest_list": (
        "product unit qt n_orders",
        [
            ("alface", "cesta", 1, 1),
            ("alface", "un", 1, 2),
            ("alface", "un", 2, 1),
            ("polpa de fruta", "100 g", 2, 1),
        ]
        + [("tomate", "cesta", 1, 1), ("tomate", "kg", 16, 2)],
    ),
    "flavour_demand": ("*", [(1, "100 g", "caju", 1, 1), (1, "100 g", "umbu", 1, 1)]),
    "explode_choices": (
        "choice_no produto choice",
        [(1, "Polpa de fruta ", "Caju"), (2, "Polpa de fruta ", "Umbu")],
    ),
    "pick_lists": (
        "round_id item_no stop_no nome running_qt remaining_qt",
        [
            (1, 1, 1, "Bia", 0.5, 0.5),
            (1, 1, 2, "Ana", 1, 0),
            (1, 2, 2, "Ana", 1, 15),
            (1, 2, 3, None, 16, 0),
        ]
        + [(1, 3, 1, "Bia", 2, 0), (1, 5, 1, "Bia", 1, 0), (2, 1, 1, "Ana", 2, 0)],
    ),
    "delivery_load": (
        "district n_drops n_lines max_lines",
        [("centro", 3, 6, 3), (None, 1, 1, 1)],
    ),
    "submission_lines": (
        "submission_id item_no total",
        [
            (1, 2, 7),
            (2, 1, 1.125),
            (3, 1, 1.125),
            (3, 3, 4),
            (3, 5, 70.65),
            (4, 1, None),
            (4, 2, 105),
            (5, 1, 3.6),
        ],
    ),
    "product_offers": (
        "round_id product preco promo",
        [
            (1, "alface", 2.25, False),
            (1, "cesta pequena", 70.65, False),
            (1, "polpa de fruta", 2, False),
        ]
        + [
            (1, "tomate", 7, False),
            (2, "alface", 1.8, True),
            (2, "figo", 0, False),
            (2, "tomate", 7, False),
        ],
    ),
    "product_demand": (
        "round_no product n_responses n_orders qt moving_qt",
        [
            (1, "alface", 4, 2, 1, 1),
            (1, "cesta pequena", 4, 1, 1, 1),
            (1, "polpa de fruta", 4, 1, 2, 2),
        ]
        + [
            (1, "tomate", 4, 2, 16, 16),
            (2, "alface", 2, 1, 2, 1.5),
            (2, "figo", 2, 0, 0, 0),
        ]
        + [(2, "tomate", 2, 0, 0, 8)],
    ),
    "catalog_changes": (
        "product change old_preco new_preco",
        [
            ("alface", "repriced", 2.25, 1.8),
            ("cesta pequena", "removed", 70.65, None),
            ("figo", "added", None, 0),
        ]
        + [("polpa de fruta", "removed", 2, None)],
    ),
    "basket_savings": ("*", [(1, "cesta_pequena", 70.65, 2, 0, 9.25, -61.4)]),
    "promotion_effect": ("*", [("alface", "un", 1, 1, 1, 0.5, 0.5, 1)]),
    "top_products": (
        "delivery_month place product revenue_share",
        [(MAY, 1, "tomate", 112 / 188.9), (MAY, 2, "cesta pequena", 70.65 / 188.9)]
        + [
            (MAY, 3, "polpa de fruta", 4 / 188.9),
            (MAY, 4, "alface", 2.25 / 188.9),
            (JUNE, 1, "alface", 1),
        ],
    ),
    "revenue_rollup": (
        "grain n_lines n_orders n_customers revenue",
        [
            ("all", 7, 5, 2, 192.5),
            ("hub", 7, 5, 2, 192.5),
            ("hub_month", 1, 1, 1, 3.6),
            ("hub_month", 6, 4, 2, 188.9),
        ]
        + [("hub_month_product", 1, 1, 1, revenue) for revenue in (3.6, 4, 70.65)]
        + [("hub_month_product", 2, 2, 1, 112), ("hub_month_product", 2, 2, 2, 2.25)]
        + [("month", 1, 1, 1, 3.6), ("month", 6, 4, 2, 188.9)],
    ),
    "customer_retention": ("*", [(1, MAY, 0, 2, 2, 1), (1, MAY, 1, 2, 1, 0.5)]),
    "customer_value": (
        "*",
        [("Ana", 0, 2, 11.725, 3, 3, 1), ("Bia", 35, 1, 75.775, 1, 1, 3)],
    ),
    "unpivot_wide_sheet": ("item_no resp", [(1, "3"), (2, None), (3, "um")]),
    "wide_sheet_totals": (
        "medida n_lines qt total",
        [("Figo", 1, None, None), ("un", 1, 3, 5.4)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("hand_worked"),
        form_rounds=ROUNDS,
        form_responses=RESPONSES,
        basket_options=[("cesta_pequena", 1, BASKET)],
        delivery_zones=ZONES,
        wide_responses=[
            {
                "row_id": 1,
                "round_id": 2,
                "x9": " 3",
                "x10": "NA",
                "x11": "um",
                "x12": "stray",
            }
        ],
        form_exports=[
            make_export(1, 2, make_sheet_csv(["Ana", "007", "1.5"], ["Ana", "-2", "2"]))
        ],
    )


@pytest.fixture(scope="module")
def results(spark, folder) -> dict[str, Future]:
    def run_query(name: str) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[name](spark, folder), *EXPECTED[name][0].split()
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    def round_values(rows: list[tuple]) -> list[list]:
        return [
            [
                round(float(value), 9) if isinstance(value, Decimal | float) else value
                for value in row
            ]
            for row in rows
        ]

    assert round_values(results[name].result()) == round_values(EXPECTED[name][1])


def test_column_profiles_infer_types_from_all_cells(spark, folder):
    profiles_df = QUERIES["profile_export_columns"](spark, folder).filter(
        "col_no IN (2, 3, 9, 10)"
    )
    assert collect_sorted_rows(profiles_df.drop("round_id", "header")) == [
        (2, 2, 1, 3, "text", 0),
        (3, 0, 0, None, "empty", 0),
        (9, 2, 2, 3, "integer", 1),
        (10, 2, 2, 3, "decimal", 0),
    ]


def test_elasticity_is_minus_one_when_demand_is_inversely_proportional_to_price(
    spark, tmp_path
):
    prices = {1: 1, 2: 3, 3: 1, 4: 3, 5: 3, 6: 0}
    rounds = [
        make_round(round_id, headers=[f"Figo (kg) - R$ {price}"])
        for round_id, price in prices.items()
    ]
    responses = [
        make_response(round_id, answers=["1"] * (price == 1), round_id=round_id)
        for round_id, price in prices.items()
    ]
    input_dir = append_to_tables(tmp_path, form_rounds=rounds, form_responses=responses)
    assert collect_sorted_rows(QUERIES["price_elasticity"](spark, input_dir)) == [
        ("figo", "kg", 5, 1, pytest.approx(-1))
    ]
