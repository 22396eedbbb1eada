"""Tests for product matching: name variants resolve to one product, and similarly named products stay distinct."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from packhouse.plans import products
from tests.builders import make_response, make_round, append_to_tables
from tests.comparing import get_expected_rows, collect_sorted_rows, run_sql

DAY = date(2024, 5, 1)
STAPLES = [
    "Tomate da Serra",
    "Tomate do Vale",
    "Couve",
    "Couve-flor",
    "Pimentão",
    "Pimenta",
    "Rapadura da Serra",
]
STAPLES += ["Alface", "Mel", "Doce de batata", "Batata doce", "Ovos tipo 1"]

# Expected (product, match basis) for form labels, each on a separate form, and for harvest lot labels.
FORM_MATCH_CASES = {
    "TOMATE DA SERRA": ("Tomate da Serra", "spelling"),
    "Tomate da Serra - PROMOÇÃO R$ 4,00": ("Tomate da Serra", "spelling"),
    'Tomate da Serra "do dia"': ("Tomate da Serra", "remark"),
    "Tomate do Vale (sem veneno)": ("Tomate do Vale", "remark"),
    "Couve\ncolheita nova": ("Couve", "remark"),
    "Mel extra": ("Mel", "remark"),
    "Pinhão – R$ 14,00": ("Pinhão", "spelling"),
    "Ovos tipo 2": ("Ovos tipo 2", "name"),
}
LOT_MATCH_CASES = {
    " tomates  serra": ("Tomate da Serra", "spelling"),
    "PIMENTÕES": ("Pimentão", "spelling"),
    unicodedata.normalize("NFD", "Pimentão"): ("Pimentão", "spelling"),
    "couveflor": ("Couve-flor", "spelling"),
    "Tomatte do Vale": ("Tomate do Vale", "typo"),
    "Tomatte do Vale (lote 2)": ("Tomate do Vale", "remark"),
    "Rapadura": ("Rapadura da Serra", "short_name"),
    "Tomate": ("Tomate", "name"),
    "Gel": ("Gel", "name"),
    "": (None, "no_product"),
    None: (None, "no_product"),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    def make_form_round(round_id, *labels):
        return make_round(
            round_id,
            headers=[
                *(f"{label} (kg) - R$ {2 + round_id % 2}" for label in labels),
                "Recado",
            ],
        )

    rounds = [make_form_round(round_id, *STAPLES) for round_id in range(30)]
    rounds += [
        make_form_round(round_id, label)
        for round_id, label in enumerate(FORM_MATCH_CASES, 101)
    ]
    return append_to_tables(
        tmp_path_factory.mktemp("wordings"),
        form_rounds=[*rounds, make_form_round(200, "Alface (roxa)", "Alface (crespa)")],
        form_responses=[
            make_response(1, round_id=0, answers=["4", "1"]),
            make_response(2, round_id=103, answers=["2"]),
        ],
        basket_options=[("cesta_pequena", 1, "PEQUENA - couve flor, Jaca")],
        harvest_lots=[
            (lot_id, DAY, label, " KG", Decimal(5))
            for lot_id, label in enumerate(LOT_MATCH_CASES)
        ],
    )


def test_labels_match_by_rule_and_similar_products_stay_distinct(
    spark_at_scale, tables
):
    matches = {
        (row.source, row.wording): row
        for row in products.product_matching(spark_at_scale, tables).collect()
    }
    canonical_names = [*STAPLES, "Alface (roxa)", "Alface (crespa)"]
    assert {key: (row.product, row.basis) for key, row in matches.items()} == {
        **{("form", label): (label, "name") for label in canonical_names},
        **{("form", label): match for label, match in FORM_MATCH_CASES.items()},
        **{("lot", label): match for label, match in LOT_MATCH_CASES.items()},
        ("form", "Recado"): (None, "no_product"),
        ("basket", "couve flor"): ("Couve-flor", "spelling"),
        ("basket", "Jaca"): ("Jaca", "name"),
    }
    id_name_pairs = {(row.product_id, row.product) for row in matches.values()}
    assert (
        len(id_name_pairs)
        == len(dict(id_name_pairs))
        == len({product for _, product in id_name_pairs})
    )
    assert matches["form", "Couve"].n_uses == 30


def test_varieties_on_separate_forms_stay_distinct_and_frequent_remarks_are_learned(
    spark, tmp_path
):
    crops = "Tomate Uva Banana Cebola Couve Alface Milho Manga Caju Quiabo Inhame Pepino".split()
    varieties = [
        "Tomate (cereja)",
        "Uva (sem semente)",
        'Banana "prata"',
        "Cebola (roxa)",
        "Alface (roxa)",
    ]
    remark_cases = {f"{crop} (da nossa horta)": crop for crop in crops} | {
        "Uva (bandeja 500 g)": "Uva"
    }
    expected = {label: label for label in [*crops, *varieties]} | remark_cases
    rounds = [
        make_round(round_id, headers=[f"{label} (kg) - R$ 2"])
        for round_id, label in enumerate(expected)
    ]
    matches_df = products.product_matching(
        spark, append_to_tables(tmp_path, form_rounds=rounds)
    )
    assert dict(collect_sorted_rows(matches_df, "wording", "product")) == expected


def test_balance_aggregates_demand_prices_and_supply_per_product(spark, tables):
    balance_df = (
        products.product_balance(spark, tables)
        .filter("product LIKE 'Tomate%'")
        .drop("product_id")
    )
    assert collect_sorted_rows(balance_df) == [
        (DAY, "Tomate", "kg", 0, 5, None, None, 0),
        (DAY, "Tomate da Serra", "kg", 6, 5, 2, 3, 1),
        (DAY, "Tomate do Vale", "kg", 1, 10, 2, 2, 0),
    ]


def test_sample_tables_have_one_product_per_crop_and_origin(spark, medium_tables):
    ids_by_crop = defaultdict(set)
    crops_by_id = defaultdict(set)
    for row in products.product_matching(spark, medium_tables).collect():
        normalized = (
            unicodedata.normalize("NFD", row.wording or "")
            .encode("ascii", "ignore")
            .decode()
            .lower()
        )
        if crop_match := re.match(
            r".+? d[ao] (serra|vale|brejo|vereda)", " ".join(normalized.split())
        ):
            ids_by_crop[crop_match[0]].add(row.product_id)
            crops_by_id[row.product_id].add(crop_match[0])
    crops_by_id.pop(None, None)
    assert len(ids_by_crop) > 100
    assert {
        crop: product_ids
        for crop, product_ids in ids_by_crop.items()
        if len(product_ids) > 1
    } == {}
    assert [crops for crops in crops_by_id.values() if len(crops) > 1] == []


def test_balance_totals_reconcile_with_orders_and_lots(spark, small_tables):
    lots_sql = "SELECT delivery_date, qt FROM harvest_lots WHERE qt >= 0 AND trim(product) <> ''"
    expected, actual = Counter(), Counter()
    for row in get_expected_rows("harvest_list", small_tables):
        expected["ordered", row["delivery_date"]] += row["qt"]
    for row in run_sql(lots_sql, small_tables).to_pylist():
        expected["supply", row["delivery_date"]] += row["qt"]
    for row in products.product_balance(spark, small_tables).collect():
        actual.update(
            {
                ("ordered", row.delivery_date): row.ordered,
                ("supply", row.delivery_date): row.supply or 0,
            }
        )
    assert actual == expected


def test_empty_tables_produce_empty_balance(spark, tmp_path):
    assert products.product_balance(spark, append_to_tables(tmp_path)).collect() == []
