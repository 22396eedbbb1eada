"""Unit tests for cell-level parsing and formatting functions, using hand-computed examples."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from packhouse.functions import (
    addresses,
    cells,
    contacts,
    csv_text,
    formatting,
    quantities,
)
from packhouse.operators import catalog, pricing
from tests.builders import make_round, make_csv, make_df, make_rounds_df
from tests.comparing import collect_sorted_rows


def assert_maps(spark, column_fn, examples: dict, input_type: str = "string") -> None:
    df = make_df(spark, f"value {input_type}", [(value,) for value in examples])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == examples


def test_clean_removes_only_surrounding_spaces_tabs_and_exact_na(spark):
    examples = {
        " \ta b\t ": "a b",
        " NA ": None,
        "\t": None,
        "": None,
        None: None,
        "na": "na",
        "\nx": "\nx",
        "0": "0",
    }
    assert_maps(spark, cells.clean, examples)


def test_form_timestamps_are_parsed_strictly_without_timezone(spark):
    invalid_timestamps = [
        "31/02/2024 10:00:00",
        "1/3/2024 10:00:00",
        "10/03/2024",
        "10/03/2024 24:00:00",
    ]
    invalid_timestamps.append("2024-03-10 10:00:00")
    examples = {
        "10/03/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid_timestamps),
    }
    assert_maps(spark, cells.parse_form_time, examples)


def test_parses_product_unit_and_price_from_headers(spark):
    expected = {
        "Mel (0.5 kg) - R$ 20,00": ("Mel ", "0.5 kg", Decimal("20.00")),
        "Ovos (caipira) (dúzia) - R$12,00": (
            "Ovos (caipira) ",
            "dúzia",
            Decimal("12.00"),
        ),
        "Mel (pote (500 g)) - R$ 9,005": ("Mel (pote ", "500 g)", Decimal("9.01")),
        "Salsa - R$ 2": ("Salsa", "Salsa", Decimal("2.00")),
        "Caixa (un) - R$ 1.234,56": ("Caixa ", "un", None),
        "Uva (kg) - R$ 9,00 - R$ 8,00": ("Uva ", "kg", Decimal("9.00")),
        "Observações": ("Observações", "Observações", None),
    }
    rounds_df = make_rounds_df(
        spark, make_round(1, headers=[*expected, "Troco para PAGAMENTO", " "])
    )
    catalog_df = catalog.build_price_catalog(
        catalog.parse_item_headers(catalog.item_headers(rounds_df, ()))
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            catalog_df, "header", "produto", "medida", "preco"
        )
    } == expected


def test_quantity_parsing_follows_billing_rule(spark):
    examples = {
        ("Tomate", "12 kg"): 12,
        ("Tomate", "MEIA dúzia"): 0.5,
        ("Tomate", "1 e meio"): 0.5,
        ("Tomate", "1,5 kg"): 15,
        ("Tomate", "2 x 500g"): 2500,
        ("Tomate", "-1"): 1,
        ("Tomate", "0"): 0,
        ("Tomate", "uma"): None,
        ("Tomate", "9" * 12): None,
        ("POLPA DE FRUTA", "Acerola, Caju, Uva"): 3,
        ("Polpa de fruta", "meia"): 1,
        ("Polpas de fruta", "Acerola, Caju"): None,
        (None, "50"): None,
    }
    quantity = quantities.parse_quantity("resp", quantities.is_pulp("produto"))
    parsed_df = make_df(spark, "produto string, resp string", examples).withColumn(
        "qt", quantity
    )
    assert {
        (product, answer): qt for product, answer, qt in parsed_df.collect()
    } == examples


def test_formats_numbers_as_money_raw_quantity_and_compact(spark):
    money_examples = {
        Decimal("1.125"): "R$ 1,13",
        Decimal("1234.5"): "R$ 1234,50",
        None: "R$ NA",
    }
    assert_maps(spark, formatting.format_money, money_examples, "decimal(25,3)")
    raw_examples = {
        Decimal("1.125"): "1.125",
        Decimal("100"): "100",
        Decimal("0.05"): "0.05",
        Decimal(0): "0",
        None: "NA",
    }
    assert_maps(spark, formatting.format_raw, raw_examples, "decimal(25,3)")
    assert_maps(
        spark,
        formatting.format_quantity,
        {Decimal(2): "2,0", None: "NA"},
        "decimal(12,1)",
    )
    compact_examples = {Decimal(100000): "100000", Decimal("2.5"): "2,5", None: None}
    assert_maps(spark, formatting.format_compact, compact_examples, "decimal(22,1)")


def test_postcode_keys_ignore_only_hyphens(spark):
    examples = {
        "70200-100": 70200100.0,
        "70.200-100": 70.2001,
        "70200 100": None,
        "1e5": None,
        "-": None,
    }
    assert_maps(spark, contacts.postcode_key, examples)


def test_report_names_differ_from_source_sheet_names(spark):
    examples = {
        "respostas (respostas).csv": "pedidos (pedidos)",
        "Respostas.csv": "Respostas_pedidos",
        "a.CSV": "a.CSV_pedidos",
    }
    assert_maps(
        spark,
        lambda name: formatting.report_target_name(name, F.lit("pedidos")),
        examples,
    )


def test_addresses_are_normalised_to_street_and_number(spark):
    examples = {
        "R. das Acácias, nº 012, ap. 3": ["rua das acacias", "12"],
        "Av. 7 de Maio 120B - fundos": ["avenida 7 de maio", "120b"],
        "Rua 5, 20": ["rua 5", "20"],
        "Sítio Alegre": ["sitio alegre", None],
    }
    assert_maps(
        spark,
        lambda raw_address: F.array(
            *addresses.split_address(addresses.normalise_address(raw_address))
        ),
        examples,
    )


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(1)

    def make_random_cell() -> str:
        return "".join(
            rng.choices(['"', ",", "\n", "\r\n", "\r", "a", "é"], k=rng.randrange(4))
        )

    texts = [
        make_csv(
            [[make_random_cell() for _ in range(3)] for _ in range(4)],
            rng.choice(["\n", "\r\n"]),
        )
        for _ in range(200)
    ]
    texts.append(make_csv([['a "long", cell\n' * 8_000, "b"], *[["c", 'd"']] * 30_000]))
    examples = {
        text: [
            [value or None for value in row]
            for row in csv.reader(io.StringIO(text, newline=""))
        ]
        for text in texts
    }

    def parse_csv(text):
        return F.when(
            csv_text.is_well_formed(text),
            F.transform(csv_text.split_records(text), csv_text.split_cells),
        )

    assert_maps(spark, parse_csv, examples)


def test_csv_with_stray_quotes_is_malformed(spark):
    malformed_texts = ['a,"b', 'a,b"', '"a"b', 'a"b"', ' "a"', '"a" ,b', '"a""']
    assert_maps(
        spark,
        csv_text.is_well_formed,
        {**dict.fromkeys(malformed_texts, False), '"a""",""\r\n': True, "": True},
    )


def test_intact_records_stop_before_first_malformed_record(spark):
    # The malformed CSV contents are synthetic.
    valid_prefix = 'a,"b\nc"\r\n\nd\re\n'
    examples = {
        valid_prefix + suffix: valid_prefix
        for suffix in ("", 'f,"g\nh', 'f"\ng', '"f"g\nh', '"f"\r', '"f\n",g"\nh')
    }
    large_csv = '"a",b\n' * 50_000
    assert_maps(
        spark,
        csv_text.intact_records,
        {**examples, '"': "", "a,b": "a,b", f'{large_csv}"': large_csv},
    )


def test_explode_choices_supports_custom_column_and_delimiter(spark):
    df = make_df(
        spark, "id int, item string", [(1, "Caju | Umbu | "), (2, "a, b"), (3, None)]
    )
    choices = collect_sorted_rows(
        pricing.explode_choices(df, "item", " | "), "id", "choice_no", "choice"
    )
    assert choices == [
        (1, 1, "Caju"),
        (1, 2, "Umbu"),
        (1, 3, ""),
        (2, 1, "a, b"),
        (3, None, None),
    ]
