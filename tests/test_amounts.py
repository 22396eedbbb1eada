"""Test that a quantity is high confidence only when the entire answer was parsed. All answers are synthetic."""

import itertools
from decimal import Decimal

from packhouse.models.intended_quantities import (
    HIGH_CONFIDENCE_BASES,
    infer_intended_quantities,
)
from packhouse.plans.checks import bill_corrections
from tests.builders import make_response, make_round, append_to_tables, make_order_book
from tests.comparing import collect_sorted_rows

ITEMS = [
    "Tomate da Serra (kg)",
    "Ovos (dúzia)",
    "Couve (maço)",
    "Mel (pote 500 g)",
    "Boi (arroba)",
]
ITEMS += ["Morango (bandeja 300 g)", "Banana (cacho)", "Alface (pé)", "Uva (1 kg)"]
TOMATOES, EGGS, KALE, HONEY, BEEF, BERRIES, BANANAS, LETTUCE, GRAPES = range(1, 10)

EXPECTED_QUANTITIES = {
    (TOMATOES, "2 de 500g"): "1",
    (TOMATOES, "3 pacotes de 200g"): "0.6",
    (TOMATOES, "dois mil gramas"): "2",
    (TOMATOES, "mil e quinhentos gramas"): "1.5",
    (TOMATOES, "1 kg e 200 g"): "1.2",
    (TOMATOES, "um quilo e meio"): "1.5",
    (TOMATOES, "um quarto de quilo"): "0.25",
    (TOMATOES, "não mande verde, 2 kg"): "2",
    (TOMATOES, "tomate 2 kg, nada muito maduro"): "2",
    (TOMATOES, "Quero 2 kg de tomates da serra, por favor 🙂"): "2",
    (TOMATOES, '3 dos "graúdos"'): "3",
    (TOMATOES, "2\nbem maduros"): "2",
    (TOMATOES, "2x"): "2",
    (TOMATOES, "não quero tomate desta vez, obrigada!"): "0",
    (TOMATOES, "nada"): "0",
    (EGGS, "6 ovos"): "0.5",
    (EGGS, "uma dúzia e 3 unidades"): "1.25",
    (KALE, "meio maço"): "0.5",
    (KALE, "2 unidades"): "2",
    (HONEY, "2 potes"): "2",
    (HONEY, "1,5 kg"): "3",
    (BEEF, "duas arrobas"): "2",
    (BERRIES, "2 bandejas de morango"): "2",
    (BANANAS, "3 cachos"): "3",
    (LETTUCE, "2 alfaces"): "2",
}
AMBIGUOUS_ANSWERS = [
    "10 reais",
    "R$ 10",
    "25/04",
    "3/2",
    "2 tomates",
    "2 maços",
    "1 kg e 200",
    "200 g e 1 kg",
    "2 kg 3 kg",
    "-1",
]
AMBIGUOUS_ANSWERS += [
    "1 kg e 2 litros",
    "2 x 3",
    "2 kg de 500 g",
    ",5",
    "2?",
    "não, 2 kg",
    "não cancelar",
    "nada muito maduro",
]
AMBIGUOUS_ANSWERS += [
    "não quero tomate verde",
    "não, quero tomate",
    "1 verde e 2 maduros",
    "2 arrobas",
    "mais 2",
    "meio maduro",
]


def collect_parsed_quantities(spark, answers) -> dict:
    responses = [
        make_response(response_id, answers=[None] * (item_no - 1) + [text])
        for response_id, (item_no, text) in enumerate(answers)
    ]
    order_book = make_order_book(
        spark, [make_round(1, headers=[f"{item} - R$ 2" for item in ITEMS])], responses
    )
    rows = collect_sorted_rows(
        infer_intended_quantities(order_book.offered_lines),
        "item_no",
        "resp",
        "intended_qt",
        "basis",
    )
    return {
        (item_no, text): (quantity, basis in HIGH_CONFIDENCE_BASES)
        for item_no, text, quantity, basis in rows
    }


def test_pairs_units_with_their_numbers_and_leaves_ambiguous_answers_unparsed(spark):
    expected = {
        answer: (Decimal(quantity), True)
        for answer, quantity in EXPECTED_QUANTITIES.items()
    }
    expected |= {(TOMATOES, text): (None, False) for text in AMBIGUOUS_ANSWERS}
    assert collect_parsed_quantities(spark, expected) == expected


def test_piece_counts_and_mismatched_packs_map_to_item_packs_with_low_confidence(spark):
    expected_quantities = {
        (BERRIES, "6 morangos"): 6,
        (BANANAS, "uma dúzia"): 12,
        (HONEY, "1 caixa"): 1,
        (GRAPES, "dois cachos"): 2,
    }
    assert collect_parsed_quantities(spark, expected_quantities) == {
        answer: (quantity, False) for answer, quantity in expected_quantities.items()
    }


def test_unknown_word_or_extra_number_at_any_position_prevents_high_confidence(spark):
    perturbed_answers = {
        (item_no, " ".join([*words[:position], extra_token, *words[position:]]))
        for (item_no, text), extra_token in itertools.product(
            EXPECTED_QUANTITIES, ["talvez", "reais", "cada", "ontem,", "4017", "7,25"]
        )
        for words in [text.split()]
        for position in range(len(words) + 1)
    }
    parsed = collect_parsed_quantities(spark, perturbed_answers)
    assert parsed.keys() == perturbed_answers
    assert [
        answer
        for answer, (_, is_high_confidence) in parsed.items()
        if is_high_confidence
    ] == []


def test_bill_corrections_skip_correct_bills_and_leave_unparsed_amounts_null(
    spark, tmp_path
):
    answers = ["não mande verde, 2 kg", "10 reais", "2 de 500g"]
    responses = [
        make_response(response_id, f"Cliente {response_id}", [None, text])
        for response_id, text in enumerate(answers)
    ]
    tables_dir = append_to_tables(
        tmp_path, form_rounds=[make_round(1)], form_responses=responses
    )
    assert collect_sorted_rows(
        bill_corrections(spark, tables_dir), "response_id", "reason", "amount"
    ) == [
        (1, "unclear_quantity", None),
        (2, "misread_quantity", -2_499 * 7),
    ]
