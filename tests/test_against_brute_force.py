"""Brute-force checks for jobs that have no SQL equivalent or whose partitioning logic small inputs do not exercise."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from packhouse.operators import affinity, matching, vehicle_runs
from packhouse.plans import customers, products
from tests.builders import (
    make_response,
    make_round,
    make_df,
    make_responses_df,
    make_rounds_df,
)
from tests.comparing import (
    get_expected_rows,
    collect_sorted_rows,
    find_connected_components,
)


def test_households_match_connected_components_of_responses(spark, awkward_tables):
    responses = {
        row["response_id"]: row
        for row in get_expected_rows("cleaned_responses", awkward_tables)
    }
    ids_by_contact = defaultdict(list)
    for response_id, row in responses.items():
        if len(phone_digits := re.sub("[^0-9]", "", row["celular"] or "")) >= 11:
            ids_by_contact[phone_digits[-11:]].append(response_id)
        if "@" in (row["email"] or ""):
            ids_by_contact[row["email"].lower()].append(response_id)
    household_ids = find_connected_components(
        responses,
        [edge for ids in ids_by_contact.values() for edge in itertools.pairwise(ids)],
    )
    names_by_household = defaultdict(list)
    for response_id, row in responses.items():
        names_by_household[household_ids[response_id]].append(row["nome"])

    sizes = {
        household_id: (len(names), len(set(names) - {None}))
        for household_id, names in names_by_household.items()
    }
    expected = [
        (member_id, household_id, *sizes[household_id])
        for member_id, household_id in household_ids.items()
    ]
    assert collect_sorted_rows(
        customers.household_clusters(spark, awkward_tables)
    ) == sorted(expected)


def test_address_variants_resolve_to_same_id(spark):
    address_groups = [
        [
            "Rua das Acácias, 12",
            "R. DAS ACACIAS 12, ap. 3",
            "rua das acácias, nº 12\nfundos",
            "Rua das Acásias, 12",
        ],
        ["Rua das Acácias, 121"],
        [
            "Avenida das Acácias, 12",
            "Av. das Acácias 12 - seguir a estrada de terra, virar depois da ponte",
        ],
        ["Av. das Acácias 12 - depois da ponte, km 4", "Avenida das Acácias, 12, km 4"],
        [
            "Quadra 5 perto da escola, casa A",
            "Qd. 5 Casa A",
            "Quadra 5 perto da escola casa A (fundos)",
        ],
        ["Quadra 5 perto da escola, casa B"],
        ["Quadra 5 perto da escola, cj 7 lt 44"],
        ["Quadra 5 perto da casa B"],
        ["Quadra 5 perto da escola", "Qd 5, perto da escola"],
        ["Quadra 5 atrás da igreja"],
        ["Rua 7 esquina com a Rua 9, nº 120"],
        ["Rua 7 esquina com a Rua 30, nº 880"],
        ["Rua A, 5"],
        ["Rua B, 5"],
        ["Rua 7 de Setembro, 5"],
        ["Rua 8 de Setembro, 5"],
        ["Sítio Alegre", "sitio alegre."],
        [
            "Quadra 5 Conjunto 3 Casa 10",
            "Qd. 5, conjunto 3, perto da escola, casa 10, ap. 2",
        ],
        ["Quadra 5 Conjunto 3 Casa 44"],
        ["SHIS QI 15 conjunto 2 casa 1"],
        ["SHIS QI 15 conjunto 9 casa 30"],
        ["Rua Marechal Deodoro Lima, 10", "Rua Marechal Deodro Lima, 10"],
    ]
    raw_addresses = [address for variants in address_groups for address in variants]
    responses = [
        make_response(
            response_id, f"Cliente {response_id}", endereco=address, bairro="Centro"
        )
        for response_id, address in enumerate([*raw_addresses, None, "NA", "???"])
    ]
    responses.append(
        make_response(99, round_id=2, endereco=raw_addresses[0], bairro="Centro")
    )
    rounds_df = make_rounds_df(spark, make_round(1), make_round(2, hub_id=2))
    matched_df = matching.match_addresses(
        make_responses_df(spark, *responses), rounds_df
    )

    expected = [
        (raw_addresses.index(address), raw_addresses.index(variants[0]), len(variants))
        for variants in address_groups
        for address in variants
    ]
    assert collect_sorted_rows(matched_df, "response_id", "doorstep_id", "n_slips") == [
        *expected,
        (99, 99, 1),
    ]


def test_distinct_house_identifiers_never_match_regardless_of_directions(spark):
    streets = ["Quadra 5", "Rua das Acácias, 12"]
    directions = [
        "",
        "perto da escola",
        "ao lado do bar do Zé",
        "seguir a estrada de terra",
        'portão "azul"',
        "fundos",
    ]
    identifiers = [
        "casa A",
        "casa B",
        "casa AB",
        "casa AC",
        "casa II",
        "casa III",
        "lt 4",
        "lt 44",
        "cj 4",
        "nº 7",
        "km 7",
    ]
    identifiers += [
        "casa azul",
        "casa verde",
        "portão A",
        "portão B",
        "portão 2",
        "esquina com a rua 9",
        "120",
    ]
    cases = [
        (
            street,
            identifier,
            f"{street}{separator}{separator.join(filter(None, parts))}",
        )
        for street, direction, identifier, separator in itertools.product(
            streets, directions, identifiers, [" ", ", ", " - ", "\n"]
        )
        for parts in ((direction, identifier), (identifier, direction))
    ]
    responses = [
        make_response(response_id, endereco=address, bairro="Centro")
        for response_id, (*_, address) in enumerate(cases)
    ]
    matched_df = matching.match_addresses(
        make_responses_df(spark, *responses), make_rounds_df(spark, make_round(1))
    )
    houses_by_key = defaultdict(set)
    for response_id, address_key in collect_sorted_rows(
        matched_df, "response_id", "doorstep"
    ):
        houses_by_key[address_key].add(cases[response_id][:2])
    assert {
        address_key: houses
        for address_key, houses in houses_by_key.items()
        if len(houses) > 1
    } == {}
    assert len(houses_by_key) < 3 * len(streets) * len(identifiers)


def generate_orders() -> list[set[str]]:
    rng = random.Random(11)
    orders = [
        set(rng.choices("abcdefghié", range(1, 11), k=rng.randint(1, 6)))
        for _ in range(200)
    ]
    return [*orders, *[set("abcxyz")] * 100, {f"rare {i}" for i in range(300)}]


@pytest.mark.parametrize(("min_orders", "one_in"), [(20, 200), (1, 43), (400, 200)])
def test_frequent_itemsets_are_complete_and_exact(spark, min_orders, one_in):
    orders = generate_orders()
    subsets = (
        itertools.combinations(sorted(order), size)
        for order in orders[:-1]
        for size in range(2, 7)
    )
    expected = [
        (list(items), len(items), count, count / len(orders))
        for items, count in Counter(itertools.chain.from_iterable(subsets)).items()
        if count >= min_orders and count * one_in >= len(orders)
    ]
    lines = [
        (response_id, product, False)
        for response_id, order in enumerate(orders)
        for product in order
    ]
    lines += [
        *lines[:50],
        *((response_id, "cesta", True) for response_id in range(-50, 50)),
    ]
    purchases_df = make_df(
        spark, "response_id bigint, product string, is_basket boolean", lines
    )
    assert collect_sorted_rows(
        affinity.find_frequent_itemsets(purchases_df, min_orders, one_in)
    ) == sorted(expected)


def test_frequent_itemsets_are_counted_in_batches_without_expanding_large_orders(
    spark, monkeypatch
):
    monkeypatch.setattr(affinity, "SETS_PER_TASK", 2_000)
    triples = [[f"{i} {letter}" for letter in "abc"] for i in range(50)]
    orders = [*triples * 2, *[list(itertools.chain(*triples))] * 3]
    lines = [
        (response_id, product, False)
        for response_id, order in enumerate(orders)
        for product in order
    ]
    itemsets_df = affinity.find_frequent_itemsets(
        make_df(spark, "response_id int, product string, is_basket boolean", lines), 5
    )
    subsets = (
        items
        for triple in triples
        for size in (2, 3)
        for items in itertools.combinations(triple, size)
    )
    assert collect_sorted_rows(itemsets_df, "products", "n_orders") == sorted(
        (list(items), 5) for items in subsets
    )


def test_frequent_itemsets_match_reference_on_sample_tables(spark, small_tables):
    orders_by_product = defaultdict(set)
    for line in get_expected_rows("purchase_facts", small_tables):
        if not line["is_basket"]:
            orders_by_product[line["product"]].add(line["response_id"])
    level, expected = {
        (name,): orders for name, orders in orders_by_product.items()
    }, []
    while level:
        candidates = {
            (*items, name): level[items] & orders_by_product[name]
            for items in level
            for name in orders_by_product
            if name > items[-1]
        }
        level = {
            items: orders for items, orders in candidates.items() if len(orders) >= 20
        }
        expected += [(list(items), len(orders)) for items, orders in level.items()]
    assert collect_sorted_rows(
        products.frequent_product_sets(spark, small_tables), "products", "n_orders"
    ) == sorted(expected)


def test_co_occurrence_counts_are_exact_when_wide_batch_is_split(spark, monkeypatch):
    monkeypatch.setattr(affinity, "MAX_MATRIX_COLUMNS", 8)
    orders = generate_orders()
    pair_counts = Counter(
        pair
        for order in orders
        for pair in itertools.combinations_with_replacement(sorted(order), 2)
    )
    orders_df = make_df(
        spark, "products array<string>", [(list(order),) for order in orders]
    )
    assert collect_sorted_rows(affinity.count_co_occurrences(orders_df)) == sorted(
        (*pair, n) for pair, n in pair_counts.items()
    )


@pytest.mark.parametrize("block_size", [7, 1024])
def test_delivery_runs_are_independent_of_block_size(spark, block_size):
    rng, capacity = random.Random(13), 20
    random_loads = [rng.choice([0, 1, 1, 2, 5, 20, 33]) for _ in range(300)]
    routes = {1: random_loads, 2: [1] * 60 + [0] * 60 + [1], 3: [4], 4: [0]}
    expected = []
    for round_id, loads in routes.items():
        runs = []
        for stop_no, load in enumerate(loads, 1):
            if load and runs and sum(runs[-1].values()) + load <= capacity:
                runs[-1][stop_no] = load
            elif load:
                runs.append({stop_no: load})
        expected += [
            (round_id, run_no, min(run), max(run), len(run), sum(run.values()))
            for run_no, run in enumerate(runs, 1)
        ]

    stops = [
        (round_id, stop_no, load)
        for round_id, loads in routes.items()
        for stop_no, load in enumerate(loads, 1)
    ]
    stops_df = make_df(spark, "round_id bigint, stop_no bigint, n_packed bigint", stops)
    assert (
        collect_sorted_rows(
            vehicle_runs.assign_delivery_runs(stops_df, capacity, block_size)
        )
        == expected
    )
