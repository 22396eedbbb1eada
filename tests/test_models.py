"""Tests for ML models: holdout accuracy, no data leakage from holdout rounds, and reproducibility."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from packhouse.models.demand_forecast import forecast_demand
from packhouse.models.intended_quantities import infer_intended_quantities
from packhouse.models.recommendations import recommend_products
from packhouse.models.reorder import predict_reorders
from packhouse.models.segments import fill_empty_segments, segment_customers
from packhouse.order_book import OrderBook
from packhouse.plans import estimates
from packhouse.sources.folders import VersionedFolder
from tests.builders import make_response, make_round, make_order_book, make_df
from tests.comparing import get_expected_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def held_out(medium_tables) -> set[int]:
    calendar = sorted(
        get_expected_rows("round_calendar", medium_tables),
        key=lambda row: row["round_no"],
    )
    return set(
        {
            row["hub_id"]: row["round_id"] for row in calendar if row["round_no"] >= 4
        }.values()
    )


@pytest.fixture(scope="module")
def tampered(spark_at_scale, medium_tables, held_out) -> OrderBook:
    """Return the sample order book, partitioned differently, with holdout responses filtered and altered."""
    book = OrderBook.load(spark_at_scale, medium_tables)
    is_held_out = F.col("round_id").isin(held_out)
    holdout_subset_df = book.responses.where(is_held_out & F.col("nome").contains("e"))
    altered_df = holdout_subset_df.withColumn("answers", F.reverse("answers"))
    return OrderBook(
        book.forms, book.responses.where(~is_held_out).unionByName(altered_df)
    )


def read_evaluation(spark, output: str, model: str) -> list:
    return spark.read.json(
        VersionedFolder(spark, f"{output}/evaluations/{model}").current_path()
    ).collect()


def test_forecast_beats_last_value_baseline_without_leakage(
    spark, medium_tables, held_out, tampered, output
):
    last_sold, expected = {}, []
    for row in sorted(
        get_expected_rows("product_demand", medium_tables),
        key=lambda row: row["round_no"],
    ):
        series_key = (row["product"], row["unit"], row["hub_id"])
        if row["round_id"] in held_out:
            expected.append(
                (row["round_id"], *series_key, row["qt"], last_sold.get(series_key, 0))
            )
        last_sold[series_key] = row["qt"]

    forecast = collect_sorted_rows(
        estimates.demand_forecast(spark, medium_tables, output)
    )
    assert [row[:-1] for row in forecast] == sorted(expected)
    actual, baseline, predicted = np.array([row[-3:] for row in forecast], float).T
    assert predicted.min() >= 0
    [metrics] = read_evaluation(spark, output, "demand_forecast")
    assert metrics.forecast_error == pytest.approx(abs(predicted - actual).sum())
    assert (
        metrics.forecast_error
        < metrics.baseline_error
        == pytest.approx(abs(baseline - actual).sum())
    )
    assert [
        row[-1] for row in collect_sorted_rows(forecast_demand(tampered.demand))
    ] == list(predicted)


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium_tables, held_out, tampered, output
):
    purchases = get_expected_rows("purchase_facts", medium_tables)
    offers_by_hub = defaultdict(set)
    for offer in get_expected_rows("product_offers", medium_tables):
        if offer["round_id"] in held_out:
            offers_by_hub[offer["hub_id"]].add(offer["product"])
    train_purchases = [
        line
        for line in purchases
        if line["round_id"] not in held_out and line["hub_id"] in offers_by_hub
    ]
    holdout_purchases = {
        (line["hub_id"], line["nome"], line["product"])
        for line in purchases
        if line["round_id"] in held_out
    }
    known_customers = {
        (line["hub_id"], line["nome"])
        for line in train_purchases
        if line["nome"] is not None
    }
    sales_counts = Counter(
        (line["hub_id"], line["product"]) for line in train_purchases
    )
    best_sellers = {
        hub: sorted(products, key=lambda name: (-sales_counts[hub, name], name))[:5]
        for hub, products in offers_by_hub.items()
    }

    recommendations = collect_sorted_rows(
        estimates.product_recommendations(spark, medium_tables, output)
    )
    assert [row[:3] for row in recommendations] == [
        (*customer, rank)
        for customer in sorted(known_customers)
        for rank in range(1, 6)
    ]
    offered_recommendations = {
        (hub, name, product)
        for hub, name, _, product, _ in recommendations
        if product in offers_by_hub[hub]
    }
    assert len(offered_recommendations) == len(recommendations)
    assert all(
        hit == ((hub, name, product) in holdout_purchases)
        for hub, name, _, product, hit in recommendations
    )
    [metrics] = read_evaluation(spark, output, "product_recommendations")
    assert metrics.baseline_hits == sum(
        (hub, name, product) in holdout_purchases
        for hub, name in known_customers
        for product in best_sellers[hub]
    )
    assert (
        metrics.hits
        == sum(row[-1] for row in recommendations)
        >= 1.2 * metrics.baseline_hits
    )
    tampered_result_df, _ = recommend_products(
        tampered.calendar, tampered.forms.offers, tampered.purchases
    )
    assert collect_sorted_rows(tampered_result_df.drop("bought")) == [
        row[:-1] for row in recommendations
    ]


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize("n_rounds", [1, 4])
def test_models_handle_short_or_constant_history(spark, n_rounds):
    round_ids = range(1, n_rounds + 1)
    responses = [make_response(round_id, round_id=round_id) for round_id in round_ids]
    book = make_order_book(
        spark, [make_round(round_id) for round_id in round_ids], responses
    )
    has_holdout = n_rounds >= 4
    assert [
        0 <= row[-1] < 2 for row in collect_sorted_rows(forecast_demand(book.demand))
    ] == [True, True] * has_holdout
    assert [
        0.5 < row[-1] <= 1
        for row in collect_sorted_rows(predict_reorders(book.responses, book.calendar))
    ] == [True] * has_holdout
    recommendations_df, _ = recommend_products(
        book.calendar, book.forms.offers, book.purchases
    )
    assert (
        collect_sorted_rows(recommendations_df, "place", "product")
        == [(1, "alface"), (2, "tomate")] * has_holdout
    )


def test_segments_are_compact_converged_and_reproducible(
    spark, spark_at_scale, medium_tables, output
):
    purchases_pdf = pd.DataFrame(get_expected_rows("purchase_facts", medium_tables))
    counts = pd.crosstab(purchases_pdf["nome"], purchases_pdf["product"]).loc[
        lambda pdf: pdf.sum(axis=1) >= 10
    ]
    profiles = counts.div(np.linalg.norm(counts, axis=1), axis=0)

    actual = collect_sorted_rows(
        estimates.customer_segments(spark, medium_tables, output)
    )
    assert [row[:2] for row in actual] == list(counts.sum(axis=1).items())
    segment_ids = np.array([row[2] for row in actual])
    centroids = profiles.groupby(segment_ids).mean()
    squared_distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = squared_distances[np.arange(len(actual)), segment_ids - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances)
    assert (assigned_distances <= squared_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.87 * ((profiles - profiles.mean()) ** 2).values.sum()
    )
    stored_rows = collect_sorted_rows(
        spark.read.parquet(
            VersionedFolder(spark, f"{output}/segment_profiles").current_path()
        )
    )
    assert [mean for *_, mean in stored_rows] == pytest.approx(
        [centroids.at[segment_id, product] for segment_id, product, _ in stored_rows]
    )
    assert [
        row[2]
        for row in collect_sorted_rows(
            estimates.customer_segments(spark_at_scale, medium_tables)
        )
    ] == list(segment_ids)


@pytest.mark.parametrize("n_tastes", [0, 2, 6])
def test_each_distinct_profile_gets_its_own_segment(spark, n_tastes):
    purchases = [
        (f"{profile_id}/{multiplier}", product)
        for profile_id in range(n_tastes)
        for multiplier in range(1, 40 if profile_id == 0 else 3)
        for product in (["figo"] * (9 + profile_id) + ["uva"]) * multiplier
    ]
    customers_df, _ = segment_customers(
        make_df(spark, "nome string, product string", purchases)
    )
    assignments = {
        (name[0], segment)
        for name, segment in collect_sorted_rows(customers_df, "nome", "segment")
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == n_tastes


def test_empty_segment_is_filled_with_whole_profile_from_multi_profile_segment(spark):
    members_df = make_df(
        spark,
        "profile array<int>, segment int",
        [([1], 1), ([2], 1), ([2], 1), ([3], 2)],
    )
    assert collect_sorted_rows(fill_empty_segments(members_df, [3, 4])) == [
        ([1], 1),
        ([2], 3),
        ([2], 3),
        ([3], 2),
    ]


def test_infers_intended_quantities_from_free_text_answers(spark):
    headers = [
        "Tomate (kg) - R$ 2",
        "Ovos (dúzia) - R$ 2",
        "Couve (maço) - R$ 2",
        "Café (250 g) - R$ 2",
        "Cará - R$ 2",
    ]
    expected = {
        (1, "uma"): "1",
        (1, "Dois quilos"): "2",
        (1, "1 e meio"): "1.5",
        (1, "1,5 kg"): "1.5",
        (1, "1½"): "1.5",
        (1, "1/2"): "0.5",
        (1, "２"): "2",
        (1, "2 meio verdes"): "2",
        (1, "300g"): "0.3",
        (1, "2 x 250g"): "0.5",
        (1, "750"): "0.75",
        (1, "2 ou 3"): "3",
        (1, "sim"): "3",
        (1, "igual ao pedido 20240000123456"): None,
        (1, "9" * 400): None,
        (1, "Tocar duas vezes"): None,
        (1, "Trazer sem embalagem"): None,
        (1, "2 kg, aliás cancelar"): None,
        (1, "2 kg, não muito maduros"): "2",
        (1, "120 kg"): "120",
        (1, "400 kg"): "400",
        (1, "1.000 g"): "1",
        (1, "1.500 kg"): "1.5",
        (1, "vinte"): "20",
        (1, "quero vinte e cinco"): "25",
        (1, "duzentos e cinquenta gramas"): "0.25",
        (1, "hoje não"): "0",
        (1, "sem tomate"): "0",
        (1, "cancelar"): "0",
        (1, "dispenso"): "0",
        (1, "não precisa"): "0",
        (2, "Meia dúzia"): "0.5",
        (2, "6 unidades"): "0.5",
        (3, "2 maços"): "2",
        (3, "300g"): None,
        (4, "meio quilo"): "2",
        (4, "2 unidades"): "2",
        (5, "500 gramas"): "0.5",
    }
    typical_responses = [
        make_response(-i, answers=["3 kg", "1", "1 maço", "1", "2 kg"])
        for i in range(1, 9)
    ]
    edge_cases = [
        make_response(i, answers=[None] * (item_no - 1) + [text])
        for i, (item_no, text) in enumerate(expected)
    ]
    inferred_df = infer_intended_quantities(
        make_order_book(
            spark, [make_round(1, headers=headers)], typical_responses + edge_cases
        ).offered_lines
    )
    actual = collect_sorted_rows(
        inferred_df.where("response_id >= 0"), "item_no", "resp", "intended_qt"
    )
    assert actual == sorted(
        (*answer, quantity and Decimal(quantity))
        for answer, quantity in expected.items()
    )
    flagged_df = inferred_df.where("unusual AND intended_qt IS NOT NULL")
    assert collect_sorted_rows(flagged_df, "resp", "basis") == [
        ("400 kg", "stated"),
        ("750", "grams"),
    ]


def test_most_masked_quantities_are_imputed_correctly(spark, medium_tables):
    simple_answers_df = OrderBook.load(spark, medium_tables).offered_lines.where(
        F.col("resp").rlike(r"\A\d( \p{L}+)?\z")
    )
    masked_df = simple_answers_df.withColumn(
        "resp", F.expr("IF(hash(response_id, item_no) % 10 = 0, 'sim', resp)")
    )
    accuracy_df = (
        infer_intended_quantities(masked_df)
        .groupBy(F.col("resp") == "sim")
        .agg(F.expr("avg(int(intended_qt = qt))"))
    )
    [(_, stated_accuracy), (_, masked_accuracy)] = collect_sorted_rows(accuracy_df)
    assert stated_accuracy > 0.99
    assert masked_accuracy > 0.5
