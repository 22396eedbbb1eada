"""Build each round's price catalog from its column headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.form import (
    BASKET_LAYOUT,
    PROMOTION_MARKER,
    DEFAULT_SETTINGS,
    Basket,
    Settings,
)
from packhouse.functions import headers
from packhouse.functions.cells import clean, evaluate_once
from packhouse.functions.quantities import is_pulp


def build_header_table(rounds: DataFrame, baskets: Sequence[Basket] = ()) -> DataFrame:
    """Return one row per round and item column, with the cleaned ``header`` and the round's other columns.

    On basket forms, predefined baskets are appended after the sheet's items. ``item_no`` is the 1-based
    position in that list. ``basket_no`` is the position among the baskets, or null for other items.
    """
    basket_names = F.array(*(F.lit(basket.name) for basket in baskets))
    columns = F.when(
        F.col("layout") == BASKET_LAYOUT, F.concat("headers", basket_names)
    ).otherwise(F.col("headers"))
    item_no = F.col("index") + 1
    is_basket = item_no > F.col("n_headers")
    return (
        rounds.withColumn("n_headers", F.size("headers"))
        .select("*", F.posexplode(columns).alias("index", "header"))
        .withColumns(
            {
                "item_no": item_no,
                "header": clean("header"),
                "is_basket": is_basket,
                "basket_no": F.when(is_basket, item_no - F.col("n_headers")),
            }
        )
        .drop("headers", "n_headers", "index")
    )


def drop_unnamed(header_table: DataFrame) -> DataFrame:
    """Drop items with blank headers without renumbering the remaining items."""
    return header_table.filter("header IS NOT NULL")


def item_headers(
    rounds: DataFrame, baskets: Sequence[Basket], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each round's named items.

    On basket forms, ``header`` is rewritten for pricing. ``written`` keeps the value before the rewrite.
    """
    header = F.col("header")
    rewritten = F.when(
        F.col("layout") == BASKET_LAYOUT, headers.rewrite_header(header, settings)
    ).otherwise(header)
    named_items = drop_unnamed(build_header_table(rounds, baskets))
    return named_items.withColumn("written", header).withColumn(
        "header", evaluate_once(rewritten)
    )


def parse_item_headers(items: DataFrame) -> DataFrame:
    """Parse ``produto``, ``medida``, ``preco`` and ``is_pulp`` from each item's header.

    Payment questions are not ``listed``. Their rows are kept with null values so that a single
    join can both match an answer to its item and price it.
    """
    label, price_text = headers.split_header(
        F.when(F.col("listed"), F.col("header")), F.col("layout")
    )
    return (
        items.withColumn("listed", ~headers.is_payment_question("header"))
        .withColumns({"label": label, "price_text": price_text})
        .withColumn("preco", evaluate_once(headers.parse_price("price_text")))
        .withColumns(
            {
                "produto": headers.extract_product("label"),
                "medida": headers.extract_unit("label"),
            }
        )
        .withColumn("is_pulp", is_pulp("produto"))
    )


def build_price_catalog(items: DataFrame) -> DataFrame:
    """Build each round's price catalog from its parsed items."""
    return items.filter("listed").select(
        "round_id", "item_no", "header", "produto", "medida", "preco"
    )


def with_normalized_names(items: DataFrame) -> DataFrame:
    """Add normalized ``product`` and ``unit`` columns that are comparable across rounds."""
    return items.withColumns(
        {
            "product": headers.normalise_item_name("produto"),
            "unit": headers.normalise_item_name("medida"),
        }
    )


def product_offers(items: DataFrame) -> DataFrame:
    """Return priced items with their normalized names and a ``promo`` flag."""
    offers = with_normalized_names(items.filter("preco IS NOT NULL"))
    return offers.withColumn("promo", F.col("header").contains(PROMOTION_MARKER))


def mark_repeated_products(offers: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag for products offered under more than one header in the same round."""
    return offers.withColumn(
        "repeated", F.count("*").over(Window.partitionBy("round_id", "product")) > 1
    )
