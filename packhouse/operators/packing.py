"""Harvest lists for growers and pick lists for packers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.joins import colocated_join, keys_with_shard
from packhouse.distributed.ordering import with_running_sum_unsorted
from packhouse.form import Basket
from packhouse.functions.baskets import basket_contents
from packhouse.functions.sums import count_orders
from packhouse.operators.pricing import explode_choices
from packhouse.operators.slips import CUSTOMER_KEY

# Unit assigned to the contents of ready-made baskets.
_BASKET_UNIT = "cesta"

_PICK_ITEM_KEY = ("round_id", "item_no", "produto")


def explode_baskets(purchases: DataFrame, baskets: Sequence[Basket]) -> DataFrame:
    """Explode each ready-made basket into one line per product, leaving other purchases unchanged."""
    is_basket = F.col("is_basket")
    products = F.when(is_basket, basket_contents(baskets)).otherwise(F.array("product"))
    unit = F.when(is_basket, _BASKET_UNIT).otherwise(F.col("unit"))
    return purchases.withColumn("unit", unit).withColumn("product", F.explode(products))


def harvest_list(purchases: DataFrame, baskets: Sequence[Basket]) -> DataFrame:
    """Aggregate demand across hubs by delivery date, product and unit, with baskets exploded into their contents."""
    may_repeat = F.col("repeated") | (F.col("unit") == _BASKET_UNIT)
    group_key = ("delivery_date", "product", "unit")
    return (
        explode_baskets(purchases, baskets)
        .groupBy(*group_key, "hub_id")
        .agg(F.sum("qt").alias("qt"), count_orders(may_repeat).alias("n_orders"))
        .groupBy(*group_key)
        .agg(
            F.sum("qt").cast("decimal(22,1)").alias("qt"),
            F.sum("n_orders").alias("n_orders"),
            F.count("*").alias("n_hubs"),
        )
    )


def flavour_demand(answered_cells: DataFrame) -> DataFrame:
    """Count pulp packs by round, pack size and flavour. Answers are split on every comma to match billing."""
    flavour = F.nullif(F.lower(F.trim("choice")), F.lit("")).alias("flavour")
    return (
        explode_choices(answered_cells.filter("is_pulp"), "resp", separator=",")
        .select("round_id", "medida", flavour, "response_id")
        .groupBy("round_id", "medida", "flavour")
        .agg(
            F.count("*").alias("n_packs"),
            F.count_distinct("response_id").alias("n_orders"),
        )
    )


def build_customer_pick_lists(lines: DataFrame, stops: DataFrame) -> DataFrame:
    """Sum the quantity to pick per customer and item, and add the customer's ``stop_no``."""
    lines_with_stops = colocated_join(
        lines.filter("qt > 0"),
        stops.select(*CUSTOMER_KEY, "stop_no"),
        CUSTOMER_KEY,
        "left",
    )
    return lines_with_stops.groupBy(
        *keys_with_shard(lines, _PICK_ITEM_KEY), "nome", "stop_no"
    ).agg(F.sum("qt").alias("qt"))


def pick_lists(picks: DataFrame) -> DataFrame:
    """Add running and remaining quantities per item, in stop order.

    ``picks`` is the materialised output of `build_customer_pick_lists`.
    """
    return with_running_sum_unsorted(picks, _PICK_ITEM_KEY, "stop_no", "qt").select(
        *_PICK_ITEM_KEY,
        "stop_no",
        "nome",
        "qt",
        F.col("running").cast("decimal(22,1)").alias("running_qt"),
        (F.col("overall") - F.col("running"))
        .cast("decimal(22,1)")
        .alias("remaining_qt"),
    )
