"""Price list analysis: price history, changes between rounds and basket savings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.form import Basket
from packhouse.functions.baskets import basket_contents, basket_name
from packhouse.functions.sums import sum_or_zero
from packhouse.operators.demand import GOODS_KEY, SERIES_KEY


def round_prices(offers: DataFrame) -> DataFrame:
    """Return the lowest price per round, product and unit."""
    return offers.groupBy("round_id", "hub_id", "delivery_date", *GOODS_KEY).agg(
        F.min("preco").alias("preco")
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """Collapse consecutive equal daily prices into validity periods (SCD Type 2) per hub, product and unit.

    Days without an offer do not end a period.
    """
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("delivery_date")
    period_window = Window.partitionBy(*SERIES_KEY).orderBy("period_no")
    return (
        prices.groupBy(*SERIES_KEY, "delivery_date")
        .agg(F.min("preco").alias("preco"))
        .withColumn(
            "changed", ~F.col("preco").eqNullSafe(F.lag("preco").over(date_window))
        )
        .withColumn("period_no", F.count_if("changed").over(date_window).cast("int"))
        .groupBy(*SERIES_KEY, "period_no", "preco")
        .agg(F.min("delivery_date").alias("valid_from"), F.count("*").alias("n_days"))
        .withColumn("valid_to", F.lead("valid_from").over(period_window))
    )


def catalog_changes(offers: DataFrame) -> DataFrame:
    """Find the products added, removed or repriced in each round compared with the hub's previous round."""
    hub_window = Window.partitionBy("hub_id").orderBy("delivery_date", "round_id")
    adjacent_rounds = (
        offers.select("round_id", "hub_id", "delivery_date")
        .distinct()
        .select(
            "round_id",
            F.lag("round_id").over(hub_window).alias("before"),
            F.lead("round_id").over(hub_window).alias("after"),
        )
    )
    # Emit each offer twice: as the new price in its own round and as the old price in the next round.
    stacked_prices = offers.join(adjacent_rounds, "round_id").selectExpr(
        *SERIES_KEY,
        """stack(2, round_id, before, NULL, preco, after, round_id, preco, NULL)
           AS (round_id, prev_round_id, old_preco, new_preco)""",
    )
    group_key = ("round_id", *GOODS_KEY, "hub_id", "prev_round_id")
    change_type = (
        F.when(F.isnull("old_preco"), "added")
        .when(F.isnull("new_preco"), "removed")
        .otherwise("repriced")
    )
    return (
        stacked_prices.dropna(subset=["round_id", "prev_round_id"])
        .groupBy(*group_key)
        .agg(
            F.min("old_preco").alias("old_preco"), F.min("new_preco").alias("new_preco")
        )
        .filter("old_preco IS DISTINCT FROM new_preco")
        .select(*group_key, change_type.alias("change"), "old_preco", "new_preco")
    )


def basket_savings(offers: DataFrame, baskets: Sequence[Basket]) -> DataFrame:
    """Compare each basket's price with the lowest cost of buying its contents separately in the same round."""
    contents = offers.filter("is_basket").select(
        "round_id",
        basket_name(baskets).alias("basket"),
        F.col("preco").alias("basket_price"),
        F.explode_outer(basket_contents(baskets)).alias("product"),
    )
    costs = (
        offers.filter("NOT is_basket")
        .groupBy("round_id", "product")
        .agg(F.min("preco").alias("cost"))
    )
    saving = F.when(
        F.col("n_unoffered") == 0, F.col("contents_price") - F.col("basket_price")
    )
    return (
        contents.join(costs.hint("merge"), ["round_id", "product"], "left")
        .groupBy("round_id", "basket", "basket_price")
        .agg(
            F.count("product").alias("n_contents"),
            (F.count("product") - F.count("cost")).alias("n_unoffered"),
            sum_or_zero("cost").alias("contents_price"),
        )
        .withColumn("saving", saving.cast("decimal(22,2)"))
    )
