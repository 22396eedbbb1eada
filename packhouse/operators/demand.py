"""Demand time series by round, and the effect of prices and promotions on demand.

Window functions in this module run over rows already aggregated per round, so partition size is bounded
by a hub's number of rounds rather than its order volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from packhouse.functions.sums import count_orders

GOODS_KEY = ("product", "unit")
SERIES_KEY = ("hub_id", *GOODS_KEY)


def series_window() -> WindowSpec:
    """Return a window partitioned by hub, product and unit, ordered from oldest to newest round."""
    return Window.partitionBy(*SERIES_KEY).orderBy("round_no")


def round_calendar(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return rounds that have responses, with their response count and ``round_no`` within the hub."""
    response_counts = responses.groupBy("round_id").agg(
        F.count("*").alias("n_responses")
    )
    round_no = F.row_number().over(
        Window.partitionBy("hub_id").orderBy("delivery_date", "round_id")
    )
    return (
        rounds.select("round_id", "hub_id", "delivery_date")
        .join(response_counts, "round_id")
        .withColumn("round_no", round_no)
    )


def product_demand(
    calendar: DataFrame, offers: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate sales per round and offered product, including zero sales, with a four-round moving average."""
    key = ["round_id", *GOODS_KEY]
    offered_products = offers.groupBy(*key).agg(
        F.min("preco").alias("preco"), F.bool_or("promo").alias("promo")
    )
    sales = purchases.groupBy(*key).agg(
        count_orders(F.col("repeated")).alias("n_orders"), F.sum("qt").alias("qt")
    )
    return (
        offered_products.join(sales, key, "left")
        .join(calendar, "round_id")
        .select(
            *key,
            "hub_id",
            "delivery_date",
            "round_no",
            "preco",
            "promo",
            "n_responses",
            F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
            F.coalesce("qt", F.lit(0)).alias("qt"),
        )
        .withColumn(
            "moving_qt",
            F.avg(F.col("qt").cast("double")).over(series_window().rowsBetween(-3, 0)),
        )
    )


def promotion_effect(demand: DataFrame) -> DataFrame:
    """Compare each product's promotional and regular order rates, using only hubs that have both."""
    segments = {"promo": F.col("promo"), "regular": ~F.col("promo")}
    measures = {
        "rounds": F.lit(1),
        "orders": F.col("n_orders"),
        "responses": F.col("n_responses"),
    }
    by_hub = demand.groupBy(*SERIES_KEY).agg(
        *(
            F.sum(F.when(condition, value)).alias(f"{segment}_{measure}")
            for segment, condition in segments.items()
            for measure, value in measures.items()
        )
    )
    return (
        by_hub.filter("promo_rounds > 0 AND regular_rounds > 0")
        .groupBy(*GOODS_KEY)
        .agg(
            F.count("*").alias("n_hubs"),
            *(
                F.sum(f"{segment}_rounds").alias(f"{segment}_rounds")
                for segment in segments
            ),
            *(
                (F.sum(f"{segment}_orders") / F.sum(f"{segment}_responses")).alias(
                    f"{segment}_rate"
                )
                for segment in segments
            ),
        )
        .withColumn("lift", F.try_divide("promo_rate", "regular_rate"))
    )


def price_elasticity(demand: DataFrame, min_points: int = 5) -> DataFrame:
    """Estimate each product's elasticity by regressing log order rate on log price, with one intercept per hub."""
    log_price = F.log("preco")
    log_rate = F.log((F.col("n_orders") + 0.5) / F.col("n_responses"))
    by_hub = (
        demand.filter("preco > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_points"),
            (F.min("preco") < F.max("preco")).alias("price_varies"),
            F.regr_sxy(log_rate, log_price).alias("sxy"),
            F.regr_sxx(log_rate, log_price).alias("sxx"),
        )
    )
    return (
        by_hub.filter("price_varies")
        .groupBy(*GOODS_KEY)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count("*").alias("n_hubs"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
        .filter(F.col("n_points") >= min_points)
    )


def price_index(demand: DataFrame) -> DataFrame:
    """Compute each hub's price level as a chained Laspeyres index with a base of 100."""
    round_key = ("round_id", "hub_id", "round_no")
    lag_columns = {
        f"last_{name}": F.lag(name).over(series_window())
        for name in ("round_no", "preco", "qt")
    }
    by_last_offer = (
        demand.withColumns(lag_columns)
        .groupBy(*round_key, "last_round_no")
        .agg(
            F.count("*").alias("n_goods"),
            F.sum(F.col("preco") * F.col("last_qt")).cast("double").alias("cost_now"),
            F.sum(F.col("last_preco") * F.col("last_qt"))
            .cast("double")
            .alias("cost_then"),
        )
    )
    hub_window = Window.partitionBy("hub_id").orderBy("round_no")
    previous_round_no = F.max("round_no").over(
        hub_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_matched = F.col("matched")
    return (
        by_last_offer.withColumn("matched", F.col("last_round_no") == previous_round_no)
        .groupBy(*round_key)
        .agg(
            F.sum(F.when(is_matched, F.col("n_goods")).otherwise(0)).alias("n_matched"),
            F.coalesce(
                F.max(F.when(is_matched, F.try_divide("cost_now", "cost_then"))),
                F.lit(1.0),
            ).alias("link"),
        )
        .withColumn("price_level", 100 * F.product("link").over(hub_window))
    )
