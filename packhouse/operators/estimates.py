"""Approximate aggregations using bounded-size sketches that can be merged across tasks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.operators.orders import with_hub
from packhouse.operators.sales import with_delivery_month

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REACH_PRECISION = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_reach_sketches(purchases: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of customer names per product and month."""
    return (
        with_delivery_month(purchases.filter("nome IS NOT NULL"))
        .groupBy("product", "delivery_month")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("nome", _REACH_PRECISION).alias("sketch"),
        )
    )


def estimate_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct ``customers`` per product and month."""
    return sketches.withColumn("customers", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_reach_between(
    sketches: DataFrame, first_month: date | None = None, last_month: date | None = None
) -> DataFrame:
    """Estimate distinct ``customers`` per product over an inclusive range of months (all months by default)."""
    if first_month is not None:
        sketches = sketches.filter(F.col("delivery_month") >= first_month)
    if last_month is not None:
        sketches = sketches.filter(F.col("delivery_month") <= last_month)
    n_customers = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("product").agg(
        F.sum("n_lines").alias("n_lines"), n_customers.alias("customers")
    )


def estimate_order_quantiles(orders: DataFrame, rounds: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of fully priced order totals, per hub and overall (null ``hub_id``)."""
    priced_orders = orders.filter("n_lines > 0 AND total IS NOT NULL")
    order_totals = checkpoint(with_hub(priced_orders, rounds).select("hub_id", "total"))
    rollup_rows = order_totals.select(
        F.explode(F.array("hub_id", F.lit(None))).alias("hub_id"),
        "total",
        F.col("total").cast("double").alias("value"),
    )
    approx_quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = (
        rollup_rows.groupBy("hub_id")
        .agg(F.count("*").alias("n_orders"), approx_quantiles.alias("values"))
        .select("hub_id", "n_orders", F.posexplode("values").alias("index", "value"))
    )

    # The sketch operates on doubles, so look up the original decimal for the rare totals that lose precision.
    decimal_value = F.col("value").cast("decimal(35,3)")
    lossy_totals = (
        rollup_rows.filter(decimal_value != F.col("total"))
        .groupBy("hub_id", "value")
        .agg(F.min("total").alias("total"))
    )
    total = F.coalesce("total", decimal_value)
    return (
        null_safe_join(estimates, lossy_totals, ["hub_id", "value"], "left")
        .groupBy("hub_id", "n_orders")
        .agg(
            *(
                F.max(F.when(F.col("index") == index, total)).alias(name)
                for index, name in enumerate(_QUANTILES)
            )
        )
    )


def estimate_frequent_answers(
    answers: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return answer texts with an estimated relative frequency of at least ``1 / inverse_support``.

    The frequent-items sketch never underestimates, and tracks enough texts to overestimate by less than half
    the threshold. As a result, no text above the threshold is missed and none below half of it is reported.
    """
    top_k = F.expr(f"approx_top_k(resp, {2 * inverse_support}, {10 * inverse_support})")
    return (
        answers.filter("NOT is_basket")
        .agg(top_k.alias("top"), F.count("*").alias("n_all"))
        .select(F.inline("top").alias("resp", "n_answers"), "n_all")
        .filter(F.col("n_answers") * inverse_support >= F.col("n_all"))
    )
