"""Revenue by hub, month and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.functions.sums import count_orders

# Subtotal grains of the revenue report, indexed by the grouping id of a cube over hub and month.
_SUBTOTAL_GRAINS = ["hub_month", "hub", "month", "all"]


def with_delivery_month(purchases: DataFrame) -> DataFrame:
    """Add ``delivery_month``, the first day of the month of delivery."""
    return purchases.withColumn("delivery_month", F.trunc("delivery_date", "month"))


def revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Compute exact revenue and line, order and customer counts by hub, month and product, with subtotals.

    Each order has a single hub, month and customer name. One pass pre-aggregates lines per order and per customer
    and product. This makes order counts additive, so the cube only expands one row per hub, month and customer.
    """
    hub_month_key = ("hub_id", "delivery_month")
    customer_key = (*hub_month_key, "nome")
    sum_exprs = [
        F.sum(measure).alias(measure) for measure in ("n_lines", "n_orders", "revenue")
    ]
    pre_aggregated = checkpoint(
        with_delivery_month(purchases)
        .withColumn("order", F.col("response_id"))
        .groupingSets(
            [(*customer_key, "product"), (*customer_key, "order")],
            *customer_key,
            "product",
            "order"
        )
        .agg(
            F.count("*").alias("n_lines"),
            count_orders(F.col("repeated")).alias("n_orders"),
            F.sum("total").alias("revenue"),
        )
    )
    product_totals = (
        pre_aggregated.filter(F.isnull("order"))
        .groupBy(*hub_month_key, "product")
        .agg(
            F.lit("hub_month_product").alias("grain"),
            *sum_exprs,
            F.count("nome").alias("n_customers")
        )
    )
    grain = F.get(F.lit(_SUBTOTAL_GRAINS), F.grouping_id().cast("int")).alias("grain")
    subtotals = (
        pre_aggregated.filter(F.isnotnull("order"))
        .withColumn("n_orders", F.lit(1))
        .groupBy(*customer_key)
        .agg(*sum_exprs)
        .cube(*hub_month_key)
        .agg(grain, *sum_exprs, F.count_distinct("nome").alias("n_customers"))
    )
    return product_totals.unionByName(subtotals, allowMissingColumns=True).select(
        "grain",
        *hub_month_key,
        "product",
        "n_lines",
        "n_orders",
        "n_customers",
        F.col("revenue").cast("decimal(35,3)")
    )


def top_products(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per hub and month, with their share of the hub's monthly revenue.

    Rows are aggregated first, so each window partition holds one row per product and unit for a hub and month.
    """
    month_window = Window.partitionBy("hub_id", "delivery_month")
    rank = F.row_number().over(
        month_window.orderBy(F.desc("revenue"), "product", "unit")
    )
    share = F.try_divide(
        F.col("revenue").cast("double"),
        F.sum("revenue").over(month_window).cast("double"),
    )
    return (
        with_delivery_month(purchases)
        .groupBy("hub_id", "delivery_month", "product", "unit")
        .agg(F.sum("total").alias("revenue"))
        .withColumns({"place": rank, "revenue_share": share})
        .filter(F.col("place") <= top_n)
        .select(
            "hub_id",
            "delivery_month",
            "place",
            "product",
            "unit",
            "revenue",
            "revenue_share",
        )
    )
