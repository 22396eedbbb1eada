"""Allocate limited supply fairly across a delivery date's orders.

Supply is allocated round-robin, one unit per order per pass, until it runs out. No iteration is needed: the number of
full passes comes from a histogram of ordered quantities, and the final partial pass from a running sum over the queue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import look_up
from packhouse.distributed.ordering import sort_and_checkpoint, with_running_sum
from packhouse.operators.orders import with_sent_at

_CROP_KEY = ("delivery_date", "product", "unit")
_CONTACT_COLUMNS = ("round_id", "nome", "celular", "email")


def aggregate_supply(lots: DataFrame) -> DataFrame:
    """Sum ``supply`` by delivery date, product and unit, ignoring lots with a null or negative quantity."""
    normalised_columns = [
        F.lower(F.trim(name)).alias(name) for name in ("product", "unit")
    ]
    return (
        lots.filter("qt >= 0")
        .groupBy("delivery_date", *normalised_columns)
        .agg(F.sum("qt").alias("supply"))
    )


def allocate_shortages(
    demand: DataFrame, lots: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return ``ordered`` and ``allocated`` quantities and a ``notify`` flag for each order of an undersupplied product.

    Orders are prioritised by submission time, nulls last. Products without a lot have unknown supply and are excluded.
    """
    orders = checkpoint(
        demand.groupBy("response_id", *_CROP_KEY).agg(F.sum("qt").alias("ordered"))
    )
    affected_orders = look_up(
        orders,
        checkpoint(_compute_round_robin_passes(orders, aggregate_supply(lots))),
        _CROP_KEY,
        salt_by="response_id",
    )
    ordered = F.col("ordered")
    base_allocation = F.least("ordered", "n_passes")
    queue = affected_orders.join(
        with_sent_at(responses).select("response_id", "sent_at", *_CONTACT_COLUMNS),
        "response_id",
    )
    queue = queue.withColumn(
        "wanted", F.least(ordered - base_allocation, F.lit(1)).cast("decimal(2,1)")
    )
    running_totals = with_running_sum(
        sort_and_checkpoint(
            queue, [*_CROP_KEY, F.asc_nulls_last("sent_at"), "response_id"]
        ),
        _CROP_KEY,
        "wanted",
    )

    final_pass_allocation = F.expr(
        "greatest(least(wanted, left_over - (running - wanted)), 0)"
    )
    allocated = (base_allocation + final_pass_allocation).cast("decimal(22,1)")
    result_columns = (
        "supply",
        "ordered",
        allocated.alias("allocated"),
        (allocated < ordered).alias("notify"),
    )
    return running_totals.select(
        "response_id",
        "product",
        "unit",
        "delivery_date",
        *_CONTACT_COLUMNS,
        *result_columns
    )


def _compute_round_robin_passes(orders: DataFrame, supply: DataFrame) -> DataFrame:
    """Compute the number of full round-robin passes and the ``left_over`` supply for each undersupplied crop.

    For each order size, assume smaller orders are filled and the rest each get k whole units. This is an upper bound
    on the supply used by k passes and is exact for one size, so the pass count is the largest feasible k at any size.
    Window partitions hold one row per distinct ordered quantity of a crop, not one per order.
    """
    crop_window = Window.partitionBy(*_CROP_KEY)
    descending_window = crop_window.orderBy(F.desc("ordered"))
    amount = F.col("amount")
    histogram = orders.groupBy(*_CROP_KEY, "ordered").agg(
        F.count("*").alias("n"), F.sum("ordered").alias("amount")
    )
    return (
        histogram.join(supply, list(_CROP_KEY))
        .withColumn("demand", F.sum(amount).over(crop_window))
        .withColumn("filled", F.col("demand") - F.sum(amount).over(descending_window))
        .withColumn("n_unfilled", F.sum("n").over(descending_window))
        .filter("supply < demand")
        .withColumn(
            "n_passes",
            F.max(F.expr("(supply - filled) div n_unfilled")).over(crop_window),
        )
        .withColumn("given", F.expr("IF(ordered <= n_passes, amount, n * n_passes)"))
        .groupBy(*_CROP_KEY, "supply", "n_passes")
        .agg(
            (F.col("supply") - F.sum("given")).cast("decimal(22,1)").alias("left_over")
        )
    )
