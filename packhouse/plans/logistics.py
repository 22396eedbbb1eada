"""Logistics reports for growers, packers and delivery staff."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.distributed.checkpoints import checkpoint
from packhouse.jobs.history import notices_table
from packhouse.operators import delivery, packing, shortages, slips, vehicle_runs
from packhouse.order_book import OrderBook, load_responses
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources.tables import Tables


def harvest_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand across hubs by product and delivery day, with baskets exploded into their contents."""
    book = OrderBook.load(spark, data_dir)
    return packing.harvest_list(book.purchases, book.forms.baskets)


def shortage_allocation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allocate products in short supply across each day's orders and write the shortage notices."""
    notices = notices_table(spark, resolve_output_folder(spark, data_dir, output))
    book = OrderBook.load(spark, data_dir)
    demand_lines = packing.explode_baskets(book.purchases, book.forms.baskets)
    allocations = checkpoint(
        shortages.allocate_shortages(
            demand_lines, Tables(spark, data_dir).lots, book.responses
        )
    )
    notices.rewrite(allocations.filter("notify").hint("rebalance", "delivery_date"))
    return allocations


def flavour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pulp packs by round and individual flavour; the product report only shows flavour combinations."""
    return packing.flavour_demand(OrderBook.load(spark, data_dir).answered)


def pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and quantities for each item, in delivery order."""
    book = OrderBook.load(spark, data_dir)
    stops = slips.compute_route_order(book.responses, book.rounds)
    return packing.pick_lists(
        book.per_customer(
            lambda book_subset: packing.build_customer_pick_lists(
                book_subset.lines, stops
            )
        )
    )


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount due by round and payment method."""
    return delivery.payment_totals(OrderBook.load(spark, data_dir).slips)


def delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and order lines by hub, day, district and delivery window."""
    book = OrderBook.load(spark, data_dir)
    return delivery.delivery_load(book.slips, book.rounds)


def delivery_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slip's delivery fee by postal code zone, and its amount due."""
    return delivery.delivery_fees(
        OrderBook.load(spark, data_dir).slips, Tables(spark, data_dir).zones
    )


def delivery_runs(spark: SparkSession, data_dir: str, capacity: int = 250) -> DataFrame:
    """Split each round's route into consecutive vehicle loads of at most ``capacity`` lines."""
    customers = OrderBook.load(spark, data_dir).slips.select(
        "round_id", *slips.ROUTE_ORDER, "n_packed"
    )
    return vehicle_runs.assign_delivery_runs(slips.number_stops(customers), capacity)


def postcode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected postal code for each submission whose code would misplace it on the route."""
    return delivery.postcode_repair(
        load_responses(spark, data_dir), Tables(spark, data_dir).rounds
    )
