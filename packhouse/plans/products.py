"""Offers, prices, demand and revenue across rounds."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.distributed.partitions import assign_batch
from packhouse.jobs import history
from packhouse.operators import affinity, catalog, demand, packing, price_lists, sales
from packhouse.operators import product_matching as matching
from packhouse.order_book import Forms, OrderBook
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources.tables import Tables


def product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all price lists into one table, normalizing product names for promotions and case."""
    return catalog.product_offers(Forms.load(spark, data_dir).items).select(
        "round_id",
        "item_no",
        "hub_id",
        "delivery_date",
        "product",
        "unit",
        "preco",
        "promo",
        "is_basket",
    )


def product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name variant in forms, ready baskets and grower lots to its canonical product."""
    return _build_product_matches(
        Forms.load(spark, data_dir), Tables(spark, data_dir).lots
    )


def product_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand, supply and prices by delivery day and canonical product."""
    book = OrderBook.load(spark, data_dir)
    lots = Tables(spark, data_dir).lots
    demand_lines = packing.explode_baskets(book.purchases, book.forms.baskets)
    return matching.compute_product_balance(
        demand_lines, lots, _build_product_matches(book.forms, lots)
    )


def purchase_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the billable lines of all rounds into the purchase history table and return it."""
    output = resolve_output_folder(spark, data_dir, output)
    history.load_purchases(OrderBook.load(spark, data_dir), output)
    return history.purchases_table(spark, output).read().drop("delivery_month")


def product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and its moving average by hub, product and round, zero-filling unsold offers."""
    return OrderBook.load(spark, data_dir).demand


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge all rounds into each hub's price history in batches and return the price periods."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    for batch in range(batches):
        history.merge_prices(
            Forms(
                tables.rounds.filter(assign_batch("round_id", batches) == batch),
                tables.baskets,
            ),
            output,
        )
    return history.price_periods_table(spark, output).read()


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or repriced in each round since the hub's previous round."""
    return price_lists.catalog_changes(Forms.load(spark, data_dir).offers)


def basket_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ready basket's fixed price with the cost of buying its contents separately in the same round."""
    forms = Forms.load(spark, data_dir)
    return price_lists.basket_savings(forms.offers, forms.baskets)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hub's purchase-weighted price index across rounds."""
    return demand.price_index(product_demand(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift in each product's order rate when it is on promotion."""
    return demand.promotion_effect(product_demand(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand, controlling for differences between hubs."""
    return demand.price_elasticity(product_demand(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, orders and customers by hub, month and product, with subtotals and a grand total."""
    return sales.revenue_rollup(OrderBook.load(spark, data_dir).purchases)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's ten best-selling products per month, with their share of revenue."""
    return sales.top_products(OrderBook.load(spark, data_dir).purchases)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together, with confidence and lift."""
    pairs = affinity.find_product_pairs(OrderBook.load(spark, data_dir).purchases)
    return pairs.select(
        "product_a", "product_b", "n_both", "n_a", "n_b", "confidence", "lift"
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size, as candidates for new ready baskets."""
    return affinity.find_frequent_itemsets(OrderBook.load(spark, data_dir).purchases)


def _build_product_matches(forms: Forms, lots: DataFrame) -> DataFrame:
    return matching.match_products(
        matching.collect_product_mentions(forms.items, forms.baskets, lots)
    )
