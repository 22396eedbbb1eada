"""Steps that parse column headers into the price list."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import catalog
from packhouse.order_book import Forms
from packhouse.sources.tables import Tables


def header_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per round and item header, including blank headers."""
    return catalog.build_header_table(Tables(spark, data_dir).rounds).select(
        "round_id", "item_no", "header"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unnamed item columns and return the remaining headers."""
    return catalog.drop_unnamed(header_table(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw form header with the normalized version used for pricing."""
    return Forms.load(spark, data_dir).items.select(
        "round_id", "item_no", "written", "header"
    )


def exclude_payment_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list headers, excluding payment questions."""
    return _load_listed_items(spark, data_dir, "header")


def split_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each price list header into its label and price text."""
    return _load_listed_items(spark, data_dir, "header", "label", "price_text")


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price text with its parsed price."""
    return _load_listed_items(spark, data_dir, "price_text", "preco")


def extract_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with its extracted product name."""
    return _load_listed_items(spark, data_dir, "label", "produto")


def extract_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with its extracted unit of measure."""
    return _load_listed_items(spark, data_dir, "label", "medida")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list with the intermediate columns from each header parsing step."""
    return _load_listed_items(
        spark, data_dir, "header", "label", "price_text", "produto", "medida", "preco"
    )


def _load_listed_items(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        Forms.load(spark, data_dir)
        .items.filter("listed")
        .select("round_id", "item_no", *columns)
    )
