"""Steps that parse answers into quantities, compute line totals and format both for display."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions import ColumnOrName, formatting, quantities
from packhouse.operators.totals import sum_lines
from packhouse.order_book import OrderBook


def flag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each answer is for fruit pulp and whether it contains a keyword meaning half."""
    return _lines(
        spark,
        data_dir,
        "resp",
        "is_pulp",
        quantities.says_half("resp").alias("says_half"),
    )


def count_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comma-separated options in each answer."""
    return _lines(
        spark, data_dir, "resp", quantities.count_choices("resp").alias("n_choices")
    )


def extract_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the digits from each answer as a number."""
    return _lines(
        spark, data_dir, "resp", quantities.extract_digits("resp").alias("number")
    )


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed quantity for each answer."""
    return _lines(spark, data_dir, "resp", "qt")


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's unrounded total (quantity times unit price)."""
    return _lines(spark, data_dir, "qt", "preco", "total")


def relabel_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product display name for each answer, including the flavours for pulp."""
    return _lines(spark, data_dir, "resp", "produto")


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's unit price and total as currency strings."""
    formatted_columns = [
        formatting.format_money(column).alias(f"printed_{column}")
        for column in ("preco", "total")
    ]
    return _lines(spark, data_dir, *formatted_columns)


def format_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's quantity for a standard slip."""
    return _lines(spark, data_dir, formatting.format_quantity("qt").alias("printed_qt"))


def format_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's total quantity for the totals reports."""
    return _compute_customer_totals(
        spark, data_dir, formatting.format_compact("qt").alias("printed_qt")
    )


def format_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's totals for a delivery-window slip: unrounded, with a decimal point."""
    formatted_total = formatting.add_currency_prefix(
        formatting.format_raw(F.col("total"))
    ).alias("printed_total")
    return _compute_customer_totals(
        spark,
        data_dir,
        formatting.format_raw(F.col("qt")).alias("printed_qt"),
        formatted_total,
    )


def _lines(spark: SparkSession, data_dir: str, *columns: ColumnOrName) -> DataFrame:
    return OrderBook.load(spark, data_dir).lines.select(
        "response_id", "item_no", *columns
    )


def _compute_customer_totals(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    return sum_lines(
        OrderBook.load(spark, data_dir).lines, ["round_id", "nome"]
    ).select("round_id", "nome", *columns)
