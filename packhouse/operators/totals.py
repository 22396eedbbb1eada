"""Quantity and amount totals per product and per customer, and an audit of repeat submissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.ordering import Unpack, sort_and_checkpoint
from packhouse.functions.formatting import format_compact, format_money
from packhouse.functions.sums import strict_sum

PRODUCT_KEY = ("round_id", "produto", "medida", "preco")

# The output columns by which each report is sorted within a round.
PRODUCT_ORDER = ("produto", "medida", "valor_unitario")
CUSTOMER_ORDER = ("cliente",)


def sum_lines(lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate line count, quantity and exact amount per key. A sum is null if any of its inputs is null."""
    return lines.groupBy(*key_cols).agg(
        F.count("*").alias("n_lines"),
        strict_sum("qt").alias("qt"),
        strict_sum("total").alias("total"),
    )


def build_product_report(lines: DataFrame) -> DataFrame:
    """Return formatted totals per round, product, unit and price."""
    unit_price = format_money("preco").alias("valor_unitario")
    return sum_lines(lines, PRODUCT_KEY).select(
        "round_id", "produto", "medida", unit_price, *_formatted_totals()
    )


def build_customer_report(lines: DataFrame) -> DataFrame:
    """Return formatted totals per round and exact customer name."""
    totals = sum_lines(lines, ["round_id", "nome"])
    return totals.select(
        "round_id", F.col("nome").alias("cliente"), *_formatted_totals()
    )


def sort_report(
    report: DataFrame, sort_cols: Sequence[str], unpack: Unpack = None
) -> DataFrame:
    """Sort a report by round, then by ``sort_cols`` in byte order with nulls last, and checkpoint it."""
    return sort_and_checkpoint(
        report, ["round_id", *map(F.asc_nulls_last, sort_cols)], unpack
    )


def audit_submissions(responses: DataFrame) -> DataFrame:
    """Count responses and distinct timestamps per round and customer name. Null counts as one distinct timestamp."""
    return (
        responses.groupBy("round_id", "nome", "ts")
        .count()
        .groupBy("round_id", "nome")
        .agg(F.count("*").alias("qt_dist_ts"), F.sum("count").alias("n_responses"))
    )


def get_most_active_customer(responses: DataFrame) -> str | None:
    """Return the name with the most responses, breaking ties by byte order, or None if no response has a name."""
    counts = responses.filter("nome IS NOT NULL").groupBy("nome").count()
    top_customer = counts.orderBy(F.desc("count"), "nome").first()
    return None if top_customer is None else top_customer.nome


def _formatted_totals() -> list[Column]:
    return [
        format_compact("qt").alias("quantidade_total"),
        format_money("total").alias("valor_total"),
    ]
