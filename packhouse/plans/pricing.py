"""Price lists and order lines for the loaded rounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.form import IDENTITY_FIELDS
from packhouse.operators import catalog, orders, pricing, sheets, totals
from packhouse.order_book import Forms, OrderBook
from packhouse.sources.tables import WIDE_ITEM_COLUMNS, Tables

_LINE_KEY = ("response_id", "item_no", "round_id")
_PRICING_COLUMNS = ("produto", "medida", "preco", "qt", "total")


def item_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's named item columns, with ready baskets appended and promotion headers normalized."""
    return Forms.load(spark, data_dir).items.select(
        "round_id", "item_no", "header", "is_basket"
    )


def price_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each round's price list from its column headers."""
    return catalog.build_price_catalog(Forms.load(spark, data_dir).items)


def answered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per answered item, with basket choices encoded as 1 or 0 for each basket."""
    return OrderBook.load(spark, data_dir).answered.select(
        *_LINE_KEY, "nome", "header", "resp"
    )


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines used by all reports: one row per answer, with its quantity and unrounded total."""
    return OrderBook.load(spark, data_dir).lines.select(
        *_LINE_KEY, "nome", "resp", *_PRICING_COLUMNS
    )


def explode_choices(
    spark: SparkSession, data_dir: str, column: str = "resp", separator: str = ", "
) -> DataFrame:
    """Split and explode ``column`` of the fruit-pulp answers, by default into one row per chosen flavour."""
    choices = pricing.explode_choices(
        OrderBook.load(spark, data_dir).answered.filter("is_pulp"), column, separator
    )
    return choices.select(
        "response_id", "item_no", "choice_no", "round_id", "produto", "choice"
    )


def submission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their submission's identity fields, without merging by customer name."""
    book = OrderBook.load(spark, data_dir)
    lines = orders.submission_lines(book.responses, book.lines)
    return lines.select(
        *_LINE_KEY, "submission_id", *IDENTITY_FIELDS, *_PRICING_COLUMNS
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission timestamp and order total for each response."""
    return OrderBook.load(spark, data_dir).orders.select(
        "response_id",
        "round_id",
        "nome",
        "sent_at",
        "n_lines",
        "n_unpriced",
        "priced_total",
        "total",
    )


def unpivot_wide_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the 104-column sheet to one row per submission and named item, including blanks."""
    tables = Tables(spark, data_dir)
    rounds = tables.rounds.withColumn(
        "headers", F.slice("headers", 1, len(WIDE_ITEM_COLUMNS))
    )
    cells = sheets.unpivot_responses(_load_wide_responses(tables), rounds)
    return cells.selectExpr(
        "response_id AS row_id", "item_no", "round_id", "nome", "header", "resp"
    )


def wide_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity and value by round and product, directly from the 104-column sheet."""
    tables = Tables(spark, data_dir)
    book = OrderBook(
        Forms(sheets.as_wide_form_rounds(tables.rounds)), _load_wide_responses(tables)
    )
    return totals.sum_lines(book.lines, totals.PRODUCT_KEY)


def _load_wide_responses(tables: Tables) -> DataFrame:
    return pricing.clean_responses(sheets.wide_as_responses(tables.wide_responses))
