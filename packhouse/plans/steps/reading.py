"""Steps that read a sheet and extract its answered cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.form import BASKET_LAYOUT
from packhouse.functions import baskets
from packhouse.jobs import intake, landing, scanning
from packhouse.operators import pricing, sheets
from packhouse.operators.totals import get_most_active_customer
from packhouse.order_book import OrderBook, load_responses
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources.tables import Tables

_CELL_COLUMNS = ("response_id", "item_no", "round_id", "nome", "header", "resp")


def scan_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the non-empty cells of all readable CSV files, with their column names and inferred types.

    The scan is incremental: previously processed files are not read again.
    """
    output = resolve_output_folder(spark, data_dir, output)
    landing.land(Tables(spark, data_dir).exports, output)
    scanning.scan_new_files(spark, output)
    scanning.profile_new_files(spark, output)
    records_table = scanning.records_table(spark, output)
    columns_table = scanning.columns_table(spark, output)
    return sheets.join_column_metadata(records_table.read(), columns_table.read())


def stage_round(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Stage the sheet matching ``title`` (all sheets by default) and return the staged cells."""
    output = resolve_output_folder(spark, data_dir, output)
    tables = Tables(spark, data_dir)
    intake.stage_rounds(tables.exports, tables.rounds, output, title)
    if title is None:
        cells = intake.staged_cells_table(spark, output).read()
    else:
        cells = intake.read_snapshots(
            tables.rounds.filter(F.col("title") == title), output
        )
    return cells.select(
        "round_id", "export_id", "row_no", "item_no", "nome", "header", "resp"
    )


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each basket-form response as one flag per basket: 1 if chosen, 0 if not, null if no choice was made."""
    book = OrderBook.load(spark, data_dir)
    basket_responses = book.responses.join(
        book.rounds.filter(F.col("layout") == BASKET_LAYOUT), "round_id", "left_semi"
    )
    flags = F.posexplode(baskets.encode_baskets(book.forms.baskets)).alias(
        "index", "chosen"
    )
    return basket_responses.select("response_id", "round_id", flags).selectExpr(
        "response_id", "index + 1 AS basket_no", "round_id", "int(chosen) AS chosen"
    )


def unpivot_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the loaded responses to one row per response and named item, including blanks."""
    cells = sheets.unpivot_responses(
        load_responses(spark, data_dir), Tables(spark, data_dir).rounds
    )
    return cells.select("response_id", "item_no", "round_id", "header", "resp")


def filter_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the unpivoted cells to those with an answer. A ``0`` counts as an answer."""
    return pricing.filter_answered(unpivot_responses(spark, data_dir))


def filter_customer(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return one customer's answered cells, defaulting to the customer name with the most responses."""
    name = (
        get_most_active_customer(load_responses(spark, data_dir))
        if name is None
        else name
    )
    return OrderBook.load_customer(spark, data_dir, name).answered.select(
        *_CELL_COLUMNS
    )


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer with its product, unit and price, which are null for items not in the price list."""
    return OrderBook.load(spark, data_dir).answered.select(
        *_CELL_COLUMNS, "produto", "medida", "preco"
    )
