"""Steps that build, sort, label and write reports from order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse import form
from packhouse.distributed.ordering import with_row_number
from packhouse.functions import contacts
from packhouse.functions.formatting import format_money, format_quantity
from packhouse.operators import slips, totals
from packhouse.operators.slips import CUSTOMER_KEY
from packhouse.order_book import OrderBook, load_responses
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources import csv_files
from packhouse.sources.tables import string_columns_ddl


def build_postcode_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each response's postal code to the numeric sort key used for route ordering."""
    sort_key = contacts.postcode_key("cep").alias("cep_key")
    return load_responses(spark, data_dir).select(
        "response_id", "round_id", "cep", sort_key
    )


def sort_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank responses within each round by postal code, with ties in sheet order and unparseable codes last."""
    sorted_responses = totals.sort_report(
        build_postcode_sort_key(spark, data_dir), ["cep_key", "response_id"]
    )
    return with_row_number(sorted_responses, ["round_id"], "place").select(
        "round_id", "place", "response_id", "cep"
    )


def get_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's distinct customer names in order of first response, including those with no order lines."""
    first_responses = (
        load_responses(spark, data_dir)
        .groupBy(*CUSTOMER_KEY)
        .agg(F.min("response_id").alias("response_id"))
    )
    ranked_customers = with_row_number(
        totals.sort_report(first_responses, ["response_id"]), ["round_id"], "place"
    )
    return ranked_customers.select("round_id", "place", "nome", "response_id")


def get_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unformatted contact details from each customer's first order line."""
    return OrderBook.load(spark, data_dir).slips.select(
        *CUSTOMER_KEY, "response_id", *form.CONTACT_FIELDS, "entrega"
    )


def contact_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response's name, district and phone number as one line."""
    line = contacts.contact_line("nome", "bairro", "celular").alias("contact_line")
    return load_responses(spark, data_dir).select("response_id", "round_id", line)


def delivery_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response's address and delivery window as one line."""
    line = contacts.delivery_line("endereco", "entrega").alias("delivery_line")
    return load_responses(spark, data_dir).select("response_id", "round_id", line)


def compute_slip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's formatted total quantity and value, which are zero if there are no order lines."""
    formatted_columns = (
        format_quantity("qt").alias("printed_qt"),
        format_money("total").alias("printed_total"),
    )
    return OrderBook.load(spark, data_dir).slips.select(
        *CUSTOMER_KEY, *formatted_columns
    )


def build_slip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the five header rows of each slip."""
    return _select_fixed_rows(
        slips.render_slip_header(OrderBook.load(spark, data_dir).slips, CUSTOMER_KEY)
    )


def build_slip_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the three footer rows of each slip."""
    return _select_fixed_rows(
        slips.render_slip_footer(OrderBook.load(spark, data_dir).slips, CUSTOMER_KEY)
    )


def build_slip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each order line as a five-cell slip row."""
    book = OrderBook.load(spark, data_dir)
    rows = slips.render_slip_lines(
        slips.with_layout(book.lines, book.rounds), CUSTOMER_KEY
    )
    return rows.select(*CUSTOMER_KEY, "item_no", "response_id", *form.GRID_CELLS)


def stack_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the header, lines and footer of each customer's slip and number the rows within it."""
    book = OrderBook.load(spark, data_dir)
    rows = book.per_customer(
        lambda book_subset: slips.number_slip_rows(
            _build_slip_rows(book_subset), CUSTOMER_KEY
        )
    )
    return rows.select(*CUSTOMER_KEY, "line_no", "section", *form.GRID_CELLS)


def sort_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number the products in each round's product report."""
    report = totals.build_product_report(OrderBook.load(spark, data_dir).lines).select(
        "round_id", *totals.PRODUCT_ORDER
    )
    return with_row_number(
        totals.sort_report(report, totals.PRODUCT_ORDER), ["round_id"], "row_no"
    )


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product report with its columns renamed to their display names."""
    return csv_files.label_report(
        totals.build_product_report(OrderBook.load(spark, data_dir).lines),
        form.PRODUCT_TITLES,
    )


def write_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customer report for all rounds as CSV with a header, and read back the data rows."""
    folder = f"{resolve_output_folder(spark, data_dir, output)}/customer_totals"
    report = totals.sort_report(
        totals.build_customer_report(OrderBook.load(spark, data_dir).lines),
        totals.CUSTOMER_ORDER,
    )
    path = csv_files.write_report(report, form.CUSTOMER_TITLES, folder)
    records = csv_files.read_report(
        spark, path, string_columns_ddl(form.CUSTOMER_TITLES)
    )
    return records.filter(records["valor_total"] != form.CUSTOMER_TITLES["valor_total"])


def write_slips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the slips for all layouts as CSV without a header, and read back the rows."""
    folder = f"{resolve_output_folder(spark, data_dir, output)}/slips"
    collapsed_slips = OrderBook.load(spark, data_dir).per_customer(
        lambda book_subset: slips.collapse_slip_rows(_build_slip_rows(book_subset))
    )
    sorted_rows = totals.sort_report(
        collapsed_slips, [*slips.ROUTE_ORDER, *slips.ROW_ORDER], slips.unpack_rows
    )
    path = csv_files.write_slips(sorted_rows, folder)
    return csv_files.read_report(spark, path, string_columns_ddl(form.GRID_CELLS))


def _build_slip_rows(book: OrderBook) -> DataFrame:
    return slips.render_customer_slips(book.slips, book.lines)


def _select_fixed_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        *CUSTOMER_KEY, F.col("item_no").alias("row_no"), *form.GRID_CELLS
    )
