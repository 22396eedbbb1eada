"""Data quality checks to run on the loaded rounds before billing."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.jobs.history import review_table
from packhouse.models.intended_quantities import infer_intended_quantities
from packhouse.operators import billing_checks, corrections, submission_checks
from packhouse.order_book import OrderBook, load_responses
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources.tables import Tables


def unpriced_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write lines that make a total null to the review table, with the cause and a contact phone number."""
    table = review_table(spark, resolve_output_folder(spark, data_dir, output))
    book = OrderBook.load(spark, data_dir)
    table.write(
        billing_checks.unpriced_lines(book.lines, book.responses), clear=book.rounds
    )
    return table.read()


def doubtful_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantities that were probably parsed incorrectly, such as ``1,5 kg`` billed as 15."""
    return billing_checks.doubtful_quantities(OrderBook.load(spark, data_dir).lines)


def header_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers that will misprice orders, with the number of answers affected by each."""
    book = OrderBook.load(spark, data_dir)
    return billing_checks.header_defects(book.forms.items, book.answered)


def unknown_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basket orders that are not billed because their text matches no known basket."""
    book = OrderBook.load(spark, data_dir)
    return billing_checks.find_unknown_baskets(
        book.responses, book.rounds, book.forms.baskets
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each round's reported amounts with the exact amount ordered."""
    return billing_checks.report_reconciliation(OrderBook.load(spark, data_dir).lines)


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate submissions, which cause an order to be packed and billed twice."""
    book = OrderBook.load(spark, data_dir)
    return submission_checks.find_duplicate_submissions(book.responses, book.lines)


def superseded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the billed total with the latest submission's total for customers who submitted more than once."""
    return submission_checks.superseded_orders(OrderBook.load(spark, data_dir).orders)


def contact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slips that merge submissions with conflicting phone numbers, addresses or payment methods."""
    book = OrderBook.load(spark, data_dir)
    return submission_checks.contact_conflicts(book.responses, book.slips)


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders sent after the form closed or recorded out of timestamp order, which an early run would miss."""
    return submission_checks.late_submissions(
        load_responses(spark, data_dir), Tables(spark, data_dir).rounds
    )


def bill_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose per-line refunds and extra charges for duplicate orders, misparsed quantities and unmatched baskets."""
    book = OrderBook.load(spark, data_dir)
    offered_lines = book.comparable_lines.filter("preco IS NOT NULL")
    return corrections.bill_corrections(
        offered_lines,
        submission_checks.find_duplicate_submissions(
            book.responses, book.comparable_lines
        ),
        infer_intended_quantities(offered_lines),
        billing_checks.find_unknown_baskets(
            book.responses, book.rounds, book.forms.baskets
        ),
        book.forms.baskets,
    )
