"""Customer queries: contact directory, retention, value scoring and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.form import IDENTITY_FIELDS
from packhouse.jobs import history
from packhouse.operators import loyalty, matching
from packhouse.order_book import OrderBook, load_responses
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources.inbox import Inbox
from packhouse.sources.tables import Tables


def customer_directory(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert new responses in batches into the table of latest contact details per name, and return the table."""
    output = resolve_output_folder(spark, data_dir, output)
    contacts = load_responses(spark, data_dir).select("response_id", *IDENTITY_FIELDS)
    inbox = Inbox(spark, f"{output}/customer_inbox")
    inbox.deliver(contacts, "response_id", batches)
    for batch_id, batch_dir in inbox.batches().items():
        history.upsert_customers(
            spark.read.schema(contacts.schema).parquet(batch_dir), output, batch_id
        )
    return history.read_customers(spark, output)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention for each hub's customers."""
    return loyalty.customer_retention(OrderBook.load(spark, data_dir).purchases)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return loyalty.customer_value(OrderBook.load(spark, data_dir).purchases)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that probably split one customer into several, since reports match names exactly."""
    return matching.name_variants(
        load_responses(spark, data_dir), Tables(spark, data_dir).rounds
    )


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster responses into households by shared phone numbers and email addresses."""
    return matching.cluster_households(load_responses(spark, data_dir))


def address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve free-text addresses to delivery points, so that orders for one building are delivered together."""
    return matching.match_addresses(
        load_responses(spark, data_dir), Tables(spark, data_dir).rounds
    )
