"""Streaming jobs that price incoming submissions and maintain running product totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from packhouse.distributed.checkpoints import checkpoint
from packhouse.functions.sums import strict_sum
from packhouse.operators.totals import PRODUCT_KEY, sum_lines
from packhouse.order_book import Forms, OrderBook
from packhouse.sources.stored_table import StoredTable
from packhouse.streaming.arrivals import for_each_order_book

# Maps each destination table to the predicate that selects its order lines.
_DESTINATIONS = {"priced": "total IS NOT NULL", "quarantine": "total IS NULL"}


def lines_table(spark: SparkSession, output: str, destination: str) -> StoredTable:
    """Return the table of ``priced`` lines, or the ``quarantine`` table of lines with a null total."""
    schema = """response_id bigint, item_no int, round_id bigint, nome string, produto string, qt decimal(12,1),
        total decimal(25,3), resp string"""
    return StoredTable(spark, f"{output}/{destination}_lines", schema, append_only=True)


def append_lines(responses: DataFrame, forms: Forms, output: str) -> DataStreamWriter:
    """Append each incoming response's order lines to the priced or quarantine table."""
    tables = {
        name: lines_table(responses.sparkSession, output, name)
        for name in _DESTINATIONS
    }

    def process_batch(book: OrderBook, load: str) -> None:
        for name, table in tables.items():
            table.write(book.lines.filter(_DESTINATIONS[name]), load=load)

    return for_each_order_book(responses, forms, process_batch, tables["priced"])


def read_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of the priced and quarantined lines, with a ``destination`` column."""
    priced, quarantined = (
        lines_table(spark, output, name).read().withColumn("destination", F.lit(name))
        for name in _DESTINATIONS
    )
    return priced.unionByName(quarantined)


def product_totals_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of running order totals per round and product."""
    schema = """round_id bigint, produto string, medida string, preco decimal(12,2), n_lines bigint,
        qt decimal(22,1), total decimal(35,3)"""
    return StoredTable(
        spark,
        f"{output}/live_product_totals",
        schema,
        key=PRODUCT_KEY,
        bucket_by="round_id",
    )


def track_product_totals(
    responses: DataFrame, forms: Forms, output: str
) -> DataStreamWriter:
    """Add each micro-batch's sums to the matching stored totals. A null sum stays null."""
    table = product_totals_table(responses.sparkSession, output)

    def process_batch(book: OrderBook, load: str) -> None:
        incoming = checkpoint(sum_lines(book.lines, PRODUCT_KEY))
        combined = incoming.unionByName(
            table.read_matching(incoming.select(*PRODUCT_KEY))
        )
        sums = (
            strict_sum(column).alias(column) for column in ("n_lines", "qt", "total")
        )
        table.write(combined.groupBy(*PRODUCT_KEY).agg(*sums), load=load)

    return for_each_order_book(responses, forms, process_batch, table)
