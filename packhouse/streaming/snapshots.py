"""Track each round's latest download and its order totals from a stream of downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from packhouse.jobs.intake import validate_and_quarantine
from packhouse.operators import downloads
from packhouse.order_book import Forms, OrderBook
from packhouse.sources.stored_table import StoredTable
from packhouse.sources.tables import EXPORTS_SCHEMA
from packhouse.streaming.arrivals import admit, for_each_batch, pending_rows_table


def snapshots_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the snapshot table: one row per round with its latest valid download, counts and priced total."""
    schema = """round_id bigint, export_id bigint, downloaded_at timestamp_ntz, n_responses bigint,
        n_customers bigint, n_lines bigint, n_unpriced bigint, priced_total decimal(35,3)"""
    return StoredTable(
        spark,
        f"{output}/round_snapshots",
        schema,
        key=["round_id"],
        bucket_by="round_id",
    )


def track_snapshots(exports: DataFrame, forms: Forms, output: str) -> DataStreamWriter:
    """Quarantine invalid downloads, and price a valid one only if it is newer than its round's snapshot.

    A download that arrives before its round is also quarantined, and is revalidated once the round exists.
    """
    table = snapshots_table(exports.sparkSession, output)
    pending_table = pending_rows_table(table, EXPORTS_SCHEMA, "export_id")

    def upsert_snapshots(incoming: DataFrame, load_id: str) -> None:
        rounds = forms.reloaded().rounds
        admitted = admit(incoming, rounds, pending_table, load_id)
        batch = admitted.unionByName(
            pending_table.read()
            .filter(F.col("parked_in") == load_id)
            .select(*incoming.columns)
        )
        validated = validate_and_quarantine(batch, rounds, output, forms.settings)
        existing = table.read_matching(validated.select("round_id"))
        latest = downloads.materialize_latest_downloads(
            downloads.filter_newer_downloads(validated, existing)
        )
        book = OrderBook.from_downloads(batch, latest, forms.baskets, forms.settings)
        round_totals = book.orders.groupBy("round_id").agg(
            F.count("*").alias("n_responses"),
            F.count_distinct(F.struct("nome")).alias("n_customers"),
            *(
                F.sum(column).alias(column)
                for column in ("n_lines", "n_unpriced", "priced_total")
            ),
        )
        table.write(
            latest.join(round_totals, "round_id", "left").fillna(0), load=load_id
        )

    return for_each_batch(exports, upsert_snapshots, table)
