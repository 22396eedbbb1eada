"""History tables that accumulate across rounds: purchases, price periods, the customer directory and review lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.operators.orders import with_sent_at
from packhouse.operators.price_lists import price_periods, round_prices
from packhouse.operators.sales import with_delivery_month
from packhouse.order_book import Forms, OrderBook
from packhouse.sources.stored_table import StoredTable
from packhouse.sources.tables import string_columns_ddl

# Groups of customer directory fields that are updated together. A group's first field must be non-null.
_CONTACT_FIELD_GROUPS = {
    "phone": ("celular",),
    "mailbox": ("email",),
    "payment": ("pagamento",),
    "address": ("endereco", "bairro", "cep"),
}


def purchases_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of all billable lines. Filtering on ``delivery_month`` prunes partitions."""
    schema = """response_id bigint, item_no int, round_id bigint, hub_id bigint, delivery_date date, nome string,
        product string, unit string, promo boolean, is_basket boolean, qt decimal(12,1), total decimal(25,3),
        delivery_month date"""
    return StoredTable(
        spark,
        f"{output}/purchases",
        schema,
        key=["round_id"],
        partition_by=["delivery_month"],
    )


def load_purchases(book: OrderBook, output: str) -> None:
    """Replace the stored purchases for the order book's rounds."""
    purchases_table(book.rounds.sparkSession, output).write(
        with_delivery_month(book.purchases), clear=book.rounds
    )


def review_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of unpriced lines to resolve manually with the customer. Rows are replaced per round."""
    schema = """response_id bigint, item_no int, round_id bigint, nome string, celular string, header string,
        resp string, reason string, n_held bigint"""
    return StoredTable(spark, f"{output}/unpriced_lines", schema, key=["round_id"])


def notices_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of customers to notify of a shortage in their order, partitioned by delivery date."""
    schema = """response_id bigint, product string, unit string, round_id bigint, nome string, celular string,
        email string, ordered decimal(22,1), allocated decimal(22,1), delivery_date date"""
    return StoredTable(
        spark, f"{output}/shortage_notices", schema, partition_by=["delivery_date"]
    )


def reach_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of sketches per product and month, used to estimate distinct customers over any month range."""
    schema = "product string, delivery_month date, n_lines bigint, sketch binary"
    return StoredTable(
        spark, f"{output}/customer_reach", schema, key=["product", "delivery_month"]
    )


def price_periods_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of constant-price periods per hub, product and unit."""
    schema = """hub_id bigint, product string, unit string, period_no int, preco decimal(12,2), valid_from date,
        valid_to date, n_days bigint"""
    return StoredTable(spark, f"{output}/price_periods", schema, key=["hub_id"])


def merge_prices(forms: Forms, output: str) -> None:
    """Merge a batch of rounds into the price history, recomputing periods only for the affected hubs.

    A late-arriving round can split a period, so every round's prices are stored alongside the periods.
    """
    spark = forms.rounds.sparkSession
    schema = "round_id bigint, hub_id bigint, delivery_date date, product string, unit string, preco decimal(12,2)"
    prices_table = StoredTable(
        spark, f"{output}/round_prices", schema, key=["round_id"]
    )

    round_ids = forms.rounds.select("round_id")
    previous_hubs = prices_table.read_matching(round_ids).select("hub_id")
    hubs = checkpoint(forms.rounds.select("hub_id").union(previous_hubs).distinct())
    updates = round_prices(forms.offers)
    unchanged = prices_table.read_matching(hubs).join(
        round_ids, "round_id", "left_anti"
    )
    price_periods_table(spark, output).write(
        price_periods(unchanged.unionByName(updates)), clear=hubs
    )
    prices_table.write(updates, clear=round_ids)


def upsert_customers(responses: DataFrame, output: str, load_id: str) -> None:
    """Upsert a batch of responses into the customer directory. Idempotent per ``load_id``.

    Each contact field group is stored with the timestamp and ID of its source response, so the latest
    value is retained regardless of batch order.
    """
    table = _customers_table(responses.sparkSession, output)
    if table.has_load(load_id):
        return
    updates = with_sent_at(responses.filter("nome IS NOT NULL")).select(
        "nome",
        *(
            _versioned_struct(fields).alias(group)
            for group, fields in _CONTACT_FIELD_GROUPS.items()
        ),
        F.col("sent_at").alias("first_sent"),
        F.col("sent_at").alias("last_sent"),
        F.lit(1).alias("n_responses"),
    )
    merged = (
        updates.unionByName(table.read_matching(updates.select("nome")))
        .groupBy("nome")
        .agg(
            *(
                F.max(column).alias(column)
                for column in (*_CONTACT_FIELD_GROUPS, "last_sent")
            ),
            F.min("first_sent").alias("first_sent"),
            F.sum("n_responses").alias("n_responses"),
        )
    )
    table.write(merged, load=load_id)


def read_customers(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per customer name with the latest known contact details."""
    contact_cols = [
        f"{group}.{field}"
        for group, fields in _CONTACT_FIELD_GROUPS.items()
        for field in fields
    ]
    return (
        _customers_table(spark, output)
        .read()
        .select("nome", *contact_cols, "first_sent", "last_sent", "n_responses")
    )


def _customers_table(spark: SparkSession, output: str) -> StoredTable:
    contact_ddl = ", ".join(
        f"{group} struct<sent_at timestamp_ntz, response_id bigint, {string_columns_ddl(fields)}>"
        for group, fields in _CONTACT_FIELD_GROUPS.items()
    )
    schema = f"nome string, {contact_ddl}, first_sent timestamp_ntz, last_sent timestamp_ntz, n_responses bigint"
    return StoredTable(spark, f"{output}/customers", schema, key=["nome"])


def _versioned_struct(fields: tuple[str, ...]) -> Column:
    return F.when(F.isnotnull(fields[0]), F.struct("sent_at", "response_id", *fields))
