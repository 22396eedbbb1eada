"""Live views of ordering activity: repeat submissions, orders per hour and ordering sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.operators.orders import with_hub, with_sent_at
from packhouse.operators.pricing import clean_responses
from packhouse.operators.slips import CUSTOMER_KEY
from packhouse.order_book import Forms, OrderBook
from packhouse.sources.stored_table import StoredTable
from packhouse.sources.tables import RESPONSES_SCHEMA
from packhouse.streaming.arrivals import for_each_batch, for_each_order_book

SESSION_GAP = timedelta(minutes=30)

_HOUR_KEY = ("hour_start", "hub_id")
_ORDER_KEY = (*_HOUR_KEY, *CUSTOMER_KEY, "sent_at")


def alerts_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of customers with two or more distinct submission timestamps in a round."""
    schema = "round_id bigint, nome string, qt_dist_ts bigint, first_response_id bigint, last_response_id bigint"
    return StoredTable(
        spark, f"{output}/repeat_alerts", schema, key=CUSTOMER_KEY, bucket_by="round_id"
    )


def track_repeat_alerts(responses: DataFrame, output: str) -> DataStreamWriter:
    """Write an alert in the micro-batch that contains a customer's second distinct timestamp, and keep it updated.

    Each batch is pre-aggregated by customer and timestamp before any shuffle, then merged into stored tables, reading
    only the batch's rounds. Timestamps are stored one per row, so they are never collected into a per-customer list.
    """
    spark = responses.sparkSession
    ts_key = [*CUSTOMER_KEY, "ts"]
    alerts = alerts_table(spark, output)
    submitters = StoredTable(
        spark,
        f"{output}/submitters",
        alerts.schema,
        key=CUSTOMER_KEY,
        bucket_by="round_id",
    )
    ts_schema = "round_id bigint, nome string, ts string"
    timestamps = StoredTable(
        spark, f"{output}/submission_times", ts_schema, bucket_by="round_id"
    )

    def process_batch(batch: DataFrame, load: str) -> None:
        id_bounds = (
            F.min("response_id").alias("first_response_id"),
            F.max("response_id").alias("last_response_id"),
        )
        incoming = checkpoint(batch.groupBy(*ts_key).agg(*id_bounds))
        existing = timestamps.read_matching(incoming.select(*ts_key)).withColumn(
            "qt_dist_ts", F.lit(0)
        )
        increments = null_safe_join(incoming, existing, ts_key, "left").fillna(
            {"qt_dist_ts": 1}
        )
        combined = increments.drop("ts").unionByName(
            submitters.read_matching(incoming.select(*CUSTOMER_KEY))
        )
        aggs = {
            "qt_dist_ts": F.sum,
            "first_response_id": F.min,
            "last_response_id": F.max,
        }
        merged = checkpoint(
            combined.groupBy(*CUSTOMER_KEY).agg(
                *(fn(name).alias(name) for name, fn in aggs.items())
            )
        )
        # No write depends on a table written before it, so a retry can resume after any of them.
        alerts.write(merged.filter("qt_dist_ts > 1"), load=load)
        submitters.write(merged, load=load)
        timestamps.write(increments.filter("qt_dist_ts = 1"), load=load)

    return for_each_batch(
        clean_responses(responses).filter("nome IS NOT NULL"), process_batch, alerts
    )


def hours_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of response counts, order counts and order value per hub and clock hour."""
    schema = "hub_id bigint, hour_start timestamp_ntz, n_responses bigint, n_orders bigint, order_value decimal(35,3)"
    return StoredTable(
        spark, f"{output}/hourly_intake", schema, key=_HOUR_KEY, bucket_by="hour_start"
    )


def undated_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of responses excluded from the hourly metrics because their timestamp cannot be parsed."""
    return StoredTable(
        spark, f"{output}/undated_responses", RESPONSES_SCHEMA, append_only=True
    )


def track_hourly_intake(
    responses: DataFrame, forms: Forms, output: str
) -> DataStreamWriter:
    """Maintain the hourly metrics, counting responses with the same customer name, round and second as one order.

    Duplicates from a double click may arrive in different micro-batches. Each batch therefore appends its
    orders to a log, and the affected hours are recomputed from that log. The log is partitioned
    and compacted by day, so a batch reads few versions and prunes the files of other days.
    """
    spark = responses.sparkSession
    hourly_intake = hours_table(spark, output)
    undated = undated_table(spark, output)
    schema = """hour_start timestamp_ntz, hub_id bigint, round_id bigint, nome string, sent_at timestamp_ntz,
        n_responses bigint, worth decimal(35,3)"""
    order_log = StoredTable(
        spark, f"{output}/timed_orders", schema, bucket_by="hour_start"
    )

    def process_batch(book: OrderBook, load: str) -> None:
        undated.write(with_sent_at(book.responses).filter("sent_at IS NULL"), load=load)
        timestamped_orders = with_hub(
            book.orders.filter("sent_at IS NOT NULL"), book.rounds
        )
        log_columns = {
            "hour_start": F.window("sent_at", "1 hour").start,
            "n_responses": F.lit(1),
            "worth": F.col("priced_total"),
        }
        incoming = checkpoint(
            _merge_duplicate_orders(timestamped_orders.withColumns(log_columns))
        )
        order_log.write(incoming, load=load)
        deduplicated = _merge_duplicate_orders(
            order_log.read_matching(incoming.select(*_HOUR_KEY))
        )
        metrics = (
            "sum(n_responses) AS n_responses",
            "count(*) AS n_orders",
            "sum(worth) AS order_value",
        )
        hourly_intake.write(deduplicated.groupBy(*_HOUR_KEY).agg(*map(F.expr, metrics)))

    return for_each_order_book(responses, forms, process_batch, hourly_intake)


def sessions_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the ordering sessions table. A customer's sessions in a round are replaced together, as they can merge."""
    schema = """round_id bigint, nome string, session_start timestamp_ntz, session_end timestamp_ntz,
        n_responses bigint, first_response_id bigint"""
    return StoredTable(
        spark,
        f"{output}/order_sessions",
        schema,
        key=CUSTOMER_KEY,
        bucket_by="round_id",
    )


def track_sessions(
    responses: DataFrame, output: str, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Sessionize responses by merging each one, as a single-event session, with the customer's stored sessions."""
    table = sessions_table(responses.sparkSession, output)
    event_sessions = (
        with_sent_at(clean_responses(responses))
        .dropna(subset=["nome", "sent_at"])
        .selectExpr(
            *CUSTOMER_KEY,
            "sent_at AS session_start",
            "sent_at AS session_end",
            "1L AS n_responses",
            "response_id AS first_response_id",
        )
    )

    def process_batch(batch: DataFrame, load: str) -> None:
        incoming = checkpoint(batch)
        existing = table.read_matching(incoming.select(*CUSTOMER_KEY))
        table.write(_merge_sessions(incoming.unionByName(existing), gap), load=load)

    return for_each_batch(event_sessions, process_batch, table)


def _merge_duplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*_ORDER_KEY).agg(
        F.sum("n_responses").alias("n_responses"), F.max("worth").alias("worth")
    )


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's sessions that are at most ``gap`` apart.

    Sessions that start in the same tumbling window of length ``gap`` always merge, so they are pre-aggregated. The
    window functions then see at most one row per tumbling window, even for a customer who submits all day.
    """
    tumbling_window = F.window("session_start", f"{gap.total_seconds():.0f} seconds")
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("session_start")
    last_activity = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(*CUSTOMER_KEY, tumbling_window)
        .agg(*_session_aggregates())
        .withColumn("opens", F.col("session_start") - last_activity > F.lit(gap))
        .withColumn("session_no", F.count_if("opens").over(customer_window))
        .groupBy(*CUSTOMER_KEY, "session_no")
        .agg(*_session_aggregates())
    )


def _session_aggregates() -> list[Column]:
    aggs = {
        "session_start": F.min,
        "session_end": F.max,
        "n_responses": F.sum,
        "first_response_id": F.min,
    }
    return [fn(name).alias(name) for name, fn in aggs.items()]
