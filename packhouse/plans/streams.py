"""Backfills for the streaming jobs: each replays a source table in micro-batches and returns the sink table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from packhouse.order_book import Forms
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources.tables import Tables
from packhouse.streaming import activity, billing, snapshots
from packhouse.streaming.arrivals import replay_as_stream


def stream_round_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each round's current snapshot and total value as exports arrive."""
    output = resolve_output_folder(spark, data_dir, output)
    exports = replay_as_stream(
        Tables(spark, data_dir).exports, "export_id", f"{output}/replayed_exports"
    )
    _run_available_now(
        snapshots.track_snapshots(exports, Forms.load(spark, data_dir), output)
    )
    return snapshots.snapshots_table(spark, output).read().drop("downloaded_at")


def stream_price_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Price submissions as they arrive and append their lines to the priced or quarantine table."""
    output = resolve_output_folder(spark, data_dir, output)
    _run_available_now(
        billing.append_lines(
            _responses(spark, data_dir, output), Forms.load(spark, data_dir), output
        )
    )
    return billing.read_lines(spark, output).drop("resp")


def stream_product_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running product totals per round, so growers can see demand while the form is open."""
    output = resolve_output_folder(spark, data_dir, output)
    _run_available_now(
        billing.track_product_totals(
            _responses(spark, data_dir, output), Forms.load(spark, data_dir), output
        )
    )
    return billing.product_totals_table(spark, output).read()


def stream_repeat_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a customer name has two distinct submission timestamps in one round."""
    output = resolve_output_folder(spark, data_dir, output)
    _run_available_now(
        activity.track_repeat_alerts(_responses(spark, data_dir, output), output)
    )
    return activity.alerts_table(spark, output).read()


def stream_hourly_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate incoming order count and value by hub and hour, deduplicating double-click submissions."""
    output = resolve_output_folder(spark, data_dir, output)
    _run_available_now(
        activity.track_hourly_intake(
            _responses(spark, data_dir, output), Forms.load(spark, data_dir), output
        )
    )
    return activity.hours_table(spark, output).read()


def stream_order_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each customer's submissions, grouping those made in quick succession."""
    output = resolve_output_folder(spark, data_dir, output)
    _run_available_now(
        activity.track_sessions(_responses(spark, data_dir, output), output)
    )
    return activity.sessions_table(spark, output).read()


def _responses(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    return replay_as_stream(
        Tables(spark, data_dir).responses, "response_id", f"{output}/replayed_responses"
    )


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()
