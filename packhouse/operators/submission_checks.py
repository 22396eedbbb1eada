"""Checks for duplicate, superseded, conflicting and late order submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.distributed.ordering import with_preceding_max, sort_and_checkpoint
from packhouse.form import CONTACT_FIELDS
from packhouse.functions.cells import seconds_between
from packhouse.functions.sums import strict_sum
from packhouse.operators.orders import with_sent_at
from packhouse.operators.pricing import RESPONSE_KEY
from packhouse.operators.slips import CUSTOMER_KEY


def find_duplicate_submissions(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Return responses that duplicate an earlier one, ignoring timestamps, with the amount overcharged.

    Orders are compared by a SHA-256 digest of their content, which keeps the shuffled rows small.
    """
    order_contents = lines.groupBy(*RESPONSE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("item_no", "resp"))).alias("ordered"),
        strict_sum("total").alias("overcharge"),
    )
    digest = F.sha2(
        F.to_json(F.struct(*CUSTOMER_KEY, *CONTACT_FIELDS, "ordered")), 256
    ).alias("digest")
    orders = checkpoint(
        responses.filter("nome IS NOT NULL")
        .join(order_contents, list(RESPONSE_KEY))
        .select("response_id", *CUSTOMER_KEY, "overcharge", digest)
    )
    originals = (
        orders.groupBy("digest")
        .agg(F.min("response_id").alias("original_id"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    duplicates = null_safe_join(orders, originals, ["digest"]).filter(
        "response_id != original_id"
    )
    return duplicates.select("response_id", *CUSTOMER_KEY, "original_id", "overcharge")


def superseded_orders(orders: DataFrame) -> DataFrame:
    """Compare the billed total with the latest response's total for customers with several responses in a round."""
    return (
        orders.filter("nome IS NOT NULL")
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count("*").alias("n_responses"),
            F.max(F.struct("sent_at", "response_id", "total")).alias("last"),
            strict_sum("total").cast("decimal(35,3)").alias("billed_total"),
        )
        .filter("n_responses > 1")
        .select(
            *CUSTOMER_KEY,
            "n_responses",
            F.col("last.response_id").alias("last_response_id"),
            F.col("last.total").alias("last_total"),
            "billed_total",
            (F.col("billed_total") - F.col("last.total"))
            .cast("decimal(35,3)")
            .alias("excess"),
        )
    )


def contact_conflicts(responses: DataFrame, slips: DataFrame) -> DataFrame:
    """Return contact fields that differ across a slip's submissions, flagging those where the slip's value is stale."""
    conflicts = (
        responses.filter("nome IS NOT NULL")
        .unpivot([*CUSTOMER_KEY, "response_id"], list(CONTACT_FIELDS), "field", "value")
        .filter("value IS NOT NULL")
        .groupBy(*CUSTOMER_KEY, "field", "value")
        .agg(F.max("response_id").alias("last_id"))
        .groupBy(*CUSTOMER_KEY, "field")
        .agg(
            F.count("*").alias("n_values"),
            F.max_by("value", "last_id").alias("newest_value"),
        )
        .filter("n_values > 1")
    )
    slip_value = F.coalesce(
        *(F.when(F.col("field") == field, F.col(field)) for field in CONTACT_FIELDS)
    )
    return null_safe_join(
        conflicts, slips.select(*CUSTOMER_KEY, *CONTACT_FIELDS), CUSTOMER_KEY
    ).select(
        *CUSTOMER_KEY,
        "field",
        "n_values",
        slip_value.alias("slip_value"),
        "newest_value",
        (~slip_value.eqNullSafe(F.col("newest_value"))).alias("stale"),
    )


def late_submissions(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return responses sent after their form closed, or timestamped earlier than a preceding row in the sheet."""
    timestamps = with_sent_at(responses).select(*RESPONSE_KEY, "sent_at")
    sent_at = F.col("sent_at")
    seconds_after_close = F.ceil(seconds_between(F.col("closes_at"), sent_at)).cast(
        "bigint"
    )
    seconds_behind = seconds_between(sent_at, F.col("latest_above")).cast("bigint")
    in_sheet_order = with_preceding_max(
        sort_and_checkpoint(timestamps, RESPONSE_KEY),
        ["round_id"],
        "sent_at",
        "latest_above",
    )
    return (
        null_safe_join(
            in_sheet_order, rounds.select("round_id", "closes_at"), ["round_id"]
        )
        .filter("sent_at > closes_at OR sent_at < latest_above")
        .select(
            "response_id",
            "round_id",
            "sent_at",
            F.when(seconds_after_close > 0, seconds_after_close).alias(
                "seconds_after_close"
            ),
            F.when(seconds_behind > 0, seconds_behind).alias("seconds_behind"),
        )
    )
