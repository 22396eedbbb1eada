"""Enrich form responses with submission metadata and order totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.joins import null_safe_join, keys_with_shard
from packhouse.form import IDENTITY_FIELDS
from packhouse.functions.cells import parse_form_time
from packhouse.functions.sums import strict_sum
from packhouse.operators.pricing import RESPONSE_KEY

SUBMISSION_KEY = ("round_id", *IDENTITY_FIELDS)


def with_sent_at(responses: DataFrame) -> DataFrame:
    """Add the submission timestamp ``sent_at``, which is null if ``ts`` cannot be parsed."""
    return responses.withColumn("sent_at", parse_form_time("ts"))


def with_hub(responses: DataFrame, rounds: DataFrame) -> DataFrame:
    """Add ``hub_id``, dropping responses with no matching round."""
    return null_safe_join(responses, rounds.select("round_id", "hub_id"), ["round_id"])


def order_totals(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Add order line aggregates to each response. Responses without lines get zero totals.

    ``priced_total`` excludes the ``n_unpriced`` lines with a null total, while ``total`` and ``qt`` are
    null if any of their inputs is null. ``n_packed`` counts lines with a positive quantity, and
    ``first_item`` is the lowest item number answered.
    """
    join_key = keys_with_shard(responses, RESPONSE_KEY)
    totals = lines.groupBy(*join_key).agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.isnull("total")).alias("n_unpriced"),
        F.count_if(F.col("qt") > 0).alias("n_packed"),
        F.min("item_no").alias("first_item"),
        strict_sum("qt").alias("qt"),
        F.sum("total").alias("priced_total"),
    )
    zero = F.lit(0)
    zero_filled = {
        name: F.coalesce(name, zero)
        for name in ("n_lines", "n_unpriced", "n_packed", "priced_total")
    }
    return (
        with_sent_at(responses)
        .join(totals, join_key, "left")
        .withColumns({**zero_filled, "qt": F.nvl2("n_lines", "qt", zero)})
        .withColumn("total", F.when(F.col("n_unpriced") == 0, F.col("priced_total")))
    )


def with_submission_id(responses: DataFrame) -> DataFrame:
    """Add ``submission_id``: the lowest response id in the round with the same eight identity fields."""
    join_key = keys_with_shard(responses, SUBMISSION_KEY)
    submission_ids = responses.groupBy(*join_key).agg(
        F.min("response_id").alias("submission_id")
    )
    return null_safe_join(responses, submission_ids, join_key, "left")


def submission_lines(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the submission's id and identity fields to each order line."""
    identities = with_submission_id(responses.select("response_id", *SUBMISSION_KEY))
    return lines.drop("nome").join(identities, list(RESPONSE_KEY))
