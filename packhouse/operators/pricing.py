"""Transform form responses into priced order lines."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.joins import look_up, keys_with_shard
from packhouse.form import FIXED_FIELDS, Basket
from packhouse.functions.baskets import encode_baskets
from packhouse.functions.cells import clean, evaluate_once
from packhouse.functions.quantities import line_total, parse_quantity, relabel_choices

# Row numbers serve as response ids in downloaded sheets, so an id is unique only within its round.
RESPONSE_KEY = ("round_id", "response_id")


def clean_responses(responses: DataFrame) -> DataFrame:
    """Clean the fixed fields of each response. Answers are cleaned later, when they are unpivoted."""
    return responses.withColumns({field: clean(field) for field in FIXED_FIELDS})


def filter_answered(cells: DataFrame) -> DataFrame:
    """Keep only cells with a non-null answer."""
    return cells.filter("resp IS NOT NULL")


def build_price_lists(
    items: DataFrame, round_columns: Sequence[str], item_columns: Sequence[str]
) -> DataFrame:
    """Collect each round's items into an ``items`` array, whose size is bounded by the form's column count."""
    item = F.struct(
        "item_no", "basket_no", "is_basket", "is_pulp", "preco", *item_columns
    )
    return items.groupBy("round_id", *round_columns).agg(
        F.collect_list(item).alias("items")
    )


def join_catalog(
    responses: DataFrame, price_lists: DataFrame, baskets: Sequence[Basket]
) -> DataFrame:
    """Join each response to its round's price list and return one row per answered item, with the answer in ``resp``.

    Joining before the unpivot shuffles whole responses rather than individual cells. It also keeps a round's
    lines together, so partial aggregation by response, customer or product reduces them immediately.
    """
    key = keys_with_shard(responses, RESPONSE_KEY)
    encoded_responses = responses.select(
        *key, "nome", encode_baskets(baskets).alias("chosen"), "answers"
    )
    is_basket = F.col("is_basket")
    answer = F.try_element_at("answers", "item_no")
    cell = F.when(is_basket, F.try_element_at("chosen", "basket_no")).otherwise(
        clean(answer)
    )
    return filter_answered(
        look_up(encoded_responses, price_lists, ["round_id"], salt_by="response_id")
        .select("*", F.inline("items"))
        # About 90% of cells are null, so drop them before any string processing.
        .filter(is_basket | answer.isNotNull())
        .withColumn("resp", evaluate_once(cell))
        .drop("items", "chosen", "answers")
    )


def price_cells(answered_cells: DataFrame) -> DataFrame:
    """Add the billed quantity ``qt`` and the exact line ``total`` to cells already joined to the catalog."""
    with_quantity = answered_cells.withColumn(
        "qt", evaluate_once(parse_quantity("resp", F.col("is_pulp")))
    )
    return with_quantity.withColumn("total", line_total(F.col("qt"), F.col("preco")))


def price_lines(answered_cells: DataFrame) -> DataFrame:
    """Build priced order lines for reports, including the selected flavours in pulp product names."""
    display_name = relabel_choices(F.col("produto"), "resp", F.col("is_pulp"))
    return price_cells(answered_cells).withColumn("produto", display_name)


def explode_choices(df: DataFrame, column: str, separator: str = ", ") -> DataFrame:
    """Explode a multi-select column into one row per ``choice``, with a 1-based ``choice_no``.

    The separator is a literal, not a regex. Empty choices are kept, and a null input yields one row with both null.
    """
    choices = F.posexplode_outer(F.split(column, re.escape(separator))).alias(
        "choice_no", "choice"
    )
    return df.select("*", choices).withColumn("choice_no", F.col("choice_no") + 1)
