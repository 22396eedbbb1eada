"""Encode basket choices and look up predefined baskets by ``basket_no``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.form import Basket


def encode_baskets(baskets: Sequence[Basket]) -> Column:
    """One-hot encode a response's basket choice: ``1`` or ``0`` per basket, or all nulls if there is no choice."""
    choice = F.col("cesta")
    flags = [
        F.when(choice == basket.choice_text, "1").when(choice.isNotNull(), "0")
        for basket in baskets
    ]
    return F.array(*flags).cast("array<string>")


def basket_name(baskets: Sequence[Basket]) -> Column:
    """Return the item's basket name, or null for non-basket items."""
    return F.try_element_at(
        F.lit([basket.name for basket in baskets]).cast("array<string>"), "basket_no"
    )


def basket_contents(baskets: Sequence[Basket]) -> Column:
    """Return the lowercased products in the item's basket, or null for non-basket items."""
    contents = [
        F.array(*(F.lower(F.lit(product)) for product in basket.contents))
        for basket in baskets
    ]
    return F.try_element_at(
        F.array(*contents).cast("array<array<string>>"), "basket_no"
    )
