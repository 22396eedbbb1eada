"""The billing rule that converts a free-text answer into a quantity and a line total."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse import form
from packhouse.functions import ColumnOrName
from packhouse.functions.cells import digits, contains_pattern

_QUANTITY_TYPE = "decimal(12,1)"


def is_pulp(product: ColumnOrName) -> Column:
    """Check whether the product is fruit pulp, which is ordered by selecting flavours."""
    return contains_pattern(product, form.PULP_WORDS)


def says_half(answer: ColumnOrName) -> Column:
    """Check whether the answer contains a word for half."""
    return contains_pattern(answer, form.HALF_WORD)


def count_choices(answer: ColumnOrName) -> Column:
    """Count the selected options in a comma-separated answer."""
    return F.size(F.split(answer, ","))


def extract_digits(answer: ColumnOrName) -> Column:
    """Parse all digits in the answer as one whole number. Return null if there are none or it exceeds eleven digits."""
    # Fast path: nearly all answers are one digit and a word, and matching that is far cheaper than a regex replace.
    digit_text = F.when(
        contains_pattern(answer, r"\A\d\D*+\z"), F.substring(answer, 1, 1)
    ).when(contains_pattern(answer, r"\d"), digits(answer))
    return digit_text.try_cast("bigint").try_cast(_QUANTITY_TYPE)


def parse_quantity(answer: ColumnOrName, pulp_flag: Column) -> Column:
    """Return the billed quantity: one pack per flavour for pulp, else 0.5 if the answer says half, else its digits.

    A null ``pulp_flag`` means the item is not on the price list, so its quantity is null.
    """
    amount = F.when(says_half(answer), Decimal("0.5")).otherwise(extract_digits(answer))
    return F.when(pulp_flag, count_choices(answer).cast(_QUANTITY_TYPE)).when(
        ~pulp_flag, amount
    )


def line_total(quantity: Column, price: Column) -> Column:
    """Return the exact line total. It is rounded only when formatted."""
    return quantity * price


def relabel_choices(product: Column, answer: ColumnOrName, pulp_flag: Column) -> Column:
    """Return the product's display name, appending the selected flavours for pulp."""
    return F.when(
        pulp_flag, F.concat(product, F.lit(" ("), answer, F.lit(")"))
    ).otherwise(product)
