"""Parse item headers of the form ``<product> (<unit>) - R$ <price>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse import form
from packhouse.functions import ColumnOrName
from packhouse.functions.cells import contains_pattern

_PRICE = r"\A(?:\d+(?:[.,]\d*)?|[.,]\d+)\z"

# Captures the text before, inside and after the label's last non-empty parentheses.
_UNIT_GROUP = r"(?s)\A(.*)\((.+)\)([^)]*)\z"


def rewrite_header(
    header: Column, settings: form.Settings = form.DEFAULT_SETTINGS
) -> Column:
    """Repair promotion headers and add prices to predefined baskets. Not idempotent, so apply it only once."""

    def build_header(label: str, price: str) -> Column:
        return F.lit(f"{label}{form.PRICE_SEPARATOR} {price}")

    rewritten = F.replace(
        header, F.lit(form.PROMOTION_MARKER), F.lit(f"{form.PROMOTION_MARKER} -")
    )
    for name, (label, price) in form.STANDARD_BASKETS.items():
        rewritten = F.replace(
            rewritten,
            F.lit(name),
            build_header(label, settings.basket_prices.get(name, price)),
        )
    for name, price in settings.basket_prices.items():
        if name not in form.STANDARD_BASKETS:
            label = name.partition(form.PRICE_SEPARATOR)[0]
            rewritten = F.when(header == name, build_header(label, price)).otherwise(
                rewritten
            )
    return rewritten


def is_payment_question(header: ColumnOrName) -> Column:
    """Check whether the header is a payment question, which is excluded from the price list."""
    return contains_pattern(header, form.PAYMENT_WORD)


def split_header(header: ColumnOrName, layout: Column) -> tuple[Column, Column]:
    """Split the header into its label and first price text. The price is trimmed, or null if there is none."""
    separator = F.when(
        layout == form.WINDOW_LAYOUT, form.WINDOW_PRICE_SEPARATOR
    ).otherwise(form.PRICE_SEPARATOR)
    price_text = F.when(
        F.contains(header, separator), F.trim(F.split_part(header, separator, F.lit(2)))
    )
    return F.split_part(header, separator, F.lit(1)), price_text


def parse_price(price_text: ColumnOrName) -> Column:
    """Parse digits with an optional decimal comma or point, rounding half up to cents. Return null for other text."""
    number = F.when(
        F.regexp_like(price_text, F.lit(_PRICE)),
        F.replace(price_text, F.lit(","), F.lit(".")),
    )
    return number.try_cast("decimal(12,2)")


def has_unit(label: ColumnOrName) -> Column:
    """Check whether the label contains a unit in parentheses."""
    return F.regexp_like(label, F.lit(_UNIT_GROUP))


def extract_product(label: ColumnOrName) -> Column:
    """Return the label without its unit. Spaces around the unit are preserved to match the reports."""
    return F.regexp_replace(label, _UNIT_GROUP, "$1$3")


def extract_unit(label: ColumnOrName) -> Column:
    """Return the label's unit, or the whole label if it has none."""
    return F.regexp_replace(label, _UNIT_GROUP, "$2")


def normalise_item_name(text: ColumnOrName) -> Column:
    """Strip any promotion suffix from a product or unit name, then trim and lowercase it."""
    return F.lower(F.trim(F.substring_index(text, f" - {form.PROMOTION_MARKER}", 1)))
