"""Format decimals and names for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse import form
from packhouse.functions import ColumnOrName


def fill_missing(text: ColumnOrName) -> Column:
    """Replace null with ``NA``."""
    return F.coalesce(text, F.lit(form.MISSING))


def add_currency_prefix(number_text: Column) -> Column:
    """Prefix a formatted number with the currency symbol."""
    return F.concat(F.lit(form.CURRENCY_PREFIX), fill_missing(number_text))


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as ``R$ 1234,50``, rounded half up. Null becomes ``R$ NA``."""
    return add_currency_prefix(_decimal_comma(F.round(amount, 2)))


def format_quantity(quantity: ColumnOrName) -> Column:
    """Format a slip quantity with one decimal place: ``2,0``, ``0,5`` or ``NA``."""
    return fill_missing(_decimal_comma(F.round(quantity, 1)))


def format_compact(quantity: ColumnOrName) -> Column:
    """Format a report quantity without a trailing zero decimal: ``3`` or ``2,5``. Nulls are preserved."""
    return F.substring_index(_decimal_comma(F.round(quantity, 1)), ",0", 1)


def format_raw(number: Column) -> Column:
    """Format an unrounded number with a decimal point and no trailing zeros: ``10``, ``1.125`` or ``NA``."""
    return fill_missing(
        F.regexp_replace(number.cast("string"), r"\.0+$|(\.\d*[1-9])0+$", "$1")
    )


def report_target_name(file_name: ColumnOrName, report: ColumnOrName) -> Column:
    """Build the output name for a sheet's report, which always differs from the source sheet's name."""
    stem = F.regexp_replace(file_name, r"\.csv\z", "")
    renamed = F.replace(stem, F.lit(form.RESPONSES_WORD), report)
    return F.when(stem.contains(form.RESPONSES_WORD), renamed).otherwise(
        F.concat(stem, F.lit("_"), report)
    )


def _decimal_comma(number: Column) -> Column:
    return F.replace(number.cast("string"), F.lit("."), F.lit(","))
