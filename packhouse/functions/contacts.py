"""Normalise postal codes, phone numbers and email addresses, and format the contact lines of a slip."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse import form
from packhouse.functions import ColumnOrName
from packhouse.functions.cells import digits
from packhouse.functions.formatting import fill_missing

POSTCODE_DIGITS = 8
_PHONE_DIGITS = 11


def postcode_key(cep: ColumnOrName) -> Column:
    """Return the postal code's numeric sort key for the delivery route, or null if it is not numeric.

    Only hyphens are stripped, so the dotted ``12.345-678`` parses as a small number and is delivered first.
    """
    stripped = _strip_hyphens(cep)
    return F.when(stripped.rlike(r"\A(?:\d+(?:\.\d*)?|\.\d+)\z"), stripped).try_cast(
        "double"
    )


def valid_postcode(cep: ColumnOrName) -> Column:
    """Return the postal code as an eight-digit string, or null if it is malformed."""
    stripped = _strip_hyphens(cep)
    return F.when(stripped.rlike(rf"\A\d{{{POSTCODE_DIGITS}}}\z"), stripped)


def phone_key(phone: ColumnOrName) -> Column:
    """Return the area code and number without punctuation or country code, or null if there are too few digits."""
    phone_digits = digits(phone)
    return F.when(
        F.length(phone_digits) >= _PHONE_DIGITS,
        F.right(phone_digits, F.lit(_PHONE_DIGITS)),
    )


def mail_key(email: ColumnOrName) -> Column:
    """Return the lowercased email address, or null for a placeholder without an ``@``."""
    return F.when(F.contains(email, F.lit("@")), F.lower(email))


def contact_line(
    name: ColumnOrName, district: ColumnOrName, phone: ColumnOrName
) -> Column:
    """Format a contact as ``name (district) phone``, with ``NA`` for missing parts."""
    return F.concat(
        fill_missing(name),
        F.lit(" ("),
        fill_missing(district),
        F.lit(") "),
        fill_missing(phone),
    )


def delivery_line(address: ColumnOrName, window: ColumnOrName) -> Column:
    """Format the address and delivery window, e.g. ``Rua 5 - 7h e 10h`` for ``Entre 7h e 10h``."""
    hours = F.regexp_replace(window, f"(?i){form.WINDOW_FILLER_WORD}", "")
    return F.concat(fill_missing(address), F.lit(" -"), fill_missing(hours))


def _strip_hyphens(cep: ColumnOrName) -> Column:
    return F.replace(cep, F.lit("-"), F.lit(""))
