"""Clean and parse raw sheet cells: missing values, pattern matching, text normalisation and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.form import MISSING
from packhouse.functions import ColumnOrName

# Portuguese accented letters and their ASCII equivalents.
_ACCENTED = "áàâãéêíóôõúüç"
_UNACCENTED = "aaaaeeiooouuc"

_FORM_TIMESTAMP = (
    r"\A(\d\d)/(\d\d)/(?!0000)(\d{4}) ((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\z"
)


def clean(cell: ColumnOrName) -> Column:
    """Trim spaces and tabs from the cell, returning null if the result is empty or ``NA``."""
    # Trimming only spaces is several times faster, and very few cells contain a tab.
    text = F.when(F.contains(cell, F.lit("\t")), F.btrim(cell, F.lit(" \t"))).otherwise(
        F.trim(cell)
    )
    return F.when(~text.isin("", MISSING), text)


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a one-row generator so Spark does not inline its expression into later filters and lambdas."""
    return F.explode(F.array(value))


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text contains a case-insensitive match for the pattern."""
    return F.regexp_like(text, F.lit(f"(?i){pattern}"))


def digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, r"\D+", "")


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase the text, strip Portuguese accents and collapse repeated spaces."""
    return F.regexp_replace(
        F.translate(F.lower(text), _ACCENTED, _UNACCENTED), " {2,}", " "
    )


def parse_form_time(ts: ColumnOrName) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss`` as ``timestamp_ntz``, returning null for other formats and invalid dates."""
    iso_text = F.when(
        F.regexp_like(ts, F.lit(_FORM_TIMESTAMP)),
        F.regexp_replace(ts, _FORM_TIMESTAMP, "$3-$2-$1 $4"),
    )
    return iso_text.try_cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two wall-clock timestamps, independent of the session time zone."""
    return (end - start).cast("decimal(24,6)")
