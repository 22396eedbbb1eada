"""Order line aggregations with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.functions import ColumnOrName


def strict_sum(column: ColumnOrName) -> Column:
    """Sum the column, returning null if any value is null so that an unparseable line never silently lowers a bill."""
    return F.when(F.count(column) == F.count("*"), F.sum(column))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round the amount half up to cents."""
    return F.round(amount, 2).cast("decimal(35,2)")


def count_orders(needs_dedup: Column) -> Column:
    """Count distinct responses exactly. ``needs_dedup`` flags lines whose response may repeat within a group.

    Only those few lines incur the shuffle of a distinct count. The rest use a plain count.
    """
    return F.count_if(~needs_dedup) + F.count_distinct(
        F.when(needs_dedup, F.col("response_id"))
    )
