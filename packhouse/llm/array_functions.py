"""Array expressions that remain efficient on very large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for use in ``body``. Spark would otherwise re-evaluate it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n) steps by doubling the offset on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(
                combine(F.get(acc, i - offset), x)
            ),
        )

    def scan(bound: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(bound) + 1).cast("int")),
            bound,
            scan_step,
        )

    return let(values, scan)


def total(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
