"""Aggregate functions that return exact decimals with scale 2, or null on overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

from slotcast.schema import MEASURE_TYPE


def mean(value: Column) -> Column:
    """Return the mean of a decimal column, rounded half away from zero.

    ``avg`` keeps six decimal places, so double rounding can be off by 0.01. Dividing the sum by the count keeps twelve.
    """
    return try_divide(F.sum(value).try_cast("decimal(28,2)"), count(value)).try_cast(
        MEASURE_TYPE
    )


def integer_mean(value: Column) -> Column:
    """Return the ``mean`` of a bigint column, casting to decimal first to avoid overflowing the sum."""
    return mean(value.cast("decimal(19,0)"))


def total(value: Column) -> Column:
    """Return the sum, treating nulls as 0."""
    return coalesce(F.sum(value), lit(0)).try_cast(MEASURE_TYPE)
