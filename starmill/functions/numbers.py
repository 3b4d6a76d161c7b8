"""Numeric conversions that return null instead of failing, and exact means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide, when

from starmill.functions import ColumnOrName, as_column

MINUTES_TYPE = "decimal(10,2)"
TOTAL_MINUTES_TYPE = "decimal(20,2)"


def to_minutes(number: ColumnOrName) -> Column:
    """Cast a double to decimal minutes, rounding half away from zero; return null if it does not fit.

    Spark casts a double to a decimal via its string representation. Nearly all values are whole
    minutes, and casting those via an integer is about three times as fast.
    """
    value = as_column(number)
    whole_minutes = value.try_cast("int").try_cast(MINUTES_TYPE)
    return when(value == rint(value), whole_minutes).otherwise(
        value.try_cast(MINUTES_TYPE)
    )


def to_flag(number: ColumnOrName) -> Column:
    """Return 0 for zero and 1 for any other number, preserving nulls."""
    return (as_column(number) != 0).cast("int")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division loses precision. Return null if `denominator` is zero."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate a decimal column to its mean, using an exact sum so the result is independent of row order."""
    return safe_divide(F.sum(value), count(value))
