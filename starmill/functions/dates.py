"""Date and time parsing for dirty input. Invalid values become null instead of failing the job."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    dayofmonth,
    last_day,
    lit,
    make_date,
    try_to_date,
    when,
)

from starmill.functions import ColumnOrName, as_column


def real_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Build a Gregorian date from its parts; return null if it is invalid or outside the years 1 to 9999."""
    month_start = make_date(
        _null_if_out_of_range(year, 9999), _null_if_out_of_range(month, 12), lit(1)
    )
    return date_add(
        month_start, _null_if_out_of_range(day, dayofmonth(last_day(month_start))) - 1
    )


def parse_date(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a date that exactly matches one of the numeric `formats`, such as `MM/dd/yyyy`, or return null."""
    text = as_column(text)
    candidates = []
    for date_format in formats:
        regex = re.sub("[yMd]", "[0-9]", re.escape(date_format))
        candidates.append(
            when(text.rlike(rf"\A{regex}\z"), try_to_date(text, date_format))
        )
    return coalesce(*candidates)


def split_hhmm(hhmm: ColumnOrName) -> tuple[Column, Column]:
    """Extract hour and minute from the last four digits of a number's integer part; both are null if it is negative.

    The sign is checked before truncation, so -0.5 counts as negative. Any finite magnitude is accepted.
    There is no range check: 2400 gives hour 24, so the warehouse preserves the reported value.
    """
    number = as_column(hhmm)
    digits = (
        when(number >= 10000, number % 10000).when(number >= 0, number).try_cast("int")
    )
    return (digits / 100).cast("int"), digits % 100


def _null_if_out_of_range(number: ColumnOrName, max_value: Column | int) -> Column:
    number = as_column(number)
    return when(number.between(1, max_value), number)
