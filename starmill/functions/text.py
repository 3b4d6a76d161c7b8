"""Normalize codes and free text. Trimming removes ASCII spaces only; widths are measured in code points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
)

from starmill.functions import ColumnOrName

NATIONAL_PREFIX = "N"
RAW_REGISTRATION_WIDTH = 30


def cut(text: ColumnOrName, width: int) -> Column:
    """Truncate the text to fit a warehouse column of the given width."""
    return substring(text, 1, width)


def trim_and_truncate(text: ColumnOrName, width: int) -> Column:
    """Trim before truncating, so that padding does not count towards the width."""
    return cut(trim(text), width)


def trim_upper(text: ColumnOrName) -> Column:
    """Trim and upper-case the text for comparing registrations, manufacturers and models."""
    return upper(trim(text))


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def tail_number(mark: ColumnOrName) -> Column:
    """Normalize an aircraft registration to include the national prefix, which the registry and some carriers omit."""
    cleaned = trim_upper(cut(mark, RAW_REGISTRATION_WIDTH))
    prefixed = concat(lit(NATIONAL_PREFIX), cleaned)
    return when(cleaned.startswith(NATIONAL_PREFIX), cleaned).otherwise(prefixed)
