"""Deterministic surrogate keys. Each is derived from the natural key, so it is stable across builds."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, regexp_replace, upper

from starmill.functions import ColumnOrName, as_column, built_once


@built_once
def guid(text: ColumnOrName) -> Column:
    """Format the text's MD5 hash as a GUID, reversing the byte order in each of the first three groups."""
    return regexp_replace(
        upper(md5(text)),
        r"\A(..)(..)(..)(..)(..)(..)(..)(..)(....)",
        "$4$3$2$1-$6$5-$8$7-$9-",
    )


@built_once
def date_key(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Build a yyyymmdd integer key without validating the date; return null on overflow."""
    long_key = (
        as_column(year).cast("long") * 10000
        + as_column(month).cast("long") * 100
        + as_column(day)
    )
    return long_key.try_cast("int")


@built_once
def time_key(hour: ColumnOrName, minute: ColumnOrName) -> Column:
    """Build an hhmm integer key."""
    return as_column(hour) * 100 + as_column(minute)


def composite_key(*parts: ColumnOrName) -> Column:
    """Concatenate the parts with a `_` separator. Unlike `concat_ws`, any null part makes the key null."""
    separator = lit("_")
    return concat(*[item for part in parts for item in (separator, part)][1:])
