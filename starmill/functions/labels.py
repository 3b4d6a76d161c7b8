"""Map codes and numeric ranges to readable labels."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from starmill.functions import ColumnOrName, as_column

UNKNOWN = "Unknown"


def coalesce_unknown(*labels: ColumnOrName) -> Column:
    """Return the first non-null label, defaulting to 'Unknown'."""
    return coalesce(*labels, lit(UNKNOWN))


def decode(
    code: ColumnOrName, labels: Mapping[object, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label, or to `default` if it is null or unmapped."""
    code = as_column(code)
    return coalesce(
        *[when(code == value, label) for value, label in labels.items()], lit(default)
    )


def classify(
    value: ColumnOrName, categories: Mapping[str, Collection], default: str = UNKNOWN
) -> Column:
    """Return the first category that contains the value, or `default` if it is null or unmatched."""
    value = as_column(value)
    matches = [
        when(value.isin(*members), label) for label, members in categories.items()
    ]
    return coalesce(*matches, lit(default))


def band(number: ColumnOrName, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first band whose inclusive upper bound covers the number, or 'Unknown' if null or unmatched."""
    number = as_column(number)
    return coalesce_unknown(
        *[when(number <= bound, label) for label, bound in upper_bounds.items()]
    )
