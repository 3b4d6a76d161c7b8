"""Distinct values in the flights, counted in a single pass for all dimensions derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, when

_DATE_COLUMNS = ("year", "month", "day", "day_of_week")
_TAIL_COLUMNS = ("tail_number",)

# The staged flight columns that each table needs.
DIMENSION_SOURCE_COLUMNS = {
    "dim_aircraft": _TAIL_COLUMNS,
    "dim_airline": ("airline_code",),
    "dim_cancellation_reason": ("cancellation_reason_code",),
    "dim_date": _DATE_COLUMNS,
    "dim_time": ("scheduled_hour", "scheduled_minute"),
    "impossible_dates": _DATE_COLUMNS,
}
_GROUPING_SETS = list(dict.fromkeys(DIMENSION_SOURCE_COLUMNS.values()))
_GROUPING_COLUMNS = [column for columns in _GROUPING_SETS for column in columns]


def count_dimension_values(
    flights: DataFrame, *measures: Column, tails_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct value of each grouping set, with its `reports` count and any extra measures.

    `kind` names the first column of the grouping set; the columns of the other sets are null. The `tails_by`
    columns are added to the tail number's grouping set, so a tail number may then have several rows.
    """
    kind = coalesce(
        *[when(grouping(columns[0]) == 0, columns[0]) for columns in _GROUPING_SETS]
    ).alias("kind")
    grouping_sets = [
        (*columns, *tails_by) if columns == _TAIL_COLUMNS else columns
        for columns in _GROUPING_SETS
    ]
    return flights.groupingSets(grouping_sets, *_GROUPING_COLUMNS, *tails_by).agg(
        kind, count("*").alias("reports"), *measures
    )


def merge_value_counts(existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Merge the `count_dimension_values` results of two batches of flights."""
    return sum_value_counts(existing_counts.unionByName(new_counts))


def sum_value_counts(value_counts: DataFrame) -> DataFrame:
    """Sum partial counts from `count_dimension_values` into one row per value."""
    return value_counts.groupBy(*_GROUPING_COLUMNS, "kind").agg(
        F.sum("reports").alias("reports")
    )


def get_dimension_values(table: str, value_counts: DataFrame) -> DataFrame:
    """Return the `count_dimension_values` rows that can replace the flights as input when building `table`."""
    columns = DIMENSION_SOURCE_COLUMNS[table]
    return value_counts.filter(col("kind") == columns[0]).select(*columns, "reports")


def get_tail_counts(value_counts: DataFrame, *group_columns: str) -> DataFrame:
    """Return `group_columns`, tail_number and reports from counts computed with those columns as `tails_by`."""
    return value_counts.filter(col("kind") == _TAIL_COLUMNS[0]).select(
        *group_columns, *_TAIL_COLUMNS, "reports"
    )
