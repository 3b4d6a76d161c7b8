"""Column profiling. Values are counted first, so later steps process each distinct value once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from starmill.operators.rows import union_all
from starmill.sources.literals import create_literal_df


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_name, row_count and null_rows for each of `columns` in a single scan."""
    totals = df.selectExpr(
        "count(*) AS row_count",
        *[f"count_if(`{name}` IS NULL) AS `{name}`" for name in columns],
    )
    counts = totals.unpivot("row_count", list(columns), "column_name", "null_rows")
    return counts.select("column_name", "row_count", "null_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute summary statistics for each column.

    Returns column_name, row_count, null_rows, distinct_values and, for strings, padded_rows and max_length.
    Columns of the same type are unpivoted and counted together, so each column is read once.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    value_counts = union_all(
        _value_counts(df, names).selectExpr(
            "* EXCEPT (value)",
            "value IS NULL AS missing",
            "if(typeof(value) = 'string', string(value), NULL) AS text",
        )
        for names in columns_by_type.values()
    )
    totals = value_counts.groupBy("column_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(count) FILTER (WHERE missing) AS null_rows"),
        expr("count_if(NOT missing) AS distinct_values"),
        expr("sum(count) FILTER (WHERE text != trim(text)) AS padded_rows"),
        expr("max(length(text)) AS max_length"),
    )
    column_types = create_literal_df(
        df.sparkSession, df.dtypes, "column_name string, kind string"
    )
    return column_types.join(totals, "column_name", "left").selectExpr(
        "column_name",
        *[
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_rows", "distinct_values")
        ],
        "if(kind = 'string', coalesce(padded_rows, 0), NULL) AS padded_rows",
        "max_length",
    )


def truncation_losses(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Measure the data lost by truncating each trimmed column to its width.

    Columns: column_name, width, cut_rows, cut_values, and collisions (the number of truncated values
    that correspond to more than one original value).
    """
    column_widths = create_literal_df(
        df.sparkSession, widths.items(), "column_name string, width int"
    )
    trimmed = df.selectExpr(*[f"trim(`{name}`) AS `{name}`" for name in widths])
    totals = (
        _value_counts(trimmed, list(widths))
        .join(column_widths, "column_name")
        .groupBy("column_name", expr("left(value, width)"))
        .agg(
            expr("sum(count) FILTER (WHERE length(value) > width) AS cut_rows"),
            expr("count_if(length(value) > width) AS cut_values"),
            expr("count(value) AS originals"),
        )
        .groupBy("column_name")
        .agg(
            expr("sum(cut_rows) AS cut_rows"),
            expr("sum(cut_values) AS cut_values"),
            expr("count_if(originals > 1) AS collisions"),
        )
    )
    return column_widths.join(totals, "column_name", "left").fillna(0)


def flag_median_values(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add an `is_middle` flag to a histogram with one row per group and value, counted in `count_column`.

    The mean of a group's one or two flagged values is its exact median, ignoring nulls. Using counts
    limits a group's size to its number of distinct values, regardless of its row count.
    """
    window = Window.partitionBy(*keys)
    weight = when(isnotnull(value_column), col(count_column))
    running_total = F.sum(weight).over(
        window.orderBy(value_column).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    total = F.sum(weight).over(window)
    return histogram.withColumn(
        "is_middle", total.between((running_total - weight) * 2, running_total * 2)
    )


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    return (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
