"""Helpers to rank, deduplicate and compare rows by key, and to union tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, lit, row_number

from starmill.sources.literals import create_literal_df


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_labelled(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the tables, adding a leading `label_column` with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based `position`.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends only
    a few rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key by `order_by`, breaking ties by the non-key columns (ascending, nulls last).

    The tie-breaker makes the result independent of row order and partitioning.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    if not non_key_columns:
        return df.distinct()
    return top_n_per_key(df, keys, [*order_by, *ascending(*non_key_columns)], 1).drop(
        "position"
    )


def compare_groups(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Detect changes for each incoming key by comparing its distinct rows with the existing ones.

    `change` is 'inserted' for a new key, 'unchanged' if both sets of rows are equal (using null-safe
    comparison), and 'updated' otherwise.
    """
    versions = (
        existing_df.selectExpr("*", "false AS _delivered")
        .unionByName(incoming_df.selectExpr("*", "true AS _delivered"))
        .groupBy(existing_df.columns)
        .agg(expr("any(NOT _delivered) AS _was"), expr("any(_delivered) AS _is"))
    )
    change_sql = """CASE WHEN NOT any(_is) THEN NULL
                     WHEN NOT any(_was) THEN 'inserted'
                     WHEN every(_was AND _is) THEN 'unchanged'
                     ELSE 'updated' END AS change"""
    return versions.groupBy(key).agg(expr(change_sql)).filter("change IS NOT NULL")


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return table_name and row_count for each table, using a single aggregation."""
    unit_counts = union_labelled(
        {name: df.selectExpr("1L AS row_count") for name, df in tables.items()}
    )
    zero_counts = create_literal_df(
        unit_counts.sparkSession, [(name, 0) for name in tables], unit_counts.schema
    )
    return (
        unit_counts.union(zero_counts)
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )
