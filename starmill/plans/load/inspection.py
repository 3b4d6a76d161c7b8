"""Inspect the lines of a CSV delivery without loading them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmill.sources.csv_files import archived_data_lines
from starmill.sources.csv_records import (
    NUMBERS,
    is_well_formed,
    judge_lines,
    matches,
    split_line,
    unless_missing,
)
from starmill.sources.layouts import CsvLayout
from starmill.sources.literals import create_literal_df


def rejected_lines(archive: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return file_name, line_no, line, reason and column_name for the lines that a load would reject."""
    rejected = judge_lines(archived_data_lines(archive), layout).filter(
        "reason IS NOT NULL"
    )
    return rejected.select("file_name", "line_no", "line", "reason", "column_name")


def infer_types(archive: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest type of each field, loaded or not, from all well-formed lines.

    Integer fields with nulls are inferred as 'double', as in DataFrame libraries without nullable integers.
    """
    counts = (
        archived_data_lines(archive)
        .filter(is_well_formed(layout))
        .selectExpr(f"posexplode({split_line()}) AS (place, field)")
        .selectExpr("place + 1 AS position", f"{unless_missing('field')} AS value")
        .groupBy("position")
        .agg(
            expr("count_if(value IS NULL) AS null_fields"),
            expr(f"count_if(NOT {matches('value', NUMBERS['double'])}) AS text_fields"),
            expr("count_if(contains(value, '.')) AS fractions"),
        )
    )
    layout_fields = create_literal_df(
        archive.sparkSession,
        enumerate(layout.fields, start=1),
        "position int, column_name string",
    )
    inferred_type = """CASE WHEN text_fields > 0 THEN 'string'
                            WHEN null_fields + fractions > 0 THEN 'double'
                            ELSE 'bigint' END AS inferred_type"""
    field_stats = layout_fields.join(counts, "position", "left").fillna(0)
    return field_stats.selectExpr(
        "position", "column_name", inferred_type, "null_fields", "text_fields"
    )
