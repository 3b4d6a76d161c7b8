"""Inspect the archived CSV delivery and the raw tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.profile import profile_columns
from starmill.operators.rows import union_labelled
from starmill.plans.load.inspection import infer_types, rejected_lines
from starmill.sources.layouts import LAYOUTS
from starmill.sources.tables import read_source
from starmill.sources.warehouse import Warehouse


def load_rejected_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every archived line that cannot be loaded, with the reason, to `quarantine.rejected_lines`."""
    rejected = _inspect_archives(spark, source_dir, rejected_lines)
    return Warehouse(spark, warehouse_dir).store("quarantine.rejected_lines", rejected)


def csv_infer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the field types of each source, to draft a layout or detect schema drift."""
    return _inspect_archives(spark, source_dir, infer_types)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every column of the four raw tables."""
    table_names = [layout.table for layout in LAYOUTS]
    return union_labelled(
        {
            name: profile_columns(read_source(spark, source_dir, name))
            for name in table_names
        }
    )


def _inspect_archives(
    spark: SparkSession, source_dir: str, inspect: Callable[..., DataFrame]
) -> DataFrame:
    results = {
        layout.archive: inspect(read_source(spark, source_dir, layout.archive), layout)
        for layout in LAYOUTS
    }
    return union_labelled(results, "source")
