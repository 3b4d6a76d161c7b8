"""End-to-end ELT pipeline from a CSV delivery to the validated star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmill.operators.rows import count_rows
from starmill.plans.load.raw_tables import load_delivery
from starmill.plans.manufacturers.mapping import (
    ensure_mapping,
    open_mapping,
    read_mapping,
)
from starmill.plans.manufacturers.names import count_manufacturer_names
from starmill.plans.runs.build import Build, BuildPolicy, build_star
from starmill.plans.runs.increments import delivery_name, keep_delivery
from starmill.plans.star import STAR_TABLES, Star, get_qualified_name
from starmill.session import run_concurrently
from starmill.sources.layouts import LAYOUTS, CsvLayout
from starmill.sources.warehouse import Table, Warehouse

_AIRCRAFT_SOURCES = ("raw_registry", "raw_aircraft_db")


def run_elt(
    delivery_dir: str,
    warehouse: Warehouse,
    airlines: DataFrame,
    *,
    layouts: Sequence[CsvLayout] = LAYOUTS,
    refresh_mapping: bool = False,
    approximate_mapping: bool = False,
    policy: BuildPolicy = BuildPolicy(),
) -> Build:
    """Load the delivery, resolve manufacturer names unless a mapping is stored, and build the star schema.

    Every step is idempotent: it either overwrites a table or appends only new flights. To recover
    from an interruption at any point, rerun the pipeline.
    """
    if policy.mode == "increment":
        sources = _load_to_scratch(delivery_dir, warehouse, layouts)
        aircraft_dfs = [
            _union_with_stored(sources[name], warehouse.table(f"raw.{name}"))
            for name in _AIRCRAFT_SOURCES
        ]
    else:
        sources = load_delivery(delivery_dir, warehouse, layouts)
        aircraft_dfs = [sources[name] for name in _AIRCRAFT_SOURCES]
    mapping = open_mapping(warehouse)
    ensure_mapping(
        mapping,
        count_manufacturer_names(*aircraft_dfs),
        refresh_mapping,
        approximate_mapping,
    )
    # A name consisting only of legal suffixes maps to an empty string; staging leaves such names unchanged.
    sources |= {
        "airlines": airlines,
        "mfr_aliases": read_mapping(mapping).filter("mfr_clean != ''"),
    }
    return build_star(Star(warehouse.spark, sources.__getitem__), warehouse, policy)


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Return the current (table_name, row_count) of each pipeline output table; missing tables count as 0."""
    tables = {
        **{layout.table: warehouse.table(f"raw.{layout.table}") for layout in LAYOUTS},
        "mfr_mapping": open_mapping(warehouse),
        **{name: warehouse.table(get_qualified_name(name)) for name in STAR_TABLES},
    }
    empty_df = warehouse.spark.range(0)
    return count_rows(
        {
            name: table.read() if table.exists else empty_df
            for name, table in tables.items()
        }
    )


def _load_to_scratch(
    delivery_dir: str, warehouse: Warehouse, layouts: Sequence[CsvLayout]
) -> dict[str, DataFrame]:
    """Load a delivery into scratch space and append its rejected lines to the warehouse's quarantine tables."""
    scratch_warehouse = Warehouse(warehouse.spark)
    sources = load_delivery(delivery_dir, scratch_warehouse, layouts)

    def append_to_quarantine(name: str) -> None:
        rejected_df = scratch_warehouse.read(f"quarantine.{name}")
        keep_delivery(
            warehouse.table(f"quarantine.{name}"),
            rejected_df,
            delivery_name(rejected_df),
        )

    run_concurrently(warehouse.spark, append_to_quarantine, sources)
    return sources


def _union_with_stored(df: DataFrame, table: Table) -> DataFrame:
    return df.unionByName(table.read()) if table.exists else df
