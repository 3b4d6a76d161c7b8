"""Schemas and reader for the source tables that all other tables are derived from."""

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.layouts import AIRCRAFT_DB, AIRPORTS, FLIGHTS, LAYOUTS, REGISTRY
from starmill.sources.warehouse import Warehouse

# Archived CSV deliveries are stored as one row per file line.
ARCHIVE_SCHEMA = "file_name string, line_no int, line string"

# Manually maintained reference tables.
SEEDS = {
    "airlines": "iata_code string, airline string",
    "mfr_aliases": "mfr_raw string, mfr_clean string",
}

SCHEMAS = {
    "raw_flights": f"{FLIGHTS.schema}, delivered_on date",
    "raw_airports": AIRPORTS.schema,
    "raw_registry": REGISTRY.schema,
    "raw_aircraft_db": AIRCRAFT_DB.schema,
    **SEEDS,
    **{layout.archive: ARCHIVE_SCHEMA for layout in LAYOUTS},
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<source_dir>/<name>.parquet`, a file or directory, with its declared schema.

    If `source_dir` is a warehouse populated by a previous run, read the stored table instead.
    """
    table = Warehouse(spark, source_dir).table(
        f"{'seed' if name in SEEDS else 'raw'}.{name}"
    )
    if table.exists:
        return table.read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")
