"""Queries that each build a staging table, overwrite it in the warehouse and read it back."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.joins import balanced_join
from starmill.plans.staging.aircraft import upsert_registry_delivery, stage_registry
from starmill.plans.star import Star
from starmill.sources.layouts import REGISTRY
from starmill.sources.warehouse import Warehouse


def stg_flights(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage flights with trimmed codes, normalized tail numbers, a split departure time and exact minute values."""
    flights = Star.from_folder(spark, source_dir)["stg_flights"].drop("delivered_on")
    return Warehouse(spark, warehouse_dir).store("stg.stg_flights", flights)


def stg_airports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage airports that have an IATA code, with strings trimmed and truncated to the warehouse column widths."""
    return Star.from_folder(spark, source_dir).store(
        "stg_airports", Warehouse(spark, warehouse_dir)
    )


def stg_registry(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the aircraft registry with normalized tail numbers and mapped manufacturer names."""
    return Star.from_folder(spark, source_dir).store(
        "stg_registry", Warehouse(spark, warehouse_dir)
    )


def stg_aircraft_db(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest database entry for each domestic aircraft, with mapped manufacturer and year built."""
    return Star.from_folder(spark, source_dir).store(
        "stg_aircraft_db", Warehouse(spark, warehouse_dir)
    )
