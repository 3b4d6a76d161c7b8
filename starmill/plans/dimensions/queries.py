"""Build one dimension, overwrite it in the warehouse and return the stored table."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.dimensions.aircraft import merge_aircraft
from starmill.plans.star import Star
from starmill.sources.warehouse import Warehouse


def dim_airport(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension of all airports, with hash keys and an unknown member for unlisted airports."""
    return Star.from_folder(spark, source_dir).store(
        "dim_airport", Warehouse(spark, warehouse_dir)
    )


def dim_airline(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension of airlines that have flights, with their carrier type and an unknown member."""
    return Star.from_folder(spark, source_dir).store(
        "dim_airline", Warehouse(spark, warehouse_dir)
    )


def dim_aircraft(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension of aircraft that have flights, with engine, weight, age and seat classes and an unknown member."""
    return Star.from_folder(spark, source_dir).store(
        "dim_aircraft", Warehouse(spark, warehouse_dir)
    )


def dim_date(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension of valid flight dates. Invalid dates are reported in `audit.impossible_dates`."""
    star = Star.from_folder(spark, source_dir)
    star.store_all(["dim_date", "impossible_dates"], Warehouse(spark, warehouse_dir))
    return star["dim_date"]


def dim_time(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension of scheduled departure times in use, each with its part of the day."""
    return Star.from_folder(spark, source_dir).store(
        "dim_time", Warehouse(spark, warehouse_dir)
    )


def dim_cancellation_reason(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension of cancellation codes in use, with a member for flights that have no code."""
    return Star.from_folder(spark, source_dir).store(
        "dim_cancellation_reason", Warehouse(spark, warehouse_dir)
    )


def aircraft_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all aircraft, with or without flights, into a master list, preferring the registry for each column."""
    star = Star.from_folder(spark, source_dir)
    return merge_aircraft(star["stg_registry"], star["stg_aircraft_db"])
