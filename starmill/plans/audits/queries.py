"""Entry points that each run one audit over the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmill.operators.profile import truncation_losses
from starmill.operators.rows import union_labelled
from starmill.plans.audits import aircraft, flights, repairs
from starmill.plans.dimensions.flown import (
    DIMENSION_SOURCE_COLUMNS,
    count_dimension_values,
)
from starmill.plans.staging.flights import AIRPORT_WIDTHS, FLIGHT_WIDTHS
from starmill.plans.star import DIMENSIONS, Star
from starmill.sources.scratch import materialize
from starmill.sources.tables import read_source
from starmill.sources.warehouse import Warehouse


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile staging with the fact table by month to detect dropped or duplicated flights."""
    star = Star.from_folder(spark, source_dir).pin("dim_aircraft")
    return flights.reconcile_months(star["stg_flights"], star["fact_flights"])


def unknown_member_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return airport, aircraft and airline codes with no dimension match, with their flight counts."""
    star = Star.from_folder(spark, source_dir)
    return flights.find_unmatched_codes(star["stg_flights"], star)


def dim_members_lost(
    spark: SparkSession, source_dir: str, delivered_from: str = "2024-09-01"
) -> DataFrame:
    """Return referenced members that would be dropped if dimensions were rebuilt from recent deliveries only."""
    star = Star.from_folder(spark, source_dir)
    counts = materialize(
        count_dimension_values(
            star["stg_flights"], F.max("delivered_on").alias("last_delivered")
        )
    )
    star.with_flown_values(counts).pin("dim_aircraft")
    recent = Star.from_folder(spark, source_dir).with_flown_values(
        counts.filter(counts.last_delivered >= delivered_from)
    )
    rebuilt = {
        name: recent[name] for name in DIMENSIONS if name in DIMENSION_SOURCE_COLUMNS
    }
    return flights.find_dropped_members(star["fact_flights"], star, rebuilt)


def repeated_flight_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flights reported more than once, distinguishing exact duplicates from corrections."""
    return flights.find_duplicate_reports(
        Star.from_folder(spark, source_dir)["stg_flights"]
    )


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each airline's reporting lag, to size the lookback window for incremental loads."""
    return flights.reporting_lags(Star.from_folder(spark, source_dir)["stg_flights"])


def staging_truncations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report where staging column widths truncate values or make distinct values collide."""
    star = Star.from_folder(spark, source_dir)
    widths = {"raw_flights": FLIGHT_WIDTHS, "raw_airports": AIRPORT_WIDTHS}
    return union_labelled(
        {table: truncation_losses(star[table], widths[table]) for table in widths}
    )


def aircraft_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return aircraft whose manufacturer or model differs between the registry and the aircraft database."""
    star = Star.from_folder(spark, source_dir)
    return aircraft.source_conflicts(star["stg_registry"], star["stg_aircraft_db"])


def aircraft_db_discards(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count aircraft database rows by staging outcome, and write dropped rows to a quarantine table."""
    outcomes = aircraft.entry_outcomes(
        read_source(spark, source_dir, "raw_aircraft_db")
    )
    Warehouse(spark, warehouse_dir).store(
        "quarantine.aircraft_db_discards", outcomes.filter("outcome != 'kept'")
    )
    return outcomes.groupBy("outcome").agg(expr("count(*) AS row_count"))


def airport_code_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the most likely airport for each unmatched code, such as a five-digit number."""
    star = Star.from_folder(spark, source_dir)
    return repairs.infer_airport_codes(star["stg_flights"], star["dim_airport"])


def repeated_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate airports and aircraft that block the fact load, with counts of flights that would fan out."""
    star = Star.from_folder(spark, source_dir)
    return repairs.find_duplicate_members(star["stg_flights"], star)


def impossible_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return incomplete and invalid flight dates, which are excluded from the date dimension."""
    return Star.from_folder(spark, source_dir)["impossible_dates"]


def weekday_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dates whose reported weekday does not match the calendar, causing duplicate date keys."""
    return repairs.find_weekday_mismatches(
        Star.from_folder(spark, source_dir)["stg_flights"]
    )


def route_distance_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return missing and mismatched distances, each with the most common distance for its route."""
    return repairs.find_distance_mismatches(
        Star.from_folder(spark, source_dir)["stg_flights"]
    )
