"""Entry points that run each report against the source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.reports import airlines, airports, fleet, marts, rotations
from starmill.plans.staging.aircraft import get_known_tails
from starmill.plans.star import Star
from starmill.sources.warehouse import Warehouse


def airline_monthly_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report flights, cancellations, diversions and on-time share per airline and month."""
    star = Star.from_folder(spark, source_dir)
    return airlines.compute_monthly_punctuality(star["stg_flights"], star["airlines"])


def delay_cause_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each carrier type's delay minutes by the five delay causes."""
    star = Star.from_folder(spark, source_dir)
    return airlines.compute_delay_cause_shares(star["stg_flights"], star["airlines"])


def worst_routes_per_airline(
    spark: SparkSession, source_dir: str, limit: int = 5
) -> DataFrame:
    """Return the routes with the most delay minutes for each airline."""
    return airlines.rank_routes_by_delay(_load_staged_flights(spark, source_dir), limit)


def airport_time_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report taxi-out times and departure delays by origin airport and time of day."""
    star = Star.from_folder(spark, source_dir)
    return airports.aggregate_departures_by_time_of_day(
        star["stg_flights"], star["dim_airport"]
    )


def route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report traffic and punctuality per route."""
    star = Star.from_folder(spark, source_dir)
    return airports.compute_route_metrics(star["stg_flights"], star["dim_airport"])


def airport_rolling_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the daily and rolling seven-day mean departure delay for each airport."""
    return airports.compute_rolling_departure_delay(
        _load_staged_flights(spark, source_dir)
    )


def approx_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay per destination airport."""
    return airports.estimate_arrival_delay_percentiles(
        _load_staged_flights(spark, source_dir)
    )


def approx_active_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport, per month and overall."""
    return airports.estimate_active_fleet(_load_staged_flights(spark, source_dir))


def fleet_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report aircraft utilization and punctuality by manufacturer, age and seat count category."""
    star = Star.from_folder(spark, source_dir)
    return fleet.compute_fleet_metrics(star["stg_flights"], star["dim_aircraft"])


def aircraft_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequence each aircraft's flights per day, with the inbound delay from the previous leg."""
    return rotations.build_rotations(
        _load_staged_flights(spark, source_dir), _load_known_tails(spark, source_dir)
    )


def delay_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs of consecutive late legs flown by the same aircraft within a day."""
    return rotations.find_delay_chains(
        _load_staged_flights(spark, source_dir), _load_known_tails(spark, source_dir)
    )


def cancellations_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cancellation rates by season and reason."""
    return marts.compute_seasonal_cancellations(_load_staged_flights(spark, source_dir))


def delay_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the delay cube over carrier type, season and time of day, and store it as `mart.delay_cube`."""
    star = Star.from_folder(spark, source_dir).pin(
        "dim_aircraft", "dim_airline", "dim_date", "dim_time"
    )
    cube_df = marts.build_delay_cube(
        star["fact_flights"], star["dim_airline"], star["dim_date"], star["dim_time"]
    )
    return Warehouse(spark, warehouse_dir).store("mart.delay_cube", cube_df)


def flight_report_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the denormalized flight table with descriptive labels and store it as `mart.flight_report`."""
    star = Star.from_folder(spark, source_dir)
    report_df = marts.denormalize_flights(
        star["stg_flights"], star["airlines"], star["dim_airport"], star["dim_aircraft"]
    )
    return Warehouse(spark, warehouse_dir).store("mart.flight_report", report_df)


def _load_staged_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return Star.from_folder(spark, source_dir)["stg_flights"]


def _load_known_tails(spark: SparkSession, source_dir: str) -> DataFrame:
    star = Star.from_folder(spark, source_dir)
    return get_known_tails(star["raw_registry"], star["raw_aircraft_db"])
