"""Running aggregates over a stream of raw flight reports.

Each aggregate is merged into a table after every micro-batch and is independent of delivery order. Rows
are partially aggregated before the shuffle, so hub airports and placeholder tail numbers cause no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, datediff, expr, lit

from starmill.operators.joins import look_up
from starmill.plans.dimensions.calendar import flight_date
from starmill.plans.fact.rows import (
    BUSINESS_KEY,
    DEPARTED,
    LATE_MINUTES,
    blank_measures,
    add_flight_keys,
)
from starmill.plans.quality.suite import DELAY_SUM_CHECK, DISTANCE, MINOR_DELAYS_CHECK
from starmill.plans.staging.flights import stage_flights
from starmill.sources.scratch import materialize
from starmill.streaming.runner import Streams

HOURLY_DEPARTURES = "mart.hourly_departures"
OVERDUE_REPORTS = "quarantine.overdue_reports"
DELIVERY_FAULTS = "audit.delivery_faults"
ACTIVE_AIRCRAFT = "mart.active_aircraft"

# A report is included in the hourly totals if it is delivered within this many days of the flight.
REPORTING_DAYS = 7

# SQL predicates for the data quality faults counted per delivery.
FAULT_CONDITIONS = {
    "null_keys": f"{BUSINESS_KEY} IS NULL",
    "bad_distance": DISTANCE.suspect,
    "bad_delay_sum": DELAY_SUM_CHECK.suspect,
    "bad_minor_delays": MINOR_DELAYS_CHECK.suspect,
    "unknown_airport": "NOT (origin_listed AND dest_listed)",
}


def track_hourly_departures(reports: DataFrame, streams: Streams) -> None:
    """Aggregate departures and delays by airport and scheduled hour, and quarantine overdue reports.

    Lateness is based on the delivery date rather than processing time, so an old delivery that is
    processed late still counts towards the hourly totals.
    """
    flights = stage_flights(reports).withColumn("flight_date", flight_date())
    delivery_lag_days = datediff("delivered_on", "flight_date")
    keys = ["origin_airport_code", "flight_date", "scheduled_hour"]

    def aggregate_by_hour(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(keys).agg(
            expr("count(*) AS flights"),
            expr("count_if(is_cancelled = 1) AS cancelled"),
            expr(
                f"count_if({DEPARTED} AND departure_delay >= {LATE_MINUTES}) AS delayed"
            ),
            expr(f"sum(if({DEPARTED}, departure_delay, NULL)) AS delay_minutes"),
        )

    timely_reports = (
        flights.filter(delivery_lag_days.between(0, REPORTING_DAYS))
        .filter("scheduled_hour < 24 AND origin_airport_code IS NOT NULL")
        .select(*keys, "is_cancelled", "departure_delay")
    )
    streams.add_up(
        HOURLY_DEPARTURES,
        timely_reports,
        aggregate_by_hour,
        keys,
        partition_by="trunc(flight_date, 'month')",
    )
    streams.append_to(
        OVERDUE_REPORTS, flights.filter(delivery_lag_days > REPORTING_DAYS)
    )


def monitor_quality(reports: DataFrame, airports: DataFrame, streams: Streams) -> None:
    """Maintain per-delivery counts of the reports matching each of the `FAULT_CONDITIONS`, and any of them."""
    airport_lookup = materialize(
        airports.select("airport_code", lit(True).alias("listed")).distinct()
    )

    def count_faults_by_delivery(batch_df: DataFrame) -> DataFrame:
        flights = blank_measures(add_flight_keys(stage_flights(batch_df)))
        for prefix in ("origin", "dest"):
            flights = look_up(
                flights,
                f"{prefix}_airport_code",
                airport_lookup,
                f"{prefix}_listed",
                lit(False),
            )
        fault_flags = flights.selectExpr(
            "delivered_on",
            *[
                f"({condition}) AS {name}"
                for name, condition in FAULT_CONDITIONS.items()
            ],
        )
        return fault_flags.groupBy("delivered_on").agg(
            expr("count(*) AS reports"),
            *[count_if(name).alias(name) for name in FAULT_CONDITIONS],
            expr(f"count_if({' OR '.join(FAULT_CONDITIONS)}) AS faulty"),
        )

    streams.add_up(DELIVERY_FAULTS, reports, count_faults_by_delivery, ["delivered_on"])


def track_active_aircraft(reports: DataFrame, streams: Streams) -> None:
    """Maintain the first and last flight dates and the latest flight for each tail number that has flown.

    Flights are ordered by scheduled time, so a late report of an older flight never overwrites the latest one.
    """
    flights = add_flight_keys(stage_flights(reports).filter(DEPARTED)).withColumn(
        "flight_date", flight_date()
    )
    aircraft_summary = (
        flights.dropna(subset=["tail_number", "flight_date", BUSINESS_KEY])
        .groupBy("tail_number")
        .agg(
            expr("count(*) AS reports"),
            expr("min(flight_date) AS first_date"),
            expr(
                f"max(struct(flight_date, time_sk, {BUSINESS_KEY}, dest_airport_code)) AS latest"
            ),
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.flight_date AS last_date",
            f"latest.{BUSINESS_KEY} AS last_flight_key",
            "latest.dest_airport_code AS last_airport",
        )
    )
    streams.keep_current(ACTIVE_AIRCRAFT, aircraft_summary, ["tail_number"])
