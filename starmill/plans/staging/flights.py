"""Staging for flights and airports. Both are narrow transformations with no shuffle."""

from pyspark.sql import Column, DataFrame

from starmill.functions import built_once
from starmill.functions.dates import split_hhmm
from starmill.functions.numbers import to_flag, to_minutes
from starmill.functions.text import tail_number, trim_and_truncate
from starmill.sources.layouts import FLIGHTS

# Maximum lengths of the warehouse's string columns, keyed by raw column name.
FLIGHT_WIDTHS = {
    "airline": 2,
    "flight_number": 10,
    "origin_airport": 5,
    "destination_airport": 5,
    "cancellation_reason": 1,
}
AIRPORT_WIDTHS = {"iata_code": 3, "airport": 80, "city": 40, "state": 2, "country": 3}

_DURATION_COLUMNS = (
    "air_time",
    "taxi_out",
    "taxi_in",
    "arrival_delay",
    "departure_delay",
)
_DELAY_CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)


def stage_flights(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per raw flight record, without filtering or deduplicating.

    Source metadata columns, such as `delivered_on` or `file_name`, are passed through after the
    25 staged columns.
    """
    return raw.select(
        *_staged_flight_columns(),
        *[name for name in raw.columns if name not in FLIGHTS.columns]
    )


def stage_airports(raw: DataFrame) -> DataFrame:
    """Return airports that have an IATA code, with strings trimmed and truncated. Duplicate codes are kept."""
    columns = [
        trim_and_truncate(name, width).alias(name)
        for name, width in AIRPORT_WIDTHS.items()
    ]
    return (
        raw.filter("iata_code IS NOT NULL")
        .select(columns)
        .withColumnRenamed("airport", "airport_name")
    )


def airport_code() -> Column:
    """Return a raw airport's IATA code, trimmed and truncated as in staging."""
    return trim_and_truncate("iata_code", AIRPORT_WIDTHS["iata_code"])


@built_once
def _staged_flight_columns() -> tuple[Column | str, ...]:
    code_columns = {
        name: trim_and_truncate(name, width) for name, width in FLIGHT_WIDTHS.items()
    }
    hour, minute = split_hhmm("scheduled_departure")
    return (
        "year",
        "month",
        "day",
        "day_of_week",
        code_columns["airline"].alias("airline_code"),
        code_columns["flight_number"].alias("flight_number"),
        tail_number("tail_number").alias("tail_number"),
        code_columns["origin_airport"].alias("origin_airport_code"),
        code_columns["destination_airport"].alias("dest_airport_code"),
        hour.alias("scheduled_hour"),
        minute.alias("scheduled_minute"),
        "distance",
        *[to_minutes(name).alias(name) for name in _DURATION_COLUMNS],
        to_flag("cancelled").alias("is_cancelled"),
        to_flag("diverted").alias("is_diverted"),
        code_columns["cancellation_reason"].alias("cancellation_reason_code"),
        *[to_minutes(name).alias(name) for name in _DELAY_CAUSES],
    )
