"""Build fact rows from staged flights."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lpad, when

from starmill.functions import built_once
from starmill.functions.keys import composite_key, date_key, guid, time_key
from starmill.functions.numbers import MINUTES_TYPE
from starmill.operators.joins import look_up
from starmill.operators.members import unknown_key
from starmill.operators.shares import SALT_BUCKET_COLUMN, SaltBuckets
from starmill.operators.tuning import with_codegen_barrier
from starmill.plans.dimensions.codes import reason_key

FACT = "fact_flights"
BUSINESS_KEY = "flight_business_key"

# Maps each foreign key to its dimension table and key column.
FOREIGN_KEYS = {
    "date_sk": ("dim_date", "date_sk"),
    "time_sk": ("dim_time", "time_sk"),
    "airline_sk": ("dim_airline", "airline_sk"),
    "origin_airport_sk": ("dim_airport", "airport_sk"),
    "dest_airport_sk": ("dim_airport", "airport_sk"),
    "aircraft_sk": ("dim_aircraft", "aircraft_sk"),
    "cancel_reason_sk": ("dim_cancellation_reason", "cancel_reason_sk"),
}

DELAY_CAUSES = (
    "weather_delay",
    "airline_delay",
    "late_aircraft_delay",
    "security_delay",
    "air_system_delay",
)
DEPARTURE_MEASURES = ("taxi_out", "departure_delay")
ARRIVAL_MEASURES = ("taxi_in", "arrival_delay", *DELAY_CAUSES)
FACT_COLUMNS = (
    BUSINESS_KEY,
    *FOREIGN_KEYS,
    "flight_number",
    "distance",
    "air_time",
    *DEPARTURE_MEASURES,
    *ARRIVAL_MEASURES,
    "is_cancelled",
    "is_diverted",
)

# Audit columns: when a report was delivered and which run loaded it.
LOAD_COLUMNS = ("delivered_on", "run_no")

# Minimum delay for a flight to count as late.
LATE_MINUTES = 15

# SQL expressions over staged or fact rows. A null flag counts as not set.
DEPARTED = "is_cancelled IS DISTINCT FROM 1"
COMPLETED = f"{DEPARTED} AND is_diverted IS DISTINCT FROM 1"
YEAR_MONTH = "int(date_sk div 100)"


class Lookups(NamedTuple):
    """The two dimensions used for the fact table's surrogate key lookups."""

    airports: DataFrame
    aircraft: DataFrame


def add_flight_keys(flights: DataFrame) -> DataFrame:
    """Add date_sk, time_sk and the business key, which identifies a report's scheduled flight."""
    return flights.withColumns(_flight_key_columns())


def blank_measures(flights: DataFrame) -> DataFrame:
    """Null out measures that do not apply, and default missing delay causes of completed flights to 0.

    A cancelled flight neither departed nor arrived; a diverted one did not arrive as scheduled.
    """
    return flights.withColumns(_masked_measure_columns())


def fact_rows(
    flights: DataFrame,
    airports: DataFrame,
    aircraft: DataFrame,
    shares: SaltBuckets | None = None,
) -> DataFrame:
    """Build rows with `FACT_COLUMNS`, any `LOAD_COLUMNS` present in the staged flights, and `unmatched_tail`.

    Airports and aircraft missing from their dimensions get the unknown member, and `unmatched_tail`
    keeps the tail number so that the key can be corrected later. A duplicate dimension member fans out
    its flights, which is why the build validates those two dimensions first. Airline and cancellation
    keys are hashed without a dimension lookup, so an unlisted airline shows up as an orphan key.

    The flights are shuffled only if a dimension is too large to broadcast. That is more likely for
    aircraft, so they are looked up first, while the rows are still narrow. Flights already partitioned
    by the salt buckets in `shares` are never reshuffled, and keep their `SALT_BUCKET_COLUMN`.
    """
    unknown_sk = unknown_key()
    look_up_key = shares.look_up if shares else look_up
    aircraft_keys = aircraft.select("tail_number", "aircraft_sk")
    airport_keys = airports.select("airport_code", "airport_sk")
    rows = look_up_key(
        with_codegen_barrier(flights),
        "tail_number",
        aircraft_keys,
        "aircraft_sk",
        unknown_sk,
    )
    rows = look_up_key(
        rows, "origin_airport_code", airport_keys, "origin_airport_sk", unknown_sk
    )
    rows = look_up_key(
        rows, "dest_airport_code", airport_keys, "dest_airport_sk", unknown_sk
    )
    rows = _with_airline_key(rows).withColumn(
        "cancel_reason_sk", reason_key("cancellation_reason_code")
    )
    return blank_measures(add_flight_keys(rows)).select(
        *FACT_COLUMNS,
        *[name for name in LOAD_COLUMNS if name in flights.columns],
        when(col("aircraft_sk") == unknown_sk, col("tail_number")).alias(
            "unmatched_tail"
        ),
        *([SALT_BUCKET_COLUMN] if shares else []),
    )


def _with_airline_key(rows: DataFrame) -> DataFrame:
    """Add airline_sk. Hashing costs more than a lookup, so the 1,296 two-character codes (A-Z, 0-9) are prehashed."""
    codes = rows.sparkSession.range(0, 36 * 36, 1, 1).selectExpr(
        "lpad(conv(id, 10, 36), 2, '0') AS airline_code"
    )
    joined = rows.join(
        broadcast(codes.withColumn("airline_sk", guid("airline_code"))),
        "airline_code",
        "left",
    )
    return joined.withColumn(
        "airline_sk", coalesce("airline_sk", guid("airline_code"), unknown_key())
    )


@built_once
def _flight_key_columns() -> dict[str, Column]:
    date_sk = date_key("year", "month", "day")
    time_sk = time_key("scheduled_hour", "scheduled_minute")
    business_key = composite_key(
        date_sk.cast("string"),
        lpad(time_sk.cast("string"), 4, "0"),
        "airline_code",
        "flight_number",
        "origin_airport_code",
        "dest_airport_code",
    )
    return {BUSINESS_KEY: business_key, "date_sk": date_sk, "time_sk": time_sk}


@built_once
def _masked_measure_columns() -> dict[str, Column]:
    keep_conditions = dict.fromkeys(DEPARTURE_MEASURES, DEPARTED) | dict.fromkeys(
        ARRIVAL_MEASURES, COMPLETED
    )
    value_exprs = {
        cause: f"coalesce({cause}, CAST(0 AS {MINUTES_TYPE}))" for cause in DELAY_CAUSES
    }
    return {
        name: expr(f"if({condition}, {value_exprs.get(name, name)}, NULL)")
        for name, condition in keep_conditions.items()
    }
