"""The airport, airline and cancellation reason dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, when

from starmill.functions import ColumnOrName, built_once
from starmill.functions.keys import guid
from starmill.functions.labels import classify, decode
from starmill.operators.members import build_keyed_dimension

# Carriers grouped by business model, matched by exact name.
CARRIER_TYPES = {
    "Low-Cost Carrier (LCC)": (
        "Southwest Airlines Co.",
        "JetBlue Airways",
        "Spirit Air Lines",
        "Frontier Airlines Inc.",
        "Virgin America",
    ),
    "Legacy Carrier": (
        "Delta Air Lines Inc.",
        "American Airlines Inc.",
        "United Air Lines Inc.",
        "US Airways Inc.",
    ),
    "Regional Carrier": (
        "Skywest Airlines Inc.",
        "Atlantic Southeast Airlines",
        "American Eagle Airlines Inc.",
    ),
    "Major Carrier": ("Hawaiian Airlines Inc.", "Alaska Airlines Inc."),
}

# Cancellation reason codes reported by carriers.
CANCELLATION_REASONS = {
    "A": "Airline",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}


def airport_dimension(airports: DataFrame) -> DataFrame:
    """Build the dimension of all staged airports, used or not, plus the unknown member. Duplicate codes share a key."""
    return build_keyed_dimension(
        airports.withColumnRenamed("iata_code", "airport_code"),
        "airport_code",
        "airport_sk",
    )


def classify_airlines(airlines: DataFrame) -> DataFrame:
    """Return (airline_code, airline_name, carrier_type) for every source airline."""
    return airlines.select(
        expr("iata_code AS airline_code"),
        expr("airline AS airline_name"),
        classify("airline", CARRIER_TYPES, "Other").alias("carrier_type"),
    )


def airline_dimension(airlines: DataFrame, flights: DataFrame) -> DataFrame:
    """Build the dimension of source airlines that have flights, plus the unknown member."""
    active_airlines = classify_airlines(airlines).join(
        flights.select("airline_code").distinct(), "airline_code", "semi"
    )
    return build_keyed_dimension(active_airlines, "airline_code", "airline_sk")


@built_once
def reason_key(code: ColumnOrName) -> Column:
    """Return the surrogate key for a cancellation code. Most flights have no code and get a constant key."""
    return coalesce(guid(code), guid(lit("NOT_CANCELLED")))


@built_once
def reason_description(code: ColumnOrName) -> Column:
    """Return the description of a cancellation code."""
    return when(isnull(code), "Not Cancelled").otherwise(
        decode(code, CANCELLATION_REASONS)
    )


def cancellation_reason_dimension(flights: DataFrame) -> DataFrame:
    """Build the dimension of cancellation codes in use; a null code gets its own member."""
    codes = flights.selectExpr("cancellation_reason_code AS reason_code").distinct()
    return codes.select(
        reason_key("reason_code").alias("cancel_reason_sk"),
        "reason_code",
        reason_description("reason_code").alias("reason_description"),
    )
