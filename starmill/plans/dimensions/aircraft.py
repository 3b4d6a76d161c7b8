"""The aircraft master list and the aircraft dimension."""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starmill.functions import built_once
from starmill.functions.labels import band, decode, coalesce_unknown
from starmill.operators.joins import balanced_join, full_outer_join
from starmill.operators.members import build_keyed_dimension
from starmill.sources.scratch import materialize

# Registry codes for engine type and take-off weight.
ENGINE_TYPES = {
    0: "None",
    1: "Reciprocating",
    2: "Turbo-prop",
    3: "Turbo-shaft",
    4: "Turbo-jet",
    5: "Turbo-fan",
    6: "Ramjet",
    7: "2 Cycle",
    8: "4 Cycle",
    10: "Electric",
    11: "Rotary",
}
WEIGHT_CLASSES = {
    "CLASS 1": "Up to 12,499 lbs",
    "CLASS 2": "12,500 - 19,999 lbs",
    "CLASS 3": "20,000+ lbs",
    "CLASS 4": "UAV up to 55 lbs",
}

# Reporting categories, each with its inclusive upper bound on build year or seat count.
AGE_CLASSES = {
    "Old (Pre-1970)": 1969,
    "Legacy (1970-1999)": 1999,
    "Modern (2000-2015)": 2015,
    "Next-Gen (2016+)": inf,
}
SEAT_CLASSES = {
    "Ultra Light (1-3 seats)": 3,
    "Light (4-20 seats)": 20,
    "Regional (21-100 seats)": 100,
    "Narrowbody (100-250 seats)": 250,
    "Widebody (250-400 seats)": 400,
    "Jumbo Jet (400+ seats)": inf,
}


def merge_aircraft(registry: DataFrame, database: DataFrame) -> DataFrame:
    """Merge the two staged aircraft sources; the official registry takes precedence where both have a value."""
    registry_rows = registry.selectExpr("*", "true AS registered")
    db_rows = database.selectExpr(
        "tail_number",
        "manufacturer AS db_maker",
        "model AS db_model",
        "year_built",
        "true AS listed",
    )
    return full_outer_join(registry_rows, db_rows, "tail_number").select(
        "tail_number",
        coalesce_unknown("manufacturer", "db_maker").alias("manufacturer"),
        coalesce_unknown("model", "db_model").alias("model"),
        expr("engine_type AS engine_code"),
        coalesce_unknown("weight_class").alias("weight_code"),
        "year_built",
        "seat_count",
        expr("if(registered, if(listed, 'both', 'registry'), 'database') AS found_in"),
    )


def aircraft_dimension(
    registry: DataFrame, database: DataFrame, flights: DataFrame
) -> DataFrame:
    """Build the dimension of aircraft that have flights, with reporting categories and the unknown member.

    Most source aircraft have no flights, so both sources are filtered before they are merged.
    """
    tail_numbers = materialize(flights.select("tail_number").distinct())
    registry_rows, db_rows = (
        balanced_join(df, tail_numbers, "tail_number", "semi")
        for df in (registry, database)
    )
    # The merge reads the registry up to three times; materialize it to avoid staging and filtering it each time.
    merged = merge_aircraft(materialize(registry_rows), db_rows)
    members = merged.select(
        "tail_number",
        "manufacturer",
        "model",
        "year_built",
        "seat_count",
        *_category_columns()
    )
    return build_keyed_dimension(members, "tail_number", "aircraft_sk")


@built_once
def _category_columns() -> tuple[Column, ...]:
    return (
        decode("engine_code", ENGINE_TYPES).alias("engine_type"),
        decode("weight_code", WEIGHT_CLASSES).alias("weight_class"),
        band("year_built", AGE_CLASSES).alias("year_built_category"),
        band("seat_count", SEAT_CLASSES).alias("seat_count_category"),
    )
