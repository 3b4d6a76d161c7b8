"""Normalize codes so that matching ignores case and trailing spaces, as in many database collations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import rtrim, upper

# Columns used to build keys. Staged columns are included because truncation can leave a trailing space.
CODE_COLUMNS = {
    "airlines": ("iata_code",),
    "raw_airports": ("iata_code",),
    "raw_registry": ("n_number",),
    "raw_aircraft_db": ("registration",),
    "raw_flights": (
        "airline",
        "flight_number",
        "tail_number",
        "origin_airport",
        "destination_airport",
        "cancellation_reason",
    ),
    "stg_airports": ("iata_code",),
    "stg_registry": ("tail_number",),
    "stg_aircraft_db": ("tail_number",),
    "stg_flights": (
        "airline_code",
        "flight_number",
        "tail_number",
        "origin_airport_code",
        "dest_airport_code",
        "cancellation_reason_code",
    ),
}


def normalize_codes(table_name: str, df: DataFrame) -> DataFrame:
    """Uppercase the table's code columns and strip trailing spaces. Matching remains accent-sensitive."""
    return (
        df.withColumns({name: rtrim(upper(name)) for name in CODE_COLUMNS[table_name]})
        if table_name in CODE_COLUMNS
        else df
    )
