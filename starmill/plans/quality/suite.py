"""Data quality check definitions. Register new checks in `STAR_CHECKS` or `SOURCE_CHECKS`."""

from starmill.operators.checks import (
    Check,
    accepted_values,
    not_null,
    foreign_key_check,
    rule,
    unique,
)
from starmill.plans.dimensions.calendar import AUTUMN, NIGHT, SEASONS, TIMES_OF_DAY
from starmill.plans.dimensions.codes import CANCELLATION_REASONS
from starmill.plans.fact.rows import (
    ARRIVAL_MEASURES,
    BUSINESS_KEY,
    DELAY_CAUSES,
    DEPARTURE_MEASURES,
    FACT,
    FOREIGN_KEYS,
    LATE_MINUTES,
)
from starmill.plans.staging.aircraft import EARLIEST_YEAR_BUILT

CHECK_RESULTS = "audit.check_results"

# Pinned to the release year of the aircraft database rather than the current year.
LATEST_YEAR_BUILT = 2024

# The key column of each table in the star schema.
TABLE_KEYS = {**dict(FOREIGN_KEYS.values()), FACT: BUSINESS_KEY}
SOURCE_KEYS = {
    "raw_airports": "iata_code",
    "raw_registry": "n_number",
    "raw_aircraft_db": "registration",
}

_LATE = f"arrival_delay >= {LATE_MINUTES}"


def _any_not_null(*columns: str) -> str:
    return f"coalesce({', '.join(columns)}) IS NOT NULL"


SEAT_COUNT_CHECK = rule("dim_aircraft", "seat_count", "seat_count <= 0")
YEAR_BUILT_CHECK = rule(
    "dim_aircraft",
    "year_built",
    f"year_built NOT BETWEEN {EARLIEST_YEAR_BUILT} AND {LATEST_YEAR_BUILT}",
)
CANCELLED_MEASURES_CHECK = rule(
    FACT,
    "cancelled_measures",
    f"is_cancelled = 1 AND {_any_not_null(*DEPARTURE_MEASURES, *ARRIVAL_MEASURES)}",
)
DIVERTED_MEASURES_CHECK = rule(
    FACT, "diverted_measures", f"is_diverted = 1 AND {_any_not_null(*ARRIVAL_MEASURES)}"
)
DELAY_SUM_CHECK = rule(
    FACT, "delay_sum", f"{_LATE} AND arrival_delay != {' + '.join(DELAY_CAUSES)}"
)
MINOR_DELAYS_CHECK = rule(
    FACT,
    "minor_delays",
    f"({_LATE}) IS NOT TRUE AND ({' OR '.join(f'{cause} != 0' for cause in DELAY_CAUSES)})",
)
DISTANCE = rule(FACT, "distance", "(distance > 0) IS NOT TRUE")

UNIQUE_KEY_CHECKS = tuple(unique(table, key) for table, key in TABLE_KEYS.items())
NOT_NULL_CHECKS = (
    *(not_null(table, key) for table, key in TABLE_KEYS.items()),
    *(not_null(FACT, key) for key in FOREIGN_KEYS),
)
ACCEPTED_VALUES_CHECKS = (
    accepted_values("dim_date", "season", (*SEASONS, AUTUMN)),
    accepted_values("dim_time", "time_category", (*TIMES_OF_DAY, NIGHT)),
    accepted_values("dim_cancellation_reason", "reason_code", CANCELLATION_REASONS),
    accepted_values(FACT, "is_cancelled", (0, 1)),
    accepted_values(FACT, "is_diverted", (0, 1)),
)
RELATIONSHIP_CHECKS = tuple(
    foreign_key_check(FACT, key, *parent) for key, parent in FOREIGN_KEYS.items()
)

STAR_CHECKS = (
    *UNIQUE_KEY_CHECKS,
    *NOT_NULL_CHECKS,
    *ACCEPTED_VALUES_CHECKS,
    *RELATIONSHIP_CHECKS,
    SEAT_COUNT_CHECK,
    YEAR_BUILT_CHECK,
    CANCELLED_MEASURES_CHECK,
    DIVERTED_MEASURES_CHECK,
    DELAY_SUM_CHECK,
    MINOR_DELAYS_CHECK,
    DISTANCE,
)

SOURCE_CHECKS = (
    *(
        make_check(table, key)
        for table, key in SOURCE_KEYS.items()
        for make_check in (unique, not_null)
    ),
    accepted_values("raw_flights", "cancelled", (0, 1)),
    accepted_values("raw_flights", "diverted", (0, 1)),
    accepted_values("raw_flights", "cancellation_reason", CANCELLATION_REASONS),
    foreign_key_check("raw_flights", "airline", "airlines", "iata_code"),
    foreign_key_check("raw_flights", "origin_airport", "raw_airports", "iata_code"),
    foreign_key_check(
        "raw_flights", "destination_airport", "raw_airports", "iata_code"
    ),
)


def get_checks_for_tables(*tables: str) -> list[Check]:
    """Return the star schema checks that apply to the given tables."""
    return [check for check in STAR_CHECKS if check.table in tables]
