"""Staging for the two aircraft sources: the national registry and the crowdsourced aircraft database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    replace,
    trim,
    upper,
    when,
)

from starmill.functions import built_once
from starmill.functions.dates import parse_date
from starmill.functions.text import NATIONAL_PREFIX, cut, tail_number, trim_upper
from starmill.operators.joins import balanced_join, look_up
from starmill.operators.rows import ascending, compare_groups, deduplicate_by_key
from starmill.operators.tuning import fits_broadcast, row_count_fits_broadcast
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Table

TAIL_WIDTH = 10
MANUFACTURER_WIDTH = 30
MODEL_WIDTH = 20

# Registrations that the aircraft database uses for service vehicles, ground stations and towers.
PLACEHOLDER_REGISTRATIONS = ("NSERV", "NGND", "NTWR")
BUILT_DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "MM/dd/yyyy", "yyyy")
EARLIEST_YEAR_BUILT = 1900


def stage_registry(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean the registry entries that have an N-number. Duplicates are kept for the data quality checks to detect."""
    return _with_manufacturer(
        raw.filter("n_number IS NOT NULL"), col("mfr"), aliases
    ).select(
        registry_tail(),
        *_manufacturer_and_model(),
        expr("type_eng AS engine_type"),
        expr("nullif(no_seats, 0) AS seat_count"),
        trim_upper("ac_weight").alias("weight_class"),
    )


def upsert_registry_delivery(registry: Table, incoming_df: DataFrame) -> DataFrame:
    """Replace each incoming tail number's existing rows with its distinct staged rows, nulls included.

    Returns (tail_number, change) for the incoming tail numbers. The upsert is idempotent.
    """
    existing_df = registry.read()
    changes = materialize(compare_groups(existing_df, incoming_df, "tail_number"))
    registry.replace(
        balanced_join(existing_df, changes, "tail_number", "anti").unionByName(
            incoming_df.distinct()
        )
    )
    return changes


def stage_aircraft_db(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one cleaned row per domestic aircraft, taken from its latest database entry."""
    latest_df = get_latest_entries(validate_entries(raw).filter("rejection IS NULL"))
    if not (fits_broadcast(aliases) or row_count_fits_broadcast(aliases)):
        # The shuffle join path scans its input twice, so materialize it to avoid recomputing the ranking.
        latest_df = materialize(latest_df.drop("registration"))
    return _with_manufacturer(latest_df, database_manufacturer(), aliases).select(
        _database_tail(), *_manufacturer_and_model(), _year_built().alias("year_built")
    )


def get_known_tails(raw_registry: DataFrame, raw_aircraft_db: DataFrame) -> DataFrame:
    """Return the staged tail numbers from both sources without staging the other columns."""
    valid_df = validate_entries(raw_aircraft_db).filter("rejection IS NULL")
    return (
        raw_registry.select(registry_tail())
        .dropna()
        .union(valid_df.select(_database_tail()))
    )


def database_manufacturer() -> Column:
    """Return a database entry's full manufacturer name, falling back to its ICAO code."""
    return coalesce("manufacturername", "manufacturericao")


def validate_entries(raw: DataFrame) -> DataFrame:
    """Add each database entry's normalized registration (`mark`) and `rejection` reason (null if valid)."""
    return raw.select("*", *screening_columns())


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by `mark`, keeping the entry with the greatest `built`, compared as a string."""
    order_by = [
        desc_nulls_last("built"),
        *ascending("manufacturername", "manufacturericao", "model"),
    ]
    return deduplicate_by_key(entries, ["mark"], order_by)


def _with_manufacturer(
    df: DataFrame, raw_name: Column, aliases: DataFrame
) -> DataFrame:
    normalized_df = df.withColumn("manufacturer", trim_upper(raw_name))
    lookup_df = aliases.select("mfr_raw", "mfr_clean")
    return look_up(
        normalized_df,
        "manufacturer",
        lookup_df,
        into="manufacturer",
        default=col("manufacturer"),
        narrow=True,
    )


@built_once
def registry_tail() -> Column:
    """Return the normalized tail number of a registry entry."""
    return cut(tail_number("n_number"), TAIL_WIDTH).alias("tail_number")


def _database_tail() -> Column:
    return cut("mark", TAIL_WIDTH).alias("tail_number")


@built_once
def _manufacturer_and_model() -> tuple[Column, Column]:
    manufacturer = cut("manufacturer", MANUFACTURER_WIDTH)
    return manufacturer.alias("manufacturer"), cut(
        trim_upper("model"), MODEL_WIDTH
    ).alias("model")


@built_once
def screening_columns() -> tuple[Column, Column]:
    """Return the `mark` and `rejection` column expressions for a database entry."""
    registration = col("registration")
    normalized = trim_upper("registration")
    rejection_reason = (
        when(registration.isNull(), "no_registration")
        .when(~normalized.startswith(NATIONAL_PREFIX), "foreign")
        .when(normalized.isin(*PLACEHOLDER_REGISTRATIONS), "placeholder")
        .when(registration.contains("+"), "plus_sign")
    )
    return upper(replace(registration, lit("-"))).alias("mark"), rejection_reason.alias(
        "rejection"
    )


@built_once
def _year_built() -> Column:
    year = F.year(parse_date(trim("built"), BUILT_DATE_FORMATS))
    return when(year >= EARLIEST_YEAR_BUILT, year)
