"""Multidimensional aggregates and the denormalized flight table used by reporting tools."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starmill.functions.labels import UNKNOWN, coalesce_unknown
from starmill.functions.numbers import TOTAL_MINUTES_TYPE, safe_divide
from starmill.operators.joins import balanced_join, look_up
from starmill.operators.rows import deduplicate_by_key
from starmill.plans.dimensions.calendar import flight_date, season, time_category
from starmill.plans.dimensions.codes import classify_airlines, reason_description
from starmill.plans.fact.rows import (
    BUSINESS_KEY,
    LATE_MINUTES,
    blank_measures,
    add_flight_keys,
)
from starmill.plans.reports.fleet import FLEET_CLASSES
from starmill.plans.reports.terms import ALL
from starmill.sources.scratch import materialize


def compute_seasonal_cancellations(flights_df: DataFrame) -> DataFrame:
    """Count cancellations by season and reason, with their share of all flights in the season."""
    daily_df = flights_df.groupBy(
        "year", "month", "day", "cancellation_reason_code"
    ).agg(expr("count(*) AS flights"), expr("count_if(is_cancelled = 1) AS cancelled"))
    seasonal_df = daily_df.groupBy(
        coalesce_unknown(season(flight_date())).alias("season"),
        reason_description("cancellation_reason_code").alias("reason_description"),
    ).agg(expr("sum(cancelled) AS cancelled"), expr("sum(flights) AS flights"))
    seasonal_df = seasonal_df.withColumn(
        "season_flights", F.sum("flights").over(Window.partitionBy("season"))
    )
    return (
        seasonal_df.filter("cancelled > 0")
        .drop("flights")
        .withColumn("rate", safe_divide("cancelled", "season_flights"))
    )


def build_delay_cube(
    fact_df: DataFrame, airlines_df: DataFrame, dates_df: DataFrame, times_df: DataFrame
) -> DataFrame:
    """Compute flight and delay totals for all combinations of carrier type, season and time of day.

    Rows are pre-aggregated at the finest grain, so the cube only has to expand a small input.
    """
    dimensions = {
        "carrier_type": (airlines_df, "airline_sk"),
        "season": (dates_df, "date_sk"),
        "time_category": (times_df, "time_sk"),
    }
    for label_col, (dim_df, join_key) in dimensions.items():
        fact_df = look_up(
            fact_df,
            join_key,
            dim_df.select(join_key, label_col).distinct(),
            into=label_col,
            default=lit(UNKNOWN),
        )
    pre_aggregated_df = fact_df.groupBy(*dimensions).agg(
        expr("count(*) AS flights"),
        expr("count_if(is_cancelled = 1) AS cancelled"),
        expr(f"count_if(arrival_delay >= {LATE_MINUTES}) AS late"),
        expr("sum(arrival_delay) AS minutes"),
    )
    cube_df = pre_aggregated_df.cube(*dimensions).agg(
        *[
            F.sum(col_name).alias(col_name)
            for col_name in ("flights", "cancelled", "late")
        ],
        F.sum("minutes").cast(TOTAL_MINUTES_TYPE).alias("arrival_minutes"),
    )
    return cube_df.fillna(ALL, list(dimensions))


def denormalize_flights(
    flights_df: DataFrame,
    airlines_df: DataFrame,
    airports_df: DataFrame,
    aircraft_df: DataFrame,
) -> DataFrame:
    """Return exactly one row per staged flight, with descriptive labels in place of keys.

    `airlines_df` is the source airline list; `airports_df` and `aircraft_df` are dimensions, deduplicated
    by key before joining. Date, time and reason labels are derived with the same logic as their dimensions.
    """
    cities_df = materialize(
        deduplicate_by_key(airports_df, ["airport_code"]).select("airport_code", "city")
    )
    fleet_classes_df = materialize(
        deduplicate_by_key(aircraft_df, ["tail_number"]).select(
            "tail_number", *FLEET_CLASSES
        )
    )
    df = balanced_join(flights_df, fleet_classes_df, "tail_number", "left")
    df = balanced_join(df, classify_airlines(airlines_df), "airline_code", "left")
    for prefix in ("origin", "dest"):
        df = look_up(
            df,
            f"{prefix}_airport_code",
            cities_df,
            into=f"{prefix}_city",
            default=lit(UNKNOWN),
        )
    df = blank_measures(add_flight_keys(df)).withColumn("flight_date", flight_date())
    df = df.withColumns(
        {
            "season": season("flight_date"),
            "time_category": time_category("scheduled_hour"),
        }
    )
    label_cols = [
        "season",
        "time_category",
        "airline_name",
        "carrier_type",
        "origin_city",
        "dest_city",
        *FLEET_CLASSES,
    ]
    return df.fillna(UNKNOWN, label_cols).select(
        BUSINESS_KEY,
        *label_cols,
        reason_description("cancellation_reason_code").alias("reason_description"),
        "departure_delay",
        "arrival_delay",
        "is_cancelled",
        "is_diverted",
    )
