"""Reports by airport and route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    unix_date,
)

from starmill.functions.labels import coalesce_unknown
from starmill.functions.numbers import safe_divide
from starmill.operators.joins import look_up
from starmill.operators.members import UNKNOWN_CODE
from starmill.operators.profile import flag_median_values
from starmill.plans.dimensions.calendar import flight_date, time_category
from starmill.plans.fact.rows import DEPARTED
from starmill.plans.reports.terms import ALL, ARRIVED

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 1000

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def aggregate_departures_by_time_of_day(
    flights_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Compute mean taxi-out time and mean and exact median departure delay by airport and time of day."""
    group_cols = ["airport_code", "time_category"]
    pre_aggregated_df = (
        flights_df.filter(DEPARTED)
        .withColumn("time_category", coalesce_unknown(time_category("scheduled_hour")))
        .groupBy("origin_airport_code", "time_category", "departure_delay")
        .agg(
            expr("count(*) AS flights"),
            expr("count(taxi_out) AS taxied"),
            expr("sum(taxi_out) AS taxi_minutes"),
        )
    )
    histogram_df = (
        _with_airport_code(
            pre_aggregated_df, "origin_airport_code", airports_df, "airport_code"
        )
        .groupBy(*group_cols, "departure_delay")
        .agg(
            *[
                F.sum(col_name).alias(col_name)
                for col_name in ("flights", "taxied", "taxi_minutes")
            ]
        )
    )
    non_null_delay_count = expr(
        "sum(flights) FILTER (WHERE departure_delay IS NOT NULL)"
    )
    return (
        flag_median_values(histogram_df, group_cols, "departure_delay", "flights")
        .groupBy(group_cols)
        .agg(
            expr("sum(flights) AS departures"),
            safe_divide(F.sum("taxi_minutes"), F.sum("taxied")).alias("mean_taxi_out"),
            safe_divide(
                expr("sum(departure_delay * flights)"), non_null_delay_count
            ).alias("mean_departure_delay"),
            expr(
                "double(avg(departure_delay) FILTER (WHERE is_middle)) AS median_departure_delay"
            ),
        )
    )


def compute_route_metrics(flights_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Compute traffic and punctuality metrics per directed route, with origin and destination cities."""
    totals_df = flights_df.groupBy(
        "origin_airport_code", "dest_airport_code", "airline_code"
    ).agg(
        expr("count(*) AS flights"),
        expr(f"count_if({ARRIVED}) AS arrived"),
        expr(f"sum(arrival_delay) FILTER (WHERE {ARRIVED}) AS delay_minutes"),
        expr(f"count(air_time) FILTER (WHERE {ARRIVED}) AS timed"),
        expr(f"sum(air_time) FILTER (WHERE {ARRIVED}) AS air_minutes"),
    )
    cities_df = airports_df.groupBy("airport_code").agg(F.min("city"))
    for prefix in ("origin", "dest"):
        totals_df = _with_airport_code(
            totals_df, f"{prefix}_airport_code", airports_df, f"{prefix}_code"
        )
        totals_df = look_up(
            totals_df,
            f"{prefix}_code",
            cities_df,
            into=f"{prefix}_city",
            default=lit(None),
        )
    return totals_df.groupBy(
        "origin_code", "dest_code", "origin_city", "dest_city"
    ).agg(
        expr("sum(flights) AS flights"),
        expr("count(DISTINCT airline_code) AS airline_count"),
        safe_divide(F.sum("air_minutes"), F.sum("timed")).alias("mean_air_time"),
        safe_divide(F.sum("delay_minutes"), F.sum("arrived")).alias(
            "mean_arrival_delay"
        ),
    )


def compute_rolling_departure_delay(flights_df: DataFrame) -> DataFrame:
    """Compute each airport's mean departure delay per day and over a trailing window of seven calendar days."""
    daily_df = (
        flights_df.filter(f"{DEPARTED} AND origin_airport_code IS NOT NULL")
        .groupBy("origin_airport_code", flight_date().alias("flight_date"))
        .agg(
            expr("count(departure_delay) AS departures"),
            expr("sum(departure_delay) AS minutes"),
        )
        .filter("flight_date IS NOT NULL AND departures > 0")
    )
    window_7d = (
        Window.partitionBy("origin_airport_code")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    departures_7d = F.sum("departures").over(window_7d)
    return daily_df.select(
        "origin_airport_code",
        "flight_date",
        "departures",
        safe_divide("minutes", "departures").alias("mean_delay"),
        departures_7d.alias("departures_7d"),
        safe_divide(F.sum("minutes").over(window_7d), departures_7d).alias(
            "mean_delay_7d"
        ),
    )


def estimate_arrival_delay_percentiles(flights_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile arrival delay for each destination."""
    quantiles = percentile_approx(
        expr("double(arrival_delay)"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    arrivals_by_dest = flights_df.filter(ARRIVED).groupBy("dest_airport_code")
    return arrivals_by_dest.agg(
        expr("count(*) AS flights"), quantiles.alias("q")
    ).selectExpr(
        "dest_airport_code", "flights", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def estimate_active_fleet(flights_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport, per month and overall.

    Flights are scanned once: the overall estimate comes from merging the monthly HyperLogLog sketches.
    """
    monthly_df = (
        flights_df.filter(flight_date().isNotNull())
        .dropna(subset=["origin_airport_code", "tail_number"])
        .groupBy("origin_airport_code", "year", "month")
        .agg(
            expr("count(*) AS flights"),
            hll_sketch_agg("tail_number", HLL_LG_CONFIG_K).alias("tails"),
        )
    )
    periods_df = monthly_df.selectExpr(
        "*",
        f"explode(array(format_string('%04d-%02d', year, month), '{ALL}')) AS period",
    )
    return periods_df.groupBy("origin_airport_code", "period").agg(
        expr("sum(flights) AS flights"),
        expr("hll_sketch_estimate(hll_union_agg(tails)) AS aircraft"),
    )


def _with_airport_code(
    df: DataFrame, code_col: str, airports_df: DataFrame, output_col: str
) -> DataFrame:
    known_codes_df = (
        airports_df.select("airport_code")
        .distinct()
        .select("airport_code", "airport_code")
    )
    return look_up(df, code_col, known_codes_df, output_col, default=lit(UNKNOWN_CODE))
