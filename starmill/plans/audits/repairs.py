"""Audits that suggest source data corrections and measure their impact."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from starmill.functions.numbers import safe_divide
from starmill.operators.joins import balanced_join, look_up
from starmill.operators.rows import union_labelled
from starmill.plans.dimensions.calendar import flight_date
from starmill.sources.scratch import materialize

# Maps each dimension joined to the fact table to its natural key and the flight columns that reference it.
JOINED_DIMENSIONS = {
    "dim_airport": ("airport_code", ("origin_airport_code", "dest_airport_code")),
    "dim_aircraft": ("tail_number", ("tail_number",)),
}

FLIGHTS_PER_TASK = 200_000


def infer_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Infer the most likely known airport for each unmatched airport code.

    A service (same carrier, flight number and distance) uses the same airports from day to day. Each
    report with an unmatched code therefore votes for its service's most common known code at that
    endpoint. Columns: code, flights, likely_code (null without votes), votes, vote_share.

    There are nearly as many services as flights, so they are aggregated in partitions of bounded size.
    The first aggregation is salted by input partition ID to avoid skew from services with many reports.
    """
    service_key = ["airline_code", "flight_number", "distance", "route_end"]
    endpoints = flights.selectExpr(
        "*",
        "posexplode(array(origin_airport_code, dest_airport_code)) AS (route_end, code)",
    )
    endpoints = endpoints.filter("code IS NOT NULL").select(
        *service_key, "code", spark_partition_id().alias("source")
    )
    num_partitions = max(
        flights.sparkSession.sparkContext.defaultParallelism,
        ceil(flights.count() / FLIGHTS_PER_TASK),
    )
    partials = (
        endpoints.repartition(num_partitions, *endpoints.columns)
        .groupBy(endpoints.columns)
        .count()
    )
    counts = (
        partials.repartition(num_partitions, *service_key)
        .groupBy(*service_key, "code")
        .agg(expr("sum(count) AS count"))
    )
    known_codes = airports.selectExpr("airport_code", "true").distinct()
    counts = look_up(counts, "code", known_codes, into="listed", default=lit(False))
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in service_key)
    mode = F.min(expr(f"if(listed AND {has_key}, struct(-count, code), NULL)")).over(
        Window.partitionBy(*service_key)
    )
    candidates = (
        counts.withColumn("likely_code", mode["code"])
        .filter("NOT listed")
        .groupBy("code", "likely_code")
        .agg(
            expr("sum(count) AS flights"),
            expr("sum(if(likely_code IS NULL, 0, count)) AS votes"),
        )
    )
    return candidates.groupBy("code").agg(
        expr("sum(flights) AS flights"),
        expr("min(struct(-votes, likely_code)).likely_code AS likely_code"),
        expr("max(votes) AS votes"),
        safe_divide(F.max("votes"), F.sum("votes")).alias("vote_share"),
    )


def find_duplicate_members(
    flights: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (dimension, code, members, versions, flights) for duplicate members that would fan out fact rows.

    A single version means exact duplicates, which can be dropped; multiple versions need manual resolution.
    """
    findings = {}
    for name, (natural_key, flight_cols) in JOINED_DIMENSIONS.items():
        versions = dimensions[name].groupBy(dimensions[name].columns).count()
        member_counts = versions.groupBy(col(natural_key).alias("code")).agg(
            expr("sum(count) AS members"), expr("count(*) AS versions")
        )
        codes = flights.select(
            explode(array_distinct(array(*flight_cols))).alias("code")
        )
        flight_counts = codes.groupBy("code").agg(expr("count(*) AS flights"))
        findings[name] = (
            member_counts.filter("members > 1")
            .join(flight_counts, "code", "left")
            .fillna(0)
        )
    return union_labelled(findings, "dimension")


def find_weekday_mismatches(flights: DataFrame) -> DataFrame:
    """Return valid dates reported with a wrong or missing weekday, which cause duplicates in the date dimension."""
    reported = (
        flights.groupBy(flight_date().alias("flight_date"), "day_of_week")
        .count()
        .dropna(subset="flight_date")
    )
    return reported.selectExpr(
        "flight_date",
        "day_of_week AS reported_day",
        "weekday(flight_date) + 1 AS calendar_day",
        "count AS flights",
    ).filter("reported_day IS DISTINCT FROM calendar_day")


def find_distance_mismatches(flights: DataFrame) -> DataFrame:
    """Return distances, including nulls, that differ from the most common positive distance for their route."""
    route_key = ["origin_airport_code", "dest_airport_code"]
    reported = (
        flights.dropna(subset=route_key)
        .groupBy(*route_key, "distance")
        .agg(expr("count(*) AS flights"))
    )
    reported = materialize(reported.withColumn("route", struct(*route_key)))
    mode = expr("min(struct(-flights, distance)).distance AS usual_distance")
    route_modes = materialize(
        reported.filter("distance > 0").groupBy("route").agg(mode)
    )
    joined = balanced_join(reported, route_modes, "route", "inner").drop("route")
    return joined.filter("distance IS DISTINCT FROM usual_distance")
