"""Delay propagation across each aircraft's daily rotation.

A leg is identified by tail number and business key; duplicate flight records count as one leg.
"""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from starmill.operators.joins import (
    balanced_join,
    flag_matches,
    materialize_unless_small,
)
from starmill.operators.rows import union_all
from starmill.operators.sequences import lag_ignore_nulls
from starmill.plans.dimensions.calendar import flight_date
from starmill.plans.fact.rows import (
    BUSINESS_KEY,
    DEPARTED,
    LATE_MINUTES,
    blank_measures,
    add_flight_keys,
)
from starmill.sources.scratch import materialize

AIRCRAFT_DAY_KEY = ["tail_number", "flight_date"]

# Skew threshold. No real aircraft flies this often, so a tail number above it is misused and has no daily row bound.
REPORTS_PER_TAIL = 100_000


def build_rotations(flights: DataFrame, known_tails: DataFrame) -> DataFrame:
    """Return each leg with its sequence number, inbound delay, and whether its origin is the previous destination."""
    return union_all(
        _sequence_legs(legs, num_buckets)
        for legs, num_buckets in _split_legs_by_skew(flights, known_tails)
    )


def find_delay_chains(flights: DataFrame, known_tails: DataFrame) -> DataFrame:
    """Find chains of two or more connected late legs, and return each chain's first leg, length and total delay."""
    return union_all(
        _aggregate_delay_chains(legs, num_buckets)
        for legs, num_buckets in _split_legs_by_skew(flights, known_tails)
    )


def _split_legs_by_skew(
    flights: DataFrame, known_tails: DataFrame
) -> Iterator[tuple[DataFrame, int]]:
    """Yield (legs, num_buckets) for non-skewed tail numbers, then for skewed ones if there are any.

    Non-skewed records are shuffled once, by aircraft and day, and all later steps reuse that partitioning.
    """
    tail_counts = materialize(
        flag_matches(flights.groupBy("tail_number").count(), known_tails).filter(
            "listed"
        )
    )
    is_skewed = col("count") > REPORTS_PER_TAIL
    departed_df = blank_measures(add_flight_keys(flights.filter(DEPARTED))).withColumn(
        "flight_date", flight_date()
    )
    departed_df = departed_df.dropna(subset=[BUSINESS_KEY, "flight_date"])

    non_skewed_df = balanced_join(
        departed_df, tail_counts.filter(~is_skewed), "tail_number", "semi"
    )
    yield _aggregate_legs(non_skewed_df.repartition(*AIRCRAFT_DAY_KEY)), 1
    if skewed_row_count := tail_counts.filter(is_skewed).agg(F.sum("count")).first()[0]:
        skewed_df = balanced_join(
            departed_df,
            materialize_unless_small(tail_counts.filter(is_skewed)),
            "tail_number",
            "semi",
        )
        yield _aggregate_legs(skewed_df), ceil(skewed_row_count / REPORTS_PER_TAIL)


def _aggregate_legs(flights: DataFrame) -> DataFrame:
    return flights.groupBy(*AIRCRAFT_DAY_KEY, BUSINESS_KEY).agg(
        expr("max(departure_delay) AS departure_delay"),
        expr("max(arrival_delay) AS arrival_delay"),
        expr("min(origin_airport_code) AS origin"),
        expr("min(dest_airport_code) AS destination"),
    )


def _sequence_legs(legs: DataFrame, num_buckets: int) -> DataFrame:
    return lag_ignore_nulls(
        legs,
        AIRCRAFT_DAY_KEY,
        BUSINESS_KEY,
        struct("arrival_delay", "destination"),
        num_buckets,
    ).selectExpr(
        "tail_number",
        BUSINESS_KEY,
        "flight_date",
        "int(position) AS leg_no",
        "departure_delay",
        "arrival_delay",
        "previous.arrival_delay AS inbound_delay",
        "previous.destination = origin AS connected",
    )


def _aggregate_delay_chains(legs: DataFrame, num_buckets: int) -> DataFrame:
    chain_start_expr = f"if(inbound_delay >= {LATE_MINUTES} AND connected, NULL, leg_no) AS opening_leg"
    late_legs = (
        _sequence_legs(legs, num_buckets)
        .filter(f"arrival_delay >= {LATE_MINUTES}")
        .selectExpr("*", chain_start_expr)
    )
    return (
        lag_ignore_nulls(
            late_legs, AIRCRAFT_DAY_KEY, BUSINESS_KEY, col("opening_leg"), num_buckets
        )
        .groupBy(
            *AIRCRAFT_DAY_KEY, expr("coalesce(opening_leg, previous) AS first_leg")
        )
        .agg(expr("int(count(*)) AS legs"), expr("sum(arrival_delay) AS total_delay"))
        .filter("legs >= 2")
    )
