"""Audits of flight reports and their load into the fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, datediff, expr, struct

from starmill.operators.checks import find_violating_values
from starmill.operators.joins import balanced_join, flag_matches
from starmill.operators.rows import union_labelled
from starmill.plans.dimensions.calendar import flight_date
from starmill.plans.fact.rows import BUSINESS_KEY, FACT, YEAR_MONTH, add_flight_keys
from starmill.plans.quality.suite import RELATIONSHIP_CHECKS, TABLE_KEYS
from starmill.sources.scratch import materialize

# Maps each role to (staged flight column, dimension table, dimension lookup column).
CODE_ROLES = {
    "origin": ("origin_airport_code", "dim_airport", "airport_code"),
    "dest": ("dest_airport_code", "dim_airport", "airport_code"),
    "aircraft": ("tail_number", "dim_aircraft", "tail_number"),
    "airline": ("airline_code", "dim_airline", "airline_code"),
}


def reconcile_months(flights: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile monthly row counts and miles between staging and the fact table to detect join fan-out."""
    staged = add_flight_keys(flights).selectExpr(
        f"{YEAR_MONTH} AS year_month", "distance", "true AS staged", "NULL AS key"
    )
    loaded = fact.selectExpr(YEAR_MONTH, "distance", "false", BUSINESS_KEY)
    monthly_totals = (
        staged.union(loaded)
        .groupBy("year_month")
        .agg(
            expr("count_if(staged) AS staged_rows"),
            expr("count_if(NOT staged) AS fact_rows"),
            expr("count(DISTINCT key) AS distinct_flights"),
            expr("sum(if(staged, coalesce(distance, 0), 0)) AS staged_distance"),
            expr("sum(if(staged, 0, coalesce(distance, 0))) AS fact_distance"),
        )
    )
    return monthly_totals.selectExpr(
        "*", "staged_rows = fact_rows AND staged_distance = fact_distance AS balanced"
    )


def find_unmatched_codes(
    flights: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return codes with no dimension match, including nulls, with flight counts and delivery date ranges."""
    stack_args = ", ".join(
        f"'{role}', {column}" for role, (column, _, _) in CODE_ROLES.items()
    )
    code_usage = (
        flights.selectExpr(
            f"stack({len(CODE_ROLES)}, {stack_args}) AS (role, code)", "delivered_on"
        )
        .groupBy("role", "code")
        .agg(
            expr("count(*) AS flights"),
            expr("min(delivered_on) AS first_delivered"),
            expr("max(delivered_on) AS last_delivered"),
        )
    )
    dim_codes = {
        role: dimensions[name].selectExpr(f"{column} AS code")
        for role, (_, name, column) in CODE_ROLES.items()
    }
    return (
        flag_matches(code_usage, union_labelled(dim_codes, "role"))
        .filter("NOT listed")
        .drop("listed")
    )


def find_dropped_members(
    fact: DataFrame, current: Mapping[str, DataFrame], rebuilt: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (dimension, member_key, fact_rows) for referenced members that the `rebuilt` dimensions would drop."""
    checks = [check for check in RELATIONSHIP_CHECKS if check.parent[0] in rebuilt]
    orphans = find_violating_values({FACT: fact, **rebuilt}, checks).selectExpr(
        "parent_table AS dimension", "value AS member_key", "occurrences AS fact_rows"
    )
    members = {
        name: current[name].selectExpr(f"string({TABLE_KEYS[name]}) AS member_key")
        for name in rebuilt
    }
    return (
        flag_matches(orphans, union_labelled(members, "dimension"))
        .filter("listed")
        .drop("listed")
    )


def find_duplicate_reports(flights: DataFrame) -> DataFrame:
    """Return flights reported more than once; `versions` greater than 1 indicates a correction.

    Duplicates are detected from the key column alone, so full rows are shuffled only for duplicate keys.
    The scheduled time is not compared, since the business key determines it.
    """
    compare_cols = flights.drop(
        "delivered_on", "scheduled_hour", "scheduled_minute"
    ).columns
    reports = add_flight_keys(flights).select(
        BUSINESS_KEY, "delivered_on", *compare_cols
    )
    duplicate_keys = materialize(
        reports.groupBy(BUSINESS_KEY).count().filter("count > 1").drop("count")
    )
    report_counts = (
        balanced_join(reports, duplicate_keys, BUSINESS_KEY, "semi")
        .groupBy(reports.columns)
        .count()
    )
    return report_counts.groupBy(BUSINESS_KEY).agg(
        expr("sum(count) AS reports"),
        count_distinct(struct(compare_cols)).alias("versions"),
        expr("count(DISTINCT delivered_on) AS deliveries"),
        expr("min(delivered_on) AS first_delivered"),
        expr("max(delivered_on) AS last_delivered"),
    )


def reporting_lags(flights: DataFrame) -> DataFrame:
    """Summarize the lag in days from flight date to delivery date, by airline and month."""
    lags = flights.withColumn("lag", datediff("delivered_on", flight_date()))
    monthly_lags = lags.groupBy("airline_code", "year", "month").agg(
        expr("count(lag) AS reports"),
        expr("count_if(lag <= 2) AS within_2_days"),
        expr("count_if(lag <= 30) AS within_30_days"),
        expr("max(lag) AS max_lag"),
        expr("avg(lag) AS mean_lag"),
    )
    return monthly_lags.filter("reports > 0")
