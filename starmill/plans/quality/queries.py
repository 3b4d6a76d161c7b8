"""Data quality queries: summary reports with one row per check, and detailed results per check type."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.checks import Check, find_violating_values, run_checks
from starmill.operators.profile import null_counts
from starmill.operators.rows import union_labelled
from starmill.plans.fact.rows import BUSINESS_KEY, DELAY_CAUSES, FACT, add_flight_keys
from starmill.plans.quality import suite
from starmill.plans.star import Star
from starmill.sources.warehouse import Warehouse


def dq_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """The outcome of each of the 40 checks on the star schema, stored as `audit.check_results`."""
    results_df = run_checks(_load_star(spark, source_dir), suite.STAR_CHECKS)
    return (
        Warehouse(spark, warehouse_dir)
        .store(suite.CHECK_RESULTS, results_df)
        .drop("bad_rows", "bad_values")
    )


def dq_source_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the checks on the raw tables to catch bad input before anything is built."""
    return run_checks(Star.from_folder(spark, source_dir), suite.SOURCE_CHECKS).drop(
        "violations"
    )


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate surrogate and business keys."""
    return find_violating_values(
        _load_star(spark, source_dir), suite.UNIQUE_KEY_CHECKS
    ).drop("check_name", "parent_table")


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return values of categorical columns that are not among their accepted values."""
    return find_violating_values(
        _load_star(spark, source_dir), suite.ACCEPTED_VALUES_CHECKS
    ).drop("check_name", "parent_table")


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return foreign keys in the fact table that have no matching dimension row."""
    orphans_df = find_violating_values(
        _load_star(spark, source_dir), suite.RELATIONSHIP_CHECKS
    )
    return orphans_df.selectExpr(
        "column_name", "parent_table", "value", "occurrences AS fact_rows"
    )


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count and null count for each key column of the star schema."""
    star = _load_star(spark, source_dir)
    columns_by_table = defaultdict(list)
    for check in suite.NOT_NULL_CHECKS:
        columns_by_table[check.table].append(check.column)
    return union_labelled(
        {
            table: null_counts(star[table], key_cols)
            for table, key_cols in columns_by_table.items()
        }
    )


def dq_seat_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return aircraft in the dimension whose seat count is not positive."""
    aircraft_df = Star.from_folder(spark, source_dir)["dim_aircraft"]
    return aircraft_df.filter(suite.SEAT_COUNT_CHECK.suspect).select(
        "aircraft_sk", "tail_number", "seat_count"
    )


def dq_year_built(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return aircraft in the dimension whose `year_built` is out of range."""
    aircraft_df = Star.from_folder(spark, source_dir)["dim_aircraft"]
    return aircraft_df.filter(suite.YEAR_BUILT_CHECK.suspect).select(
        "aircraft_sk", "tail_number", "year_built"
    )


def dq_cancelled_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cancelled flights with non-null measures. Staging may have some; the fact table should not."""
    return _get_violations_before_and_after_masking(
        spark, source_dir, suite.CANCELLED_MEASURES_CHECK
    )


def dq_diverted_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return diverted flights with non-null arrival measures. Staging may have some; the fact table should not."""
    return _get_violations_before_and_after_masking(
        spark, source_dir, suite.DIVERTED_MEASURES_CHECK
    )


def dq_delay_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return late flights whose five delay causes do not sum to the arrival delay."""
    return _get_fact_violations(spark, source_dir, suite.DELAY_SUM_CHECK).select(
        BUSINESS_KEY, "arrival_delay", *DELAY_CAUSES
    )


def dq_minor_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flights that were not late but have minutes attributed to a delay cause."""
    return _get_fact_violations(spark, source_dir, suite.MINOR_DELAYS_CHECK).select(
        BUSINESS_KEY
    )


def dq_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flights whose distance is null or not positive."""
    return _get_fact_violations(spark, source_dir, suite.DISTANCE).select(BUSINESS_KEY)


def _load_star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_folder(spark, source_dir).with_flown_values().pin("dim_aircraft")


def _get_fact_violations(
    spark: SparkSession, source_dir: str, check: Check
) -> DataFrame:
    return (
        Star.from_folder(spark, source_dir)
        .pin("dim_aircraft")[FACT]
        .filter(check.suspect)
    )


def _get_violations_before_and_after_masking(
    spark: SparkSession, source_dir: str, check: Check
) -> DataFrame:
    violations_by_table = {
        "stg_flights": add_flight_keys(
            Star.from_folder(spark, source_dir)["stg_flights"].filter(check.suspect)
        ),
        FACT: _get_fact_violations(spark, source_dir, check),
    }
    return union_labelled(
        {table: df.select(BUSINESS_KEY) for table, df in violations_by_table.items()}
    )
