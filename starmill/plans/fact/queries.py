"""Build the fact table in full, or replay the delivery history through one of its load strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starmill.functions.numbers import TOTAL_MINUTES_TYPE
from starmill.plans.fact.loads import (
    append_new_flights,
    backfill_months,
    open_fact,
    rekey_late_aircraft,
    overwrite_flights,
    upsert_latest,
)
from starmill.plans.fact.rows import (
    BUSINESS_KEY,
    FACT_COLUMNS,
    YEAR_MONTH,
    add_flight_keys,
)
from starmill.plans.quality.quarantine import publish_valid_rows
from starmill.plans.staging.aircraft import stage_registry
from starmill.plans.star import DIMENSIONS, Star
from starmill.sources.layouts import REGISTRY
from starmill.sources.warehouse import Warehouse

# Delivery date range with an inclusive start and an exclusive end; None means unbounded.
Period = tuple[str | None, str | None]

OVERLAPPING_LOADS = ((None, "2024-04-01"), (None, "2024-08-01"), ("2024-07-01", None))
LOADS_OUT_OF_ORDER = (
    (None, "2024-03-01"),
    ("2024-07-01", None),
    ("2024-03-01", "2024-07-01"),
)


def fact_flights(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the full fact table: business key, seven foreign keys, and measures nulled where they do not apply."""
    star = _load_star(spark, source_dir)
    fact = open_fact(Warehouse(spark, warehouse_dir))
    return (
        overwrite_flights(fact, star["stg_flights"], star.lookups)
        .read()
        .select(*FACT_COLUMNS)
    )


def fact_incremental_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    loads: Sequence[Period] = OVERLAPPING_LOADS,
) -> DataFrame:
    """Append only the new flights of each load and return the fact table, with the run that added each row."""
    star = _load_star(spark, source_dir)
    fact = open_fact(Warehouse(spark, warehouse_dir))
    for run_no, period in enumerate(loads, start=1):
        append_new_flights(
            fact,
            _get_flights_delivered_in(star, period).withColumn("run_no", lit(run_no)),
            star.lookups,
        )
    return fact.read().select(*FACT_COLUMNS, "run_no")


def fact_upsert_latest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    loads: Sequence[Period] = LOADS_OUT_OF_ORDER,
) -> DataFrame:
    """Upsert each load and return the fact table, which holds only the latest report of each flight."""
    star = _load_star(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fact = open_fact(warehouse)
    quarantine = warehouse.table("quarantine.keyless_flights")
    for period in loads:
        upsert_latest(
            fact, quarantine, _get_flights_delivered_in(star, period), star.lookups
        )
    return fact.read().select(*FACT_COLUMNS, "delivered_on")


def fact_month_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    new_from: str = "2024-09-01",
) -> DataFrame:
    """Backfill the months affected by new deliveries and return a before-and-after summary of every month."""
    star = _load_star(spark, source_dir)
    fact = open_fact(Warehouse(spark, warehouse_dir))
    fact_before = overwrite_flights(
        fact, _get_flights_delivered_in(star, (None, new_from)), star.lookups
    ).read()
    new_flights = _get_flights_delivered_in(star, (new_from, None))
    backfill_months(fact, new_flights, star["stg_flights"], star.lookups)
    daily_totals = (
        fact_before.selectExpr("date_sk", "'before' AS state", "NULL AS arrival_delay")
        .union(add_flight_keys(new_flights).selectExpr("date_sk", "'arrived'", "NULL"))
        .union(fact.read().selectExpr("date_sk", "'after'", "arrival_delay"))
        .groupBy("date_sk", "state")
        .agg(expr("count(*) AS stored"), expr("sum(arrival_delay) AS minutes"))
    )
    return daily_totals.groupBy(expr(f"{YEAR_MONTH} AS year_month")).agg(
        expr("any(state = 'arrived') AS rebuilt"),
        expr("sum(if(state = 'before', stored, 0)) AS rows_before"),
        expr("sum(if(state = 'after', stored, 0)) AS rows_after"),
        F.sum("minutes").cast(TOTAL_MINUTES_TYPE).alias("arrival_minutes"),
    )


def fact_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish only the valid fact rows and return the quarantined rows with all their validation failures."""
    star = Star.from_folder(spark, source_dir).pin(*DIMENSIONS)
    return publish_valid_rows(star, Warehouse(spark, warehouse_dir)).select(
        BUSINESS_KEY, "faults"
    )


def _load_star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_folder(spark, source_dir).pin("dim_aircraft")


def _get_flights_delivered_in(star: Star, period: Period) -> DataFrame:
    start, end = period
    flights = star["stg_flights"]
    flights = flights.filter(col("delivered_on") >= start) if start else flights
    return flights.filter(col("delivered_on") < end) if end else flights
