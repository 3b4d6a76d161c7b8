"""Quarantine invalid rows to keep them out of the published fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmill.operators.checks import not_null, enforce_checks, unique, flag_violations
from starmill.operators.shares import SALT_BUCKET_COLUMN
from starmill.plans.fact.loads import open_fact, bucket_flights
from starmill.plans.fact.rows import BUSINESS_KEY, FACT, fact_rows
from starmill.plans.quality.suite import (
    DELAY_SUM_CHECK,
    DISTANCE,
    MINOR_DELAYS_CHECK,
    RELATIONSHIP_CHECKS,
)
from starmill.plans.star import DIMENSIONS, Star
from starmill.sources.warehouse import Warehouse

QUARANTINE_CHECKS = {
    "delay_sum": [DELAY_SUM_CHECK],
    "distance": [DISTANCE],
    "minor_delays": [MINOR_DELAYS_CHECK],
    "null_key": [not_null(FACT, BUSINESS_KEY)],
    "orphan": RELATIONSHIP_CHECKS,
    "repeated_key": [unique(FACT, BUSINESS_KEY)],
}


def publish_valid_rows(star: Star, warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact table with the valid rows, then return the quarantine table holding the rest.

    Quarantined rows keep all their columns plus `faults`, so the two tables together hold every fact row.
    """
    fact_table = open_fact(warehouse)
    buckets = bucket_flights(fact_table, star["stg_flights"])
    fact_df = fact_rows(buckets.deal(buckets.rows), *star.lookups, buckets)
    flagged_df = flag_violations(
        {name: star[name] for name in DIMENSIONS} | {FACT: fact_df},
        FACT,
        QUARANTINE_CHECKS,
        buckets,
    ).drop(SALT_BUCKET_COLUMN)
    valid_rows, invalid_rows = fact_table.sort_out(
        flagged_df,
        expr("faults != ''"),
        fact_df.drop(SALT_BUCKET_COLUMN).columns,
        gathered=True,
    )
    enforce_checks(
        {FACT: fact_table.preview(valid_rows)},
        [*QUARANTINE_CHECKS["null_key"], *QUARANTINE_CHECKS["repeated_key"]],
    )
    quarantined_df = warehouse.store(f"quarantine.{FACT}", invalid_rows)
    fact_table.replace(valid_rows)
    return quarantined_df
