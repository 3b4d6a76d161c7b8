"""Load staged flights into the fact table and repair stored rows.

The fact table is partitioned by month. A business key starts with its date, so all reports of a flight fall
in one month, and every job here reads and rewrites only the months that its input touches. Flights are
shuffled once, as staged rows, into salt buckets within a month. The long surrogate keys are added afterwards.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from starmill.operators.checks import not_null, foreign_key_check, enforce_checks
from starmill.operators.joins import (
    balanced_join,
    mark_candidates,
    narrow_join,
    unseen_rows,
)
from starmill.operators.members import unknown_key
from starmill.operators.rows import deduplicate_by_key
from starmill.operators.shares import (
    SALT_BUCKET_COLUMN,
    SaltBuckets,
    num_tasks_for_rows,
)
from starmill.plans.dimensions.aircraft import aircraft_dimension
from starmill.plans.fact.rows import (
    BUSINESS_KEY,
    FACT,
    YEAR_MONTH,
    Lookups,
    fact_rows,
    add_flight_keys,
)
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Batch, DraftWrite, Table, Warehouse

NullKeyPolicy = Literal["keep", "drop", "fail"]

_HAS_BUSINESS_KEY = f"{BUSINESS_KEY} IS NOT NULL"

# Each plausible month gets its own partition. The rest are hashed into eight, so bad data cannot inflate the partition count.
_PARTITION_EXPR = f"""CASE
    WHEN {YEAR_MONTH} BETWEEN 197001 AND 209912 AND {YEAR_MONTH} % 100 BETWEEN 1 AND 12 THEN string({YEAR_MONTH})
    WHEN date_sk IS NOT NULL THEN 'other-' || pmod(hash({YEAR_MONTH}), 8)
END"""

# Default delivery date for flights loaded from CSV files, which have none.
_MIN_DELIVERY_DATE = "DATE'1900-01-01'"

# Limit concurrency because each month being rewritten may hold its own broadcast.
_MAX_CONCURRENT_MONTHS = 4


def open_fact(warehouse: Warehouse) -> Table:
    """Return a handle to the fact table, which may not exist yet."""
    return warehouse.table(
        f"core.{FACT}", partition_by=_PARTITION_EXPR, compression="zstd"
    )


def apply_null_key_policy(flights: DataFrame, on_null_key: NullKeyPolicy) -> DataFrame:
    """Return the flights to load. Rows with a null business key are kept, dropped, or raise ChecksFailed."""
    if on_null_key == "drop":
        return add_flight_keys(flights).filter(_HAS_BUSINESS_KEY)
    if on_null_key == "fail":
        enforce_checks(
            {"stg_flights": add_flight_keys(flights)},
            [not_null("stg_flights", BUSINESS_KEY)],
        )
    elif on_null_key != "keep":
        raise ValueError(f"Unknown policy for null keys: {on_null_key!r}")
    return flights


def bucket_flights(
    fact: Table, flights: DataFrame, counts: DataFrame | None = None
) -> SaltBuckets:
    """Add flight keys and assign salt buckets, each of which produces one file and references few aircraft.

    Pass stored `counts` of the flights by fact partition and tail number, if available, to save a scan.
    """
    salt_columns = ["day", "scheduled_minute", "flight_number"]
    return SaltBuckets(
        add_flight_keys(flights), fact.partition, "tail_number", salt_columns, counts
    )


def overwrite_flights(
    fact: Table, flights: DataFrame, lookups: Lookups, counts: DataFrame | None = None
) -> Table:
    """Overwrite the whole fact table with these flights. For `counts`, see `bucket_flights`."""
    return fact.replace(_bucket_and_write_draft(fact, flights, lookups, counts))


def append_new_flights(
    fact: Table,
    flights: DataFrame,
    lookups: Lookups,
    batch: Batch | None = None,
    counts: DataFrame | None = None,
) -> None:
    """Append the flights whose business key is not stored yet. Existing rows never change.

    Rows that share a new key are all appended. A null key never matches, so its row is appended by
    every load that includes it. For `counts`, see `bucket_flights`.
    """
    buckets = bucket_flights(fact, flights, counts)
    repartitioned = (
        _repartition_new_flights(fact, buckets)
        if fact.folders(buckets.sizes)
        else buckets.deal(buckets.rows)
    )
    fact.append(_write_draft(fact, repartitioned, lookups, buckets), batch)


def append_first_deliveries(
    fact: Table, flights: DataFrame, lookups: Lookups, batch: Batch | None = None
) -> None:
    """Append the reports whose flight has no earlier delivery, either in the fact table or in `flights`.

    Only the few keys that were delivered on more than one day are joined back to the wide rows.
    """
    buckets = bucket_flights(fact, flights)
    reports = buckets.rows.select(BUSINESS_KEY, "delivered_on")
    if fact.exists:
        reports = reports.unionByName(
            fact.read(buckets.sizes), allowMissingColumns=True
        )
    redelivered_keys = (
        reports.selectExpr(
            BUSINESS_KEY,
            f"coalesce(delivered_on, {_MIN_DELIVERY_DATE}) AS delivered_on",
        )
        .groupBy(BUSINESS_KEY)
        .agg(
            expr("min(delivered_on) AS first_delivered"),
            expr("max(delivered_on) AS last_delivered"),
        )
        .filter("first_delivered < last_delivered")
        .drop("last_delivered")
    )
    repartitioned = add_flight_keys(buckets.deal(buckets.rows))
    joined = buckets.look_up(
        repartitioned,
        BUSINESS_KEY,
        materialize(redelivered_keys),
        into="first_delivered",
        default=lit(None),
    )
    fact.append(
        _write_draft(
            fact,
            joined.filter("(delivered_on > first_delivered) IS NOT TRUE"),
            lookups,
            buckets,
        ),
        batch,
    )


def upsert_latest(
    fact: Table, quarantine: Table, flights: DataFrame, lookups: Lookups
) -> None:
    """Upsert flights so that the fact table holds one row per flight: its latest delivered report.

    Rows with a null business key are quarantined. Loads into the fact table are idempotent and
    order-independent. Only reports with conflicting keys are ranked, and only the months in which a
    stored report is superseded are rewritten.
    """
    buckets = bucket_flights(fact, flights)
    reports = fact_rows(
        buckets.deal(buckets.rows), *_deduplicate_lookups(lookups), buckets
    )
    columns = reports.drop(SALT_BUCKET_COLUMN).columns
    existing = (
        fact.read(buckets.sizes) if fact.exists else reports.select(columns).limit(0)
    )
    conflicting_keys = materialize(_find_conflicting_keys(buckets.rows, existing))
    reports = buckets.mark(reports, conflicting_keys, BUSINESS_KEY, "has_rival").drop(
        SALT_BUCKET_COLUMN
    )
    insert_draft, deferred = fact.sort_out(
        reports, expr(f"has_rival OR NOT {_HAS_BUSINESS_KEY}"), columns, gathered=True
    )

    null_key_rows = _expand_duplicate_members(
        deferred.filter(f"NOT {_HAS_BUSINESS_KEY}"), lookups
    ).select(columns)
    quarantine.append(
        null_key_rows.exceptAll(quarantine.read())
        if quarantine.exists
        else null_key_rows
    )

    matched_keys = materialize(
        conflicting_keys.filter("is_stored").select(BUSINESS_KEY).distinct()
    )
    upsert_draft = fact.draft(
        get_reports_to_upsert(
            deferred.filter(_HAS_BUSINESS_KEY).select(columns), existing, matched_keys
        )
    )
    superseded_keys = (
        fact.preview(upsert_draft)
        .select(BUSINESS_KEY, "date_sk")
        .join(matched_keys, BUSINESS_KEY, "semi")
    )
    rewritten = _rewrite_months(
        fact,
        superseded_keys,
        lambda rows, keys: narrow_join(rows, keys, BUSINESS_KEY, "anti"),
    )
    fact.revise(rewritten, [insert_draft, upsert_draft])


def get_reports_to_upsert(
    reports: DataFrame, existing: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the reports that are new or supersede an existing one. Only existing rows matching `keys` are ranked."""
    matched = narrow_join(existing, keys.select(BUSINESS_KEY), BUSINESS_KEY, "semi")
    candidates = reports.withColumn("is_new", lit(True)).unionByName(
        matched.withColumn("is_new", lit(False))
    )
    return _latest(candidates).filter("is_new").drop("is_new")


def backfill_months(
    fact: Table, new_flights: DataFrame, history: DataFrame, lookups: Lookups
) -> list[str]:
    """Rebuild every month that appears in `new_flights` from the flights in `history`.

    Returns the names of the rebuilt partitions.
    """
    months = fact.partitions_of(add_flight_keys(new_flights))
    fact.replace_partitions(
        _bucket_and_write_draft(
            fact, add_flight_keys(history).filter(fact.partition.isin(months)), lookups
        )
    )
    return months


def rekey_late_aircraft(
    fact: Table, dimension: Table, registry: DataFrame, database: DataFrame
) -> DataFrame:
    """Replace the unknown aircraft key on flights whose tail number now appears in the staged sources.

    One member per late-arriving tail number is added to the dimension before the fact table changes, so
    an interrupted run leaves no orphan keys and a rerun completes the update. Returns
    flight_business_key, tail_number and aircraft_sk of the changed rows.
    """
    unmatched = (
        fact.read()
        .filter("unmatched_tail IS NOT NULL")
        .withColumnRenamed("unmatched_tail", "tail_number")
    )
    members = materialize(
        deduplicate_by_key(
            aircraft_dimension(registry, database, unmatched), ["tail_number"]
        )
    )
    keys = members.select("tail_number", "aircraft_sk")
    changed = balanced_join(unmatched.drop("aircraft_sk"), keys, "tail_number", "inner")
    if rewritten := _rewrite_months(
        fact,
        changed.select("date_sk", "tail_number", "aircraft_sk"),
        _with_aircraft_key,
    ):
        dimension.append(unseen_rows(members, dimension.read(), "aircraft_sk"))
        fact.revise(rewritten)
    enforce_checks(
        {FACT: fact.read(), "dim_aircraft": dimension.read()},
        [foreign_key_check(FACT, "aircraft_sk", "dim_aircraft", "aircraft_sk")],
    )
    return changed.select(BUSINESS_KEY, "tail_number", "aircraft_sk")


def _bucket_and_write_draft(
    fact: Table, flights: DataFrame, lookups: Lookups, counts: DataFrame | None = None
) -> DraftWrite:
    buckets = bucket_flights(fact, flights, counts)
    return _write_draft(fact, buckets.deal(buckets.rows), lookups, buckets)


def _write_draft(
    fact: Table, repartitioned: DataFrame, lookups: Lookups, buckets: SaltBuckets
) -> DraftWrite:
    return fact.draft(
        fact_rows(repartitioned, *lookups, buckets).drop(SALT_BUCKET_COLUMN),
        gathered=True,
    )


def _repartition_new_flights(fact: Table, buckets: SaltBuckets) -> DataFrame:
    """Return the flights whose key is not stored yet, repartitioned by salt bucket.

    The join with the fact table uses only keys, and only for existing months. Flights that are already
    stored, as most are when a source holds the full history, are filtered out before the shuffle.
    """
    months = [month for month in buckets.sizes if month in fact.version.partitions]
    may_exist = expr(_HAS_BUSINESS_KEY) & buckets.within(months)
    keys = buckets.rows.select(BUSINESS_KEY, SALT_BUCKET_COLUMN).filter(may_exist)
    new_keys = materialize(
        _find_new_keys(
            keys, sum(buckets.sizes[month] for month in months), fact.read(months)
        )
    )
    flights = buckets.mark_candidates(new_keys, BUSINESS_KEY, "may_be_new").filter(
        col("may_be_new") | ~may_exist
    )
    flagged = buckets.mark(
        add_flight_keys(buckets.deal(flights)), new_keys, BUSINESS_KEY, "is_new"
    )
    return flagged.filter(col("is_new") | ~may_exist)


def _find_new_keys(keys: DataFrame, count: int, existing: DataFrame) -> DataFrame:
    """Return the `keys` (about `count` rows) missing from `existing`, prefiltered for small batches to reduce the shuffle."""
    existing_count = existing.count()
    key_hash = xxhash64(BUSINESS_KEY)
    if 2 * count < existing_count:
        keys = materialize(keys)
        existing = mark_candidates(
            existing, key_hash, keys.select(key_hash), "may_match"
        ).filter("may_match")
    return unseen_rows(
        keys, existing, BUSINESS_KEY, num_tasks_for_rows(max(count, existing_count))
    )


def _rewrite_months(
    fact: Table,
    changes: DataFrame,
    apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[DraftWrite]:
    """Write a draft of each month affected by the narrow `changes` (by `date_sk`), applying them to its stored rows.

    A month needs only its own changes, which are usually small enough to broadcast, so its rows are not shuffled.
    """
    changes = materialize(
        changes.withColumn("month", fact.partition).drop("date_sk").distinct()
    )
    months = [month for (month,) in changes.select("month").distinct().collect()]

    def rewrite_month(month: str) -> DraftWrite:
        return fact.draft(
            apply_changes(
                fact.read([month]), changes.filter(col("month") == month).drop("month")
            ),
            month,
        )

    month_batches = [
        months[start : start + _MAX_CONCURRENT_MONTHS]
        for start in range(0, len(months), _MAX_CONCURRENT_MONTHS)
    ]
    return [
        draft
        for month_batch in month_batches
        for draft in run_concurrently(fact.spark, rewrite_month, month_batch)
    ]


def _with_aircraft_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Update the aircraft key of fact rows by looking up their unmatched tail in the two-column table `keys`."""
    joined = narrow_join(
        rows, keys.toDF("unmatched_tail", "found_sk"), "unmatched_tail", "left"
    )
    rekeyed = joined.withColumn("aircraft_sk", coalesce("found_sk", "aircraft_sk"))
    still_unmatched = when(col("aircraft_sk") == unknown_key(), col("unmatched_tail"))
    return rekeyed.withColumn("unmatched_tail", still_unmatched).select(rows.columns)


def _find_conflicting_keys(flights: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the business key, `is_stored` and salt bucket of flights already stored or reported more than once."""
    reports = flights.select(BUSINESS_KEY, SALT_BUCKET_COLUMN).unionByName(
        existing.select(BUSINESS_KEY), allowMissingColumns=True
    )
    counts = reports.groupBy(BUSINESS_KEY).agg(
        F.count(BUSINESS_KEY).alias("reports"),
        bool_or(isnull(SALT_BUCKET_COLUMN)).alias("is_stored"),
        collect_set(SALT_BUCKET_COLUMN).alias("shares"),
    )
    return counts.filter("reports > 1").select(
        BUSINESS_KEY, "is_stored", explode("shares").alias(SALT_BUCKET_COLUMN)
    )


def _deduplicate_lookups(lookups: Lookups) -> Lookups:
    """Keep only the key that `_latest` would prefer for each duplicate member, so that lookups do not fan out."""

    def select_min_key(
        dimension: DataFrame, natural_key: str, surrogate_key: str
    ) -> DataFrame:
        return dimension.groupBy(natural_key).agg(
            F.min(coalesce(surrogate_key, unknown_key())).alias(surrogate_key)
        )

    airports, aircraft = lookups
    return Lookups(
        select_min_key(airports, "airport_code", "airport_sk"),
        select_min_key(aircraft, "tail_number", "aircraft_sk"),
    )


def _expand_duplicate_members(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Fan out fact rows built with `_deduplicate_lookups` as a join with the full dimensions would.

    A member's key is the hash of its code, so the key has exactly as many duplicates as the code.
    """
    airports = lookups.airports.select("airport_sk")
    aircraft = lookups.aircraft.select("aircraft_sk")
    for key, members in {
        "aircraft_sk": aircraft,
        "origin_airport_sk": airports,
        "dest_airport_sk": airports,
    }.items():
        rows = balanced_join(
            rows, members.toDF(key).filter(col(key) != unknown_key()), key, "left"
        )
    return rows


def _latest(reports: DataFrame) -> DataFrame:
    return deduplicate_by_key(reports, [BUSINESS_KEY], [desc("delivered_on")])
