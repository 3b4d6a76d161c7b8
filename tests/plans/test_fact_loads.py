"""Test fact load guarantees for reruns, out-of-order deliveries and failures."""

from datetime import date

import pytest

from starmill.operators.checks import ChecksFailed
from starmill.plans.fact import loads, queries
from starmill.plans.fact.rows import FACT_COLUMNS
from starmill.plans.staging.aircraft import stage_registry
from starmill.plans.staging.flights import stage_flights
from starmill.plans.star import Star
from tests.support.compare import (
    assert_same_table,
    run_sql_definition,
    collect_sorted_rows,
)
from tests.support.sources import make_flight, make_source_df, write_sources


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = write_sources(
        tmp_path_factory.mktemp("star"),
        raw_flights=[make_flight()],
        raw_airports=[{"iata_code": "HUB"}],
        raw_registry=[{"n_number": "1"}],
    )
    return Star.from_folder(spark, folder).pin("dim_airport", "dim_aircraft")


@pytest.fixture
def staged(spark):
    return lambda *reports: stage_flights(make_source_df(spark, "raw_flights", reports))


@pytest.fixture
def fact(warehouse):
    return loads.open_fact(warehouse)


def test_repeated_append_adds_only_null_key_rows_and_preserves_existing_rows(
    fact, staged, star
):
    loads.append_new_flights(
        fact,
        staged(make_flight(), make_flight(), make_flight(airline=None)),
        star.lookups,
    )
    paths_before = fact.folders()
    loads.append_new_flights(
        fact, staged(make_flight(distance=999), make_flight(airline=None)), star.lookups
    )
    null_key_row = (None, 400)
    keyed_row = ("20240304_0900_AA_1_HUB_BBB", 400)
    assert collect_sorted_rows(fact.read(), "flight_business_key", "distance") == [
        null_key_row,
        null_key_row,
        keyed_row,
        keyed_row,
    ]
    assert set(paths_before) < set(fact.folders())


def test_null_key_policy_keeps_drops_or_fails(staged):
    flights_df = staged(make_flight(), make_flight(day=None))
    assert collect_sorted_rows(
        loads.apply_null_key_policy(flights_df, "keep"), "day"
    ) == [(None,), (4,)]
    assert collect_sorted_rows(
        loads.apply_null_key_policy(flights_df, "drop"), "day"
    ) == [(4,)]
    with pytest.raises(ChecksFailed, match="not_null"):
        loads.apply_null_key_policy(flights_df, "fail")


def test_older_report_never_replaces_a_newer_one(fact, staged, star, warehouse):
    quarantine = warehouse.table("quarantine.keyless_flights")
    older_df = staged(make_flight(distance=1), make_flight(flight_number=None))
    for flights_df in (
        older_df,
        staged(make_flight(distance=2, delivered_on=date(2024, 6, 1))),
        older_df,
    ):
        loads.upsert_latest(fact, quarantine, flights_df, star.lookups)
    assert collect_sorted_rows(fact.read(), "distance") == [(2,)]
    assert collect_sorted_rows(quarantine.read(), "flight_number") == [(None,)]


def test_upsert_ranks_only_incoming_keys_and_rewrites_only_changed_months(
    fact, staged, star, warehouse, monkeypatch
):
    quarantine = warehouse.table("quarantine.keyless_flights")
    ranked_counts = []
    original_latest = loads._latest
    stored_flights = [
        make_flight(month=month, day=day) for month in (1, 2) for day in range(1, 21)
    ]
    loads.upsert_latest(fact, quarantine, staged(*stored_flights), star.lookups)
    january_paths = fact.folders(["202401"])
    february_paths = fact.folders(["202402"])
    monkeypatch.setattr(
        loads,
        "_latest",
        lambda df: ranked_counts.append(df.count()) or original_latest(df),
    )
    duplicate = make_flight(month=1)
    correction = make_flight(month=2, distance=7, delivered_on=date(2024, 6, 1))
    loads.upsert_latest(fact, quarantine, staged(duplicate, correction), star.lookups)
    assert ranked_counts == [4]
    assert (
        fact.folders(["202401"]) == january_paths
        and fact.folders(["202402"]) != february_paths
    )
    assert collect_sorted_rows(fact.read().groupBy("distance").count()) == [
        (7, 1),
        (400, 39),
    ]


def test_backfill_rewrites_only_affected_partitions(fact, staged, star):
    stored_flights = [make_flight(month=1), make_flight(month=2)]
    incoming_flights = [make_flight(month=2, day=9), make_flight(month=None)]
    loads.append_new_flights(fact, staged(*stored_flights), star.lookups)
    january_paths = fact.folders(["202401"])
    february_paths = fact.folders(["202402"])
    rebuilt_months = loads.backfill_months(
        fact,
        staged(*incoming_flights),
        staged(*stored_flights, *incoming_flights),
        star.lookups,
    )
    assert sorted(rebuilt_months) == ["202402", "none"]
    assert (
        fact.folders(["202401"]) == january_paths
        and fact.folders(["202402"]) != february_paths
    )
    assert collect_sorted_rows(fact.read(), "date_sk") == [
        (None,),
        (20240104,),
        (20240204,),
        (20240209,),
    ]


def test_write_limits_files_for_mixed_splits_and_partitions_for_invalid_years(
    spark, fact
):
    valid_dates_df = spark.range(0, 24_000, 1, 40).selectExpr(
        "int(20240101 + id % 12 * 100) AS date_sk"
    )
    invalid_dates_df = spark.range(3000, 13_000, 1, 4).selectExpr(
        "int(id * 10000 + 101) AS date_sk"
    )
    stored_df = fact.replace(valid_dates_df.union(invalid_dates_df)).read()
    assert len(stored_df.inputFiles()) == len(fact.folders()) == 12 + 8
    assert stored_df.count() == 34_000


def test_large_partition_is_written_by_multiple_tasks(spark, fact, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    stored_df = fact.replace(
        spark.range(0, 200_000, 1, 8).selectExpr(
            "20240101 AS date_sk", "xxhash64(id) AS key"
        )
    ).read()
    assert len(stored_df.inputFiles()) == 8


def test_rekeying_updates_only_aircraft_key_and_is_idempotent(
    spark, fact, staged, star, warehouse
):
    flights_df = staged(
        make_flight(month=1),
        make_flight(tail_number="N2"),
        make_flight(tail_number="N3"),
        make_flight(tail_number=None),
    )
    loads.append_new_flights(fact, flights_df, star.lookups)
    dimension = warehouse.table("core.dim_aircraft").replace(star["dim_aircraft"])
    rows_before = collect_sorted_rows(fact.read().drop("aircraft_sk", "unmatched_tail"))
    january_paths = fact.folders(["202401"])
    entries = [
        {"n_number": "2", "model": "A"},
        {"n_number": "2", "model": "B"},
        {"n_number": "9"},
    ]
    registry_df = stage_registry(
        make_source_df(spark, "raw_registry", entries), star["mfr_aliases"]
    )

    changes = [
        collect_sorted_rows(
            loads.rekey_late_aircraft(
                fact, dimension, registry_df, star["stg_aircraft_db"]
            ),
            "tail_number",
        )
        for _ in range(2)
    ]

    assert changes == [[("N2",)], []]
    assert (
        collect_sorted_rows(fact.read().drop("aircraft_sk", "unmatched_tail"))
        == rows_before
    )
    tail_numbers = collect_sorted_rows(
        fact.read().join(dimension.read(), "aircraft_sk"), "tail_number"
    )
    assert tail_numbers == [("N1",), ("N2",), ("UNKNOWN",), ("UNKNOWN",)]
    assert fact.folders(["202401"]) == january_paths


def test_union_of_published_and_quarantined_rows_matches_full_fact(
    spark, awkward_dir, warehouse
):
    queries.fact_quarantine(spark, awkward_dir, warehouse.folder.location)
    published_df, quarantined_df = (
        warehouse.read(f"{namespace}.fact_flights").select(*FACT_COLUMNS)
        for namespace in ("core", "quarantine")
    )
    assert_same_table(
        published_df.union(quarantined_df).toArrow(),
        run_sql_definition("fact_flights", awkward_dir),
    )
