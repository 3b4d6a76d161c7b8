"""Test how often fact loads scan the source and target tables, and that edge-case flights still load correctly."""

import re
from datetime import date

import pytest

from starmill.operators import shares
from starmill.plans.fact import loads
from starmill.plans.fact.rows import BUSINESS_KEY, fact_rows
from starmill.plans.star import Star
from tests.support.compare import collect_sorted_rows
from tests.support.sources import make_flight, write_sources

LATER_DELIVERY_DATE = date(2024, 9, 2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write sources with a duplicate airport, a duplicate aircraft and four reports with a null business key."""
    return write_sources(
        tmp_path_factory.mktemp("scans"),
        raw_flights=[
            make_flight(),
            make_flight(day=5, tail_number="N2"),
            make_flight(airline=None),
            make_flight(airline=None),
            make_flight(month=None, tail_number=None, destination_airport="HUB"),
            make_flight(
                origin_airport=None, tail_number="N3", delivered_on=LATER_DELIVERY_DATE
            ),
            make_flight(distance=7, tail_number="N2", delivered_on=LATER_DELIVERY_DATE),
            make_flight(day=6, tail_number=None, delivered_on=LATER_DELIVERY_DATE),
        ],
        raw_airports=[{"iata_code": "HUB"}, {"iata_code": "HUB"}],
        raw_registry=[{"n_number": "1"}, {"n_number": "1"}, {"n_number": "2"}],
    )


@pytest.fixture(scope="module")
def star(spark, folder):
    return Star.from_folder(spark, folder).pin("dim_aircraft")


@pytest.fixture
def scans(spark, configure, monkeypatch):
    """Record the location of each file scan in plans run by write, count or collect."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    locations = []
    dataframe_cls = type(spark.range(0))

    def record_scans(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            locations.extend(
                re.findall(r"FileScan .*?Location: (.*?), PartitionFilters", plan)
            )
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(record_scans(dataframe_cls.write.fget))
    )
    for action in ("count", "collect"):
        monkeypatch.setattr(
            dataframe_cls, action, record_scans(getattr(dataframe_cls, action))
        )
    return locations


def count_table_scans(table, scans):
    return sum(f"/{table}" in location for location in scans)


def test_upsert_scans_source_and_target_partition_three_times(star, warehouse, scans):
    fact = loads.open_fact(warehouse)
    quarantine = warehouse.table("quarantine.keyless")
    flights_df = star["stg_flights"]
    loads.upsert_latest(
        fact,
        quarantine,
        flights_df.filter(flights_df.delivered_on < LATER_DELIVERY_DATE),
        star.lookups,
    )
    (march_path,) = fact.folders()
    scans.clear()
    loads.upsert_latest(fact, quarantine, flights_df, star.lookups)
    assert (
        count_table_scans("raw_flights", scans),
        count_table_scans(march_path, scans),
    ) == (3, 3)
    assert collect_sorted_rows(fact.read(), "date_sk", "distance") == [
        (20240304, 7),
        (20240305, 400),
        (20240306, 400),
    ]


def test_upsert_quarantine_matches_null_key_rows_of_full_fact(
    star, warehouse, as_if_huge
):
    fact = loads.open_fact(warehouse)
    quarantine = warehouse.table("quarantine.keyless")
    flights_df = star["stg_flights"]
    for batch_df in (
        flights_df.filter("false"),
        flights_df.filter("airline_code IS NULL"),
        flights_df,
    ):
        loads.upsert_latest(fact, quarantine, batch_df, star.lookups)
    null_key_df = fact_rows(flights_df, *star.lookups).filter(f"{BUSINESS_KEY} IS NULL")
    assert quarantine.read().dtypes == fact.read().dtypes == null_key_df.dtypes
    assert collect_sorted_rows(quarantine.read()) == collect_sorted_rows(null_key_df)
    assert (quarantine.read().count(), fact.read().count()) == (13, 3)


def test_append_scans_late_reports_three_times_and_adds_only_new_or_null_keys(
    star, warehouse, scans
):
    fact = loads.open_fact(warehouse)
    flights_df = star["stg_flights"]
    earlier_df = flights_df.filter(flights_df.delivered_on < LATER_DELIVERY_DATE)
    loads.append_new_flights(fact, earlier_df.union(earlier_df), star.lookups)
    before_df = fact.read()
    scans.clear()
    loads.append_new_flights(fact, flights_df, star.lookups)
    assert count_table_scans("raw_flights", scans) == 3
    added_df = fact_rows(flights_df, *star.lookups).filter(
        f"{BUSINESS_KEY} IS NULL OR date_sk = 20240306"
    )
    assert collect_sorted_rows(fact.read()) == collect_sorted_rows(
        before_df.union(added_df)
    )


@pytest.mark.parametrize("hot_from, joins", [(2, 2), (100, 1)])
def test_hot_tail_numbers_are_not_recomputed_on_each_scan(
    star, warehouse, monkeypatch, hot_from, joins
):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(shares.joins, "ROWS_PER_SHARE", hot_from)
    bucketed_df = loads.bucket_flights(
        loads.open_fact(warehouse), star["stg_flights"]
    ).rows
    plan = bucketed_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" not in plan and plan.count("Join") == joins
    assert bucketed_df.dropna(subset=shares.SALT_BUCKET_COLUMN).count() == 8


def test_aircraft_dimension_scans_registry_once(spark, folder, scans):
    aircraft_df = Star.from_folder(spark, folder).pin("dim_aircraft")["dim_aircraft"]
    assert count_table_scans("raw_registry", scans) == 1
    assert collect_sorted_rows(aircraft_df, "tail_number") == [
        ("N1",),
        ("N1",),
        ("N2",),
        ("UNKNOWN",),
    ]
