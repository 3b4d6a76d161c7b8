"""Test that fact loads shuffle staged flights only once, even when the dimensions are too large to broadcast."""

import re
from datetime import date

import pytest

from starmill.operators.shares import SaltBuckets
from starmill.plans.fact import loads, queries
from starmill.plans.staging.aircraft import stage_registry
from starmill.plans.staging.flights import stage_flights
from starmill.plans.star import Star
from tests.support.compare import collect_sorted_rows
from tests.support.sources import make_flight, make_source_df, write_sources


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    later_delivery_date = date(2024, 9, 2)
    return write_sources(
        tmp_path_factory.mktemp("shuffles"),
        raw_flights=[
            make_flight(),
            make_flight(day=5, tail_number="N2"),
            make_flight(distance=7, delivered_on=later_delivery_date),
            make_flight(day=6, delivered_on=later_delivery_date),
        ],
        raw_airports=[{"iata_code": "HUB"}],
        raw_registry=[{"n_number": "1"}],
    )


@pytest.fixture
def moves(spark, configure, monkeypatch):
    """Record each shuffle of full flight rows in a write plan as 'staged' or 'fact', based on its columns."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    shuffles = []
    original_write = type(spark.range(0)).write.fget

    def record_shuffles_and_write(df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for columns in re.findall(r"\) Exchange\nInput .*", plan):
            if "taxi_out" in columns:
                shuffles.append("fact" if "airline_sk" in columns else "staged")
        return original_write(df)

    monkeypatch.setattr(
        type(spark.range(0)), "write", property(record_shuffles_and_write)
    )
    return shuffles


def test_full_load_shuffles_flights_once(spark, folder, moves):
    assert queries.fact_flights(spark, folder).count() == 4
    assert moves == ["staged"]


def test_upsert_ranks_only_reports_with_duplicate_keys(spark, folder, monkeypatch):
    ranked_counts, original_latest = [], loads._latest
    monkeypatch.setattr(
        loads,
        "_latest",
        lambda df: ranked_counts.append(df.count()) or original_latest(df),
    )
    stored_df = queries.fact_upsert_latest(
        spark, folder, loads=[(None, "2024-09-01"), ("2024-09-01", None)]
    )
    assert collect_sorted_rows(stored_df, "date_sk", "distance") == [
        (20240304, 7),
        (20240305, 400),
        (20240306, 400),
    ]
    assert ranked_counts == [0, 2]


def test_quarantine_flags_violations_without_extra_shuffle(spark, folder, moves):
    assert (
        queries.fact_quarantine(spark, folder)
        .filter("faults LIKE '%repeated_key'")
        .count()
        == 2
    )
    assert moves == ["staged"]


def test_history_reload_does_not_shuffle_fully_loaded_months(
    spark, folder, warehouse, monkeypatch
):
    fact = loads.open_fact(warehouse)
    lookups = Star.from_folder(spark, folder).pin("dim_aircraft").lookups
    history_df = stage_flights(
        make_source_df(
            spark,
            "raw_flights",
            [make_flight(month=1), make_flight(), make_flight(day=5)],
        )
    )
    loads.append_new_flights(fact, history_df.filter("day = 4"), lookups)
    shuffled_dfs = []
    original_repartition = SaltBuckets.deal
    monkeypatch.setattr(
        SaltBuckets,
        "deal",
        lambda self, df: shuffled_dfs.append(df) or original_repartition(self, df),
    )
    loads.append_new_flights(fact, history_df, lookups)
    assert [
        collect_sorted_rows(df, "month")
        for df in shuffled_dfs
        if "taxi_out" in df.columns
    ] == [[(3,), (3,)]]
    assert collect_sorted_rows(fact.read(), "date_sk") == [
        (20240104,),
        (20240304,),
        (20240305,),
    ]


def test_late_report_does_not_shuffle_stored_flights_or_keys_of_new_months(
    spark, folder, warehouse, monkeypatch
):
    fact = loads.open_fact(warehouse)
    lookups = Star.from_folder(spark, folder).pin("dim_aircraft").lookups
    stored_flights, april_flights = (
        [make_flight(month=month, flight_number=str(number)) for number in range(200)]
        for month in (3, 4)
    )
    loads.append_new_flights(
        fact,
        stage_flights(make_source_df(spark, "raw_flights", stored_flights)),
        lookups,
    )
    shuffled_dfs = []
    original_repartition = SaltBuckets.deal
    anti_join_inputs = []
    original_unseen_rows = loads.unseen_rows
    monkeypatch.setattr(
        SaltBuckets,
        "deal",
        lambda self, df: shuffled_dfs.append(df) or original_repartition(self, df),
    )
    monkeypatch.setattr(
        loads,
        "unseen_rows",
        lambda *args: anti_join_inputs.extend(args[:2]) or original_unseen_rows(*args),
    )

    incoming_flights = [
        *stored_flights[:50],
        make_flight(day=9),
        make_flight(airline=None),
        *april_flights,
    ]
    loads.append_new_flights(
        fact,
        stage_flights(make_source_df(spark, "raw_flights", incoming_flights)),
        lookups,
    )

    assert collect_sorted_rows(fact.read().groupBy("date_sk").count()) == [
        (20240304, 201),
        (20240309, 1),
        (20240404, 200),
    ]
    assert [keys_df.count() for keys_df in anti_join_inputs] == [51, 50]
    (shuffled_flights_df,) = [df for df in shuffled_dfs if "taxi_out" in df.columns]
    assert shuffled_flights_df.filter("month = 3").count() < 8


def test_fact_is_written_with_zstd_compression(spark, folder):
    (file,) = queries.fact_flights(spark, folder).inputFiles()
    assert file.endswith(".zstd.parquet")


def test_each_append_shuffles_flights_once(spark, folder, moves):
    stored_df = queries.fact_incremental_append(
        spark, folder, loads=[(None, "2024-09-01"), (None, None)]
    )
    assert collect_sorted_rows(stored_df, "date_sk", "run_no") == [
        (20240304, 1),
        (20240305, 1),
        (20240306, 2),
    ]
    assert moves == ["staged", "staged"]


def test_rekeying_does_not_shuffle_stored_rows(spark, folder, warehouse, moves):
    star = Star.from_folder(spark, folder)
    star.store("dim_aircraft", warehouse)
    fact = loads.overwrite_flights(
        loads.open_fact(warehouse), star["stg_flights"], star.lookups
    )
    registry_df = stage_registry(
        make_source_df(spark, "raw_registry", [{"n_number": "2"}]), star["mfr_aliases"]
    )
    loads.rekey_late_aircraft(
        fact, warehouse.table("core.dim_aircraft"), registry_df, star["stg_aircraft_db"]
    )
    assert collect_sorted_rows(fact.read(), "unmatched_tail") == [(None,)] * 4
    assert moves == ["staged"]


def test_append_first_deliveries_shuffles_flights_once(spark, folder, warehouse, moves):
    star = Star.from_folder(spark, folder).pin("dim_aircraft")
    fact = loads.open_fact(warehouse)
    loads.append_first_deliveries(fact, star["stg_flights"], star.lookups)
    assert collect_sorted_rows(fact.read(), "distance") == [(400,)] * 3
    assert moves == ["staged"]


def test_backfill_shuffles_affected_months_once(spark, folder, moves):
    assert collect_sorted_rows(
        queries.fact_month_backfill(spark, folder), "rows_before", "rows_after"
    ) == [(2, 4)]
    assert moves == ["staged", "staged"]
