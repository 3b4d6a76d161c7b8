"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from starmill.operators.checks import run_checks
from starmill.plans.audits.queries import airport_code_recovery, dim_members_lost
from starmill.plans.fact.rows import FACT
from starmill.plans.quality.queries import dq_report
from starmill.plans.quality.suite import get_checks_for_tables
from starmill.plans.reports.queries import airport_rolling_delay
from starmill.plans.star import Star
from tests.support.compare import collect_sorted_rows
from tests.support.sources import make_flight, write_sources

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def star(spark, sample_dir):
    return Star.from_folder(spark, sample_dir).pin("dim_aircraft")


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def physical_plan(df, mode="formatted"):
        df.select("*").explain(mode)
        return capsys.readouterr().out

    return physical_plan


def test_fact_is_built_without_a_shuffle(star, explain):
    plan = explain(star[FACT])
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_reports_prune_unused_columns(spark, sample_dir, explain):
    (schema,) = re.findall(
        r"ReadSchema: (.*)", explain(airport_rolling_delay(spark, sample_dir))
    )
    expected = {
        "year",
        "month",
        "day",
        "origin_airport",
        "departure_delay",
        "cancelled",
    }
    assert set(re.findall(r"(\w+):", schema)) == expected


def test_delivery_filter_is_pushed_down(star, explain):
    plan = explain(star[FACT].filter("delivered_on >= '2024-09-01'"))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(delivered_on", plan)


def test_latest_records_are_selected_before_the_shuffle(star, explain):
    assert re.search(
        r"WindowGroupLimit .*, Partial", explain(star["stg_aircraft_db"], "simple")
    )


def test_fact_checks_use_a_single_scan_and_no_join(spark, sample_dir, explain):
    pinned_star = (
        Star.from_folder(spark, sample_dir).pin("dim_aircraft", "dim_airline").pin(FACT)
    )
    plan = explain(run_checks(pinned_star, get_checks_for_tables(FACT)))
    assert len(re.findall(r"ReadSchema: .*flight_business_key", plan)) == 1
    assert "Join" not in plan


@pytest.mark.parametrize("query", [dq_report, dim_members_lost])
def test_dimensions_and_fact_scan_flights_twice_in_total(
    spark, sample_dir, monkeypatch, query
):
    def count_flight_scans(df):
        return (
            df._jdf.queryExecution().optimizedPlan().toString().count("Relation [year#")
        )

    written_dfs = []
    get_writer = type(spark.range(0)).write.fget
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    result_df = query(spark, sample_dir)
    assert (
        sum(
            count_flight_scans(df)
            for df in [*written_dfs, result_df]
            if "raw_flights" in str(df.inputFiles())
        )
        == 2
    )


def test_service_count_partitions_scale_with_flight_count(
    spark, tmp_path, explain, monkeypatch
):
    monkeypatch.setattr("starmill.plans.audits.repairs.FLIGHTS_PER_TASK", 1)
    plan = explain(
        airport_code_recovery(
            spark, write_sources(tmp_path, raw_flights=[make_flight()] * 999)
        ),
        "simple",
    )
    assert re.findall(r"Exchange hashpartitioning\(airline_code.*, (\d+)\)", plan) == [
        "999",
        "999",
    ]


def test_null_flight_numbers_are_excluded_from_code_recovery_votes(spark, tmp_path):
    reports = [
        make_flight(flight_number=None),
        make_flight(flight_number=None, origin_airport="12345"),
    ]
    source_dir = write_sources(
        tmp_path,
        raw_flights=reports,
        raw_airports=[{"iata_code": "HUB"}, {"iata_code": "BBB"}],
    )
    assert collect_sorted_rows(
        airport_code_recovery(spark, source_dir), "code", "likely_code", "votes"
    ) == [("12345", None, 0)]
