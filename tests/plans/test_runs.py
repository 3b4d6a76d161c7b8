"""End-to-end ELT tests from CSV files: results, skipping the fact load on failed checks, and restarts."""

import pytest

from starmill.plans.fact.loads import open_fact
from starmill.plans.reports.queries import airline_monthly_punctuality
from starmill.plans.runs.elt import count_stored_rows, run_elt
from starmill.sources.warehouse import Table
from tests.support.compare import collect_sorted_rows
from tests.support.sources import make_flight, make_source_df, write_delivery

FLIGHTS = [
    make_flight(),
    make_flight(flight_number="2", tail_number="2"),
    make_flight(flight_number="3", tail_number="N3"),
    make_flight(airline=None, tail_number="N9"),
]
REGISTRY = [
    {"n_number": "1", "mfr": "The Boeing Company"},
    {"n_number": "2", "mfr": "ZORVAK AERO WORKS INC"},
    {"n_number": "3", "mfr": "LLC"},
]
DATABASE = [{"registration": "N-4", "manufacturername": "Works Aero Zorvak"}]


@pytest.fixture
def airlines(spark):
    return make_source_df(
        spark, "airlines", [{"iata_code": "AA", "airline": "Made-up Air"}]
    )


def test_interrupted_run_completes_on_rerun(warehouse, airlines, tmp_path, monkeypatch):
    delivery_dir = write_delivery(
        tmp_path / "delivery",
        flights=[*FLIGHTS, "cut,off"],
        registry=REGISTRY,
        aircraft_db=DATABASE,
    )

    def interrupt_before_commit(table, df, _):
        table.draft(df)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", interrupt_before_commit)
        run_elt(delivery_dir, warehouse, airlines)
    assert (
        warehouse.table("core.dim_aircraft").exists
        and not warehouse.table("core.fact_flights").exists
    )

    build = run_elt(delivery_dir, warehouse, airlines)
    expected_manufacturers = [
        ("1", "BOEING"),
        ("1", "Unknown"),
        ("2", "WORKS AERO ZORVAK"),
        ("3", "LLC"),
    ]
    assert (
        collect_sorted_rows(
            build.flights_with_manufacturer(), "flight_number", "manufacturer"
        )
        == expected_manufacturers
    )
    assert collect_sorted_rows(
        warehouse.read("quarantine.raw_flights"), "file_name", "line"
    ) == [("flights.csv", "cut,off")]
    failed_checks = collect_sorted_rows(
        build.check_results.filter("NOT passed"), "check_name", "column_name"
    )
    assert failed_checks == [("not_null", "flight_business_key")]
    assert warehouse.read("audit.check_results").count() == 40

    counts_after_restart = dict(count_stored_rows(warehouse).collect())
    run_elt(delivery_dir, warehouse, airlines)
    assert dict(count_stored_rows(warehouse).collect()) == counts_after_restart | {
        "fact_flights": len(FLIGHTS) + 1
    }
    assert warehouse.table("seed.mfr_mapping").version.number == 1


def test_duplicate_aircraft_blocks_fact_load(warehouse, airlines, tmp_path):
    build = run_elt(
        write_delivery(
            tmp_path / "delivery", flights=FLIGHTS, registry=REGISTRY[:1] * 2
        ),
        warehouse,
        airlines,
    )
    assert build.fact_held_back and not warehouse.table("core.fact_flights").exists
    assert build.flights_with_manufacturer().isEmpty()
    outcomes = collect_sorted_rows(
        build.summary().filter("status != 'passed'"),
        "table_name",
        "status",
        "row_count",
    )
    assert outcomes == [
        ("dim_aircraft", "failed", 3),
        ("fact_flights", "skipped", None),
    ]
