"""End-to-end tests for the CLI commands."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from starmill.cli import main, discover_queries
from starmill.sources.layouts import FLIGHTS, CsvLayout
from tests.support.compare import collect_sorted_rows, to_tuples
from tests.support.sources import (
    make_arrow_table,
    make_flight,
    write_csv,
    write_delivery,
)


@pytest.fixture
def starmill(warehouse):
    return lambda *args: main(
        [*map(str, args), "--warehouse", warehouse.folder.location]
    )


@pytest.fixture
def answer(starmill, tmp_path):
    output_ids = count()

    def run_and_read_output(*args):
        output_path = tmp_path / f"answer {next(output_ids)}"
        assert starmill(*args, "--output", output_path) == 0
        return pq.read_table(output_path)

    return run_and_read_output


@pytest.fixture
def run(starmill, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "in",
        flights=[make_flight()],
        registry=[{"n_number": "1", "mfr": "Cessna Co"}],
    )
    (tmp_path / "in/airports/airports.csv").write_text(
        "CITY,IATA_CODE,AIRPORT,STATE,COUNTRY\nHubton,HUB,Hub,HS,USA\n"
    )
    (tmp_path / "airlines.csv").write_text("IATA_CODE,AIRLINE\nAA,Made-up Air\n")
    return lambda *options: starmill(
        "run",
        "--delivery",
        delivery_dir,
        "--airlines",
        tmp_path / "airlines.csv",
        *options,
    )


def test_warehouse_build_stream_query_and_refresh(
    starmill, run, answer, warehouse, tmp_path, capsys
):
    flights_by_mfr_sql = "SELECT manufacturer, count(*) AS n FROM fact_flights NATURAL JOIN dim_aircraft GROUP BY ALL"
    assert run() == 0
    assert capsys.readouterr().out.count("passed") == 11
    assert starmill("check") == 0
    routes = answer("query", "route_performance", "--source", warehouse.folder.location)
    assert to_tuples(routes.select(["origin_city", "dest_city", "flights"])) == [
        ("Hubton", "Unknown", 1)
    ]

    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("raw_flights", [make_flight(), make_flight(day=5)]),
        tmp_path / "landing/reports.parquet",
    )
    assert starmill("stream", "fact", "--landing", tmp_path / "landing") == 0
    assert to_tuples(answer("sql", flights_by_mfr_sql)) == [("CESSNA", 2)]
    assert starmill("check") == 1
    assert to_tuples(
        answer("sql", "SELECT column_name FROM check_results WHERE NOT passed")
    ) == [("date_sk",)]

    (tmp_path / "mapping.csv").write_text("MFR_RAW,MFR_CLEAN\nCESSNA CO,Curated\n")
    assert run("--mode", "replace", "--mapping", tmp_path / "mapping.csv") == 0
    assert to_tuples(answer("sql", flights_by_mfr_sql)) == [("Curated", 1)]


def test_stream_resolves_columns_by_header_name(starmill, warehouse, tmp_path):
    reversed_layout = CsvLayout(FLIGHTS.name, dict(reversed(FLIGHTS.fields.items())))
    write_csv(tmp_path / "landing/late.csv", reversed_layout, [make_flight()])
    assert starmill("stream", "ingest", "--landing", tmp_path / "landing") == 0
    assert collect_sorted_rows(
        warehouse.read("stg.stg_flights"), "file_name", "year", "distance"
    ) == [("late.csv", 2024, 400)]


def test_superseded_directories_are_listed_but_not_deleted(
    spark, starmill, warehouse, capsys
):
    superseded_df = warehouse.store("core.numbers", spark.range(1))
    warehouse.store("core.numbers", spark.range(2))
    assert starmill("superseded") == 0
    (location,) = capsys.readouterr().out.splitlines()
    assert collect_sorted_rows(spark.read.parquet(location)) == collect_sorted_rows(
        superseded_df
    )


def test_loaded_tables_can_be_exported(starmill, database, tmp_path):
    assert (
        starmill(
            "load",
            "--delivery",
            write_delivery(tmp_path / "in", airports=[{"iata_code": "HUB"}]),
        )
        == 0
    )
    assert starmill("export", "raw.raw_airports", "--database-url", database.url) == 0
    assert collect_sorted_rows(database.read("raw.raw_airports"), "iata_code") == [
        ("HUB",)
    ]


def test_archived_delivery_can_be_queried(answer, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "in", flights=[make_flight(), "", make_flight(distance="far")]
    )
    assert main(["archive", "--delivery", delivery_dir, "--source", str(tmp_path)]) == 0
    rejected = answer("query", "load_rejected_lines", "--source", tmp_path)
    assert to_tuples(rejected.select(["file_name", "line_no", "column_name"])) == [
        ("flights.csv", 4, "distance")
    ]


def test_every_query_is_listed_with_its_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [name for name, *_ in lines] == list(discover_queries())
    assert all(description for _, *description in lines)
