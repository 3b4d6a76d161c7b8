"""Streaming job tests. Streams restart after every delivery, so the tests also cover checkpoint recovery."""

import os
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmill.plans.fact.rows import Lookups
from starmill.sources.layouts import FLIGHTS
from starmill.sources.literals import create_literal_df
from starmill.sources.warehouse import Table
from starmill.streaming import feeds, summaries
from starmill.streaming.runner import Streams, watch_lines, watch_reports
from tests.support.compare import collect_sorted_rows
from tests.support.sources import make_arrow_table, make_flight, write_csv


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write the reports, if any, to the landing directory and run the job until all available input is processed."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def run(job, *reports):
        if reports:
            pq.write_table(
                make_arrow_table("raw_flights", reports),
                landing_dir / f"{next(file_ids)}.parquet",
            )
        runner = Streams(warehouse)
        job(watch_reports(spark, str(landing_dir)), runner)
        runner.wait()

    return run


@pytest.fixture
def stop_after(monkeypatch):
    """Patch a Table method so its next call completes and then raises, before the stream commits its checkpoint."""

    def inject_failure(method_name):
        original = getattr(Table, method_name)

        def call_then_fail(*args):
            monkeypatch.setattr(Table, method_name, original)
            original(*args)
            raise RuntimeError("stopped")

        monkeypatch.setattr(Table, method_name, call_then_fail)
        return pytest.raises(StreamingQueryException, match="stopped")

    return inject_failure


@pytest.fixture
def airports(spark):
    return create_literal_df(
        spark, [("HUB", "1"), ("BBB", "2")], "airport_code string, airport_sk string"
    )


def on(day, delivery_day, **overrides):
    return make_flight(day=day, delivered_on=date(2024, 3, delivery_day), **overrides)


def test_failure_between_quarantine_and_staging_does_not_duplicate_lines(
    spark, warehouse, tmp_path, stop_after
):
    def ingest():
        runner = Streams(warehouse)
        feeds.ingest_flight_files(
            watch_lines(spark, str(tmp_path / "in"), files_per_batch=1), runner
        )
        runner.wait()

    write_csv(
        tmp_path / "in/a.csv",
        FLIGHTS,
        [make_flight(tail_number=" 7"), make_flight(tail_number=" 7"), "cut,off"],
    )
    write_csv(tmp_path / "in/b.csv", FLIGHTS, [make_flight(), make_flight(year="soon")])
    with stop_after("append"):
        ingest()
    ingest()
    staged = collect_sorted_rows(
        warehouse.read(feeds.STAGED_FLIGHTS), "file_name", "tail_number"
    )
    assert staged == [("a.csv", "N7"), ("a.csv", "N7"), ("b.csv", "N1")]
    rejected = collect_sorted_rows(
        warehouse.read(feeds.REJECTED_LINES), "file_name", "reason"
    )
    assert rejected == [("a.csv", "bad_shape"), ("b.csv", "bad_number")]


def test_fact_keeps_first_deliveries_across_restart(
    spark, warehouse, deliver, stop_after, airports, as_if_huge
):
    lookups = Lookups(
        airports, create_literal_df(spark, [], "tail_number string, aircraft_sk string")
    )

    def job(reports_df, runner):
        feeds.stream_to_fact(reports_df, lookups, runner)

    with stop_after("append"):
        deliver(job, on(20, 21, distance=1), on(20, 21, distance=2, airline=None))
    same_delivery_report = on(20, 21, distance=3)
    correction = on(20, 30, distance=4)
    late_first_report = on(1, 30, distance=5)
    deliver(
        job,
        same_delivery_report,
        correction,
        late_first_report,
        on(20, 30, distance=6, airline=None),
    )
    assert collect_sorted_rows(warehouse.read("core.fact_flights"), "distance") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]


def test_hourly_departures_accept_reports_up_to_a_week_late(warehouse, deliver):
    job = summaries.track_hourly_departures
    deliver(
        job,
        on(1, 2, scheduled_departure=5.0, departure_delay=20.0),
        on(8, 8, scheduled_departure=2359.0, cancelled=1),
    )
    deliver(
        job,
        on(1, 8, scheduled_departure=0.0),
        on(1, 9, scheduled_departure=0.0),
        on(9, 9, scheduled_departure=2400.0),
    )
    assert collect_sorted_rows(warehouse.read(summaries.HOURLY_DEPARTURES)) == [
        ("HUB", date(2024, 3, 1), 0, 2, 0, 1, 21),
        ("HUB", date(2024, 3, 8), 23, 1, 1, 0, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(summaries.OVERDUE_REPORTS), "day", "delivered_on"
    ) == [(1, date(2024, 3, 9))]


def test_out_of_order_delivery_is_counted_once_across_restart(
    warehouse, deliver, stop_after
):
    job = summaries.track_hourly_departures
    on_time_report = make_flight(month=1, delivered_on=date(2024, 1, 5))
    deliver(job, on_time_report, make_flight(month=9, delivered_on=date(2024, 9, 5)))
    september_dirs = warehouse.table(summaries.HOURLY_DEPARTURES).folders(
        ["2024-09-01"]
    )
    with stop_after("replace_partitions"):
        deliver(
            job, on_time_report, make_flight(month=1, delivered_on=date(2024, 1, 25))
        )
    deliver(job)
    hourly_table = warehouse.table(summaries.HOURLY_DEPARTURES)
    assert collect_sorted_rows(hourly_table.read(), "flight_date", "flights") == [
        (date(2024, 1, 4), 2),
        (date(2024, 9, 4), 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(summaries.OVERDUE_REPORTS), "delivered_on"
    ) == [(date(2024, 1, 25),)]
    assert hourly_table.folders(["2024-09-01"]) == september_dirs != []


def test_fault_counts_accumulate_across_batches_and_restart(
    warehouse, deliver, stop_after, airports
):
    def job(reports_df, runner):
        summaries.monitor_quality(reports_df, airports.union(airports), runner)

    with stop_after("replace_partitions"):
        deliver(job, on(1, 2), on(1, 2, distance=0, origin_airport=None))
    deliver(job, on(1, 2, arrival_delay=30.0), on(1, 3, weather_delay=1.0))
    assert collect_sorted_rows(warehouse.read(summaries.DELIVERY_FAULTS)) == [
        (date(2024, 3, 2), 3, 1, 1, 1, 0, 1, 2),
        (date(2024, 3, 3), 1, 0, 0, 0, 1, 0, 1),
    ]


def test_processing_time_trigger_ingests_new_files_regardless_of_mtime(
    spark, warehouse, tmp_path
):
    write_csv(tmp_path / "in/a.csv", FLIGHTS, [make_flight()])
    write_csv(tmp_path / "b.csv", FLIGHTS, [make_flight()])
    os.utime(tmp_path / "b.csv", (0, 0))
    runner = Streams(warehouse, every="100 milliseconds")
    feeds.ingest_flight_files(watch_lines(spark, str(tmp_path / "in")), runner)
    (query,) = runner.running
    query.processAllAvailable()
    (tmp_path / "b.csv").rename(tmp_path / "in/b.csv")
    # The first call may return after a trigger that listed the directory just before the file arrived.
    query.processAllAvailable()
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(warehouse.read(feeds.STAGED_FLIGHTS), "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_late_report_of_older_flight_does_not_overwrite_latest_flight(
    warehouse, deliver
):
    deliver(
        summaries.track_active_aircraft,
        on(9, 10, destination_airport="NEW"),
        on(9, 10, tail_number="N2"),
    )
    deliver(
        summaries.track_active_aircraft,
        on(1, 20, destination_airport="OLD"),
        on(19, 20, cancelled=1),
    )
    assert collect_sorted_rows(
        warehouse.read(summaries.ACTIVE_AIRCRAFT).drop("last_flight_key")
    ) == [
        ("N1", 2, date(2024, 3, 1), date(2024, 3, 9), "NEW"),
        ("N2", 1, date(2024, 3, 9), date(2024, 3, 9), "BBB"),
    ]
