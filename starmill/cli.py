"""The command line: `python -m starmill <command>`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from starmill import plans
from starmill.operators.checks import format_failures
from starmill.plans.fact.loads import NullKeyPolicy
from starmill.plans.fact.rows import Lookups
from starmill.plans.load.export import export_tables, load_into_database
from starmill.plans.load.raw_tables import (
    account_for_lines,
    archive_delivery,
    layouts_from_headers,
    load_delivery,
)
from starmill.plans.manufacturers.mapping import open_mapping, store_mapping
from starmill.plans.runs.build import BuildMode, BuildPolicy, check_stored_star
from starmill.plans.runs.elt import run_elt
from starmill.session import build_session
from starmill.sources.catalog import register_views
from starmill.sources.csv_files import layout_in_files, read_seed
from starmill.sources.database import Database
from starmill.sources.layouts import FLIGHTS
from starmill.sources.tables import SEEDS
from starmill.sources.warehouse import Warehouse
from starmill.streaming import feeds, summaries
from starmill.streaming.runner import Streams, watch_lines, watch_reports

MAX_DISPLAY_ROWS = 50

_PATH_ARGUMENT_HELP = {
    "delivery": "folder with the CSV files in subfolders flights, airports, registry and aircraft_db",
    "airlines": "CSV file with the header IATA_CODE,AIRLINE",
    "warehouse": "folder of the stored tables",
    "source": "folder of the source tables, such as raw_flights.parquet, or a warehouse",
    "database-url": "JDBC URL of the outside database",
    "landing": "folder in which new files appear",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return options.command(options) or 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the `queries` module of each package in `starmill.plans`."""
    packages = [
        package.name
        for package in pkgutil.iter_modules(plans.__path__)
        if package.ispkg
    ]
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{package}.queries") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(options: argparse.Namespace) -> int:
    """Load a delivery, then build and check the star schema. Exits with 1 if the fact is held back."""
    warehouse = _warehouse(options)
    if options.mapping:
        store_mapping(
            open_mapping(warehouse),
            read_seed(warehouse.spark, options.mapping, SEEDS["mfr_aliases"]),
        )
    build = run_elt(
        options.delivery,
        warehouse,
        read_seed(warehouse.spark, options.airlines, SEEDS["airlines"]),
        layouts=layouts_from_headers(warehouse.spark, options.delivery),
        refresh_mapping=options.refresh_mapping,
        approximate_mapping=options.approximate_mapping,
        policy=BuildPolicy(
            options.mode, options.warn_only, options.on_null_key, options.ignore_case
        ),
    )
    _show(build.summary().orderBy("table_name"))
    return int(build.fact_held_back)


def _load(options: argparse.Namespace) -> None:
    """Load a delivery into the raw tables, and into an outside database if one is named."""
    warehouse = _warehouse(options)
    layouts = layouts_from_headers(warehouse.spark, options.delivery)
    if options.database_url:
        database = Database.from_settings(warehouse.spark, options.database_url)
        _show(
            load_into_database(options.delivery, warehouse, database, layouts=layouts)
        )
    else:
        load_delivery(options.delivery, warehouse, layouts)
        _show(account_for_lines(options.delivery, warehouse, layouts))


def _check(options: argparse.Namespace) -> int:
    """Check the stored star schema. Exits with 1 if any check fails."""
    results = check_stored_star(_warehouse(options))
    _show(results.orderBy("passed", "table_name", "check_name", "column_name"))
    return int(bool(format_failures(results)))


def _export(options: argparse.Namespace) -> None:
    """Replace tables of an outside database by the stored tables of the same names."""
    warehouse = _warehouse(options)
    _show(
        export_tables(
            warehouse,
            options.tables,
            Database.from_settings(warehouse.spark, options.database_url),
        )
    )


def _archive(options: argparse.Namespace) -> None:
    """Keep a delivery line by line among the source tables, where queries can inspect it."""
    archive_delivery(_session(options), options.delivery, options.source)


def _list(_: argparse.Namespace) -> None:
    """Name the queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run one query over the source tables."""
    query = discover_queries()[options.name]
    storage = (
        {"warehouse_dir": options.warehouse}
        if "warehouse_dir" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(_session(options), options.source, **storage), options)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement over the stored tables, named as in `fact_flights`."""
    warehouse = _warehouse(options)
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _stream(options: argparse.Namespace) -> None:
    """Take in new files: CSV files for the job `ingest`, Parquet files of raw reports for the others."""
    warehouse = _warehouse(options)
    streams = Streams(warehouse, options.every)
    watch = watch_lines if options.job == "ingest" else watch_reports
    rows = watch(warehouse.spark, options.landing, options.files_per_batch)
    match options.job:
        case "ingest":
            feeds.ingest_flight_files(
                rows,
                streams,
                layout_in_files(warehouse.spark, options.landing, FLIGHTS),
            )
        case "fact":
            lookups = Lookups(
                warehouse.read("core.dim_airport"), warehouse.read("core.dim_aircraft")
            )
            feeds.stream_to_fact(rows, lookups, streams)
        case "hourly":
            summaries.track_hourly_departures(rows, streams)
        case "quality":
            summaries.monitor_quality(rows, warehouse.read("core.dim_airport"), streams)
        case "aircraft":
            summaries.track_active_aircraft(rows, streams)
    streams.wait()


def _superseded(options: argparse.Namespace) -> None:
    """Name the folders that no table uses any more. Nothing is deleted."""
    for table in _warehouse(options).tables().values():
        for location in table.superseded_locations():
            print(location)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmill", description="Build and check a flight punctuality warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *locations: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for location in locations:
            own.add_argument(
                f"--{location}", required=True, help=_PATH_ARGUMENT_HELP[location]
            )
        return own

    run = add(_run, "delivery", "airlines", "warehouse")
    names = run.add_mutually_exclusive_group()
    names.add_argument(
        "--refresh-mapping", action="store_true", help="resolve manufacturer names anew"
    )
    names.add_argument(
        "--mapping",
        help="CSV file with the header MFR_RAW,MFR_CLEAN, to replace the stored mapping",
    )
    run.add_argument(
        "--approximate-mapping",
        action="store_true",
        help="miss a few similar names, to resolve millions",
    )
    run.add_argument(
        "--ignore-case",
        action="store_true",
        help="match codes regardless of case and trailing spaces",
    )
    run.add_argument(
        "--warn-only",
        action="store_true",
        help="load the fact even if its dimensions fail checks",
    )
    run.add_argument(
        "--mode",
        choices=get_args(BuildMode),
        default="append",
        help="append the new flights of a whole history; merge a delivery of only what is new; or replace the fact",
    )
    run.add_argument(
        "--on-null-key",
        choices=get_args(NullKeyPolicy),
        default="keep",
        help="for flights without a key",
    )
    add(_load, "delivery", "warehouse").add_argument(
        "--database-url", help=_PATH_ARGUMENT_HELP["database-url"]
    )
    add(_check, "warehouse")
    add(_export, "warehouse", "database-url").add_argument(
        "tables", nargs="+", help="such as core.fact_flights"
    )
    add(_archive, "delivery", "source")
    add(_list)
    query = add(_query, "source")
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command `list`",
    )
    query.add_argument(
        "--warehouse", help="where a query that stores tables keeps them"
    )
    sql = add(_sql, "warehouse")
    sql.add_argument("statement")
    for command in (query, sql):
        command.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    stream = add(_stream, "landing", "warehouse")
    stream.add_argument(
        "job", choices=["ingest", "fact", "hourly", "quality", "aircraft"]
    )
    stream.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '5 minutes'",
    )
    stream.add_argument("--files-per-batch", type=int)
    add(_superseded, "warehouse")
    return parser


def _session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_session(options), options.warehouse)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)
