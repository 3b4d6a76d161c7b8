"""Star schema table definitions and their dependencies."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.dimensions.aircraft import aircraft_dimension
from starmill.plans.dimensions.calendar import (
    date_dimension,
    impossible_dates,
    time_dimension,
)
from starmill.plans.dimensions.codes import (
    airline_dimension,
    airport_dimension,
    cancellation_reason_dimension,
)
from starmill.plans.dimensions.flown import (
    DIMENSION_SOURCE_COLUMNS,
    count_dimension_values,
    get_dimension_values,
)
from starmill.plans.fact.rows import FACT, Lookups, fact_rows
from starmill.plans.staging.aircraft import stage_aircraft_db, stage_registry
from starmill.plans.staging.flights import stage_airports, stage_flights
from starmill.plans.staging.folding import normalize_codes
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize
from starmill.sources.tables import SEEDS, read_source
from starmill.sources.warehouse import Warehouse


class Model(NamedTuple):
    """Definition of a derived table: its warehouse layer, build function and input tables."""

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


MODELS = {
    "stg_flights": Model("stg", stage_flights, ("raw_flights",)),
    "stg_airports": Model("stg", stage_airports, ("raw_airports",)),
    "stg_registry": Model("stg", stage_registry, ("raw_registry", "mfr_aliases")),
    "stg_aircraft_db": Model(
        "stg", stage_aircraft_db, ("raw_aircraft_db", "mfr_aliases")
    ),
    "dim_aircraft": Model(
        "core", aircraft_dimension, ("stg_registry", "stg_aircraft_db", "stg_flights")
    ),
    "dim_airline": Model("core", airline_dimension, ("airlines", "stg_flights")),
    "dim_airport": Model("core", airport_dimension, ("stg_airports",)),
    "dim_cancellation_reason": Model(
        "core", cancellation_reason_dimension, ("stg_flights",)
    ),
    "dim_date": Model("core", date_dimension, ("stg_flights",)),
    "dim_time": Model("core", time_dimension, ("stg_flights",)),
    "fact_flights": Model(
        "core", fact_rows, ("stg_flights", "dim_airport", "dim_aircraft")
    ),
    "impossible_dates": Model("audit", impossible_dates, ("stg_flights",)),
}
STAGING = tuple(name for name in MODELS if name.startswith("stg_"))
DIMENSIONS = tuple(name for name in MODELS if name.startswith("dim_"))
STAR_TABLES = (*STAGING, *DIMENSIONS, FACT)


def get_qualified_name(name: str) -> str:
    """Return the namespace-qualified warehouse name of a seed or derived table."""
    return f"{'seed' if name in SEEDS else MODELS[name].layer}.{name}"


class Star(dict[str, DataFrame]):
    """Source and derived DataFrames keyed by table name, created lazily on first access.

    A derived table is a query over its inputs until `store` or `pin` materializes it. Downstream tables
    derived after that read the materialized data. Set `ignore_case` before deriving any table to match
    codes regardless of case and trailing spaces; source tables are left unchanged.
    """

    def __init__(
        self, spark: SparkSession, read_source_table: Callable[[str], DataFrame]
    ):
        super().__init__()
        self.spark = spark
        self.ignore_case = False
        self._read_source_table = read_source_table
        self._stand_ins: dict[str, dict[str, DataFrame]] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Star":
        return cls(spark, partial(read_source, spark, source_dir))

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(
            name, self.derive(name) if name in MODELS else self._read_source_table(name)
        )

    @property
    def lookups(self) -> Lookups:
        return Lookups(self["dim_airport"], self["dim_aircraft"])

    def derive(self, name: str, **overrides: DataFrame) -> DataFrame:
        """Rebuild a table's DataFrame, with `overrides` replacing its direct inputs by name."""
        model, overrides = MODELS[name], self._stand_ins.get(name, {}) | overrides
        inputs = {
            table: overrides[table] if table in overrides else self[table]
            for table in model.inputs
        }
        inputs |= {
            table: self.as_matched(table, df)
            for table, df in inputs.items()
            if table not in MODELS
        }
        return self.as_matched(name, model.build(*inputs.values()))

    def as_matched(self, name: str, df: DataFrame) -> DataFrame:
        """Normalize the named table's code columns if `ignore_case` is set."""
        return normalize_codes(name, df) if self.ignore_case else df

    def with_flown_values(self, value_counts: DataFrame | None = None) -> "Star":
        """Share one flights scan across all dimensions, or reuse a stored `count_dimension_values` result."""
        value_counts = (
            materialize(count_dimension_values(self["stg_flights"]))
            if value_counts is None
            else value_counts
        )
        self._stand_ins = {
            name: {"stg_flights": get_dimension_values(name, value_counts)}
            for name in DIMENSION_SOURCE_COLUMNS
        }
        return self

    def store(self, name: str, warehouse: Warehouse) -> DataFrame:
        """Overwrite a table in the warehouse and read it back."""
        self[name] = warehouse.store(get_qualified_name(name), self[name])
        return self[name]

    def store_all(self, names: Iterable[str], warehouse: Warehouse) -> None:
        """Store tables concurrently. They must not depend on one another."""
        run_concurrently(self.spark, lambda name: self.store(name, warehouse), names)

    def pin(self, *names: str) -> "Star":
        """Materialize tables in scratch space; intended for tables about to be joined with flights."""
        self.update(
            zip(
                names,
                run_concurrently(
                    self.spark, lambda name: materialize(self[name]), names
                ),
            )
        )
        return self
