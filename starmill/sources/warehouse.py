"""Versioned tables with atomic commits.

Spark's overwrite and append modes modify a directory in place, so an interrupted job leaves a
partially written table. Here Spark writes each change to a new directory, which becomes visible only
when a small numbered manifest listing the table's current data directories is committed:

    <warehouse>/<namespace>/<table>/data/<write>/...
    <warehouse>/<namespace>/<table>/versions/00000007.json

Files are never overwritten or deleted, so a table can be rewritten from a query that reads it. A table
supports one writer at a time; a stale writer fails instead of overwriting a concurrent commit.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from starmill.sources.literals import create_literal_df
from starmill.sources.scratch import new_scratch_path
from starmill.sources.storage import Folder

_PARTITION_COLUMN = "_part"
_DEFAULT_PARTITION = "all"
_SET_ASIDE = "set-aside"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to the table since it was opened."""


class Batch(NamedTuple):
    """Identifies a micro-batch. Tables record the last committed batch of each stream."""

    stream: str
    number: int


class DraftWrite(NamedTuple):
    """An uncommitted write: its schema and one data directory per partition."""

    columns: Mapping[str, str]
    folders: Mapping[str, str]


@dataclass(frozen=True)
class TableVersion:
    """The contents of a version manifest. `options` are Spark reader and writer options for `file_format`."""

    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    number: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)


class Table:
    """A snapshot of a table at the time it was opened, plus any commits made through this instance."""

    def __init__(self, folder: Folder, initial_version: TableVersion):
        self.spark = folder.spark
        self.folder = folder
        self._versions = folder / "versions"
        latest = self._latest_number()
        self.version = (
            TableVersion(
                **json.loads(self._versions.read_text(_version_file_name(latest)))
            )
            if latest
            else initial_version
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self.version.number > 0

    @property
    def partition(self) -> Column:
        """A column expression for each row's partition name."""
        if self.version.partition_by is None:
            return lit(_DEFAULT_PARTITION)
        return expr(
            f"coalesce(nullif(string({self.version.partition_by}), ''), 'none')"
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names in `df`, for pruning reads and rewrites."""
        return [name for (name,) in df.select(self.partition).distinct().collect()]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories relative to the table root, optionally limited to `partitions`."""
        return [
            folder
            for name, folders in self.version.partitions.items()
            if partitions is None or name in partitions
            for folder in folders
        ]

    def superseded_locations(self) -> list[str]:
        """Return the paths of writes the table no longer references. They are safe to delete once no job is running."""
        active_write_ids = {folder.split("/")[1] for folder in self.folders()}
        return [
            f"{self.folder.location}/data/{name}"
            for name in (self.folder / "data").names()
            if name not in active_write_ids
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if not self.exists:
            raise FileNotFoundError(
                f"No table has been stored at {self.folder.location}"
            )
        return self._scan(self.folders(partitions), self.version.columns)

    def has_taken(self, batch: Batch) -> bool:
        """Return whether the batch is already committed, e.g. when a stream replays it after a restart."""
        return self.version.batches.get(batch.stream, -1) >= batch.number

    def create_like(self, df: DataFrame) -> Self:
        """Create an empty table with the schema of `df` if the table does not exist."""
        return self if self.exists else self.replace(DraftWrite(dict(df.dtypes), {}))

    def replace(self, data: DataFrame | DraftWrite) -> Self:
        """Overwrite the entire table with `data`."""
        return self._publish([self.draft(data)], kept={})

    def append(self, data: DataFrame | DraftWrite, batch: Batch | None = None) -> Self:
        """Append `data`, creating the table if needed. Columns missing from either side are read as null."""
        return self._publish([self.draft(data)], self.version.partitions, batch)

    def replace_partitions(
        self, data: DataFrame | DraftWrite, batch: Batch | None = None
    ) -> Self:
        """Overwrite only the partitions present in `data`."""
        return self.revise([self.draft(data)], batch=batch)

    def revise(
        self,
        overwrites: Sequence[DraftWrite],
        appends: Sequence[DraftWrite] = (),
        batch: Batch | None = None,
    ) -> Self:
        """Replace the partitions in `overwrites` and add the data in `appends` in one atomic commit."""
        replaced = {name for draft in overwrites for name in draft.folders}
        retained = {
            name: folders
            for name, folders in self.version.partitions.items()
            if name not in replaced
        }
        return self._publish([*overwrites, *appends], retained, batch)

    def draft(
        self,
        data: DataFrame | DraftWrite,
        partition: str | None = None,
        gathered: bool = False,
    ) -> DraftWrite:
        """Write `data` without committing it. If `partition` is given, all rows go to that partition.

        Set `gathered` to skip the rebalance when the rows are already clustered by partition.
        """
        if isinstance(data, DraftWrite):
            return data
        if partition:
            return DraftWrite(
                dict(data.dtypes), {partition: self._write(data)[_DEFAULT_PARTITION]}
            )
        output_df = (
            data.withColumn(_PARTITION_COLUMN, self.partition)
            if self.version.partition_by
            else data
        )
        return DraftWrite(dict(data.dtypes), self._write(output_df, gathered))

    def preview(self, draft: DraftWrite) -> DataFrame:
        """Read a draft so it can be validated before it is committed."""
        return self._scan(list(draft.folders.values()), draft.columns)

    def sort_out(
        self,
        df: DataFrame,
        is_invalid: Column,
        columns: Sequence[str],
        gathered: bool = False,
    ) -> tuple[DraftWrite, DataFrame]:
        """Split `df` in one pass into a draft of valid rows (`columns` only) and the invalid rows (all columns)."""
        diagnostic_columns = {
            name: when(is_invalid, col(name))
            for name in df.columns
            if name not in columns
        }
        partition_expr = when(is_invalid, _SET_ASIDE).otherwise(self.partition)
        folders = self._write(
            df.withColumns({**diagnostic_columns, _PARTITION_COLUMN: partition_expr}),
            gathered,
        )
        dtypes = dict(df.dtypes)
        invalid_df = self._scan(
            [folders.pop(_SET_ASIDE)] if _SET_ASIDE in folders else [], dtypes
        )
        return DraftWrite({name: dtypes[name] for name in columns}, folders), invalid_df

    def _write(self, df: DataFrame, gathered: bool = False) -> dict[str, str]:
        write_dir = f"data/{uuid4().hex}"
        location = f"{self.folder.location}/{write_dir}"
        if _PARTITION_COLUMN not in df.columns:
            df.write.save(location, self.version.file_format, **self.version.options)
            return {_DEFAULT_PARTITION: write_dir}
        if self.version.partition_by and not gathered:
            # Rebalance so that each task does not write a file for every partition. AQE splits large partitions.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.save(
            location,
            self.version.file_format,
            partitionBy=_PARTITION_COLUMN,
            **self.version.options,
        )
        partition_dirs = [
            subdir
            for subdir in (self.folder / write_dir).names()
            if subdir.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            unquote(
                subdir.removeprefix(f"{_PARTITION_COLUMN}=")
            ): f"{write_dir}/{subdir}"
            for subdir in partition_dirs
        }

    def _scan(self, folders: list[str], columns: Mapping[str, str]) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        if not folders:
            return create_literal_df(self.spark, [], schema)
        locations = [f"{self.folder.location}/{folder}" for folder in folders]
        return self.spark.read.load(
            locations, self.version.file_format, schema, **self.version.options
        )

    def _publish(
        self,
        drafts: Sequence[DraftWrite],
        kept: Mapping[str, list[str]],
        batch: Batch | None = None,
    ) -> Self:
        columns = dict(self.version.columns) if kept else {}
        partitions = dict(kept)
        for draft in drafts:
            for name, dtype in draft.columns.items():
                if columns.setdefault(name, dtype) != dtype:
                    raise ValueError(
                        f"{name} is {columns[name]} in {self.folder.location}, not {dtype}"
                    )
            partitions |= {
                name: [*partitions.get(name, []), folder]
                for name, folder in draft.folders.items()
            }
        version = replace(
            self.version,
            number=self.version.number + 1,
            columns=columns,
            partitions=partitions,
            batches={
                **self.version.batches,
                **({batch.stream: batch.number} if batch else {}),
            },
        )
        try:
            self._versions.create_text(
                _version_file_name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.folder.location} changed since it was opened"
            ) from exc
        self.version = version
        return self

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        number, step = 0, 1
        while step:
            if self._versions.has(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


class Warehouse:
    """A directory of tables named `namespace.table`. A namespace is created implicitly with its first table.

    If no location is given, a new warehouse is created in scratch space.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location or new_scratch_path(spark))

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        **options: str,
    ) -> Table:
        """Open the latest version of a table. The storage arguments apply only if the table is new.

        `partition_by` is a low-cardinality SQL expression over the table's columns, such as the month.
        """
        return Table(
            self.folder / name.replace(".", "/"),
            TableVersion(partition_by, file_format, options),
        )

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by qualified name."""
        names = [
            f"{namespace}.{name}"
            for namespace in self.folder.names()
            for name in (self.folder / namespace).names()
        ]
        return {name: table for name in names if (table := self.table(name)).exists}

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        return self.table(name).replace(df).read()


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"
