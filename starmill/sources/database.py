"""JDBC access to an external relational database."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH_SIZE = 10_000
MAX_ATTEMPTS = 3

# Prefix of the Spark config keys for the database connection: url, user and password.
SETTINGS_PREFIX = "spark.starmill.database."

# Bounded string type and maximum length units per code point, by database. Others are assumed to count bytes.
_TEXT_TYPES = {
    "derby": ("VARCHAR", 2),
    "h2": ("VARCHAR", 2),
    "mariadb": ("VARCHAR", 1),
    "mysql": ("VARCHAR", 1),
    "postgresql": ("VARCHAR", 1),
    "sqlserver": ("NVARCHAR", 2),
}
# String columns whose reported width exceeds this are treated as unbounded.
_MAX_VARCHAR_LENGTH = 32_000

_TABLE_NAME_COLUMNS = ("TABLE_CAT", "TABLE_SCHEM", "TABLE_NAME")


class IncompleteCopyError(RuntimeError):
    """Raised when the target table's row count does not match the source's."""


class ColumnWidth(NamedTuple):
    """Maximum length of a string column in code points, and whether the column is ASCII-only."""

    characters: int
    ascii: bool = False


@dataclass(frozen=True)
class Database:
    """JDBC database client. `properties` holds Spark JDBC options, such as `user` and `password`.

    `connections` caps concurrent executor connections; set it to what the database can handle.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a client from the URL and credentials in the Spark config; `url` overrides the configured URL.

        If neither URL is set, use a new in-memory Derby database in Spark's JVM. This is meant for
        experimenting in local mode; no other process can connect to it.
        """
        credentials = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("user", "password")
        }
        if not (url := url or spark.conf.get(f"{SETTINGS_PREFIX}url", None)):
            null_stream_method = "java.io.OutputStream.nullOutputStream"
            spark._jvm.java.lang.System.setProperty(
                "derby.stream.error.method", null_stream_method
            )
            url = f"jdbc:derby:memory:{uuid4().hex};create=true"
        return cls(
            spark,
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )

    def ensure_schema(self, name: str) -> None:
        """Create the schema if it does not exist; Spark's JDBC writer only creates tables."""
        _validate_identifiers(name)
        with self._transaction() as connection:
            schemas = _listed(connection.getMetaData().getSchemas(), "TABLE_SCHEM")
            if (name.lower(),) not in schemas:
                _execute(connection, f"CREATE SCHEMA {name}")

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite a single table using `replace_all`, with unbounded string columns."""
        return self.replace_all({table: df}, {})[table]

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        widths: Mapping[str, Mapping[str, ColumnWidth]],
    ) -> dict[str, int]:
        """Overwrite each table with its materialized DataFrame and return the row counts reported by the database.

        Executors write to one staging table per target. Once all loads succeed, a single transaction recreates
        the targets and populates them from staging, so a failure leaves the existing tables intact. In a
        database that auto-commits DDL, such as MySQL, a failure may leave one target empty.
        """
        for table in tables:
            _validate_identifiers(*table.split("."))
        staging_tables = {table: f"{table}_load_{uuid4().hex[:8]}" for table in tables}
        try:
            row_counts = {
                table: self._fill(staging_tables[table], df)
                for table, df in tables.items()
            }
            with self._transaction() as connection:
                _drop_existing(connection, list(tables))
                for table, df in tables.items():
                    _execute(
                        connection,
                        f"CREATE TABLE {table} ({self._declarations(df, widths.get(table, {}))})",
                    )
                    _execute(
                        connection,
                        f"INSERT INTO {table} SELECT * FROM {staging_tables[table]}",
                    )
            return row_counts
        finally:
            with self._transaction() as connection:
                _drop_existing(connection, list(staging_tables.values()))

    def count(self, table: str) -> int:
        return int(
            self.read(f"(SELECT COUNT(*) AS held FROM {table}) counted").first()[0]
        )

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, in parallel over ranges of the integer `partition_column` if one is given."""
        partition_options = {}
        if partition_column:
            column = self._dialect.quoteIdentifier(partition_column)
            lower_bound, upper_bound = self.read(
                f"(SELECT MIN({column}) AS a, MAX({column}) AS z FROM {table}) bounds"
            ).first()
            if lower_bound is not None:
                partition_options = {
                    "column": partition_column,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
        return self.spark.read.jdbc(
            self.url,
            table,
            **partition_options,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )

    def declared_widths(self, table: str) -> dict[str, int | None]:
        """Return each column's width as reported by the database; None for non-string and unbounded columns."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            widths = {}
            for index in range(1, metadata.getColumnCount() + 1):
                width = metadata.getPrecision(index)
                is_bounded = (
                    "CHAR" in metadata.getColumnTypeName(index).upper()
                    and width <= _MAX_VARCHAR_LENGTH
                )
                widths[metadata.getColumnName(index).lower()] = (
                    width if is_bounded else None
                )
            return widths

    def _fill(self, table: str, df: DataFrame) -> int:
        """Overwrite the table with `df` and verify its row count, retrying on a mismatch.

        Each task inserts in one transaction, so a failed task leaves no partial data. However, Spark retries
        a task that is lost just after committing, which duplicates its rows. The row count check detects this.
        """
        writer = df.write.options(
            batchsize=INSERT_BATCH_SIZE, numPartitions=self.connections
        )
        expected_count = df.count()
        for _ in range(MAX_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", dict(self.properties))
            if (actual_count := self.count(table)) == expected_count:
                return actual_count
        raise IncompleteCopyError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def _declarations(self, df: DataFrame, widths: Mapping[str, ColumnWidth]) -> str:
        """Build the column DDL: a bounded string type for columns in `widths`, otherwise the JDBC dialect's type."""
        text_type, units_per_char = _TEXT_TYPES.get(
            self.url.split(":")[1], ("VARCHAR", 4)
        )
        jdbc_utils = getattr(
            self.spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        dialect, column_definitions = self._dialect, []
        for column in df._jdf.schema().fields():
            if width := widths.get(column.name()):
                sql_type = f"{text_type}({width.characters * (1 if width.ascii else units_per_char)})"
            else:
                sql_type = jdbc_utils.getJdbcType(
                    column.dataType(), dialect
                ).databaseTypeDefinition()
            column_definitions.append(
                f"{dialect.quoteIdentifier(column.name())} {sql_type}"
            )
        return ", ".join(column_definitions)

    @property
    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _validate_identifiers(*names: str) -> None:
    if not all(name.isidentifier() for name in names):
        raise ValueError(f"Not a plain name: {'.'.join(names)!r}")


def _execute(connection: JavaObject, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)


def _listed(result_set: JavaObject, *columns: str) -> set[tuple[str, ...]]:
    """Collect the given columns of a JDBC metadata result set as tuples of lowercase names."""
    with closing(result_set):
        return {
            tuple((result_set.getString(name) or "").lower() for name in columns)
            for _ in iter(result_set.next, False)
        }


def _drop_existing(connection: JavaObject, tables: list[str]) -> None:
    result_set = connection.getMetaData().getTables(None, None, "%", None)
    existing_tables = {
        f"{schema or catalog}.{name}"
        for catalog, schema, name in _listed(result_set, *_TABLE_NAME_COLUMNS)
    }
    default_schema = connection.getSchema() or connection.getCatalog()
    for table in tables:
        if (
            table if "." in table else f"{default_schema}.{table}"
        ).lower() in existing_tables:
            _execute(connection, f"DROP TABLE {table}")
