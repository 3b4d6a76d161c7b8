"""Helpers for comparing Spark results with expected rows and with the SQL definitions run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from starmill.plans.definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions("starmill")


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(df.select(*columns).collect() if columns else df.collect())


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(spark, column_fn, values, schema="value string"):
    """Apply a column function to each value and return the results in input order. Tuples supply multiple arguments."""
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in values], schema
    )
    return [
        result for (result,) in df.coalesce(1).select(column_fn(*df.columns)).collect()
    ]


def run_sql_definition(name, source_dir, definitions=DEFINITIONS):
    """Run a SQL definition against the source tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(definitions.standalone(name)).to_arrow_table()


def to_tuples(table):
    return list(zip(*table.to_pydict().values()))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a small tolerance."""
    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    surplus, missing = (
        sorted(counts.elements(), key=_non_float_sort_key)
        for counts in (actual - expected, expected - actual)
    )
    assert len(surplus) == len(
        missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(surplus, missing):
        approx_row = tuple(
            pytest.approx(value, rel=1e-11) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows."""
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])
