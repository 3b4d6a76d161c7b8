"""SQL literals and small inline DataFrames, such as the list of tables in a report."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def sql_literal(value: str | int | bool | None) -> str:
    """Format a value as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Like `createDataFrame`, but the planner knows the result is small and no Python worker starts."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.simpleString()
    structs = ", ".join(f"struct({', '.join(map(sql_literal, row))})" for row in rows)
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline(CAST(array({structs}) AS array<{row_type}>))"
    )
