"""Size-based broadcast and partitioning heuristics, and a barrier for whole-stage code generation."""

from math import ceil

from pyspark.sql import DataFrame

BYTES_PER_FILE = 32 * 2**20

# Broadcast row limit: with a few key or numeric columns, this many rows take at most about 100 MB.
FEW_ROWS = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(df)
    )


def row_count_fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame has few enough rows to broadcast. Always false if broadcasts are disabled."""
    return _broadcast_threshold(df) >= 0 and df.count() <= FEW_ROWS


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce stored data based on its scan size, so that rewriting it compacts small files."""
    return df.coalesce(max(ceil(_scan_size_bytes(df) / BYTES_PER_FILE), 1))


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing downstream operators into a separate generated Java method.

    Spark fuses a chain of projections and joins into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes, so they run several times slower. A generator starts a new method; this one yields
    a single row per input row and does not block predicate pushdown or column pruning.
    """
    return df.selectExpr("*", "explode(array(0)) AS _once").drop("_once")


def _scan_size_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
