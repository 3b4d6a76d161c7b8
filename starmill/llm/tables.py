"""Helpers for reading corpus tables, sizing Arrow batches and joining materialized lookup tables."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from starmill.llm.bloom import SATURATING_KEYS, BlockedBloomFilter

# Broadcast threshold. With a few numeric columns, this many rows take tens of megabytes.
BROADCAST_ROWS = 1_000_000

JoinKind = Literal["inner", "left", "semi", "anti"]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<source_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    Spark's default suits narrow rows. A batch of texts is buffered several times off-heap, in both the
    JVM and Python, which would cost hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a materialized table of ids and other numeric columns, and add a broadcast hint if it is small."""
    return broadcast(lookup_df) if lookup_df.count() <= BROADCAST_ROWS else lookup_df


def sparse_join(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: JoinKind,
    on: Column | None = None,
) -> DataFrame:
    """Join wide rows to a materialized lookup table covering some of their ids, shuffling as few as possible.

    The strategy depends on the lookup table's row count. A small table is broadcast. For a larger one, a
    bounded-size Bloom filter is broadcast instead, and only possible matches are shuffled. A table that would
    saturate the filter falls back to a shuffle join. All three strategies return the same rows.

    Rows match on `join_key`, or on the condition `on`, which must imply that the keys are equal or both null.
    The result has the columns of `wide_df` in order, followed by the remaining columns of `lookup_df`.
    """

    def join_tables(left: DataFrame, right: DataFrame) -> DataFrame:
        duplicate_cols = (
            lookup_df[name] for name in lookup_df.columns if name in wide_df.columns
        )
        return left.join(
            right, wide_df[join_key] == lookup_df[join_key] if on is None else on, how
        ).drop(*duplicate_cols)

    lookup_count = lookup_df.count()
    if lookup_count <= BROADCAST_ROWS:
        return join_tables(wide_df, broadcast(lookup_df))
    if lookup_count > SATURATING_KEYS:
        return join_tables(wide_df, lookup_df)
    bloom = BlockedBloomFilter.of(lookup_df, xxhash64(join_key))
    candidates_df, unmatched_df = bloom.split(
        wide_df, xxhash64(wide_df[join_key].cast(lookup_df.schema[join_key].dataType))
    )
    joined_df = join_tables(candidates_df, lookup_df)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined_df
    )
