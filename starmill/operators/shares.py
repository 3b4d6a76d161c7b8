"""Salted bucketing that shuffles wide rows once and reuses the partitioning for joins and file writes."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starmill.operators import joins
from starmill.operators.tuning import with_codegen_barrier, fits_broadcast
from starmill.sources.literals import create_literal_df
from starmill.sources.scratch import materialize

SALT_BUCKET_COLUMN = "_share"

ROWS_PER_TASK = 250_000

# Rows of a full bucket that map to each bit of the prefilter bitmap.
ROWS_PER_BIT = 2


def num_tasks_for_rows(row_count: int) -> int:
    """Return the task count for `row_count` rows: at least 2, as Spark reshuffles a single partition for a join."""
    return max(ceil(row_count / ROWS_PER_TASK), 2)


class SaltBuckets:
    """Assigns rows to buckets of up to about `ROWS_PER_TASK` rows, each within one of a few named groups.

    After `deal` repartitions the rows, each bucket is one partition. The other side of a join is sent to the
    buckets that need it, so the rows are never shuffled again. Within a group, rows with the same `key` go to
    the same bucket, except that hot keys are salted by `salt_columns`.

    `rows` is the input with `SALT_BUCKET_COLUMN` added, not yet shuffled. `sizes` holds row counts by group.

    Passing materialized `counts`, the row count of every group and key present, saves a scan of the input.
    They may include rows that have since been filtered out, which only makes the buckets smaller.
    """

    def __init__(
        self,
        df: DataFrame,
        group: Column,
        key: str,
        salt_columns: Sequence[str],
        counts: DataFrame | None = None,
    ):
        if counts is None:
            counts = materialize(df.groupBy(group.alias("_group"), key).count())
        key_counts = counts.toDF("_group", key, "count")
        group_stats = sorted(
            key_counts.groupBy("_group").agg(F.sum("count"), F.max("count")).collect()
        )
        self.sizes: dict[str, int] = {
            group_name: size for group_name, size, _ in group_stats
        }
        buckets_per_group = [ceil(size / ROWS_PER_TASK) for size in self.sizes.values()]
        bucket_ranges = list(
            zip(self.sizes, accumulate(buckets_per_group, initial=0), buckets_per_group)
        )
        layout = broadcast(
            create_literal_df(
                df.sparkSession, bucket_ranges, "_group string, _first int, _width int"
            )
        )
        with_layout, key_counts = df.withColumn("_group", group).join(
            layout, "_group", "left"
        ), key_counts.join(layout, "_group")

        salt = all_salts = lit(0)
        if any(
            size > ROWS_PER_TASK and max_key_count > joins.ROWS_PER_SHARE
            for _, size, max_key_count in group_stats
        ):
            key_hash = xxhash64("_group", key)
            num_splits = F.ceil(col("count") / joins.ROWS_PER_SHARE)
            hot_keys = key_counts.select(
                key_hash.alias("_hot"), num_splits.alias("_parts")
            ).filter("_parts > 1")
            hot_keys = broadcast(
                materialize(
                    hot_keys.orderBy(desc("_parts"), "_hot").limit(
                        joins.MAX_SALT_BUCKETS
                    )
                )
            )
            with_layout, key_counts = (
                side.join(hot_keys, key_hash == col("_hot"), "left")
                for side in (with_layout, key_counts)
            )
            num_salts = least(coalesce("_parts", lit(1)), "_width")
            salt = pmod(xxhash64(*salt_columns), num_salts)
            all_salts = explode(sequence(lit(0), num_salts - 1))

        bucket_id = expr(
            f"int(_first + pmod(bigint(hash(`{key}`)) + _salt, _width)) AS {SALT_BUCKET_COLUMN}"
        )
        self.rows = with_layout.withColumn("_salt", salt).select(*df.columns, bucket_id)
        self._key = key
        self._key_shares = key_counts.withColumn("_salt", all_salts).select(
            key, bucket_id
        )
        # Use at least two partitions, since Spark would reshuffle a single partition for a join.
        self._count = max(sum(buckets_per_group), 2)
        self._shares_of = {
            group_name: range(start, start + num_buckets)
            for group_name, start, num_buckets in bucket_ranges
        }

    def within(self, groups: Sequence[str]) -> Column:
        """Return a predicate for rows whose `SALT_BUCKET_COLUMN` belongs to one of `groups`."""
        return col(SALT_BUCKET_COLUMN).isin(
            [
                bucket_id
                for group_name in groups
                for bucket_id in self._shares_of[group_name]
            ]
        )

    def mark_candidates(self, lookup_df: DataFrame, key: str, into: str) -> DataFrame:
        """Add `into` to `rows` before the shuffle: true wherever `mark` would be, plus a few false positives."""
        bits_per_bucket = ceil(
            min(max(self.sizes.values(), default=1), ROWS_PER_TASK) / ROWS_PER_BIT
        )
        bit_index = col(SALT_BUCKET_COLUMN).cast("long") * bits_per_bucket + pmod(
            xxhash64(key), bits_per_bucket
        )
        return joins.mark_candidates(
            with_codegen_barrier(self.rows),
            bit_index,
            lookup_df.select(bit_index),
            into,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` using `SALT_BUCKET_COLUMN` as the partition ID."""
        return df.repartitionById(self._count, SALT_BUCKET_COLUMN)

    def look_up(
        self,
        partitioned_df: DataFrame,
        code: str,
        lookup_df: DataFrame,
        into: str,
        default: Column,
    ) -> DataFrame:
        """Like `joins.look_up`, for rows already partitioned by `deal`.

        If the `code` column existed before repartitioning, its values must be unchanged.
        """
        if fits_broadcast(lookup_df):
            return joins.look_up(partitioned_df, code, lookup_df, into, default)
        if code == self._key:
            key_buckets = self._key_shares
        else:
            key_buckets = (
                (self.rows if code in self.rows.columns else partitioned_df)
                .groupBy(code)
                .agg(collect_set(SALT_BUCKET_COLUMN))
            )
            key_buckets = key_buckets.toDF(code, SALT_BUCKET_COLUMN).select(
                code, explode_outer(SALT_BUCKET_COLUMN)
            )
        bucketed_lookup = key_buckets.toDF("_code", SALT_BUCKET_COLUMN).join(
            lookup_df.toDF("_code", "_value"), "_code"
        )
        joined = _colocated_join(
            partitioned_df.withColumn("_code", col(code)),
            self.deal(bucketed_lookup),
            "_code",
        )
        return joined.withColumn(into, coalesce("_value", default)).drop(
            "_code", "_value"
        )

    def mark(
        self, partitioned_df: DataFrame, lookup_df: DataFrame, key: str, into: str
    ) -> DataFrame:
        """Add `into` to rows partitioned by `deal`: whether `lookup_df` has their `SALT_BUCKET_COLUMN` and `key`."""
        flags = (
            self.deal(lookup_df.select(SALT_BUCKET_COLUMN, key))
            .distinct()
            .withColumn(into, lit(True))
        )
        return _colocated_join(partitioned_df, flags, key).select(
            *partitioned_df.columns, isnotnull(into).alias(into)
        )


def _colocated_join(
    partitioned_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left join on bucket and `key`, since Spark would push a semi or anti join below the repartition."""
    return partitioned_df.join(
        lookup_df.hint("shuffle_hash"), [SALT_BUCKET_COLUMN, key], "left"
    )
