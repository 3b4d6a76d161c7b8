"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from starmill.operators.tuning import FEW_ROWS, fits_broadcast, row_count_fits_broadcast
from starmill.sources.scratch import materialize

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SHARE = 50_000

# Caps both the number of salted keys and the buckets per key. When a cap is reached, no unsalted key
# or salt bucket holds more than 1 / MAX_SALT_BUCKETS of the rows.
MAX_SALT_BUCKETS = 100_000


def balanced_join(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    """Run an inner, left, semi or anti join on `key` without sending a hot key of `rows` to a single task.

    If `table` is within the broadcast threshold, `rows` is not shuffled. Otherwise the keys are counted
    first; rows with hot keys, including null, are salted by input partition ID, and their matches are
    replicated for every salt value. This salt also spreads identical rows and is stable across task
    retries. Pass a materialized table so its size is known, and filter `rows` beforehand, since Spark
    does not push filters down past the salt.
    """
    if fits_broadcast(table) or (hot_keys := _find_hot_keys(rows, key)).isEmpty():
        return rows.join(table, key, how)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_bucket_counts = df.join(
            broadcast(hot_keys), xxhash64(key) == col("_key_hash"), "left"
        ).fillna(1, "_shares")
        return with_bucket_counts.select(*df.columns, expr(salt_sql).alias("_salt"))

    replicated = add_salt(table, "explode(sequence(0, _shares - 1))")
    return (
        add_salt(rows, "pmod(spark_partition_id(), _shares)")
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def narrow_join(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    """Join rows that are costly to shuffle with a materialized table of a few key or numeric columns.

    The table is broadcast even above the session threshold if its row count is small enough.
    Otherwise this falls back to `balanced_join`.
    """
    if not fits_broadcast(table) and row_count_fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    return balanced_join(rows, table, key, how)


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Rematerialize a filtered table unless its planner size estimate, which ignores filters, fits a broadcast."""
    return table if fits_broadcast(table) else materialize(table)


def look_up(
    rows: DataFrame,
    code: str,
    pairs: DataFrame,
    into: str,
    default: Column,
    narrow: bool = False,
) -> DataFrame:
    """Look up `code` in the key-value table `pairs` and set column `into` to the value, or else `default`.

    Duplicate keys in `pairs` fan out the matching rows. Set `narrow` to join with `narrow_join`.
    """
    join_fn = narrow_join if narrow else balanced_join
    joined = join_fn(
        rows.withColumn("_code", col(code)),
        pairs.toDF("_code", "_value"),
        "_code",
        "left",
    )
    return joined.withColumn(into, coalesce("_value", default)).drop("_code", "_value")


def full_outer_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Union a left join with the unmatched rows of `table`, since Spark's full outer join cannot split hot keys."""
    table = materialize(table)
    unmatched = table.join(rows.select(key).distinct(), key, "anti")
    return balanced_join(rows, table, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def flag_matches(aggregated_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add a boolean `listed` column: whether the row has a match in `lookup_df`, joining on all its columns.

    Intended for aggregated input. Spark may push a semi or anti join below the aggregation, exposing
    it to the hot keys that the aggregation would have collapsed first.
    """
    flags = lookup_df.distinct().selectExpr("*", "true AS listed")
    return aggregated_df.join(flags, lookup_df.columns, "left").fillna(False, "listed")


def mark_candidates(
    rows: DataFrame, number: Column, lookup_df: DataFrame, into: str
) -> DataFrame:
    """Add a boolean column `into`: whether the integer `number` may be in the single-column `lookup_df`.

    Like a Bloom filter, this allows occasional false positives but no false negatives. It prefilters rows
    without shuffling them, ahead of an exact comparison. The lookup values are broadcast as a bitmap of
    at most `FEW_ROWS` words; more values only raise the false positive rate.
    """

    def word_index(value: Column) -> Column:
        return pmod(shiftright(value.cast("long"), 6), FEW_ROWS)

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(value, 64).cast("int")
        )

    bitmap = lookup_df.groupBy(word_index(lookup_df[0]).alias("_word")).agg(
        bit_or(bit_mask(lookup_df[0])).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index(number) == col("_word"), "left")
    is_set = col("_bits").bitwiseAND(bit_mask(number)) != 0
    return joined.select(*rows.columns, coalesce(is_set, lit(False)).alias(into))


def unseen_rows(
    rows: DataFrame, stored: DataFrame, key: str, tasks: int | None = None
) -> DataFrame:
    """Return the rows whose key is not in `stored`. Null keys never match, so those rows are always kept.

    This is a single anti join, with skew handled by adaptive query execution. Null keys are salted by
    input partition ID so they do not cause skew either. If `tasks` is given, the stored keys are spread
    over at least that many partitions, each held in memory for a shuffle hash join, which avoids a sort.
    """
    salted = rows.withColumn(
        "_salt", when(isnull(key), spark_partition_id()).otherwise(0)
    )
    # Compute the stored side's 0 salt, because the optimizer would drop a literal from the join keys.
    existing_keys = stored.select(key, isnull(key).cast("int").alias("_salt"))
    if tasks:
        # For a non-nullable key, the salt is constant-folded anyway.
        salt_columns = (
            ["_salt"]
            if rows.schema[key].nullable and stored.schema[key].nullable
            else []
        )
        existing_keys = existing_keys.repartition(tasks, key, *salt_columns).hint(
            "shuffle_hash"
        )
    return salted.join(existing_keys, [key, "_salt"], "anti").select(rows.columns)


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the hash and bucket count of up to `MAX_SALT_BUCKETS` hot keys, always few enough to broadcast."""
    counts = (
        rows.groupBy(xxhash64(key).alias("_key_hash"))
        .count()
        .filter(col("count") > ROWS_PER_SHARE)
    )
    num_buckets_sql = (
        f"int(least(ceil(count / {ROWS_PER_SHARE}), {MAX_SALT_BUCKETS})) AS _shares"
    )
    return materialize(
        counts.orderBy(desc("count"))
        .limit(MAX_SALT_BUCKETS)
        .selectExpr("_key_hash", num_buckets_sql)
    )
