"""Shard rows by proportional stratified interleaving, so that each shard matches the overall source mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starmill.llm.ranks import compute_cell_stats, rank_in_group

# Number of cells (range buckets used for sorting) per shuffle partition. Does not affect the result.
CELLS_PER_PARTITION = 16


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's contiguous zero-based position within its shard.

    The rows of each source are ordered by a seeded hash of their id and spaced evenly over [0, 1).
    All rows are then sorted by that fractional rank and split into shards whose row counts differ by
    at most one. Every shard, and every contiguous range within one, approximates the overall source
    mix. No source or shard is ever sorted in a single task, and only built-in functions are used.
    Only sources and hashes are ranked; the full rows are shuffled once, to attach their positions.

    Null is treated as its own source. Rows with duplicate or null ids are kept and ordered by a hash of
    their other values, so the result is independent of partitioning. With fewer rows than shards, some
    shards are empty. Input columns are preserved, except that `shard` and `slot` are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_cells = CELLS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def add_fractional_rank(ranked_df: DataFrame) -> DataFrame:
        # A per-source offset prevents the many small sources from clustering around 0.5.
        fraction = (col("rank") + _uniform_hash(seed, col("group"))) / col("group_size")
        fraction_df = ranked_df.select(
            "*", col("group").alias("source"), fraction.alias("fraction")
        )
        return fraction_df.withColumns(
            {"group": lit(0), "cell": floor(col("fraction") * num_cells)}
        )

    hashable_cols = [
        _quoted_col(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    keyed_df = df.select(
        struct("*").alias("row"),
        struct(col(source_column).alias("name")).alias("group"),
        _uniform_hash(seed, col(id_column)).alias("draw"),
        xxhash64(*hashable_cols).alias("tiebreak"),
    )
    bucketed_df = keyed_df.select(
        "group", "draw", floor(col("draw") * num_cells).alias("cell")
    )
    cell_stats_df = compute_cell_stats(bucketed_df)
    source_ranks_df = add_fractional_rank(
        rank_in_group(bucketed_df, cell_stats_df, "draw")
    ).drop("rank", "group_size")

    # Fractional ranks depend only on the counts, so their cell stats can be computed without ranking the rows twice.
    all_ranks_df = cell_stats_df.withColumn(
        "rank", expr("explode(sequence(cell_start, cell_start + cell_size - 1))")
    )
    global_ranks_df = rank_in_group(
        source_ranks_df,
        compute_cell_stats(add_fractional_rank(all_ranks_df)),
        "fraction",
        "source",
    )

    shard_sql = f"(rank * {num_shards} DIV group_size)"
    slot = expr(
        f"rank - ({shard_sql} * group_size + {num_shards - 1}) DIV {num_shards}"
    )
    position = struct(expr(shard_sql).cast("int").alias("shard"), slot.alias("slot"))
    positions_df = global_ranks_df.select(
        col("source").alias("group"), "draw", position.alias("place")
    )
    output_row = (
        col("row")
        .withField("shard", col("place.shard"))
        .withField("slot", col("place.slot"))
    )
    return (
        _assign_positions(keyed_df, positions_df)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _assign_positions(keyed_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Match the n-th row of each (draw, group) key with that key's n-th `place`.

    Duplicate ids share a draw, so they get a row number first. Joining on it would require another shuffle.
    """
    key_cols = ("draw", "group")
    # Use an integer key: Spark normalizes floating-point window keys, which would add a shuffle per window.
    integer_draw = (col("draw") * 2**53).cast("long")
    union_df = (
        keyed_df.unionByName(positions_df, allowMissingColumns=True)
        .withColumn("draw", integer_draw)
        .repartition(*key_cols)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols, isnull("place")).orderBy("tiebreak", "place")
    )
    position = first("place", ignorenulls=True).over(
        Window.partitionBy(*key_cols, "copy")
    )
    return (
        union_df.withColumn("copy", row_number)
        .withColumn("place", position)
        .filter(isnotnull("row"))
    )


def _uniform_hash(seed: int, value: Column) -> Column:
    """Hash the seed and value to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), value), 11) / 2.0**53


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
