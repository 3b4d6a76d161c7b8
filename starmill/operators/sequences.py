"""Lag over ordered groups of rows that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, last, row_number, spark_partition_id

from starmill.sources.scratch import materialize


def lag_ignore_nulls(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: Column,
    num_slices: int = 1,
) -> DataFrame:
    """Add each row's 1-based `position` in its group, and `previous`: the last non-null `value` before it.

    Keys must not be null, and `order_by` must be unique within a group. If `num_slices` is above 1, the
    rows are range-partitioned into that many slices, regardless of group boundaries. The slices are
    processed independently, then combined using one summary row per group and slice.
    """
    with_value = df.withColumn("_value", value)
    result = (
        _lag_within_group(with_value, keys, order_by)
        if num_slices == 1
        else _lag_across_slices(with_value, keys, order_by, num_slices)
    )
    return result.select(*df.columns, "position", "previous")


def _lag_within_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    previous = last("_value", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns({"position": row_number().over(window), "previous": previous})


def _lag_across_slices(
    df: DataFrame, keys: Sequence[str], order_by: str, num_slices: int
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    sliced = materialize(
        df.repartitionByRange(num_slices, *keys, order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    summaries = sliced.groupBy(slice_keys).agg(
        expr("count(*) AS size"),
        expr(
            f"max_by(_value, `{order_by}`) FILTER (WHERE _value IS NOT NULL) AS _value"
        ),
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = summaries.select(
        *slice_keys,
        F.sum("size").over(preceding_slices).alias("_rows_before"),
        last("_value", ignorenulls=True).over(preceding_slices).alias("_value_before"),
    )
    return (
        _lag_within_group(sliced, slice_keys, order_by)
        .join(materialize(carryover), slice_keys)
        .withColumn("position", expr("position + coalesce(_rows_before, 0)"))
        .withColumn("previous", coalesce("previous", "_value_before"))
    )
