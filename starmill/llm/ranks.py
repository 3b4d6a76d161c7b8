"""Numbering the rows of groups that may be too large for one task, with built-in functions only.

Rows come with a `group` and a `cell`, neither of them null. Cells are consecutive ranges of the wanted
order. Each is sorted on its own, and a running sum of their sizes says where it starts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from starmill.sources.scratch import materialize


def compute_cell_stats(rows: DataFrame) -> DataFrame:
    """group, cell, cell_size, cell_start, group_size."""
    group = Window.partitionBy("group")
    sizes = rows.groupBy("group", "cell").agg(count("*").alias("cell_size"))
    cell_start = F.sum("cell_size").over(group.orderBy("cell")) - col("cell_size")
    return materialize(
        sizes.withColumns(
            {"cell_start": cell_start, "group_size": F.sum("cell_size").over(group)}
        )
    )


def rank_in_group(rows: DataFrame, cells: DataFrame, *order: Column | str) -> DataFrame:
    """Add each row's `rank` in its group, gapless from 0, and `group_size`. `cells` is from `measure_cells`."""
    in_cell = row_number().over(Window.partitionBy("group", "cell").orderBy(*order))
    rank = (col("cell_start") + in_cell - 1).alias("rank")
    return rows.join(cells, ["group", "cell"]).select(*rows.columns, rank, "group_size")
