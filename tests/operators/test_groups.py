from statistics import median

import pytest
from pyspark.sql.functions import col, desc

from starmill.operators.profile import flag_median_values
from starmill.operators.rows import compare_groups, deduplicate_by_key
from starmill.operators.sequences import lag_ignore_nulls
from tests.support.compare import collect_sorted_rows


def test_deduplicate_breaks_ties_by_smallest_row_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 5, "b"), (1, 5, "a"), (1, 4, "A"), (None, 1, "x")],
        "key int, age int, name string",
    )
    assert collect_sorted_rows(deduplicate_by_key(df, ["key"], [desc("age")])) == [
        (None, 1, "x"),
        (1, 5, "a"),
    ]


def test_groups_are_compared_as_sets_of_rows(spark):
    stored_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "a"), (2, "b"), (3, "a")], "key int, value string"
    )
    incoming_df = spark.createDataFrame(
        [(1, None), (2, "a"), (4, "a")], stored_df.schema
    )
    assert collect_sorted_rows(compare_groups(stored_df, incoming_df, "key")) == [
        (1, "unchanged"),
        (2, "updated"),
        (4, "inserted"),
    ]


def test_median_from_counts(spark):
    groups = {
        1: {1: 1},
        2: {1: 2, 9: 2},
        3: {1: 1, 2: 5, 3: 1, None: 20},
        4: {1: 1, 2: 1, 7: 1, 9: 1},
    }
    counts = [
        (group, value, count)
        for group, values in groups.items()
        for value, count in values.items()
    ]
    flagged_df = flag_median_values(
        spark.createDataFrame(counts, "key int, value int, n long"),
        ["key"],
        "value",
        "n",
    )
    expected = [
        (
            key,
            median(
                value for value, count in values.items() if value for _ in range(count)
            ),
        )
        for key, values in groups.items()
    ]
    assert (
        collect_sorted_rows(flagged_df.filter("is_middle").groupBy("key").avg("value"))
        == expected
    )


@pytest.mark.parametrize("slices", [1, 12])
def test_lag_ignore_nulls_spans_slices_of_skewed_group(spark, slices):
    rows, expected = [], []
    for key, size in {"crowded": 300, "also crowded": 40, "small": 3}.items():
        previous = None
        for step in range(size):
            value = step if step % 97 == 1 else None
            rows.append((key, step, value))
            expected.append((key, step, value, step + 1, previous))
            previous = value or previous
    df = spark.createDataFrame(rows, "key string, step int, value int")
    assert collect_sorted_rows(
        lag_ignore_nulls(df, ["key"], "step", col("value"), slices)
    ) == sorted(expected)
