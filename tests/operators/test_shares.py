import pytest
from pyspark.sql.functions import expr, lit

from starmill.operators.joins import look_up
from starmill.operators.shares import SaltBuckets
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows share one key, and another third have a null key."""
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def shares(rows, as_if_huge, monkeypatch):
    monkeypatch.setattr("starmill.operators.shares.ROWS_PER_TASK", 100)
    return SaltBuckets(rows, expr("string(id % 2)"), "key", ["id"])


def test_each_group_is_split_into_balanced_partitions(shares):
    partitioned_df = shares.deal(shares.rows).selectExpr(
        "spark_partition_id() AS task", "id % 2 AS half"
    )
    sizes = [
        size for _, _, size in partitioned_df.groupBy("task", "half").count().collect()
    ]
    assert len(sizes) == 10 and max(sizes) < 130


@pytest.mark.parametrize("code", ["key", "id"])
def test_bucketed_lookup_matches_plain_lookup(spark, rows, shares, code):
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (0, "hot"), (4, "cold"), (7, None), (None, "null")],
        "a long, b string",
    )
    actual_df = shares.look_up(
        shares.deal(shares.rows), code, lookup_df, "label", lit("?")
    )
    assert collect_sorted_rows(actual_df, "id", "label") == collect_sorted_rows(
        look_up(rows, code, lookup_df, "label", lit("?")), "id", "label"
    )
