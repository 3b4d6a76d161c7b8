from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starmill.operators.joins import (
    balanced_join,
    full_outer_join,
    look_up,
    mark_candidates,
    flag_matches,
    unseen_rows,
)
from starmill.operators.tuning import fits_broadcast
from starmill.sources.scratch import materialize
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows are identical, and another third have a null key."""
    return spark.range(0, 900, 1, 30).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "'row' AS side"
    )


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        [(0, "hot"), (0, "hot again"), (4, "cold"), (-1, "unused"), (None, "null")],
        "key long, label string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(rows, table, how, as_if_huge):
    assert collect_sorted_rows(
        balanced_join(rows, table, "key", how)
    ) == collect_sorted_rows(rows.join(table, "key", how))


def test_salting_spreads_duplicates_and_null_keys_across_partitions(
    rows, table, as_if_huge, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "30"}
    )
    joined_df = balanced_join(rows, table.filter("label != 'hot again'"), "key", "left")
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 100
    )


def test_large_full_outer_join_matches_plain_join(rows, table, as_if_huge):
    assert collect_sorted_rows(
        full_outer_join(rows, table, "key")
    ) == collect_sorted_rows(rows.join(table, "key", "full"))


def test_fits_broadcast_uses_materialized_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    assert fits_broadcast(materialize(spark.range(10)))
    assert not fits_broadcast(materialize(spark.range(100_000)))


def test_look_up_falls_back_for_missing_codes_and_null_values(spark):
    lookup_df = spark.createDataFrame(
        [("a", "x"), ("b", None)], "code string, value string"
    )
    codes_df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "code string")
    actual = collect_sorted_rows(
        look_up(codes_df, "code", lookup_df, "label", lit("?"))
    )
    assert actual == [(None, "?"), ("a", "x"), ("b", "?"), ("c", "?")]


def test_flag_matches_joins_after_aggregation(spark, rows, capsys):
    flagged_df = flag_matches(rows.groupBy("key").count(), spark.range(2).toDF("key"))
    assert collect_sorted_rows(flagged_df.filter("listed OR count > 1")) == [
        (None, 300, False),
        (0, 300, True),
        (1, 1, True),
    ]
    flagged_df.filter("listed").explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("count(1)")


def test_unseen_rows_avoids_null_key_skew(rows, table, as_if_huge, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "30"}
    )
    partition_ids = (
        unseen_rows(rows, table, "key")
        .selectExpr("spark_partition_id() AS task")
        .collect()
    )
    assert len(partition_ids) == 599 and max(Counter(partition_ids).values()) < 100


def test_unseen_rows_never_matches_null_keys(spark):
    incoming_df, stored_df = (
        spark.createDataFrame([(key,) for key in keys], "key int")
        for keys in ([1, 2, 2, None], [1, 1, 3, None])
    )
    assert collect_sorted_rows(unseen_rows(incoming_df, stored_df, "key")) == [
        (None,),
        (2,),
        (2,),
    ]


def test_unseen_rows_uses_requested_partition_count(spark):
    unseen_df = unseen_rows(spark.range(3000), spark.range(1000, 5000), "id", tasks=20)
    assert unseen_df.selectExpr("id", "spark_partition_id() AS task").selectExpr(
        "count(*)", "max(id)", "count(DISTINCT task)"
    ).first() == (1000, 999, 20)


@pytest.mark.parametrize(
    "words, expected", [(1000, [-64, -1, 0, 63]), (1, [-65, -64, -1, 0, 63, 64])]
)
def test_mark_candidates_has_no_false_negatives_at_any_bitmap_size(
    spark, monkeypatch, words, expected
):
    monkeypatch.setattr("starmill.operators.joins.FEW_ROWS", words)
    keys_df = spark.createDataFrame(
        [(-64,), (-1,), (0,), (63,), (63,), (None,)], "number long"
    )
    flagged_df = mark_candidates(spark.range(-70, 70), col("id"), keys_df, "passes")
    assert flagged_df.count() == 140
    assert sorted(row.id for row in flagged_df.filter("passes").collect()) == expected
