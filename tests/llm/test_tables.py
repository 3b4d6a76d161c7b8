import pytest

from starmill.llm.tables import broadcast_if_small, sparse_join, use_small_batches
from tests.llm.support import physical_plan, count_shuffled_rows
from tests.support.compare import collect_sorted_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_sets_small_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    use_small_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "3m"
    session.conf.set(MAX_BATCH_BYTES_KEY, "100m")
    use_small_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "100m"


@pytest.mark.parametrize("rows, broadcast", [(10, True), (11, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, configure, monkeypatch, rows, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("starmill.llm.tables.BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(broadcast_if_small(spark.range(rows)), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast


@pytest.mark.parametrize(
    "limits",
    [
        {"tables.BROADCAST_ROWS": 1000},
        {},
        {"bloom.MAX_BLOCKS": 1},
        {"tables.SATURATING_KEYS": 10},
    ],
    ids=["broadcast", "filter", "false positives", "shuffle"],
)
def test_sparse_join_matches_regular_join_for_each_strategy(
    spark, without_broadcasts, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(f"starmill.llm.{name}", value)
    left_df = spark.range(0, 600, 1, 2).selectExpr(
        "id AS block", "int(nullif(id % 400, 7)) AS doc_id", "'x' AS words"
    )
    right_df = spark.range(0, 900, 6, 2).selectExpr(
        "nullif(id % 600, 12) AS doc_id", "id AS component"
    )
    for how in ("inner", "left", "semi", "anti"):
        result = sparse_join(left_df, right_df, "doc_id", how)
        assert result.columns == left_df.columns + ["component"] * (
            how in ("inner", "left")
        )
        assert collect_sorted_rows(result) == collect_sorted_rows(
            left_df.join(right_df, "doc_id", how), *result.columns
        )


def test_sparse_join_without_broadcast_shuffles_only_candidate_rows(
    spark, without_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    documents = spark.range(0, 50_000, 1, 2).selectExpr("id", "string(id) AS text")
    unmatched_df = sparse_join(documents, spark.range(0, 50_000, 50, 2), "id", "anti")
    assert len(unmatched_df.collect()) == 49_000
    assert 1000 <= count_shuffled_rows(unmatched_df) < 2100
