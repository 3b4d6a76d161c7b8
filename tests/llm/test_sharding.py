import random
import zlib
from collections import Counter

import pytest

from starmill.llm.queries import document_shards
from starmill.llm.sharding import interleave_shards
from tests.llm.support import assert_runs_without_python, physical_plan
from tests.support.compare import collect_sorted_rows


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def shuffle_sizes(plan):
    """Yield the size in bytes of each shuffle. The plan must already have run with adaptive execution disabled."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("dataSize").value()
    for index in range(plan.children().size()):
        yield from shuffle_sizes(plan.children().apply(index))


@pytest.fixture
def mixture(spark):
    source_expr = "CASE WHEN id < 2000 THEN 'hot' WHEN id < 2100 THEN NULL ELSE string(id DIV 700) END AS source"
    return spark.range(5003).selectExpr("id AS doc_id", source_expr)


def test_shards_and_their_prefixes_preserve_source_distribution(
    mixture, without_broadcasts
):
    rows = interleave_shards(mixture, 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    totals = Counter(row.source for row in rows)
    for shard in range(7):
        for limit in (100, 1000):
            prefix_counts = Counter(
                row.source for row in rows if row.shard == shard and row.slot < limit
            )
            assert all(
                abs(prefix_counts[source] - total * prefix_counts.total() / len(rows))
                < 3
                for source, total in totals.items()
            )


def test_order_depends_on_seed_but_not_partitioning(mixture, configure):
    baseline = collect_sorted_rows(interleave_shards(mixture, 3))
    assert baseline != collect_sorted_rows(interleave_shards(mixture, 3, seed=1))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert baseline == collect_sorted_rows(interleave_shards(mixture.repartition(5), 3))


def test_preserves_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (None, "a", ""),
        (1, "a", "x" * 1_000_000),
        (1, "a", "y"),
        (2, "b", "z"),
        (2, "b", "z"),
    ]
    conflicting_cols = [
        "'old' AS shard",
        "1 AS rank",
        "2 AS row",
        "3 AS cell",
        "4 AS group",
        "map(1, 2) AS `a.b`",
    ]
    documents = spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).selectExpr("*", *conflicting_cols)
    sharded_df = interleave_shards(documents, 8)
    assert sharded_df.columns == [*documents.columns, "slot"]
    actual = sharded_df.collect()
    assert_balanced_and_contiguous(actual, 8)
    assert Counter(row[:3] for row in actual) == Counter(rows) and {
        row[4:8] for row in actual
    } == {(1, 2, 3, 4)}
    assert interleave_shards(documents.limit(0), 8).collect() == []


@pytest.mark.parametrize("as_query", [True, False])
def test_text_column_is_shuffled_exactly_once(spark, tmp_path, configure, as_query):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = [
        (doc_id, "a", random.Random(doc_id).randbytes(5000).hex())
        for doc_id in range(40)
    ]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).write.parquet(path)
    result = (
        document_shards(spark, str(tmp_path))
        if as_query
        else interleave_shards(spark.read.parquet(path), 8)
    )
    assert len(result.collect()) == len(rows)
    text_bytes = sum(len(text) for *_, text in rows)
    assert (
        sum(
            size >= text_bytes
            for size in shuffle_sizes(result._jdf.queryExecution().executedPlan())
        )
        == 1
    )


def test_sample_is_sharded_without_python_or_a_global_sort(spark, sample_dir, sample):
    result = document_shards(spark, sample_dir)
    assert_runs_without_python(result)
    assert "SinglePartition" not in physical_plan(result)
    rows = result.collect()
    texts = {row["doc_id"]: row["text"].encode() for row in sample("documents")}
    assert_balanced_and_contiguous(rows, 8)
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
