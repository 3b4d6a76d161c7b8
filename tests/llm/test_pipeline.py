import pytest

import corpus_pipeline
from starmill.llm.tables import read_table
from starmill.sources.scratch import materialize
from tests.llm.support import find_duplicate_groups, make_overlap_finder


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, sample, tmp_path, monkeypatch
):
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    long_text = " ".join(f"the {number} of" for number in range(30_000))
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, "1234"),
        (-4, long_text),
        (-4, long_text),
        (None, "the one of the that"),
    ]
    documents = read_table(spark, sample_dir, "documents").unionByName(
        spark.createDataFrame(edge_case_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    documents = documents.selectExpr(
        "*", "1 AS kept", "2 AS score", "3 AS identity", "4 AS length"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, sample_dir, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    results = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: results.append(materialize(df)) or results[-1],
    )
    corpus_pipeline.run(spark, str(tmp_path))

    assert [result.columns for result in results[:3]] == [documents.columns] * 3
    identified, deduplicated, decontaminated, packed = (
        result.toArrow()["doc_id"].to_pylist() for result in results
    )
    assert {-1, -2, -3}.isdisjoint(identified) and len(identified) > 0.97 * len(texts)
    groups = find_duplicate_groups(
        {doc_id: texts[doc_id] for doc_id in identified if doc_id in texts}, 5
    )
    assert len(deduplicated) == len(set(deduplicated)) and set(deduplicated) == {
        *groups.values(),
        -4,
        None,
    }
    find_overlap = make_overlap_finder(
        (item["item_id"], item["text"]) for item in sample("benchmark")
    )
    contaminated = {
        doc_id for doc_id in deduplicated if find_overlap(texts.get(doc_id))[1]
    }
    assert (
        contaminated
        and set(packed) == set(decontaminated) == set(deduplicated) - contaminated
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, sample_dir, stage):
    assert (
        stage(
            spark, read_table(spark, sample_dir, "documents").limit(0), sample_dir
        ).collect()
        == []
    )
