import pytest

from starmill.plans.quality.queries import dq_cancelled_measures, dq_diverted_measures
from tests.support.compare import collect_sorted_rows
from tests.support.sources import make_flight, write_sources


@pytest.mark.parametrize("query", [dq_cancelled_measures, dq_diverted_measures])
def test_detects_fact_measures_that_were_not_nulled(
    spark, tmp_path, monkeypatch, query
):
    source_dir = write_sources(
        tmp_path,
        raw_flights=[make_flight(), make_flight(cancelled=1), make_flight(diverted=1)],
    )
    monkeypatch.setattr("starmill.plans.fact.rows.blank_measures", lambda df: df)
    assert collect_sorted_rows(query(spark, source_dir), "table_name") == [
        ("fact_flights",),
        ("stg_flights",),
    ]
