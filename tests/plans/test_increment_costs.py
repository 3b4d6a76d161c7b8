"""Test the shuffle and storage overhead of an incremental load, excluding the fact rows themselves."""

import pytest

from starmill.operators import checks
from starmill.plans.star import Star
from tests.support.compare import collect_sorted_rows
from tests.support.sources import make_flight, write_sources


@pytest.fixture
def star(spark, tmp_path_factory):
    folder = write_sources(
        tmp_path_factory.mktemp("costs"),
        raw_flights=[make_flight()],
        raw_registry=[{"n_number": "1", "mfr": "ZORVAK INC"}],
        raw_aircraft_db=[{"registration": "N1", "manufacturername": "Zorvak Inc"}],
        mfr_aliases=[{"mfr_raw": "ZORVAK INC", "mfr_clean": "Zorvak"}],
    )
    return Star.from_folder(spark, folder)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hashes_per_row, most_counted", [(256, 30), (1, 1004)])
def test_violation_counts_prune_keys_and_stay_exact_when_hashes_collide(
    spark, monkeypatch, hashes_per_row, most_counted
):
    monkeypatch.setattr(checks, "HASHES_PER_ROW", hashes_per_row)
    prefiltered_dfs = []
    original_prefilter = checks._blank_rare_values
    monkeypatch.setattr(
        checks,
        "_blank_rare_values",
        lambda *args: prefiltered_dfs.append(original_prefilter(*args))
        or prefiltered_dfs[-1],
    )
    df = spark.createDataFrame(
        [("a", key) for key in [*range(1000), 7, 7, 8, None, None]],
        "part string, key int",
    )
    violations_df = checks.count_candidate_violations(
        df, [checks.unique("rows", "key"), checks.not_null("rows", "key")], "part"
    )
    assert collect_sorted_rows(violations_df, "check_no", "value", "occurrences") == [
        ("0", "7", 3),
        ("0", "8", 2),
        ("1", "", 2),
    ]
    assert prefiltered_dfs[0].filter("`0` IS NOT NULL").count() < most_counted


def test_small_alias_table_avoids_registry_shuffle(star, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "hashpartitioning" not in physical_plan(star["stg_registry"])
    assert collect_sorted_rows(star["stg_registry"], "manufacturer") == [("Zorvak",)]


def test_aircraft_db_is_not_reranked_for_large_alias_table(star, as_if_huge):
    assert "Window" not in physical_plan(star["stg_aircraft_db"])
    assert collect_sorted_rows(
        star["stg_aircraft_db"], "tail_number", "manufacturer"
    ) == [("N1", "Zorvak")]
