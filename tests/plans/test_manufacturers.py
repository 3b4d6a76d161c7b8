"""Test manufacturer name resolution against a brute-force reference, and the lifecycle of the stored mapping."""

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmill.cli import discover_queries
from starmill.plans.manufacturers import mapping, queries, resolution
from tests.support.background import run_queries_concurrently
from tests.support.brute_force import ResolutionResults
from tests.support.compare import (
    DEFINITIONS,
    assert_same_rows,
    run_sql_definition,
    sort_rows,
    collect_sorted_rows,
    to_tuples,
)
from tests.support.sources import write_sources

QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("mfr_") and name not in DEFINITIONS and name != "mfr_label_model"
}


@pytest.fixture(scope="module")
def results(spark, source_dir):
    futures = run_queries_concurrently(spark, source_dir, QUERIES_WITHOUT_SQL)
    return lambda name: to_tuples(futures[name].result())


@pytest.fixture
def truth(source_dir):
    return ResolutionResults(source_dir)


def load_aliases(source_dir):
    return dict(to_tuples(pq.read_table(f"{source_dir}/mfr_aliases.parquet")))


def resolve_in_isolation(folder, names):
    return ResolutionResults(
        write_sources(folder, raw_registry=[{"mfr": name} for name in names])
    )


def test_token_scores(results, truth):
    assert_same_rows(
        results("mfr_token_sort_check"),
        [(*pair, score, score > 80) for pair, score in truth.scores.items()],
    )


def test_approximate_search_has_90_percent_recall_and_no_false_positives(
    results, truth
):
    approx_pairs = results("mfr_pairs_approx")
    assert (
        len({(a, b) for a, b, _ in approx_pairs})
        == len(approx_pairs)
        >= 0.9 * len(truth.cosines)
    )
    assert all(
        cosine == pytest.approx(truth.cosines[a, b]) for a, b, cosine in approx_pairs
    )


def test_clusters(results, truth):
    sizes = Counter(truth.leaders.values())
    assert_same_rows(
        results("mfr_leader_clusters"),
        [(name, leader, sizes[leader]) for name, leader in truth.leaders.items()],
    )


def test_connected_components(results, truth):
    assert_same_rows(results("mfr_similarity_components"), truth.families)


def test_mapping(results, truth):
    assert_same_rows(results("mfr_mapping"), truth.mapping.items())


def test_skew_handling_does_not_change_results(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("starmill.operators.similarity.TEXTS_PER_TILE", 3)
    monkeypatch.setattr("starmill.operators.similarity.CROWD_SIZE", 3)
    resolver = resolution.NameResolver(queries.mfr_name_population(spark, sample_dir))
    expected = ResolutionResults(sample_dir)
    assert resolver.crowds is not None
    assert_same_rows(resolver.mapping().collect(), expected.mapping.items())
    assert_same_rows(resolver.families().collect(), expected.families)


def test_large_component_is_resolved_with_few_comparisons_per_name(spark, monkeypatch):
    pair_counts = []
    original_check_pairs = resolution.check_pairs

    def count_and_check(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_check_pairs(pairs_df)

    monkeypatch.setattr(resolution, "check_pairs", count_and_check)
    monkeypatch.setattr("starmill.operators.similarity.CROWD_SIZE", 20)
    unrelated_names_df = spark.range(3000).selectExpr(
        "upper(left(md5(string(id)), 12)) AS mfr_raw"
    )
    similar_names_df = spark.range(1000).selectExpr(
        "repeat('ZORVAK QUIXTON FLYWORKS ', 5) || id"
    )

    components_df = resolution.NameResolver(
        unrelated_names_df.union(similar_names_df)
    ).families()

    assert collect_sorted_rows(
        components_df.select("family_size", "leaders").distinct()
    ) == [(1000, 1)]
    assert sum(pair_counts) < 5 * 1000


def test_resolution_is_unchanged_without_broadcast_joins(spark, awkward_dir, request):
    query_names = (
        "mfr_mapping",
        "mfr_pairs_approx",
        "mfr_similarity_components",
        "mfr_label_model",
    )
    selected_queries = {name: discover_queries()[name] for name in query_names}
    baseline = run_queries_concurrently(spark, awkward_dir, selected_queries)
    request.getfixturevalue("as_if_huge")
    for name, future in run_queries_concurrently(
        spark, awkward_dir, selected_queries
    ).items():
        assert_same_rows(to_tuples(future.result()), to_tuples(baseline[name].result()))


def test_statistics(results, truth):
    name_count = len(truth.known)
    unmatched_count = len(truth.bases)
    expected = [
        (
            name_count,
            name_count - unmatched_count,
            unmatched_count,
            len(truth.leaders),
            len(set(truth.mapping.values())),
        )
    ]
    assert results("mfr_mapping_stats") == expected


def test_agreement_metrics_match_brute_force_pair_counts(results, truth, source_dir):
    labels = {
        name: label
        for name, label in load_aliases(source_dir).items()
        if label is not None and name in truth.mapping
    }
    confusion_matrix = Counter(
        (truth.mapping[a] == truth.mapping[b], labels[a] == labels[b])
        for a, b in combinations(labels, 2)
    )
    true_positives = confusion_matrix[True, True]
    predicted_positives = true_positives + confusion_matrix[True, False]
    actual_positives = true_positives + confusion_matrix[False, True]
    precision_recall = [
        true_positives / total if total else None
        for total in (predicted_positives, actual_positives)
    ]
    assert_same_rows(
        results("mfr_mapping_agreement"),
        [
            (
                len(labels),
                predicted_positives,
                actual_positives,
                true_positives,
                *precision_recall,
            )
        ],
    )


def test_reuse_leaves_new_names_unmapped_until_a_refresh(
    results, truth, source_dir, tmp_path
):
    registry_names = [
        name
        for name, row_count, _ in to_tuples(
            run_sql_definition("mfr_name_population", source_dir)
        )
        if row_count
    ]
    initial_mapping = resolve_in_isolation(tmp_path, registry_names).mapping
    initial_counts = len(initial_mapping), len(set(initial_mapping.values()))
    assert sorted(results("mfr_mapping_reuse")) == [
        (1, "built", *initial_counts, 0),
        (2, "reused", *initial_counts, len(truth.mapping) - len(initial_mapping)),
        (3, "built", len(truth.mapping), len(set(truth.mapping.values())), 0),
    ]


def test_extend_mapping_keeps_stored_entries_and_resolves_unmatched_names_in_isolation(
    results, truth, source_dir, tmp_path
):
    by_method = defaultdict(dict)
    for name, label, method in results("mfr_mapping_extend"):
        by_method[method][name] = label
    assert by_method["stored"] == load_aliases(source_dir)
    expected = sorted(truth.mapping.keys() - by_method["stored"].keys())
    assert sorted([*by_method["alias"], *by_method["resolved"]]) == expected
    assert (
        by_method["resolved"]
        == resolve_in_isolation(tmp_path, by_method["resolved"]).mapping
    )


def test_new_spelling_takes_the_smallest_label_of_its_base_name(spark):
    entries = [
        ("ACME INC", "Zed"),
        ("ACME CO", "Acme"),
        ("ACME LTD", None),
        ("INC", "Nobody"),
        ("PIPER CO", "Piper"),
    ]
    stored_df = spark.createDataFrame(entries, "mfr_raw string, mfr_clean string")
    names_df = spark.createDataFrame(
        [("THE ACME",), ("LLC",), ("PIPER INC",), ("ACME LTD",)], "mfr_raw string"
    )
    extended_df = mapping.extend_mapping(stored_df, names_df)
    added_rows = [
        ("LLC", "", "resolved"),
        ("PIPER INC", "Piper", "alias"),
        ("THE ACME", "Acme", "alias"),
    ]
    assert collect_sorted_rows(extended_df) == sort_rows(
        [(*entry, "stored") for entry in entries] + added_rows
    )


def test_stored_mapping_round_trips_through_csv(spark, warehouse):
    entries = [
        ("", ""),
        (' A, "B"\t', " a "),
        ("TWO\nLINES\r", "back\\"),
        ("NULL", None),
        ("MFR_RAW", "MFR_CLEAN"),
        ("#1", "x"),
        ("\\N", "\\\\N"),
        ("\\\\N", "\\N"),
    ]
    table = mapping.open_mapping(warehouse)
    mapping.store_mapping(
        table,
        spark.createDataFrame(entries, "mfr_raw string, mfr_clean string").coalesce(1),
    )
    assert collect_sorted_rows(
        mapping.read_mapping(mapping.open_mapping(warehouse))
    ) == sort_rows(entries)
    (file,) = Path(table.folder.location).rglob("part-*.csv")
    assert file.read_text().startswith("MFR_RAW,MFR_CLEAN\n")


def test_only_committed_mapping_is_reused(spark, warehouse):
    mapping_df = spark.createDataFrame([("A", "B")], "mfr_raw string, mfr_clean string")
    mapping.open_mapping(warehouse).draft(mapping_df)
    assert not mapping.open_mapping(warehouse).exists
    mapping.store_mapping(mapping.open_mapping(warehouse), mapping_df)
    fail_on_read_df = spark.range(1).selectExpr(
        "string(raise_error('names were read')) AS mfr_raw"
    )
    assert (
        mapping.ensure_mapping(mapping.open_mapping(warehouse), fail_on_read_df)
        == "reused"
    )


def test_label_model_recovers_held_out_labels(spark, sample_dir, warehouse):
    aliases = load_aliases(sample_dir)
    names_by_label = defaultdict(list)
    for name, label in aliases.items():
        names_by_label[label].append(name)
    held_out = {
        max(names)
        for label, names in names_by_label.items()
        if label is not None and len(names) >= 3
    }
    unlisted = ResolutionResults(sample_dir).mapping.keys() - aliases.keys()

    predictions = queries.mfr_label_model(
        spark, sample_dir, warehouse.folder.location
    ).collect()

    expected_roles = [(name, "held_out") for name in held_out] + [
        (name, "unlisted") for name in unlisted
    ]
    assert sorted((row.mfr_raw, row.role) for row in predictions) == sorted(
        expected_roles
    )
    assert all(
        (
            row.confidence is None
            if row.predicted_label is None
            else 0 <= row.confidence <= 1
        )
        for row in predictions
    )
    match_counts = Counter(
        row.predicted_label == aliases[row.mfr_raw]
        for row in predictions
        if row.role == "held_out" and row.predicted_label
    )
    accuracy = match_counts[True] / len(held_out)
    error_rate = match_counts[False] / len(held_out)
    assert accuracy >= 0.7 and error_rate <= 0.15
    assert_same_rows(
        warehouse.read("audit.label_model_quality").collect(),
        [(len(held_out), accuracy, error_rate)],
    )
