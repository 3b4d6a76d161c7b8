from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import near_duplicates
from starmill.llm.minhash import ShingleSets, SimilarityConfig, filter_candidate_pairs
from starmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starmill.llm.queries import document_near_duplicates
from tests.llm.support import find_duplicate_groups, generate_words, shingles
from tests.support.compare import sort_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string"


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tile rows processed in each pass."""
    row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return row_counts


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_words(rng, 1)[0]
    return words


def expected_rows(texts, shingle_size):
    groups = find_duplicate_groups(texts, shingle_size)
    return [
        (
            doc_id,
            len(shingles(texts[doc_id], shingle_size)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé\x00\xa0 \t\n", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingle_sets_match_python_sets(texts, shingle_size):
    shingle_sets = ShingleSets(pa.array(texts, pa.string()), shingle_size)
    expected = [shingles(text, shingle_size) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    non_empty = np.flatnonzero(shingle_sets.sizes)
    for i in non_empty:
        assert shingle_sets.shared(i, non_empty).tolist() == [
            len(expected[i] & expected[j]) for j in non_empty
        ]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng, texts = Random(5), []
    for _ in range(2000):
        words = generate_words(rng, 100, 10**12)
        texts += [" ".join(words), " ".join(words[:80]), " ".join(words[:50])]
    signatures = ShingleSets(pa.array(texts), 1).signatures()
    base_indices = np.arange(0, len(texts), 3)
    min_matches = SimilarityConfig().matches_needed()
    assert (
        filter_candidate_pairs(
            signatures, np.stack([base_indices, base_indices + 1]), min_matches
        ).shape[1]
        == 2000
    )
    assert (
        filter_candidate_pairs(
            signatures, np.stack([base_indices, base_indices + 2]), min_matches
        ).shape[1]
        == 0
    )
    assert all(
        stricter > default
        for stricter, default in zip(
            SimilarityConfig(miss_probability=0.01).matches_needed(), min_matches
        )
    )


@pytest.mark.parametrize("size", [2, 5])
def test_loose_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, without_broadcasts, size
):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
    monkeypatch.setattr(near_duplicates, "CROWD_BLOCKS", 2)
    rng = Random(size)
    base, passage, chain = (generate_words(rng, 100) for _ in range(3))
    texts = [
        apply_random_edits(rng, base, rng.randrange(16 // size)) for _ in range(150)
    ]
    texts += [passage + generate_words(rng, rng.randrange(8, 40)) for _ in range(150)]
    texts += [chain := apply_random_edits(rng, chain, 1) for _ in range(80)]
    at_threshold = generate_words(rng, 10 + size - 1)
    texts += [
        at_threshold,
        at_threshold[:-2],
        at_threshold[3:],
        ["one"],
        ["ONE"],
        ["one", "two"],
        [],
        [],
    ]
    rng.shuffle(texts)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(texts, -50)}
    result = near_duplicate_groups(
        spark.createDataFrame(list(texts.items()), SCHEMA), SimilarityConfig(size)
    )
    assert collect_sorted_rows(result) == expected_rows(texts, size)


def test_large_duplicate_cluster_scales_linearly(spark, tile_rows):
    rng = Random(6)
    base = generate_words(rng, 200)
    documents = spark.createDataFrame(
        [
            (doc_id, " ".join(apply_random_edits(rng, base, doc_id % 2)))
            for doc_id in range(6000)
        ],
        SCHEMA,
    )
    assert collect_sorted_rows(
        near_duplicate_groups(documents).groupBy("component_id").count()
    ) == [(0, 6000)]
    assert tile_rows[0] < 10 * 3000 and tile_rows[1] == 0


def test_compares_cluster_with_borderline_candidates_once_across_bands(
    spark, tile_rows
):
    rng = Random(12)
    base = generate_words(rng, 200)
    texts = {
        doc_id: " ".join(apply_random_edits(rng, base, 1 if doc_id < 300 else 6))
        for doc_id in range(330)
    }
    result = near_duplicate_groups(spark.createDataFrame(list(texts.items()), SCHEMA))
    assert collect_sorted_rows(result) == expected_rows(texts, 5)
    assert 0 < tile_rows[1] < 2 * len(texts)


def test_skips_pairwise_comparison_for_large_bucket_sharing_only_a_passage(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(near_duplicates, "CROWD_BLOCKS", 0)
    rng = Random(11)
    passage = generate_words(rng, 70)
    rows = [
        (doc_id, " ".join(passage + generate_words(rng, 30))) for doc_id in range(3000)
    ]
    assert (
        near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
        .filter("kept")
        .count()
        == 3000
    )
    assert tile_rows[1] == 0


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(Random(7), 200_000))
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (5, "A\nb"),
        (6, "c"),
        (6, "d"),
    ]
    rows += [
        (7, long_text),
        (8, f"new {long_text}"),
        (9, long_text[: len(long_text) // 2]),
    ]
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "0 AS id", "*", "1 AS kept", "2 AS row"
    )
    groups = [
        (1, 1),
        (2, 2),
        (3, 3),
        (None, None),
        (4, 4),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
        (7, 7),
        (8, 7),
        (9, 9),
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(documents), "doc_id", "component_id", "kept"
    )
    assert actual == sort_rows(
        (doc_id, component_id, doc_id == component_id)
        for doc_id, component_id in groups
    )
    expected_deduplicated = [
        (0, *rows[index], 1, 2) for index in (0, 1, 2, 3, 4, 7, 9, 11)
    ]
    assert collect_sorted_rows(drop_near_duplicates(documents)) == sort_rows(
        expected_deduplicated
    )


def test_drops_duplicates_when_ids_exceed_broadcast_limit(spark, without_broadcasts):
    rows = [(None, "a b"), (1, None), (2, "a b"), (2, "a b"), (3, "A B"), (4, "c")]
    documents = (
        spark.createDataFrame(rows, "doc_id int, text string")
        .coalesce(1)
        .selectExpr("0 AS block", "*")
    )
    assert collect_sorted_rows(drop_near_duplicates(documents)) == [
        (0, *rows[index]) for index in (0, 1, 2, 5)
    ]


def test_sample_matches_brute_force(spark, sample_dir, sample):
    expected = expected_rows(
        {row["doc_id"]: row["text"] for row in sample("documents")}, 2
    )
    assert collect_sorted_rows(document_near_duplicates(spark, sample_dir)) == expected
