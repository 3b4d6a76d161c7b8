import numpy as np

from starmill.llm.embedding_duplicates import embedding_duplicate_groups
from starmill.llm.range_search import ShardIndex
from starmill.llm.small_world import SmallWorld
from tests.llm.support import components
from tests.support.compare import sort_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_audited_beam_width_gives_high_recall_on_unseen_queries(monkeypatch):
    monkeypatch.setattr("starmill.llm.range_search.FIRST_BEAM", 2)
    rng = np.random.default_rng(9)
    unit_vectors = normalize_vectors(rng.standard_normal((6000, 64)))
    index = ShardIndex(
        SmallWorld.build(unit_vectors.astype(np.float32), 0.95), unit_vectors, 0.95
    )
    queries = normalize_vectors(
        unit_vectors[:2000] + 0.025 * rng.standard_normal((2000, 64))
    ).astype(np.float32)
    beam_width = index.audited_beam(queries[:0], 0.99)
    assert 2 < beam_width < 600 and len(index.graph.layers) == 3
    query_indices, hub_indices = index.cells_in_reach(queries, beam_width)
    assert (query_indices == hub_indices).sum() >= 0.97 * len(queries)


def test_clusters_chains_and_pairs_approximate_brute_force(spark, without_broadcasts):
    rng = np.random.default_rng(10)
    base_vectors = rng.standard_normal((2000, 32))
    tight_cluster = base_vectors[0] + 0.05 * rng.standard_normal((1200, 32))
    loose_cluster = base_vectors[1] + 0.25 * rng.standard_normal((500, 32))
    chain = base_vectors[2] + np.cumsum(0.2 * rng.standard_normal((100, 32)), axis=0)
    vectors = np.vstack(
        [
            base_vectors,
            tight_cluster,
            loose_cluster,
            chain,
            base_vectors[:400] + 0.3 * rng.standard_normal((400, 32)),
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::9]]))
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    degrees = adjacency.sum(axis=1) - 1
    expected = components(range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist())

    embeddings = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    ids, n_links, component_ids, is_kept = np.array(
        collect_sorted_rows(embedding_duplicate_groups(embeddings, shard_size=900))
    ).T
    assert ids.tolist() == list(expected) and (is_kept == (ids == component_ids)).all()
    assert (n_links <= degrees).all() and all(
        expected[vec_id] == expected[root] for vec_id, root in zip(ids, component_ids)
    )
    assert np.mean(n_links[degrees > 0] / degrees[degrees > 0]) > 0.99
    assert np.mean(component_ids == list(expected.values())) > 0.99


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1.1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (23, [-1.0, -1.0]),
        (24, [1.0, 1.0, 0.0]),
        (25, [2.0]),
        (26, [3.0]),
        *enumerate(invalid_vectors),
    ]
    embeddings = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS kept"
    )
    expected = [
        (20, 3, 20),
        (20, 3, 20),
        (21, 3, 20),
        (22, 3, 20),
        (25, 1, 25),
        (26, 1, 25),
    ]
    expected += [
        (singleton_id, 0, singleton_id)
        for singleton_id in (None, 23, 24, *range(len(invalid_vectors)))
    ]
    assert collect_sorted_rows(embedding_duplicate_groups(embeddings)) == sort_rows(
        (*row, row[0] == row[2]) for row in expected
    )
    assert embedding_duplicate_groups(embeddings.limit(0)).collect() == []
