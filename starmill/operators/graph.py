"""Graph clustering of texts linked by pairwise edges.

Edges have the columns `earlier` and `later`: texts are ordered by length, then by code point. Both
algorithms are iterative. Each iteration range-partitions the graph alphabetically, resolves what it
can within each partition, and propagates the results to other partitions through joins. Similar
texts mostly sort close together, so even long chains converge in a few iterations.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from starmill.operators.joins import balanced_join, look_up
from starmill.operators.rows import top_n_per_key, union_all
from starmill.sources.scratch import materialize

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of texts to explore per hot key in successive rounds. None takes all remaining leaders: a
# group that is still not covered after this many texts is not dense.
_HOT_KEY_QUOTAS = (2, 32, 512, None)

# Number of edges a task processes per batch, and the maximum propagation steps within a batch.
# Anything left unresolved is handled in a later iteration.
EDGES_PER_BATCH = 1_000_000
_STEPS_PER_PASS = 1000


def sort_key_sql(text_expr: str) -> str:
    """Build SQL for the text sort key: shortest first, then by code point."""
    return f"named_struct('size', length({text_expr}), 'text', {text_expr})"


def min_by_sort_key(text_expr: str) -> Column:
    """Return an aggregate expression for the first text in `sort_key_sql` order."""
    return expr(f"min({sort_key_sql(text_expr)}).text")


def greedy_leaders(edges: DataFrame) -> DataFrame:
    """Run greedy leader clustering and return (text, leader) for each follower. All other texts are leaders.

    This is equivalent to visiting the texts in order, making each unassigned one a leader and
    assigning its unassigned neighbours to it. The leaders form the lexicographically first maximal
    independent set, which can be computed in parallel (Blelloch, Fineman and Shun, SPAA 2012): a text
    is a leader once all its earlier neighbours are known to be followers.
    """
    followers = [edges.selectExpr("later AS text").limit(0)]
    unresolved = edges
    while not unresolved.isEmpty():
        leader_edges = balanced_join(
            unresolved,
            _find_confirmed_leaders(unresolved).toDF("earlier"),
            "earlier",
            "semi",
        )
        followers.append(
            materialize(leader_edges.selectExpr("later AS text").distinct())
        )
        unresolved = materialize(
            _remove_edges(
                _remove_edges(unresolved, "earlier", followers[-1]),
                "later",
                followers[-1],
            )
        )
    leader_edges = _remove_edges(edges, "earlier", union_all(followers))
    return materialize(
        leader_edges.groupBy(col("later").alias("text")).agg(
            min_by_sort_key("earlier").alias("leader")
        )
    )


def lazy_greedy_leaders(
    texts: DataFrame,
    hot_key_texts: DataFrame,
    get_outgoing_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute `greedy_leaders` when `hot_key_texts` (key, text) may have too many edges to enumerate.

    A follower's outgoing edges do not affect the result. `get_outgoing_edges` is first called for texts
    with no hot key and for the first few texts of each hot key, which tend to cover the rest. It is
    called again until every leader's edges are known, so the result is exact.
    """
    unexplored = hot_key_texts
    non_hot_texts = [texts.join(hot_key_texts, "text", "anti")]
    edges = []
    candidate_leaders = hot_key_texts
    for quota in cycle(_HOT_KEY_QUOTAS):
        selected = (
            top_n_per_key(
                candidate_leaders, ["key"], [length("text"), col("text")], quota
            )
            if quota
            else candidate_leaders
        )
        source_nodes = materialize(
            union_all([selected.select("text").distinct(), *non_hot_texts])
        )
        edges.append(get_outgoing_edges(source_nodes))
        followers = greedy_leaders(union_all(edges))
        unexplored = materialize(unexplored.join(source_nodes, "text", "anti"))
        non_hot_texts = []
        candidate_leaders = unexplored.join(followers, "text", "anti")
        if candidate_leaders.isEmpty():
            return followers


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (text, component) for every text with an edge. A component is labelled by an arbitrary member.

    Each iteration merges texts into their minimum-hash neighbour and continues on the contracted graph.
    The hash is reseeded every time, so any graph converges in a logarithmic number of iterations (Łącki,
    Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).
    """
    labels = None
    for seed in count():
        roots = materialize(_local_roots(edges, seed))
        labels = (
            roots
            if labels is None
            else materialize(_map_to_roots(labels, "component", roots))
        )
        contracted = _map_to_roots(
            _map_to_roots(edges, "earlier", roots), "later", roots
        ).filter("earlier != later")
        edges = materialize(contracted.select("earlier", "later").distinct())
        if edges.isEmpty():
            return labels


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest connected node ID for each node in `range(num_nodes)`, computed within one task.

    Uses union-find: repeatedly attach each root to its smallest neighbour, then compress the paths.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _remove_edges(edges: DataFrame, endpoint: str, texts: DataFrame) -> DataFrame:
    return balanced_join(edges, texts.toDF(endpoint), endpoint, "anti")


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    return look_up(df, column, roots, into=column, default=col(column))


def _find_confirmed_leaders(edges: DataFrame) -> DataFrame:
    """Return the texts that can be confirmed as leaders within a single partition.

    Each text has one row with its in-degree and one per earlier neighbour. The rows of a high-degree
    text may span several partitions.
    """
    endpoints = edges.selectExpr("stack(2, earlier, 0, later, 1) AS (text, neighbours)")
    in_degrees = endpoints.groupBy("text").agg(F.sum("neighbours").alias("neighbours"))
    return (
        in_degrees.unionByName(
            edges.selectExpr("later AS text", "earlier AS neighbour"),
            allowMissingColumns=True,
        )
        .repartitionByRange("text", "neighbour")
        .mapInArrow(_find_partition_leaders, "text string")
    )


def _local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return (text, component), mapping each text to the minimum-hash text connected to it within a task."""
    ranked_endpoints = [
        column
        for endpoint in ("earlier", "later")
        for column in (f"xxhash64({seed}, {endpoint}) AS {endpoint}_rank", endpoint)
    ]
    return (
        edges.repartitionByRange("earlier", "later")
        .selectExpr(*ranked_endpoints)
        .mapInArrow(_find_partition_roots, "text string, rank long, root string")
        .groupBy("text")
        .agg(expr("min(struct(rank, root)).root AS component"))
    )


def _find_partition_leaders(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the texts whose earlier neighbours are all known to be followers.

    A text with incoming edges in another batch or partition stays unresolved.
    """
    for batch in _rebatch_edges(batches):
        in_degrees = batch.filter(batch["neighbour"].is_null())
        edges = batch.filter(batch["neighbour"].is_valid())
        texts, (node_ids, later, earlier) = _dictionary_encode(
            in_degrees["text"], edges["text"], edges["neighbour"]
        )
        remaining_in_degree = np.full(len(texts), -1)
        is_follower = np.zeros(len(texts), bool)
        remaining_in_degree[node_ids] = in_degrees["neighbours"].to_numpy()
        for _ in range(_STEPS_PER_PASS):
            if not len(new_followers := later[remaining_in_degree[earlier] == 0]):
                break
            is_follower[new_followers] = True
            np.subtract.at(remaining_in_degree, later[is_follower[earlier]], 1)
            is_unresolved = ~is_follower[earlier] & ~is_follower[later]
            earlier = earlier[is_unresolved]
            later = later[is_unresolved]
        yield pa.record_batch({"text": texts.filter(remaining_in_degree == 0)})


def _find_partition_roots(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in _rebatch_edges(batches):
        texts, (earlier, later) = _dictionary_encode(edges["earlier"], edges["later"])
        ranks = np.empty(len(texts), np.int64)
        ranks[earlier], ranks[later] = (
            edges["earlier_rank"].to_numpy(),
            edges["later_rank"].to_numpy(),
        )
        nodes_by_rank = np.argsort(ranks)
        positions = np.argsort(nodes_by_rank)
        roots = nodes_by_rank[
            min_reachable_nodes(positions[earlier], positions[later], len(texts))[
                positions
            ]
        ]
        yield pa.record_batch(
            {"text": texts, "rank": ranks[roots], "root": texts.take(roots)}
        )


def _dictionary_encode(*columns: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary of distinct texts, and each column as indices into it."""
    encoded = pa.concat_arrays(columns).dictionary_encode()
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy(), np.cumsum([len(column) for column in columns[:-1]])
    )


def _rebatch_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
