"""Near-duplicate detection for embeddings, using a small-world graph index per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, size
from pyspark.sql.types import StructType

from starmill.llm.arrays import to_list_array
from starmill.llm.components import connected_components, spanning_edges
from starmill.llm.range_search import ShardIndex, iter_verified_edges
from starmill.llm.small_world import DEGREE, SmallWorld, layer_sizes
from starmill.sources.scratch import materialize

MIN_SHARDS = 4

_NODE_SCHEMA = "node int, hub int, edges array<int>"
_SEARCH_RESULT_SCHEMA = "id long, links long, root long"


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.99,
    shard_size: int = 50_000,
) -> DataFrame:
    """Group near-duplicates, returning vec_id, n_links, component_id and kept for each (vec_id, embedding) row.

    Two vectors are linked if the search finds the pair and their double-precision cosine similarity is at
    least `threshold`. `n_links` is the number of other vectors linked directly, `component_id` is the minimum
    id in the connected component, and `kept` is true for the vector with that id.

    Identical vectors are deduplicated, then hash-partitioned into shards of up to roughly `shard_size`. Every
    vector queries every shard's graph, and the beam width grows until recall measured against brute force
    reaches `target_recall`. Each task loads two shards and emits only link counts and a spanning forest, never
    all pairs. Cost scales with vectors times shards, so use the largest shards that fit in memory:
    a task needs about 80 * `shard_size` * dimensions bytes.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Neither
    are rows with a null id, which are kept with a null component. Vectors of different dimensions never link.
    Repeated rows count as duplicates of each other. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    is_valid = """id IS NOT NULL AND exists(vector, x -> x != 0)
                AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector"
    ).selectExpr(
        "*",
        f"if({is_valid}, struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low), NULL) AS digest",
    )
    distinct_df = materialize(
        vectors_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("dimensions", size("vector"))
    )
    matches_df = materialize(
        _search_all_pairs(
            _build_shards(distinct_df, threshold, shard_size), threshold, target_recall
        )
    )
    components_df = connected_components(
        matches_df.filter("id != root").select("id", "root")
    )
    groups_df = materialize(
        distinct_df.join(
            matches_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components_df, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component",
        )
    )
    return vectors_df.join(groups_df, "digest", "left").selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component, id) <=> id AS kept",
    )


def _build_shards(
    distinct_df: DataFrame, threshold: float, shard_size: int
) -> DataFrame:
    num_shards = expr(
        f"int(greatest(ceil(count(*) / {shard_size}), {MIN_SHARDS})) AS shards"
    )
    sharded_df = distinct_df.join(
        materialize(distinct_df.groupBy("dimensions").agg(num_shards)), "dimensions"
    )
    sharded_df = sharded_df.selectExpr(
        "* EXCEPT (digest)",
        "int(pmod(digest.high, shards)) AS shard",
        "digest.low AS draw",
    )
    grouped = sharded_df.groupBy("dimensions", "shard")
    schema = StructType([*sharded_df.schema, *StructType.fromDDL(_NODE_SCHEMA)])
    return materialize(
        grouped.applyInArrow(lambda rows: _build_shard(rows, threshold), schema).drop(
            "draw"
        )
    )


def _search_all_pairs(
    nodes_df: DataFrame, threshold: float, target_recall: float
) -> DataFrame:
    """Search every shard pair and return one (id, links, root) row per linked vector per pair."""
    replicated_df = nodes_df.selectExpr("*", "explode(sequence(0, shards - 1)) AS met")
    pairs_df = replicated_df.selectExpr(
        "*", "least(shard, met) AS first", "greatest(shard, met) AS second"
    )
    grouped = pairs_df.groupBy("dimensions", "first", "second")
    return grouped.applyInArrow(
        lambda rows: _search_pair(rows, threshold, target_recall), _SEARCH_RESULT_SCHEMA
    )


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    """L2-normalize the vectors in double precision, rescaling first so that squaring cannot overflow."""
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .reshape(len(rows), -1)
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _layer_membership(num_nodes: int) -> np.ndarray:
    """Return a boolean (node, layer) mask of the layers each node belongs to."""
    return np.arange(num_nodes)[:, None] < layer_sizes(num_nodes)


def _build_shard(rows: pa.Table, threshold: float) -> pa.Table:
    """Build a shard's graph and append each vector's node index, hub and edges across all of its layers."""
    rows = rows.sort_by("draw")
    graph = SmallWorld.build(_unit_vectors(rows).astype(np.float32), threshold)
    layer_mask = _layer_membership(len(rows))
    edges = np.empty((*layer_mask.shape, DEGREE), np.int32)
    for level, layer in enumerate(graph.layers):
        edges[: len(layer), level] = layer
    graph_columns = {
        "node": np.arange(len(rows), dtype=np.int32),
        "hub": graph.hub.astype(np.int32),
        "edges": to_list_array(
            edges[layer_mask].ravel(), DEGREE * layer_mask.sum(axis=1)
        ),
    }
    return pa.table({name: rows[name] for name in rows.column_names} | graph_columns)


def _load_shard(rows: pa.Table, threshold: float) -> ShardIndex:
    unit_vectors = _unit_vectors(rows)
    layer_mask = _layer_membership(len(rows))
    edges = pc.list_flatten(rows["edges"]).to_numpy().reshape(-1, DEGREE)
    levels = np.nonzero(layer_mask)[1]
    layers = [edges[levels == level] for level in range(layer_mask.shape[1])]
    return ShardIndex(
        SmallWorld(unit_vectors.astype(np.float32), rows["hub"].to_numpy(), layers),
        unit_vectors,
        threshold,
    )


def _search_pair(rows: pa.Table, threshold: float, target_recall: float) -> pa.Table:
    rows = rows.sort_by([("shard", "ascending"), ("node", "ascending")])
    ids = rows["id"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    second_offset = int(
        np.searchsorted(rows["shard"].to_numpy(), rows["second"][0].as_py())
    )
    if rows["first"][0] == rows["second"][0]:
        shard = _load_shard(rows, threshold)
        edge_batches = iter_verified_edges(shard, shard, target_recall)
    elif 0 < second_offset < len(rows):
        first_shard = _load_shard(rows[:second_offset], threshold)
        second_shard = _load_shard(rows[second_offset:], threshold)
        edge_batches = iter_verified_edges(first_shard, second_shard, target_recall)
    else:
        edge_batches = ()

    link_counts = np.zeros(len(rows), np.int64)
    forests = [np.empty((2, 0), np.int64)]
    for src, dst in edge_batches:
        dst = dst + second_offset
        np.add.at(link_counts, src, copy_counts[dst])
        np.add.at(link_counts, dst, copy_counts[src])
        forests.append(np.stack(spanning_edges(src, dst)))
    roots = np.arange(len(rows))
    np.put(roots, *spanning_edges(*np.hstack(forests)))
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "links": link_counts[has_links],
            "root": ids[roots[has_links]],
        }
    )
