"""Connected components of a graph with integer node ids, using a bounded number of edges per task."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, min_by, xxhash64

from starmill.llm.arrays import Batches
from starmill.operators.graph import min_reachable_nodes
from starmill.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for each node in a materialized edge list. The component is the smallest reachable id.

    Each task contracts its local components to one root each. A node assigned several roots
    connects them in a smaller graph, which is contracted in the next iteration. Roots are chosen by a
    hash that is reseeded every iteration, so chains shrink by a constant factor regardless of id order.
    The edges of a high-degree node are spread across tasks, and it collects at most one root per task.
    """
    edges, levels = edges.toDF("one", "other"), []
    while (n_partitions := ceil(edges.count() / LINKS_PER_TASK)) > 1:
        seed = lit(len(levels))
        partitioned = edges.repartitionByRange(n_partitions, "one", "other")
        local_roots = _local_roots(
            partitioned.select("*", xxhash64(seed, "one"), xxhash64(seed, "other"))
        )
        min_hash_root = min_by("root", xxhash64(seed, "root")).alias("root")
        roots = materialize(
            local_roots.groupBy("id").agg(
                min_hash_root, collect_set("root").alias("roots")
            )
        )
        levels.append(roots)
        edges = materialize(
            roots.selectExpr(
                "root AS one", "explode(array_remove(roots, root)) AS other"
            ).distinct()
        )

    labels = materialize(
        _local_roots(edges.coalesce(1).select("*", "one", "other")).toDF(
            "id", "component"
        )
    )
    for roots in reversed(levels):
        joined = roots.join(labels.toDF("root", "component"), "root", "left")
        labels = materialize(
            joined.selectExpr("id", "coalesce(component, root) AS component")
        )
    if not levels:
        return labels
    min_ids = materialize(
        labels.groupBy("component").agg(F.min("id").alias("smallest"))
    )
    return materialize(
        labels.join(min_ids, "component").selectExpr("id", "smallest AS component")
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each non-root node to its smallest reachable id."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[min_reachable_nodes(*endpoints.reshape(2, -1), len(ids))]
    return ids[ids != roots], roots[ids != roots]


def _local_roots(ranked_edges: DataFrame) -> DataFrame:
    """Return (id, root) rows, where root is the lowest-ranked node in the id's partition-local component."""
    return ranked_edges.toDF("one", "other", "one_rank", "other_rank").mapInArrow(
        _contract_partition, "id long, root long"
    )


def _contract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        src, dst, src_rank, dst_rank = (
            column.to_numpy() for column in pa.concat_batches(batches).columns
        )
        ids, first_indices, endpoints = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([src_rank, dst_rank])[first_indices], kind="stable"
        )
        roots = min_reachable_nodes(
            *np.argsort(rank_order)[endpoints].reshape(2, -1), len(ids)
        )
        yield pa.record_batch({"id": ids[rank_order], "root": ids[rank_order][roots]})
