"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Queries traverse the graph in batches so that the search is vectorized. Nodes are inserted in input
order, which must be random. Any prefix is then a random sample, and each upper layer is simply a
snapshot of the graph after inserting the first sixteenth of the nodes in the layer below.

A cluster of near-duplicates would trap any search that enters it. A node inserted close to an existing
one therefore becomes a *satellite* of that *hub*: it gets no edges and is retrieved through the hub.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starmill.llm.arrays import concat_ranges, run_bounds

NEW_EDGES = 16
DEGREE = 32
LAYER_RATIO = 16
BUILD_BEAM_WIDTH = 40
UPPER_BEAM_WIDTH = 4

# Per-batch limits on the number of queries and the size of their visited-node mask.
_QUERIES_PER_BATCH = 512
_VISITED_BYTES = 2**24

# A beam is a sorted row of keys. Each key packs the distance, the node id and an "expanded" flag.
_NO_KEY = np.iinfo(np.int64).max


@dataclass
class SmallWorld:
    """HNSW index. `layers` holds adjacency lists padded with -1, top layer first. `hub` maps each hub to itself."""

    units: np.ndarray
    hub: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, unit_vectors: np.ndarray, satellite_threshold: float
    ) -> "SmallWorld":
        graph = cls(unit_vectors, np.arange(len(unit_vectors)), [])
        num_inserted = 1
        for size in layer_sizes(len(unit_vectors)):
            layer = np.full((size, DEGREE), -1, np.int32)
            if graph.layers:
                layer[:num_inserted] = graph.layers[-1]
            graph.layers.append(layer)
            while num_inserted < size:
                nodes = np.arange(
                    num_inserted,
                    min(
                        num_inserted + min(num_inserted // 2 + 1, _QUERIES_PER_BATCH),
                        size,
                    ),
                )
                graph._insert(nodes, satellite_threshold)
                num_inserted += len(nodes)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, the `beam_width` nearest hubs found (padded with -1) and their cosines.

        If the beam can hold every node, the search starts from all hubs and is exact.
        """
        batch_size = int(
            np.clip(
                _VISITED_BYTES
                // max(len(self.units), beam_width * self.units.shape[1]),
                1,
                _QUERIES_PER_BATCH,
            )
        )
        entry_points = (
            np.unique(self.hub)
            if beam_width >= len(self.units)
            else np.zeros(1, np.int64)
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            keys = np.sort(
                self._keys(batch, np.tile(entry_points, (len(batch), 1))), axis=1
            )
            if len(entry_points) == 1:
                for layer in self.layers:
                    keys = self._walk(
                        layer,
                        batch,
                        keys,
                        (
                            beam_width
                            if layer is self.layers[-1]
                            else min(beam_width, UPPER_BEAM_WIDTH)
                        ),
                    )
            distances = (keys >> 32).astype(np.int32).view(np.float32)
            yield np.arange(start, start + len(batch)), _decode_node_ids(
                keys
            ), np.where(keys == _NO_KEY, -2, 2 - distances)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_keys: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer, repeatedly expanding the nearest unexpanded node in the beam."""
        keys = np.full((len(queries), beam_width), _NO_KEY)
        keys[:, : entry_keys.shape[1]] = np.where(
            entry_keys == _NO_KEY, entry_keys, entry_keys & ~1
        )
        result = keys.copy()
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active[:, None], _decode_node_ids(keys)] = True
        while len(active):
            best = np.arange(len(active)), (keys & 1).argmin(axis=1)
            neighbours = layer[_decode_node_ids(keys[best])]
            keys[best] |= 1
            new_keys = np.where(
                visited[active[:, None], neighbours],
                _NO_KEY,
                self._keys(queries[active], neighbours),
            )
            visited[active[:, None], neighbours] = True
            keys = np.sort(np.hstack([keys, new_keys]), axis=1)[:, :beam_width]
            done = np.bitwise_and.reduce(keys, axis=1) & 1 == 1
            result[active[done]] = keys[done]
            active, keys = active[~done], keys[~done]
        return result

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.einsum(
            "qnd,qd->qn", self.units.take(nodes, axis=0, mode="clip"), queries
        )

    def _keys(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        # Positive floats keep their sort order when reinterpreted as integers.
        return (2 - self._cosines(queries, nodes)).view(np.int32).astype(
            np.int64
        ) << 32 | nodes << 1

    def _insert(self, nodes: np.ndarray, satellite_threshold: float) -> None:
        """Insert a batch of nodes, choosing neighbours from search results and the nearest hubs in the batch."""
        _, nearest_hubs, cosines = map(
            np.concatenate,
            zip(*self.search(self.units[nodes], min(BUILD_BEAM_WIDTH, nodes[0]))),
        )
        self.hub[nodes] = np.where(
            cosines[:, 0] >= satellite_threshold, nearest_hubs[:, 0], nodes
        )
        batch_cosines = self.units[nodes] @ self.units[nodes].T
        is_near_duplicate = np.tril(batch_cosines >= satellite_threshold, -1)
        for row in np.flatnonzero(
            is_near_duplicate.any(axis=1) & (self.hub[nodes] == nodes)
        ):
            self.hub[nodes[row]] = nodes[
                is_near_duplicate[row] & (self.hub[nodes] == nodes)
            ].min(initial=nodes[row])

        is_hub = self.hub[nodes] == nodes
        if is_hub.any():
            hubs = nodes[is_hub]
            batch_cosines = batch_cosines[np.ix_(is_hub, is_hub)]
            peer_indices = np.argsort(
                np.where(np.tri(len(hubs), k=-1, dtype=bool), -batch_cosines, 2), axis=1
            )[:, : NEW_EDGES // 2]
            peers = np.where(hubs[peer_indices] < hubs[:, None], hubs[peer_indices], -1)
            neighbours = self._diverse(
                hubs, np.hstack([nearest_hubs[is_hub], peers]), NEW_EDGES
            )
            self.layers[-1][hubs, : neighbours.shape[1]] = neighbours
            self._link_back(np.repeat(hubs, neighbours.shape[1]), neighbours.ravel())

    def _link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add a limited number of reverse edges to each target, pruning neighbour lists that exceed `DEGREE`."""
        order = np.argsort(targets, kind="stable")[(targets < 0).sum() :]
        sources = sources[order]
        targets = targets[order]
        layer = self.layers[-1]
        bounds = run_bounds(targets)
        nodes = targets[bounds[:-1]]
        counts = np.minimum(np.diff(bounds), NEW_EDGES // 2)
        edges = np.hstack(
            [layer[nodes], np.full((len(nodes), NEW_EDGES // 2), -1, np.int32)]
        )
        insert_indices = np.repeat(np.arange(len(nodes)), counts), concat_ranges(
            (edges >= 0).sum(axis=1), counts
        )
        edges[insert_indices] = sources[concat_ranges(bounds[:-1], counts)]
        layer[nodes] = edges[:, :DEGREE]
        overflow_rows = np.flatnonzero(edges[:, DEGREE] >= 0)
        for start in range(0, len(overflow_rows), _QUERIES_PER_BATCH):
            rows = overflow_rows[start : start + _QUERIES_PER_BATCH]
            layer[nodes[rows]] = self._diverse(nodes[rows], edges[rows], DEGREE)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select each node's `count` nearest candidates, ranking last any that are closer to a selected neighbour."""
        cosines = np.where(
            candidates < 0, -2, self._cosines(self.units[nodes], candidates)
        )
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.units[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_occluded = candidates < 0
        for index in range(candidates.shape[1] - 1):
            is_occluded[:, index + 1 :] |= (
                occludes[:, index, index + 1 :] & ~is_occluded[:, index, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_occluded, axis=1, kind="stable")[:, :count], 1
        )


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the size of each layer, top layer first. Each layer holds a prefix of the nodes."""
    return (
        [num_nodes]
        if num_nodes < 4 * LAYER_RATIO
        else [*layer_sizes(num_nodes // LAYER_RATIO), num_nodes]
    )


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1
