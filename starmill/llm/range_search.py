"""Cosine similarity range search over a shard, with the beam width tuned to a target recall."""

from collections.abc import Iterator

import numpy as np

from starmill.llm.arrays import counts_to_offsets, concat_ranges, run_bounds
from starmill.llm.small_world import SmallWorld

FIRST_BEAM = 16
AUDIT_QUERIES = 256

# The graph uses single precision, so its cutoff is relaxed slightly before exact verification.
_TOLERANCE = 1e-4

_COSINES_PER_BATCH = 2**20


class ShardIndex:
    """A shard's search graph and double-precision unit vectors. A *cell* is a hub and the vectors assigned to it."""

    def __init__(self, graph: SmallWorld, unit_vectors: np.ndarray, threshold: float):
        self.graph = graph
        self.units = unit_vectors
        self.threshold = threshold
        radius = np.zeros(len(unit_vectors))
        np.maximum.at(
            radius,
            graph.hub,
            np.arccos(
                np.einsum("nd,nd->n", unit_vectors, unit_vectors[graph.hub]).clip(-1, 1)
            ),
        )
        # By the triangle inequality for angles, a query less similar to a hub than this has no match in its cell.
        self._reach = (
            np.cos(np.minimum(np.arccos(threshold) + radius, np.pi)) - _TOLERANCE
        )
        self._by_cell = np.argsort(graph.hub, kind="stable")
        self._cell_sizes = np.bincount(graph.hub)
        self._cell_starts = counts_to_offsets(self._cell_sizes)

    def members(self, hubs: np.ndarray) -> np.ndarray:
        return self._by_cell[
            concat_ranges(self._cell_starts[hubs], self._cell_sizes[hubs])
        ]

    def cells_in_reach(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return a (2, n) array of (query, hub) pairs whose cell may contain a match.

        Queries whose hits fill more than half the beam are retried with a wider beam.
        """
        results = [np.empty((2, 0), np.int64)]
        pending = np.arange(len(queries))
        while len(pending):
            needs_retry = np.zeros(len(pending), bool)
            for rows, hubs, cosines in self.graph.search(queries[pending], beam_width):
                is_hit = cosines >= self._reach[hubs]
                needs_retry[rows] = (is_hit.sum(axis=1) > beam_width // 2) & (
                    beam_width < len(self.units)
                )
                row, column = np.nonzero(is_hit & ~needs_retry[rows, None])
                results.append(np.stack([pending[rows[row]], hubs[row, column]]))
            pending = pending[needs_retry]
            beam_width = 4 * beam_width
        return np.hstack(results)

    def audited_beam(self, queries: np.ndarray, target_recall: float) -> int:
        """Double the beam width until it reaches `target_recall` on a sample, measured against brute force.

        Few real queries have a match, so the sample also includes shard vectors rotated by exactly the
        threshold angle, which is the hardest case.
        """
        rng = np.random.default_rng(0)
        base_vectors = self.units[rng.integers(len(self.units), size=AUDIT_QUERIES)]
        orthogonal = rng.standard_normal(base_vectors.shape)
        orthogonal -= (
            base_vectors * np.einsum("nd,nd->n", orthogonal, base_vectors)[:, None]
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-9)
        rotated = (
            self.threshold * base_vectors + np.sqrt(1 - self.threshold**2) * orthogonal
        )
        sample = np.vstack(
            [rotated, queries[rng.permutation(len(queries))[:AUDIT_QUERIES]]],
            dtype=np.float32,
        )

        hubs = np.flatnonzero(self._cell_sizes)
        hub_batches = np.array_split(
            hubs, len(hubs) * len(sample) // _COSINES_PER_BATCH + 1
        )
        expected_hits = sum(
            (sample @ self.graph.units[batch].T >= self._reach[batch]).sum()
            for batch in hub_batches
        )
        beam_width = FIRST_BEAM
        while (
            beam_width < len(self.units)
            and self.cells_in_reach(sample, beam_width).shape[1]
            < target_recall * expected_hits
        ):
            beam_width *= 2
        return beam_width


def iter_verified_edges(
    left: ShardIndex, right: ShardIndex, target_recall: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unique node pairs from `left` and `right` that meet the similarity threshold, in bounded batches.

    Each shard queries the other. Cell pairs found in either direction are compared exactly, block by block.
    """
    cell_pairs = _find_candidate_cells(left, right, target_recall)
    cell_pairs = (
        np.sort(cell_pairs, axis=0)
        if left is right
        else np.hstack(
            [cell_pairs, _find_candidate_cells(right, left, target_recall)[::-1]]
        )
    )
    cell_pairs = np.unique(cell_pairs, axis=1)
    bounds = run_bounds(cell_pairs[0])
    for start, stop in zip(bounds[:-1], bounds[1:]):
        left_members = left.members(cell_pairs[0, start : start + 1])
        right_members = right.members(cell_pairs[1, start:stop])
        if (
            left is right
            and len(left_members) == len(right_members) == 1
            and left_members[0] == right_members[0]
        ):
            continue
        for block in np.array_split(
            left_members,
            len(left_members) * len(right_members) // _COSINES_PER_BATCH + 1,
        ):
            row, column = np.nonzero(
                left.units[block] @ right.units[right_members].T >= left.threshold
            )
            src, dst = block[row], right_members[column]
            dedup_mask = (
                (left is not right)
                | (src < dst)
                | (left.graph.hub[src] != right.graph.hub[dst])
            )
            yield src[dedup_mask], dst[dedup_mask]


def _find_candidate_cells(
    query_shard: ShardIndex, index: ShardIndex, target_recall: float
) -> np.ndarray:
    queries = query_shard.graph.units
    query_indices, hubs = index.cells_in_reach(
        queries, index.audited_beam(queries, target_recall)
    )
    return np.stack([query_shard.graph.hub[query_indices], hubs])
