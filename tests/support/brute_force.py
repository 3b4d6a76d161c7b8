"""Brute-force reference for name resolution, using base names and cosine similarities from the SQL definitions."""

from collections import defaultdict
from functools import cache

from tests.support.compare import run_sql_definition, to_tuples


def shortest_first(name):
    return len(name), name


def common_subsequence_length(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_char in enumerate(left):
        for j, right_char in enumerate(right):
            lengths[i + 1][j + 1] = (
                lengths[i][j] + 1
                if left_char == right_char
                else max(lengths[i][j + 1], lengths[i + 1][j])
            )
    return lengths[-1][-1]


def token_score(left, right):
    left, right = (" ".join(sorted(name.split(" "))) for name in (left, right))
    return 200 * common_subsequence_length(left, right) / (len(left) + len(right))


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def assign_leaders(names, edges):
    """Map each name, in shortest-first order, to its first neighbouring cluster leader, or to itself if none exists."""
    neighbours, leaders = build_adjacency(edges), {}
    for name in sorted(names, key=shortest_first):
        candidate_leaders = [
            neighbour
            for neighbour in neighbours[name]
            if leaders.get(neighbour) == neighbour
        ]
        leaders[name] = min(candidate_leaders, key=shortest_first, default=name)
    return leaders


def find_connected_components(edges):
    """Return the graph's connected components as sets of names."""
    neighbours = build_adjacency(edges)
    components = []
    visited = set()
    for name in neighbours:
        component, frontier = set(), {name} - visited
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        visited |= component
        components += [component] if component else []
    return components


@cache
class ResolutionResults:
    """Expected results of each name resolution step for one directory of source tables."""

    def __init__(self, source_dir):
        self.known = dict(to_tuples(run_sql_definition("mfr_known_rules", source_dir)))
        self.bases = dict(to_tuples(run_sql_definition("mfr_base_names", source_dir)))
        self.cosines = {
            (a, b): cosine
            for a, b, cosine in to_tuples(
                run_sql_definition("mfr_cosine_pairs", source_dir)
            )
        }
        self.scores = {pair: token_score(*pair) for pair in self.cosines}
        self.links = [pair for pair, score in self.scores.items() if score > 80]
        self.leaders = assign_leaders(set(self.bases.values()), self.links)
        self.mapping = {
            name: manufacturer or self.leaders[self.bases[name]]
            for name, manufacturer in self.known.items()
        }
        self.families = [
            (
                name,
                min(component, key=shortest_first),
                len(component),
                len({self.leaders[member] for member in component}),
            )
            for component in find_connected_components(self.links)
            for name in component
        ]
