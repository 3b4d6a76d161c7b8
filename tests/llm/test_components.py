from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.components import connected_components, spanning_edges
from starmill.sources.scratch import materialize
from tests.llm.support import components
from tests.support.compare import collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_point_to_smallest_id_in_component(edges):
    expected = components({node for edge in edges for node in edge}, edges)
    ids, roots = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(ids, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("links_per_task", [10_000, 300])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("starmill.llm.components.LINKS_PER_TASK", links_per_task)
    rng = Random(4)
    edges = [*pairwise(range(-300, 300)), *pairwise(rng.sample(range(1000, 1600), 600))]
    edges += [(5000, leaf) for leaf in range(2000, 2800)]
    edges += [tuple(rng.sample(range(3000, 3500), 2)) for _ in range(300)]
    actual = connected_components(
        materialize(spark.createDataFrame(edges, "a long, b long"))
    )
    assert collect_sorted_rows(actual) == sorted(
        components({node for edge in edges for node in edge}, edges).items()
    )
