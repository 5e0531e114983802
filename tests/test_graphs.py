"""Tests for connected components that span multiple edge chunks."""

import random

import pytest

from tastegrid.operators.components import connected_components
from tests.support import create_df, collect_sorted


@pytest.mark.parametrize("chunk_edges", [16, 100_000])
def test_components_of_long_chain_star_and_isolated_nodes(spark, chunk_edges):
    rng = random.Random(5)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(500)]
    chain = ids[:300]
    star = ids[300:495]
    isolated = ids[495:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (isolated[0], isolated[0]),
    ]
    edges = rng.sample(edges * 2, 2 * len(edges))
    result = connected_components(
        create_df(spark, "node bigint, weight bigint", [(node, 2) for node in ids]),
        create_df(spark, "a bigint, b bigint", edges),
        chunk_edges,
    )
    components = [chain, star, *([node] for node in isolated)]
    expected = [
        (node, min(nodes), len(nodes), 2 * len(nodes))
        for nodes in components
        for node in nodes
    ]
    assert collect_sorted(result) == sorted(expected)
