import random

import pytest

from flatlens.llm import components
from flatlens.operators import staging
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import connected_components


@pytest.mark.parametrize("links_per_task", [60, 1_000_000])
def test_chains_stars_and_cycles_resolve_to_min_node_id(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    monkeypatch.setattr(staging, "BROADCAST_LIMIT_BYTES", 100 * links_per_task)
    chain = random.Random(1).sample(range(-20, 20), 40)
    star = [(999, leaf) for leaf in range(500, 600)]
    edges = [*zip(chain, chain[1:]), *star, (70, 70), (80, 81), (81, 80), (80, 81)]
    actual = components.connected_components(
        spark.createDataFrame(edges, components.LINK_SCHEMA)
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_tuples(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
