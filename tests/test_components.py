from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.support import assert_rows_equal
from tillbook.operators.components import connected_components


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    ]


@pytest.mark.parametrize("spread_over_tasks", [True, False])
def test_components_match_reference_for_chain_star_and_random_graph(
    spark, spread_over_tasks
):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", not spread_over_tasks
    )
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(-600, 0)]
    star_edges = [(node, 1000) for node in range(700, 1300)]
    random_edges = [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(350)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:20] + [(9999, 9999)]
    edges_df = session.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )
    assert_rows_equal(connected_components(edges_df), reference_components(edges))
