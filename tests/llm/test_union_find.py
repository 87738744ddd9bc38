from __future__ import annotations

import random
from collections import defaultdict

from tillbook.llm.union_find import EDGE_SCHEMA, find_roots


def test_finds_chain_star_and_pair_components_across_multiple_tasks(spark):
    chain = range(-300, 300)
    star = range(1000, 1400)
    pairs = [(n, n + 1) for n in range(5000, 5100, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    random.Random(0).shuffle(edges)
    nodes_by_root = defaultdict(list)
    for node, root in find_roots(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=150
    ).collect():
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(list, [chain, star, *pairs])
    )
