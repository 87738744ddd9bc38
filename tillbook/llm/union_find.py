"""Distributed union-find.

Each task runs union-find on its local edges, so a node that appears in several tasks can have several roots. The edges
between those roots form a contracted graph with the same connected components, which is solved the same way. Roots are
chosen by a hash reseeded at each level, so no ordering of node ids can cause slow convergence. Each level uses only as
many partitions as its edge count requires, because larger partitions contract the graph further.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.parcels import mix_hash64
from tillbook.llm.tasks import Batches, chunk_by_size, map_batches, stored
from tillbook.operators.keyed import join_salted

EDGE_SCHEMA = "node long, other long"


class UnionFind:
    """Vectorised union-find over the integers 0 to ``size - 1``. The root of each set is its smallest member."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def find_roots(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` in the edge list (``node``, ``other``) to a ``root`` that identifies its connected component.

    Each task holds at most roughly ``links_per_task`` edges at a time, regardless of component size.
    """
    # Materialise first, as the edges usually come from a Python UDF. Chaining two in one task needs two Python workers,
    # and the executor would keep both, along with their memory, for as long as it has Python work.
    levels = []
    edges = stored(edges.select("node", "other"))
    while True:
        find_roots_fn = partial(
            _find_local_roots, level=len(levels), links_per_task=links_per_task
        )
        local_roots = map_batches(edges, find_roots_fn, "node long, root long")
        local_roots = stored(
            local_roots.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        levels.append(local_roots.select("node", F.col("roots")[0].alias("root")))
        edges = local_roots.select(
            F.col("roots")[0].alias("node"), F.explode("roots").alias("other")
        )
        edges = edges.filter(F.col("node") != F.col("other"))
        edge_count = edges.count()
        if not edge_count:
            break
        edges = edges.repartition(math.ceil(edge_count / links_per_task))

    roots = levels.pop()
    while levels:
        joined = join_salted(
            levels.pop(), roots.toDF("root", "higher"), ["root"], "left"
        )
        roots = stored(
            joined.select("node", F.coalesce("higher", "root").alias("root"))
        )
    return roots


def _find_local_roots(batches: Batches, level: int, links_per_task: int) -> Batches:
    for chunk in chunk_by_size(batches, len, links_per_task):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        priorities = mix_hash64(
            mix_hash64(endpoints.view(np.uint64)) + np.uint64(level)
        )
        _, first_indices, node_indices = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        forest = UnionFind(len(first_indices))
        forest.unite(*node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[forest.roots]})
