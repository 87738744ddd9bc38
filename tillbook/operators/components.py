"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task computes the components of its local edges, and every node is merged into the
lowest-hash node it is connected to in any task. The candidates include its neighbours, so a constant fraction of the
nodes is eliminated on average, regardless of graph topology. A chain of n nodes takes at most about log n iterations,
each on a smaller graph than the last.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.keyed import join_salted
from tillbook.session import checkpoint_dataframe, materialise_parquet

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow record batches a task processes at a time (one million edges by default).
_CHUNKS_PER_BATCH = 100


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` linked to another in a two-column edge list, with its component's ``lowest`` node and ``size``."""
    edges = checkpoint_dataframe(_normalise_edges(edge_list.toDF("node", "other")))
    merge_history = []
    for seed in count():
        merges = checkpoint_dataframe(_compute_merges(edges, seed))
        merge_history.append(merges)
        # A checkpoint here would propagate the optimiser's size estimate, which the joins cube in every iteration.
        edges = materialise_parquet(
            _normalise_edges(
                _relabel_nodes(_relabel_nodes(edges, "node", merges), "other", merges)
            )
        )
        if edges.isEmpty():
            break

    roots = merge_history.pop()
    while merge_history:
        roots = checkpoint_dataframe(_relabel_nodes(merge_history.pop(), "root", roots))
    components = roots.groupBy("root").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return join_salted(roots, components, ["root"]).select("node", "lowest", "size")


def _compute_merges(edges: DataFrame, seed: int) -> DataFrame:
    hashed_edges = edges.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in edges.columns
        }
    )
    local_roots = hashed_edges.mapInArrow(
        _find_local_roots, "node long, root long, root_hash long"
    )
    return local_roots.groupBy("node").agg(F.min_by("root", "root_hash").alias("root"))


def _find_local_roots(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batched(chunks, _CHUNKS_PER_BATCH):
        columns = [column.to_numpy() for column in pa.Table.from_batches(batch).columns]
        nodes, first_indices, endpoints = np.unique(
            np.concatenate(columns[:2]), return_index=True, return_inverse=True
        )
        hashes = np.concatenate(columns[2:])[first_indices]
        hash_order = np.argsort(hashes)
        roots = hash_order[
            _label_components(
                np.argsort(hash_order)[endpoints].reshape(2, -1), len(nodes)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes[hash_order],
                "root": nodes[roots],
                "root_hash": hashes[roots],
            }
        )


def _label_components(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its component. ``endpoints`` is a 2 x N array of edges."""
    roots = np.arange(node_count)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``merges``, leaving unmatched nodes unchanged."""
    joined = join_salted(df, merges.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return canonical_edges.filter(F.col("node") != F.col("other")).distinct()
