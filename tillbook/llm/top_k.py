"""Exact top-k search by inner product.

Queries are broadcast to the candidate partitions in blocks of bounded size. Each task multiplies a block by its
candidate shards one tile at a time, keeping only the top k per query from each tile. The per-task lists are tree-merged
and materialised before the next block starts, so each step handles a bounded number of lists per query and candidate
vectors are never shuffled.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.llm.tasks import (
    Batches,
    chunk_by_size,
    collect_in_blocks,
    map_batches,
    stored,
)
from tillbook.operators.keyed import union_by_name

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_MAX_LONG = 2**63 - 1


def all_finite(vector: Column) -> Column:
    """Return true unless the vector is null or contains a null, infinity or NaN."""
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.coalesce(is_finite, F.lit(False))


def quantise(vector: Column, scale: int) -> Column:
    """Convert each component x to floor(scale * x) as a long. Return null unless all components are finite."""
    limit = F.lit(float(_MAX_LONG))
    scaled = F.transform(
        vector,
        lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, limit), -limit)),
    )
    return F.when(all_finite(vector), scaled)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    values_per_task: int = 4_000_000,
    fan_in: int = 16,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Ties go to the smaller id. If both embeddings are integral, the score
    is an exact long that saturates on overflow; otherwise it is a double. Rows with a null id or a vector that fails
    :func:`all_finite` are dropped. Shorter vectors are zero-padded. Queries are deduplicated by id, keeping the vector
    that sorts first; duplicate candidates are ranked separately. Other columns are ignored, and the result is empty if
    either input is. A block or shard holds about ``values_per_task`` components, or a single vector longer than that.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries = (
        _filter_valid_vectors(queries, numeric_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates, numeric_type)

    (width,) = queries.agg(F.greatest(F.max(F.size("embedding")), F.lit(1))).first()
    schema = f"query_id long, best array<struct<loss {numeric_type}, vec_id long>>"
    block_results = []
    for block in collect_in_blocks(
        queries, "vec_id", F.lit(8 * (width + 2 * k)), 8 * values_per_task
    ):
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(block)
        search_fn = partial(
            _search_partition,
            asked=broadcast_queries,
            width=width,
            k=k,
            skip_own_id=skip_own_id,
            shard_values=values_per_task,
        )
        top_k_lists = map_batches(candidates, search_fn, schema).withColumn(
            "shard", F.spark_partition_id()
        )
        block_results.append(
            stored(
                _merge_top_k(top_k_lists, candidates.rdd.getNumPartitions(), k, fan_in)
            )
        )
        broadcast_queries.destroy()
    top_k_lists = union_by_name(block_results)
    hits = top_k_lists.select("query_id", F.posexplode("best").alias("place", "hit"))
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
    )


def _filter_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    return vectors.filter(F.col("vec_id").isNotNull() & all_finite(F.col("embedding")))


def _merge_top_k(top_k_lists: DataFrame, shards: int, k: int, fan_in: int) -> DataFrame:
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    top_k_lists = top_k_lists.groupBy(
        "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
    ).agg(merged)
    return (
        top_k_lists
        if shards <= fan_in
        else _merge_top_k(top_k_lists, math.ceil(shards / fan_in), k, fan_in)
    )


def _search_partition(
    batches: Batches,
    asked: Broadcast,
    width: int,
    k: int,
    skip_own_id: bool,
    shard_values: int,
) -> Batches:
    rows_per_shard = max(shard_values // width, 1)
    slices = (
        batch.slice(start, rows_per_shard)
        for batch in batches
        for start in range(0, len(batch), rows_per_shard)
    )
    for shard in map(pa.Table.from_batches, chunk_by_size(slices, len, rows_per_shard)):
        yield from _search_shard(
            asked.value, shard.sort_by("vec_id"), width, k, skip_own_id
        ).to_batches()


def _search_shard(
    query_block: pa.Table, shard: pa.Table, width: int, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top-k (loss, id) pairs in ascending order, where loss is the negated score."""
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(query_block["embedding"], width)
    candidates = _to_matrix(shard["embedding"], width)
    best_scores = np.empty((len(queries), min(k, len(candidate_ids))), queries.dtype)
    best_ids = np.empty(best_scores.shape, np.int64)
    sentinel_score = np.iinfo(np.int64).min if queries.dtype == np.int64 else -np.inf
    queries, candidates = _cast_to_exact_dtype(queries, candidates)

    for row_start in range(0, len(queries), _TILE_QUERIES):
        rows = slice(row_start, row_start + _TILE_QUERIES)
        scores, hit_ids = best_scores[rows, :0], best_ids[rows, :0]
        for column_start in range(0, len(candidates), _TILE_CANDIDATES):
            columns = slice(column_start, column_start + _TILE_CANDIDATES)
            tile = _compute_inner_products(
                queries[rows], candidates[columns], best_scores.dtype
            )
            if skip_own_id:
                tile[query_ids[rows, None] == candidate_ids[columns]] = sentinel_score
            indices = _top_k_indices(tile, k)
            scores = np.hstack([scores, np.take_along_axis(tile, indices, axis=1)])
            hit_ids = np.hstack([hit_ids, candidate_ids[columns][indices]])
            indices = _top_k_indices(scores, k)
            scores, hit_ids = np.take_along_axis(
                scores, indices, axis=1
            ), np.take_along_axis(hit_ids, indices, axis=1)
        score_order = np.argsort(-scores, axis=1, kind="stable")
        best_scores[rows], best_ids[rows] = (
            np.take_along_axis(values, score_order, axis=1)
            for values in (scores, hit_ids)
        )

    is_valid = best_scores != sentinel_score
    hits = pa.StructArray.from_arrays(
        [-best_scores[is_valid], best_ids[is_valid]], ["loss", "vec_id"]
    )
    top_k_lists = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(is_valid.sum(axis=1))]), hits
    )
    return pa.table({"query_id": query_ids, "best": top_k_lists})


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``, beyond which the other operand is all zeros."""
    truncated = pc.list_slice(vectors.combine_chunks(), 0, width)
    values = truncated.flatten().to_numpy()
    matrix = np.zeros((len(truncated), width), values.dtype)
    matrix[np.arange(width) < truncated.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast integer matrices to a dtype that keeps inner products exact, preferring float64 for BLAS speed."""
    if left.dtype != np.int64:
        return left, right
    max_magnitudes = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    score_bound = left.shape[1] * math.prod(max_magnitudes)
    exact_dtype = (
        np.float64
        if score_bound < 2**53
        else np.int64 if score_bound <= _MAX_LONG else object
    )
    return left.astype(exact_dtype), right.astype(exact_dtype)


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, score_dtype: np.dtype
) -> np.ndarray:
    scores = left @ right.T
    if scores.dtype == object:
        scores = scores.clip(-_MAX_LONG, _MAX_LONG)
    return (
        scores.astype(np.int64)
        if score_dtype == np.int64
        else np.nan_to_num(scores, copy=False)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's ``k`` highest scores. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(scores >= kth_score)
    is_tied = scores[rows, columns] == kth_score[rows, 0]
    ties_last_order = np.argsort(2 * rows + is_tied, kind="stable")
    row_starts = np.searchsorted(rows, np.arange(len(scores)))
    return np.sort(columns[ties_last_order][row_starts[:, None] + np.arange(k)], axis=1)
