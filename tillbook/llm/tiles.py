"""Partition buckets of near-duplicate candidates into tiles small enough to compare in a single task.

A skewed bucket can hold a third of all texts. If they are near-duplicates, one blockwise pass around a hub text
connects them. If they only share a template, that pass finds no edges and an all-pairs comparison would still be
needed. Prefix and positional filtering (Xiao et al., WWW 2008) avoids this without losing edges: similar texts must
share one of their rarest shingles, and template shingles are the most frequent. Only texts that share even rare
shingles with many texts in other components fall back to pairwise block comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.parcels import (
    mix_hash64,
    pack_array,
    encode_varints,
    find_run_boundaries,
    unpack_array,
    decode_varints,
)
from tillbook.llm.tasks import Batches, map_batches, split_batches, stored, get_texts
from tillbook.operators.keyed import join_salted

# Returns each text's sorted, distinct shingle hashes in one concatenated array, and the boundaries between texts.
ShingleSets = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# Counting shingles in a fixed number of bins bounds the data collected and broadcast. Any shingle ordering gives
# the same edges, so hash collisions only cost a little time.
_NUM_HASH_BINS = 1 << 21
_NUM_COUNT_REDUCERS = 4
_BYTES_PER_BATCH = 1 << 18
_ROUNDING_TOLERANCE = 1e-9
_COUNTS_SCHEMA = "cells binary, counts binary"
_PREFIXES_SCHEMA = "bucket long, root long, batch long, smallest double, limit double, nodes array<long>"


def merge_buckets_by_hub(members: DataFrame) -> DataFrame:
    """Merge buckets that share a hub, mapping (``bucket``, ``node``, ``weight``) to (``hub``, ``node``, ``weight``).

    Singleton buckets are dropped. A bucket's hub is the member whose buckets have the largest total size.
    Near-duplicates share most of their buckets, so those buckets all get the same hub.
    """
    bucket_sizes = stored(
        members.groupBy("bucket")
        .agg(F.count("*").alias("company"))
        .filter("company > 1")
    )
    members = stored(join_salted(members, bucket_sizes, ["bucket"]))
    nodes = members.groupBy("node").agg(
        F.sum("company").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    ranked = nodes.select(
        F.explode("buckets").alias("bucket"),
        F.struct("company", "node").alias("standing"),
    )
    hubs = ranked.groupBy("bucket").agg(F.max("standing")["node"].alias("hub"))
    return stored(
        join_salted(members, hubs, ["bucket"])
        .select("hub", "node", "weight")
        .distinct()
    )


def build_hub_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each hub's nodes into ``blocks`` tiles of about ``block_weight``, replicating the hub to each."""
    block_counts = members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    tile = F.xxhash64("hub", F.pmod(F.xxhash64("hub", "node"), "blocks")).alias("tile")
    node_and_hub = F.explode(F.array("node", "hub")).alias("node")
    return (
        join_salted(members, block_counts, ["hub"])
        .select("hub", "blocks", tile, node_and_hub)
        .distinct()
    )


def find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for the (``bucket``, ``node``) rows whose bucket still spans multiple components."""
    members = stored(
        members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_open"))
        .filter("is_open")
    )
    return (
        join_salted(members, unresolved_buckets, ["bucket"])
        .select("node", "root")
        .distinct()
    )


def build_prefix_filter_tiles(
    texts: DataFrame, sets: ShingleSets, threshold: float, block_weight: int
) -> DataFrame:
    """Build tiles (``tile``, ``node``, ``root``) such that any two similar texts with different roots share a tile.

    ``texts`` is a materialised table of ``node``, ``root``, ``weight`` and ``text``. Two texts are similar if the
    Jaccard similarity of their ``sets`` is at least ``threshold``.
    """
    threshold -= _ROUNDING_TOLERANCE
    partial_counts = map_batches(
        texts.select("text"), partial(_count_shingles, sets=sets), _COUNTS_SCHEMA
    )
    counts = _sum_counts(
        map_batches(
            partial_counts.repartition(_NUM_COUNT_REDUCERS),
            _merge_counts,
            _COUNTS_SCHEMA,
        )
        .toArrow()
        .to_batches()
    )
    # A one-byte log-scaled frequency is precise enough for ordering, and is 0 only for shingles unique to one text.
    rarities = texts.sparkSession.sparkContext.broadcast(
        (6 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
    )
    build_index = partial(
        _build_prefix_index, sets=sets, rarities=rarities, threshold=threshold
    )
    prefixes = stored(
        map_batches(texts.sortWithinPartitions("root"), build_index, _PREFIXES_SCHEMA)
    )
    rarities.destroy()

    bucket_aggs = [
        F.min("smallest").alias("smallest"),
        (F.min("root") < F.max("root")).alias("is_open"),
    ]
    unresolved_buckets = (
        prefixes.groupBy("bucket").agg(*bucket_aggs).filter("is_open").drop("is_open")
    )
    candidates = stored(
        join_salted(prefixes.drop("smallest"), unresolved_buckets, ["bucket"]).filter(
            "limit >= smallest"
        )
    )
    # Buckets from a shared passage contain nearly the same texts, so using the minimum node as the hub merges most.
    buckets = (
        candidates.groupBy("bucket")
        .agg(*bucket_aggs, F.min(F.array_min("nodes")).alias("hub"))
        .filter("is_open")
    )
    grouped = join_salted(
        candidates, buckets.select("bucket", "hub"), ["bucket"]
    ).groupBy("hub", "batch")
    members = grouped.agg(
        F.explode(F.array_distinct(F.flatten(F.collect_list("nodes")))).alias("node")
    )
    return _build_block_pair_tiles(
        stored(members.drop("batch").join(texts.drop("text"), "node")), block_weight
    )


def _build_block_pair_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles covering every pair of a hub's nodes, except pairs within its largest component (the core).

    Non-core nodes fill the first blocks and core nodes the rest. Each tile is a pair of blocks, the first of which is
    non-core. A group of near-duplicates has few non-core nodes and therefore few tiles.
    """
    components = members.groupBy("hub", "root").agg(F.sum("weight").alias("weight"))
    layouts = components.groupBy("hub").agg(
        F.max(F.struct("weight", "root"))["root"].alias("core"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "outer_blocks"
        ),
        F.ceil(F.max("weight") / block_weight).alias("core_blocks"),
    )
    in_core = F.col("root") == F.col("core")
    node_hash = F.xxhash64("hub", "node")
    outer_blocks = F.col("outer_blocks")
    block = (
        F.when(in_core, outer_blocks + F.pmod(node_hash, "core_blocks"))
        .otherwise(F.pmod(node_hash, outer_blocks))
        .alias("block")
    )
    partner_count = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + F.col("core_blocks")
    )
    partner = F.explode(F.sequence(F.lit(0), partner_count - 1)).alias("partner")
    block_pairs = join_salted(members, layouts, ["hub"]).select(
        "hub", "node", "root", block, partner
    )
    tile = F.xxhash64(
        "hub", F.least("block", "partner"), F.greatest("block", "partner")
    ).alias("tile")
    return block_pairs.filter("block != partner").select(tile, "node", "root")


def _hash_to_bins(shingles: np.ndarray) -> np.ndarray:
    return mix_hash64(shingles).view(np.int64) & (_NUM_HASH_BINS - 1)


def _count_shingles(batches: Batches, sets: ShingleSets) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bins, counts = np.unique(
            _hash_to_bins(sets(get_texts(batch))[0]).astype(np.int32),
            return_counts=True,
        )
        return pa.record_batch(
            {"cells": pack_array(bins), "counts": encode_varints(counts)}
        )

    return _merge_counts(map(count_batch, split_batches(batches, _BYTES_PER_BATCH)))


def _merge_counts(batches: Batches) -> Batches:
    counts = _sum_counts(batches)
    bins = np.flatnonzero(counts).astype(np.int32)
    yield pa.record_batch(
        {"cells": pack_array(bins), "counts": encode_varints(counts[bins])}
    )


def _sum_counts(batches: Batches) -> np.ndarray:
    counts = np.zeros(_NUM_HASH_BINS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            unpack_array(batch["cells"], np.int32),
            decode_varints(batch["counts"]),
        )
    return counts


def _build_prefix_index(
    batches: Batches, sets: ShingleSets, rarities: Broadcast, threshold: float
) -> Batches:
    """Build a per-batch inverted index from (shingle, root) to the ``nodes`` with that shingle in their prefix.

    A text's prefix is its rarest shingles. The overlap of two texts cannot exceed either one's suffix starting at their
    first common shingle, which gives an upper bound, ``limit``, on the size of the smaller text. That text must in turn
    be able to match one of its own size: ``smallest`` is the minimum size among the texts that can.
    """
    for batch in split_batches(batches, _BYTES_PER_BATCH):
        shingles, boundaries = sets(get_texts(batch))
        row_indices = np.repeat(np.arange(len(batch)), np.diff(boundaries))
        log_frequencies = rarities.value[_hash_to_bins(shingles)]
        rarest_first = np.argsort(row_indices * 256 + log_frequencies, kind="stable")
        sizes = np.diff(boundaries)[row_indices]
        suffix_lengths = boundaries[1:][row_indices] - np.arange(len(row_indices))
        prefix_indices = np.flatnonzero(
            (suffix_lengths >= threshold * sizes) & (log_frequencies[rarest_first] > 0)
        )
        if not len(prefix_indices):
            continue

        nodes, roots = (
            batch[name].to_numpy()[row_indices] for name in ("node", "root")
        )
        shingles = shingles[rarest_first].view(np.int64)
        prefix_indices = prefix_indices[
            np.lexsort((roots[prefix_indices], shingles[prefix_indices]))
        ]
        run_offsets = find_run_boundaries(
            shingles[prefix_indices], also=find_run_boundaries(roots[prefix_indices])
        )
        sizes = sizes[prefix_indices]
        limits = np.minimum(
            sizes, suffix_lengths[prefix_indices] * (1 + threshold) / threshold - sizes
        )
        columns = {
            "bucket": shingles[prefix_indices[run_offsets[:-1]]],
            "root": roots[prefix_indices[run_offsets[:-1]]],
            "batch": np.full(len(run_offsets) - 1, nodes[0]),
            "smallest": np.minimum.reduceat(
                np.where(limits == sizes, sizes, np.inf), run_offsets[:-1]
            ),
            "limit": np.maximum.reduceat(limits, run_offsets[:-1]),
            "nodes": pa.ListArray.from_arrays(run_offsets, nodes[prefix_indices]),
        }
        yield pa.record_batch(columns)
