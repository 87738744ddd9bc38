"""Near-duplicate document detection using MinHash with sequential Bayesian verification.

Documents with identical shingle sets are collapsed into one node. Sets whose signatures match in a band become
candidates and are partitioned into size-bounded tiles. Each tile is first prefiltered on signatures alone. Texts are
joined only for sets that still have a candidate match, and those pairs are compared exactly. Each tile emits a spanning
forest instead of all matching pairs, and union-find merges the forests into connected components.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm.bayes_minhash import ShingleSimilarity
from tillbook.llm.documents import content_hash, dedup_priority
from tillbook.llm.parcels import pack_array, unpack_array
from tillbook.llm.sieve import prefilter_by_hash
from tillbook.llm.tasks import Batches, map_batches, map_texts, stored
from tillbook.llm.tiles import (
    merge_buckets_by_hub,
    build_hub_tiles,
    build_prefix_filter_tiles,
    find_unresolved_nodes,
)
from tillbook.llm.union_find import EDGE_SCHEMA, find_roots
from tillbook.operators.keyed import join_null_safe, join_salted, union_by_name

# A shingle set's weight is its size, with this lower bound, so blocks are limited in documents as well as in shingles.
_MIN_DOCUMENT_WEIGHT = 2000


def find_minhash_components(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (whether the two ids match) for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle is a single
    shingle, and shingles are identified by 64-bit hashes. ``component_id`` is the smallest id among transitively
    similar documents; the threshold is inclusive. Null, empty or blank text has no shingles and matches nothing.
    Duplicate rows are preserved in the result, and ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input gives empty output. A very long text is compared in full, using about 15
    times its size in memory. ``block_shingles`` limits how much of a bucket one task processes.
    """
    texts = docs.select("doc_id", content_hash(docs), "text")
    signature_fn = partial(_compute_signatures, similarity=similarity)
    signatures = stored(
        map_texts(
            texts, signature_fn, "n_shingles long, digest binary, signature binary"
        )
    )
    first_row = F.min(dedup_priority("n_shingles", "signature")).alias("row")
    representatives = (
        signatures.filter("n_shingles > 0").groupBy("digest").agg(first_row)
    )
    sets = stored(
        representatives.select(
            F.monotonically_increasing_id().alias("node"), "digest", "row.*"
        )
    )

    roots = _find_component_roots(docs, sets, similarity, block_shingles)
    matched_sets = stored(sets.select("node", "digest", "doc_id").join(roots, "node"))
    min_doc_ids = matched_sets.groupBy("root").agg(F.min("doc_id").alias("doc_id"))
    candidate_labels = union_by_name(
        [
            sets,
            join_salted(matched_sets.select("digest", "root"), min_doc_ids, ["root"]),
        ]
    )
    labels = candidate_labels.groupBy("digest").agg(F.min("doc_id").alias("smallest"))

    labeled = join_salted(
        signatures.select("doc_id", "n_shingles", "digest"), labels, ["digest"], "left"
    )
    labeled = labeled.select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
    return labeled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _find_component_roots(
    docs: DataFrame, sets: DataFrame, similarity: ShingleSimilarity, block_shingles: int
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is similar to another node."""
    nodes = sets.withColumn(
        "weight", F.greatest("n_shingles", F.lit(_MIN_DOCUMENT_WEIGHT))
    )
    bands = [
        F.substring("signature", 1 + band * similarity.rows, similarity.rows)
        for band in range(similarity.bands)
    ]
    buckets = F.explode(
        F.array(
            *(
                F.xxhash64(F.lit(band_index), band)
                for band_index, band in enumerate(bands)
            )
        )
    )
    members = merge_buckets_by_hub(
        nodes.select(buckets.alias("bucket"), "node", "weight")
    )
    tiles = stored(build_hub_tiles(members, block_shingles))
    candidates = _prefilter_tile_members(
        tiles.withColumn("root", F.col("node")), sets, similarity
    )

    split_groups = tiles.filter("blocks > 1").select("hub", "node")
    texts = _get_node_texts(
        docs,
        nodes.join(
            candidates.select("node").union(split_groups.select("node")),
            "node",
            "left_semi",
        ),
    )
    roots = find_roots(_verified_links(candidates, texts, similarity))
    if split_groups.isEmpty():
        return roots

    # If a hub group's blocks have not merged into one component, edges between them may still be missing.
    unresolved = stored(
        find_unresolved_nodes(
            split_groups.distinct().toDF("bucket", "node"), roots
        ).join(texts, "node")
    )
    if unresolved.isEmpty():
        return roots
    tiles = stored(
        build_prefix_filter_tiles(
            unresolved, similarity.sets, similarity.threshold, block_shingles
        )
    )
    return find_roots(
        _verified_links(
            _prefilter_tile_members(tiles, sets, similarity), texts, similarity
        ).union(roots)
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_keys = stored(nodes.select("node", "weight", "doc_id", "content_hash"))
    candidate_docs = prefilter_by_hash(
        docs.select("doc_id", content_hash(docs), "text"), node_keys, "content_hash"
    )
    matched_docs = join_null_safe(candidate_docs, node_keys, ["doc_id", "content_hash"])
    return stored(matched_docs.select("node", "weight", "text").distinct())


def _prefilter_tile_members(
    tiles: DataFrame, sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return members with a candidate match in their tile, with their index (``place``) and a bitmask of matches."""
    tile_members = _collect_tile_members(
        tiles.select("tile", "node", "root"), sets.select("node", "signature")
    )
    prefilter_fn = partial(_prefilter_candidates, similarity=similarity)
    return stored(
        map_batches(
            tile_members,
            prefilter_fn,
            "tile long, node long, place long, partners binary",
        )
    )


def _verified_links(
    candidates: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    tile_members = _collect_tile_members(candidates, texts.select("node", "text"))
    return map_batches(
        tile_members, partial(_verify_candidates, similarity=similarity), EDGE_SCHEMA
    )


def _collect_tile_members(tiles: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Collect each tile's ``members`` and their attributes into one row. Salted because a hub can be in many tiles."""
    members = join_salted(tiles, node_attributes, ["node"])
    return members.groupBy("tile").agg(
        F.collect_list(F.struct(members.drop("tile").columns)).alias("members")
    )


def _compute_signatures(texts: list[str], similarity: ShingleSimilarity) -> dict:
    shingles, offsets = similarity.sets(texts)
    signatures = similarity.signatures(shingles, offsets)
    return {
        "n_shingles": np.diff(offsets),
        "digest": pa.array(
            [xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        ),
        "signature": pack_array(
            signatures, np.arange(len(texts) + 1) * signatures.shape[1]
        ),
    }


def _prefilter_candidates(batches: Batches, similarity: ShingleSimilarity) -> Batches:
    for batch in batches:
        rows = []
        for tile, members in zip(
            batch["tile"].to_pylist(),
            (member_list.values for member_list in batch["members"]),
        ):
            nodes, roots = (
                members.field("node").to_pylist(),
                members.field("root").to_numpy(),
            )
            signatures = unpack_array(members.field("signature"), np.uint8).reshape(
                len(nodes), -1
            )
            left, right = similarity.survivors(
                signatures, *np.nonzero(roots[:, None] < roots)
            )
            is_candidate = np.zeros((len(nodes), len(nodes)), bool)
            is_candidate[left, right] = is_candidate[right, left] = True
            bits = np.packbits(is_candidate, axis=1)
            rows += [
                (tile, nodes[index], index, bits[index].tobytes())
                for index in np.flatnonzero(bits.any(axis=1))
            ]
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["tile", "node", "place", "partners"]
            )


def _verify_candidates(batches: Batches, similarity: ShingleSimilarity) -> Batches:
    for batch in batches:
        edges = []
        for members in (member_list.values for member_list in batch["members"]):
            nodes, indices = (
                members.field("node").to_pylist(),
                members.field("place").to_numpy(),
            )
            bits = unpack_array(members.field("partners"), np.uint8).reshape(
                len(nodes), -1
            )
            is_candidate = np.unpackbits(bits, axis=1).view(bool)[:, indices]
            pairs = similarity.spanning_links(
                members.field("text").to_pylist(), is_candidate
            )
            edges += [(nodes[left], nodes[right]) for left, right in pairs]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )
