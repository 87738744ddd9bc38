"""Near-duplicate detection with SimHash, using the pigeonring principle (Qin and Xiao, VLDB 2018).

Split the 64 bits into m segments arranged in a ring. If two fingerprints are within Hamming distance t, there is a
segment from which every chain of l consecutive segments has at most l * t / m differing bits. These budgets allow only
a few segments of such a chain to differ at all. The other segments, two thirds of the bits, form the shuffle key, and
the budgets of the free segments prune candidate pairs with the same key before their full distance is computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, islice, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.documents import content_hash, dedup_priority, document_join_condition
from tillbook.llm.parcels import find_run_boundaries
from tillbook.llm.tasks import map_texts, shard_count, ship_package, stored
from tillbook.llm.union_find import EDGE_SCHEMA, UnionFind, find_roots
from tillbook.operators.keyed import join_salted

_SEED = 42
_KEYS_PER_SHARD = 1_000_000
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RingChain:
    """A pigeonring chain: a mask of the bits that must match, and distance budgets for the prefixes that may differ."""

    equal_bits: int
    prefix_budgets: tuple[tuple[int, int], ...]

    def within_budgets(self, differences: np.ndarray) -> np.ndarray:
        """Return the indices of the XORed pairs within every budget. The last budget is the full distance."""
        indices = np.arange(len(differences))
        for prefix_bits, budget in self.prefix_budgets:
            indices = indices[
                np.bitwise_count(differences[indices] & np.uint64(prefix_bits))
                <= budget
            ]
        return indices


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. A text shorter than a shingle counts as one shingle. Null and blank texts
    have fingerprint 0 and are matched normally. Duplicate rows are preserved. ``component_id`` is null only if every
    id in the component is null.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each group from :func:`near_duplicate_groups`."""
    members = _assign_groups(docs, shingle_words, max_distance)
    doc_counts = members.groupBy(
        "doc_id", "content_hash", (dedup_priority() == F.col("keeper")).alias("stays")
    ).count()
    duplicates = stored(doc_counts.filter(~F.col("stays") | (F.col("count") > 1)))
    unique_docs = docs.join(
        duplicates, document_join_condition(docs, duplicates), "left_anti"
    )
    repeated_canonicals = duplicates.filter("stays")
    if repeated_canonicals.isEmpty():
        return unique_docs
    deduplicated = docs.join(
        repeated_canonicals,
        document_join_condition(docs, repeated_canonicals),
        "left_semi",
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated)


def compute_fingerprint(text: str, shingle_words: int) -> int:
    """Return the text's SimHash: the bits set in more than half of its shingle hashes, after ASCII lowercasing."""
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def build_ring_chains(max_distance: int) -> list[RingChain]:
    """Build chains such that any two fingerprints within ``max_distance`` satisfy the budgets of at least one."""
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be from 0 to 5")
    num_segments = 2 * max_distance + 2
    segments = [
        (1 << 64 * (i + 1) // num_segments) - (1 << 64 * i // num_segments)
        for i in range(num_segments)
    ]
    budgets = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    chains = []
    for start in range(num_segments):
        ring = segments[start:] + segments[:start]
        prefixes = list(accumulate(ring, or_))
        for free_segments in combinations(range(num_segments), max_distance):
            if all(budgets[i] > rank for rank, i in enumerate(free_segments)):
                equal_bits = prefixes[-1] - sum(ring[i] for i in free_segments)
                chains.append(
                    RingChain(
                        equal_bits,
                        tuple((prefixes[i], budgets[i]) for i in free_segments),
                    )
                )
    return list(dict.fromkeys(chains))


def find_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``other``) giving the same connected components as all pairs within ``max_distance``.

    Distinct fingerprints with the same key differ only in its free bits (22 at distance 2), which bounds bucket size.
    """
    spark = fingerprints.sparkSession
    chains = build_ring_chains(max_distance)
    masks = np.array([chain.equal_bits for chain in chains], np.uint64).view(np.int64)
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(F.lit(masks)).alias("chain", "mask")
    )
    key = F.xxhash64("chain", F.col("fingerprint").bitwiseAND(F.col("mask")))
    num_shards = shard_count(spark, fingerprints.count() * len(chains), _KEYS_PER_SHARD)

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        distinct, inverse = np.unique(
            shard["fingerprint"].to_numpy().view(np.uint64), return_inverse=True
        )
        union_find = UnionFind(len(distinct))
        chain_ids = shard["chain"].to_numpy()
        for chain_id, chain in enumerate(chains):
            members = np.sort(inverse[chain_ids == chain_id])
            for left, right in _find_close_pairs(
                distinct[members], chain, max_distance
            ):
                union_find.unite(members[left], members[right])
        nodes = distinct.view(np.int64)
        is_non_root = union_find.roots != np.arange(len(distinct))
        return pa.table(
            {"node": nodes[is_non_root], "other": nodes[union_find.roots[is_non_root]]}
        )

    ship_package(spark)
    sharded = keyed.select(
        F.pmod(key, F.lit(num_shards)).alias("shard"), "chain", "fingerprint"
    )
    return sharded.groupBy("shard").applyInArrow(find_shard_edges, EDGE_SCHEMA)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's fingerprint and canonical document (``keeper``). Only distinct fingerprints are searched."""
    texts = docs.select("doc_id", content_hash(docs), "text")
    members = stored(
        map_texts(
            texts,
            partial(_compute_fingerprints, shingle_words=shingle_words),
            "fingerprint long",
        )
    )
    distinct = stored(
        members.groupBy("fingerprint").agg(F.min(dedup_priority()).alias("keeper"))
    )
    roots = find_roots(
        find_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    canonical_by_root = (
        roots.join(distinct, "fingerprint")
        .groupBy("root")
        .agg(F.min("keeper").alias("linked_keeper"))
    )
    canonical_docs = distinct.join(
        join_salted(roots, canonical_by_root, ["root"]), "fingerprint", "left"
    )
    canonical_docs = canonical_docs.select(
        "fingerprint", F.coalesce("linked_keeper", "keeper").alias("keeper")
    )
    return join_salted(members, canonical_docs, ["fingerprint"])


def _compute_fingerprints(texts: list[str], shingle_words: int) -> dict:
    return {
        "fingerprint": np.array(
            [compute_fingerprint(text, shingle_words) for text in texts], np.uint64
        ).view(np.int64)
    }


def _find_close_pairs(
    fingerprints: np.ndarray, chain: RingChain, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs that match under ``chain``. ``fingerprints`` must be sorted and distinct."""
    keys = fingerprints & np.uint64(chain.equal_bits)
    key_order = np.argsort(keys)
    boundaries = find_run_boundaries(keys[key_order])
    bucket_sizes = np.diff(boundaries)
    free_bits = [1 << bit for bit in range(64) if not chain.equal_bits >> bit & 1]
    is_hot_key = np.repeat(
        bucket_sizes > math.comb(len(free_bits), max_distance), bucket_sizes
    )

    remaining_in_bucket = np.where(
        is_hot_key,
        0,
        np.repeat(boundaries[1:], bucket_sizes) - np.arange(len(fingerprints)) - 1,
    )
    indices = np.arange(len(fingerprints))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        indices = indices[remaining_in_bucket[indices] >= offset]
        left = key_order[indices]
        right = key_order[indices + offset]
        match_indices = chain.within_budgets(fingerprints[left] ^ fingerprints[right])
        yield left[match_indices], right[match_indices]

    # A hot key has fewer possible bit flips than candidates, so probe for each flip instead of comparing all pairs.
    if is_hot_key.any():
        left = key_order[is_hot_key]
        flip_masks = [
            sum(bits)
            for count in range(max_distance)
            for bits in combinations(free_bits, count + 1)
        ]
        flip_masks = np.array(flip_masks, np.uint64)
        for flip_mask in flip_masks[chain.within_budgets(flip_masks)]:
            right = np.searchsorted(fingerprints, fingerprints[left] ^ flip_mask) % len(
                fingerprints
            )
            is_match = fingerprints[left] ^ fingerprints[right] == flip_mask
            yield left[is_match], right[is_match]
