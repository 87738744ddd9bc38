"""Remove lines that are exact or near duplicates of earlier lines in the corpus.

MinHash band keys group candidate lines into LSH buckets. Lines in a bucket are compared exactly, in size-bounded blocks
that emit a spanning forest instead of all matching pairs. Union-find merges those edges into connected components, and
only the earliest line occurrence in each component is kept. Lines are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    split_affected_documents,
    columns_with_updated_text,
    content_hash,
    join_decisions,
    dedup_priority,
    document_join_condition,
)
from tillbook.llm.minhash import LineSimilarity
from tillbook.llm.parcels import (
    partition_by_shard,
    argsort_hashes,
    pack_array,
    find_run_boundaries,
    unpack_array,
)
from tillbook.llm.sieve import prefilter_by_hash
from tillbook.llm.tasks import Batches, chunk_by_size, map_batches, shard_count, stored
from tillbook.llm.tiles import build_prefix_filter_tiles, find_unresolved_nodes
from tillbook.llm.union_find import EDGE_SCHEMA, find_roots
from tillbook.operators.keyed import join_salted, union_by_name

_CHARS_PER_BATCH = 1 << 16
_LINES_PER_DISPATCH = 50_000
_KEYS_PER_SHARD = 1_000_000
# A line's weight is its length, with this lower bound, so blocks are limited in line count as well as in characters.
_MIN_LINE_WEIGHT = 250


def drop_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_chars: int = 64_000,
) -> DataFrame:
    """Return all rows, removing lines that are equal or transitively similar to an earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. Blank lines are always kept,
    null text stays null, and a document that loses every line gets empty text. Rows with the same id and text count as
    one document and get the same result. All other columns are preserved regardless of name, and empty input gives
    empty output. Very long lines are compared in full. ``block_chars`` limits how much of a bucket one task processes.
    In larger buckets, lines are also compared across blocks if they share one of their rarest shingles (prefix
    filtering), which holds for all similar lines.
    """
    duplicates = _find_duplicate_lines(docs, similarity, block_chars)
    candidates, unaffected = split_affected_documents(docs, duplicates)
    cleaned = _remove_lines(candidates["text"], F.col("decisions.places"))
    return unaffected.union(
        join_decisions(candidates, duplicates, "left").select(
            columns_with_updated_text(candidates, cleaned)
        )
    )


def build_line_dedup_report(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_chars: int = 64_000,
) -> DataFrame:
    """Report :func:`drop_duplicate_lines` results as ``doc_id``, zero-based ``dropped_lines`` and the new ``text``."""
    duplicates = _find_duplicate_lines(docs, similarity, block_chars)
    return docs.join(
        duplicates, document_join_condition(docs, duplicates), "left"
    ).select(
        docs["doc_id"],
        F.coalesce(duplicates["places"], F.array()).alias("dropped_lines"),
        F.coalesce(
            _remove_lines(docs["text"], duplicates["places"]), docs["text"]
        ).alias("text"),
    )


def _find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, block_chars: int
) -> DataFrame:
    """Return the sorted indices (``places``) of the lines to drop from each affected document."""
    # Without the first generator, Spark would hash the whole text again for each of its lines.
    lines = docs.select(
        "doc_id",
        F.inline(
            F.array(F.struct(content_hash(docs), F.split("text", "\n").alias("lines")))
        ),
    )
    lines = lines.select(
        "doc_id", "content_hash", F.posexplode("lines").alias("place", "text")
    )
    lines = lines.filter(
        (F.col("text") >= "!") | F.col("text").rlike(r"\S")
    ).withColumn("line", F.xxhash64("text"))
    occurrences = stored(
        lines.select("line", dedup_priority("place").alias("position"))
    )

    members = stored(
        _build_lsh_buckets(
            lines.select("line", "text"), occurrences.count(), similarity
        )
    )
    texts = stored(
        prefilter_by_hash(lines.select("line", "text"), members, "line").distinct()
    )
    roots = _find_line_components(members, texts, similarity, block_chars)

    # Most lines have no exact or near duplicates and are always kept, so only the remaining lines are ranked.
    root = F.coalesce(F.max("root"), "line").alias("root")
    size = F.count("*").alias("size")
    duplicated = stored(
        union_by_name([occurrences.select("line"), roots])
        .groupBy("line")
        .agg(root, size)
        .filter("size > 1")
    )
    grouped = join_salted(
        prefilter_by_hash(occurrences, duplicated, "line"),
        duplicated,
        ["line"],
        like=occurrences,
    )
    grouped = stored(grouped.select("root", "position"))
    first_positions = grouped.groupBy("root").agg(F.min("position").alias("first"))
    to_drop = (
        join_salted(grouped, first_positions, ["root"])
        .filter("position > first")
        .select("position.*")
    )
    return stored(
        to_drop.groupBy("doc_id", "content_hash").agg(
            F.sort_array(F.collect_set("place")).alias("places")
        )
    )


def _remove_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at ``indices``, using a hash set of line numbers for linear time. Null ``indices`` give null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        indices.isNotNull(),
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0],
    )


def _build_lsh_buckets(
    lines: DataFrame, line_count: int, similarity: LineSimilarity
) -> DataFrame:
    """Return the (``bucket``, ``line``) pairs for every band key shared by at least two distinct lines."""
    shards = shard_count(
        lines.sparkSession, line_count * similarity.bands, _KEYS_PER_SHARD
    )
    route_fn = partial(_route_keys_to_shards, similarity=similarity, shards=shards)
    payloads = map_batches(lines, route_fn, "shard long, keys binary, lines binary")
    return (
        payloads.groupBy("shard")
        .applyInArrow(_find_shared_keys, "bucket long, line long")
        .distinct()
    )


def _route_keys_to_shards(
    batches: Batches, similarity: LineSimilarity, shards: int
) -> Batches:
    """Route at most two lines per key from each chunk to the key's shard, which is enough to detect a shared key.

    A key with more lines in the chunk is already known to be shared. Its lines go to a chunk-specific shard to avoid
    skew, so that large groups of near duplicates stay as widely distributed as the input.
    """
    for chunk in chunk_by_size(
        _iter_band_keys(batches, similarity),
        lambda batch: len(batch[0]),
        _LINES_PER_DISPATCH,
    ):
        lines, first_indices = np.unique(
            np.concatenate([lines for lines, _ in chunk]), return_index=True
        )
        keys = np.concatenate([keys for _, keys in chunk])[first_indices].ravel()
        key_order = argsort_hashes(keys)
        keys, lines = keys[key_order], lines[key_order // similarity.bands]
        offsets = find_run_boundaries(keys)
        sizes = np.diff(offsets)
        in_first_two = np.arange(len(keys)) < np.repeat(offsets[:-1] + 2, sizes)
        yield _pack_shard_payloads(
            keys[in_first_two],
            lines[in_first_two],
            *partition_by_shard(keys[in_first_two], shards),
        )
        if (is_hot_key := np.repeat(sizes > 2, sizes)).any():
            chunk_shard = np.bitwise_xor.reduce(lines[in_first_two][::2], keepdims=True)
            yield _pack_shard_payloads(
                keys[is_hot_key], lines[is_hot_key], chunk_shard, [0, is_hot_key.sum()]
            )


def _iter_band_keys(
    batches: Batches, similarity: LineSimilarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        text_by_hash = dict(
            zip(
                batch["line"].to_numpy().tolist(),
                batch["text"].to_numpy(zero_copy_only=False),
            )
        )
        for chunk in chunk_by_size(
            text_by_hash.items(), lambda item: len(item[1]), _CHARS_PER_BATCH
        ):
            lines, texts = zip(*chunk)
            yield np.array(lines, np.int64), similarity.band_keys(texts)


def _pack_shard_payloads(
    keys: np.ndarray, lines: np.ndarray, shards: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shards,
            "keys": pack_array(keys, offsets),
            "lines": pack_array(lines, offsets),
        }
    )


def _find_shared_keys(parcels: pa.Table) -> pa.Table:
    keys = unpack_array(parcels["keys"], np.int64)
    lines = unpack_array(parcels["lines"], np.int64)
    key_order = argsort_hashes(keys.view(np.uint64))
    keys, lines = keys[key_order], lines[key_order]
    offsets = find_run_boundaries(keys)
    collisions = np.flatnonzero((keys[1:] == keys[:-1]) & (lines[1:] != lines[:-1]))
    is_bucket = (
        np.bincount(
            np.searchsorted(offsets, collisions, "right") - 1,
            minlength=len(offsets) - 1,
        )
        > 0
    )
    is_shared = np.repeat(is_bucket, np.diff(offsets))
    return pa.table({"bucket": keys[is_shared], "line": lines[is_shared]})


def _find_line_components(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, block_chars: int
) -> DataFrame:
    """Return the component ``root`` of every ``line`` that is similar to another line in one of its buckets."""
    weight = F.greatest(F.length("text"), F.lit(_MIN_LINE_WEIGHT)).alias("weight")
    members = stored(members.join(texts.select("line", weight), "line"))
    # Near duplicates collide in most bands, so many buckets contain the same lines. Keep one bucket per set of lines.
    blocks = F.ceil(F.sum("weight") / block_chars).alias("blocks")
    buckets = members.groupBy("bucket").agg(F.bit_xor("line").alias("line_set"), blocks)
    buckets = (
        buckets.groupBy("line_set", "blocks")
        .agg(F.min("bucket").alias("bucket"))
        .drop("line_set")
    )
    members = stored(join_salted(members, buckets, ["bucket"]))
    tile = F.xxhash64("bucket", F.pmod(F.xxhash64("bucket", "line"), "blocks")).alias(
        "tile"
    )
    roots = find_roots(_verified_links(members.select(tile, "line"), texts, similarity))

    # If a bucket's blocks have not merged into one component, edges between them may still be missing.
    split_buckets = members.filter("blocks > 1").select(
        "bucket", F.col("line").alias("node")
    )
    if not split_buckets.isEmpty():
        weighted_texts = texts.select(F.col("line").alias("node"), weight, "text")
        unresolved = stored(
            find_unresolved_nodes(split_buckets, roots).join(weighted_texts, "node")
        )
        if not unresolved.isEmpty():
            tiles = build_prefix_filter_tiles(
                unresolved, similarity.sets, similarity.threshold, block_chars
            )
            edges = _verified_links(
                tiles.withColumnRenamed("node", "line"), texts, similarity
            )
            roots = find_roots(edges.union(roots))
    return roots.toDF("line", "root")


def _verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    contents = F.collect_list(F.struct("line", "text")).alias("contents")
    tile_members = (
        tiles.join(texts, "line")
        .groupBy("tile")
        .agg(contents)
        .select("contents.line", "contents.text")
    )
    return map_batches(
        tile_members, partial(_verify_candidates, similarity=similarity), EDGE_SCHEMA
    )


def _verify_candidates(batches: Batches, similarity: LineSimilarity) -> Batches:
    """Yield the verified edges within each tile. Most tiles have two lines, so tiles of similar size are batched."""
    for batch in filter(len, batches):
        batch = batch.take(pc.sort_indices(pc.list_value_length(batch["line"])))
        lines, texts = batch["line"].flatten().to_numpy(), batch["text"].flatten()
        tiles = pc.list_parent_indices(batch["line"]).to_numpy()
        offsets = find_run_boundaries(tiles)
        sizes = np.add.reduceat(pc.binary_length(texts).to_numpy(), offsets[:-1])
        for start, end in pairwise(
            offsets[find_run_boundaries(np.cumsum(sizes) // _CHARS_PER_BATCH)]
        ):
            chunk_texts = texts[start:end].to_numpy(zero_copy_only=False)
            edges = np.array(
                [
                    *similarity.spanning_links(
                        chunk_texts, tiles[start:end] - tiles[start]
                    )
                ],
                np.int64,
            )
            yield pa.record_batch(
                [lines[start + endpoints] for endpoints in edges.reshape(-1, 2).T],
                ["node", "other"],
            )
