"""Byte n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), one per language.

Spark counts every n-gram of every text and derives the continuation counts, discounts and back-off weights. Nothing is
pruned. The model is stored as sorted arrays of hashes with their weights, and queried by binary search.

Byte n-grams work for any script without a tokenizer, and their distinct count plateaus quickly as the corpus grows. A
model that is still too large for a worker is sharded. Small languages share a shard, large ones are partitioned by the
preceding byte, and each shard receives only the texts in its own languages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tillbook.llm.parcels import (
    argsort_hashes,
    mix_hash64,
    pack_array,
    find_run_boundaries,
    unpack_array,
)
from tillbook.llm.tasks import Batches, aggregate_counts, map_batches, stored
from tillbook.operators.keyed import union_by_name

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
BEGIN, END = b"\xfe", b"\xff"
# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BYTES_PER_BATCH = 1 << 20
_ENTRIES_PER_ROW = 1 << 15
_ROW_BITS = np.uint64(24)
# This seed makes language hashes computed in Python match Spark's xxhash64.
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class KneserNeyModel:
    """``parts`` holds the ``hashes`` and ``weights`` of ``part_count`` shards, in chunks keyed by ``start`` offset.

    ``layout`` maps each ``lang`` hash to its first shard (``first_part``) and consecutive shard count (``spread``).
    """

    parts: DataFrame
    layout: DataFrame
    part_count: int
    order: int

    def log_probabilities(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``log_probability``, the log10 probability of its bytes and end marker given ``lang``.

        The other columns must uniquely identify each text; rows are deduplicated on them. Languages not seen in
        training get a uniform distribution over bytes.
        """
        key_cols = texts.drop("text").columns
        partial_scores = []
        for shard in range(self.part_count):
            arrays = (
                self.parts.filter(F.col("part") == shard).toArrow().sort_by("start")
            )
            arrays = unpack_array(arrays["hashes"], np.uint64), unpack_array(
                arrays["weights"], np.float32
            )
            shard_langs = self.layout.select(
                "lang", (shard - F.col("first_part")).alias("turn"), "spread"
            )
            shard_langs = shard_langs.filter("turn >= 0 AND turn < spread")
            layout_by_lang = {
                row.lang: (row.turn, row.spread) for row in shard_langs.collect()
            }
            shard_broadcast = texts.sparkSession.sparkContext.broadcast(
                (*arrays, layout_by_lang)
            )
            join_condition = F.xxhash64(texts["lang"]) == shard_langs["lang"]
            # The first shard gives every text a uniform baseline score, and each shard adds its own correction.
            shard_texts = (
                texts.join(F.broadcast(shard_langs), join_condition, "left_semi")
                if shard
                else texts
            )
            score_fn = partial(
                _score,
                arrays=shard_broadcast,
                order=self.order,
                is_first_part=not shard,
            )
            scored = map_batches(
                shard_texts,
                score_fn,
                f"{texts.drop('text').schema.toDDL()}, share double",
            )
            partial_scores.append(
                stored(scored.groupBy(*key_cols).agg(F.max("share").alias("share")))
            )
            shard_broadcast.destroy()
        return (
            union_by_name(partial_scores)
            .groupBy(*key_cols)
            .agg(F.sum("share").alias("log_probability"))
        )


def fit_kneser_ney(
    texts: DataFrame, order: int = 4, entries_per_part: int = 2_000_000
) -> KneserNeyModel:
    """Fit the model on all (``lang``, ``text``) rows; ``lang`` must not be null, and a null text is treated as empty.

    Texts may also be binary, provided they exclude bytes 254 and 255. A shard holds up to about twice
    ``entries_per_part`` 12-byte entries. Entries with the same language and preceding byte, fewer than
    2 * 256 ** (order - 1), are always co-located so that one shard can compute the next byte's probability.
    """
    if not 2 <= order <= 5:
        raise ValueError("order must be from 2 to 5")
    counts = map_batches(
        texts.select("lang", "text"),
        partial(_count_byte_ngrams, order=order),
        "lang long, gram long, count long",
    )
    max_order_counts = stored(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    entries = stored(
        _compute_weights(stored(_compute_adjusted_counts(max_order_counts, order)))
    )

    entry_offset = F.sum("count").over(Window.orderBy("lang")) - F.col("count")
    shard_span = F.floor(entry_offset / entries_per_part), F.ceil(
        F.col("count") / entries_per_part
    )
    layout = stored(
        entries.groupBy("lang")
        .count()
        .select("lang", *shard_span)
        .toDF("lang", "first_part", "spread")
    )
    first_shard = F.col("first_part")
    last_shard = F.col("first_part") + F.col("spread") - 1
    context = F.when(F.col("is_context"), F.col("gram")).otherwise(
        F.shiftright("gram", 8)
    )
    target_shard = first_shard + context.bitwiseAND(255) % F.col("spread")
    shards = F.when(F.col("order") > 1, F.array(target_shard)).otherwise(
        F.sequence(first_shard, last_shard)
    )
    by_shard = (
        entries.join(layout, "lang")
        .select(*entries.columns, F.explode(shards).alias("part"))
        .groupBy("part")
    )
    arrays = stored(
        by_shard.applyInArrow(
            _pack_model_entries, "part long, start long, hashes binary, weights binary"
        )
    )
    return KneserNeyModel(
        arrays, layout, (layout.agg(F.max(last_shard)).first()[0] or 0) + 1, order
    )


def _compute_adjusted_counts(max_order_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    levels = [max_order_counts.withColumn("order", F.lit(order))]
    for lower_order in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(256**lower_order - 1).alias("gram")
        levels.append(
            levels[-1]
            .groupBy("lang", suffix)
            .count()
            .withColumn("order", F.lit(lower_order))
        )
    return union_by_name(levels)


def _compute_weights(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability and each context's back-off weight."""
    counts_of_counts = F.array(
        *(F.count_if(F.col("count") == count) for count in range(5))
    )
    histograms = counts.groupBy("lang", "order").agg(counts_of_counts.alias("seen"))
    discounts = histograms.select(
        "lang", "order", _estimate_discounts(F.col("seen")).alias("discounts")
    )
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))

    window = Window.partitionBy("lang", "order", "context")
    ngrams = counts.withColumn("context", F.shiftright("gram", 8)).withColumn(
        "total", F.sum("count").over(window)
    )
    ngrams = ngrams.join(stored(discounts), ["lang", "order"]).withColumn(
        "discount", discount
    )
    probs = ngrams.selectExpr(
        "lang",
        "order",
        "false AS is_context",
        "gram",
        "(count - discount) / total AS weight",
    )
    backoffs = ngrams.groupBy("lang", "order", "context").agg(
        (F.sum("discount") / F.sum("count")).alias("weight")
    )
    return probs.union(
        backoffs.select("lang", "order", F.lit(True), "context", "weight")
    )


def _estimate_discounts(hist: Column) -> Column:
    """Estimate the three discounts from the counts of counts; ``hist[k]`` is the number of n-grams with count k."""
    base = F.try_divide(hist[1], hist[1] + 2 * hist[2])
    estimates = [
        count - (count + 1) * base * F.try_divide(hist[count + 1], hist[count])
        for count in (1, 2, 3)
    ]
    is_valid = (F.least(hist[1], hist[2], hist[3], hist[4]) > 0) & (
        F.least(*estimates) > 0
    )
    return F.when(is_valid, F.array(*estimates)).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )


def _pack_model_entries(entries: pa.Table) -> pa.Table:
    columns = (
        entries[name].to_numpy().astype(np.uint64)
        for name in ("lang", "order", "is_context", "gram")
    )
    hashes = _hash_ngrams(*columns)
    sort_order = np.argsort(hashes)
    hashes = hashes[sort_order]
    weights = entries["weight"].to_numpy().astype(np.float32)[sort_order]
    offsets = np.append(np.arange(0, len(hashes), _ENTRIES_PER_ROW), len(hashes))
    chunks = {
        "start": offsets[:-1],
        "hashes": pack_array(hashes, offsets),
        "weights": pack_array(weights, offsets),
    }
    return pa.table({"part": entries["part"].take(offsets[:-1])} | chunks)


def _hash_ngrams(lang, order, is_context, ngrams: np.ndarray) -> np.ndarray:
    return mix_hash64(
        ngrams ^ np.uint64(2 * order + is_context) << np.uint64(48)
    ) ^ np.asarray(lang).astype(np.uint64)


def _count_byte_ngrams(batches: Batches, order: int) -> Batches:
    counts = (
        chunk[:3] for batch in batches for chunk in _iter_ngram_chunks(batch, order)
    )
    return aggregate_counts(counts, ["lang", "gram", "count"])


def _score(
    batches: Batches, arrays: Broadcast, order: int, is_first_part: bool
) -> Batches:
    hashes, weights, layout_by_lang = arrays.value

    def lookup_weights(keys: np.ndarray, default: float) -> np.ndarray:
        if not len(hashes):
            return np.full(len(keys), default)
        sort_order = argsort_hashes(keys)
        indices = np.empty(len(keys), np.intp)
        indices[sort_order] = np.searchsorted(hashes[:-1], keys[sort_order])
        return np.where(hashes[indices] == keys, weights[indices], default)

    def compute_probs(lang: int, ngrams: np.ndarray, length: int) -> np.ndarray:
        if not length:
            return np.full(len(ngrams), 1 / 256)
        suffixes, inverse = np.unique(
            ngrams % np.uint64(256 ** (length - 1)), return_inverse=True
        )
        runs = find_run_boundaries(contexts := ngrams >> np.uint64(8))
        backoffs = np.repeat(
            lookup_weights(
                _hash_ngrams(lang, length, True, contexts[runs[:-1]]), default=1
            ),
            np.diff(runs),
        )
        lower_order_probs = compute_probs(lang, suffixes, length - 1)[inverse]
        return (
            lookup_weights(_hash_ngrams(lang, length, False, ngrams), default=0)
            + backoffs * lower_order_probs
        )

    for batch in batches:
        partial_scores = np.zeros(len(batch))
        for lang, ngrams, counts, rows in _iter_ngram_chunks(batch, order):
            shard_offset, num_shards = layout_by_lang.get(lang, (-1, 1))
            in_shard = (ngrams.view(np.int64) >> 8) % 256 % num_shards == shard_offset
            log_probs = np.full(len(ngrams), -is_first_part * math.log10(256))
            log_probs[in_shard] += np.log10(
                256 * compute_probs(lang, ngrams[in_shard], order)
            )
            partial_scores += np.bincount(
                rows, np.repeat(log_probs, counts), len(batch)
            )
        yield batch.drop_columns("text").append_column(
            "share", pa.array(partial_scores)
        )


def _iter_ngram_chunks(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (language hash, distinct n-grams, counts, row indices) for each bounded chunk of a language's texts."""
    texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    rows_by_lang = defaultdict(list)
    for row, lang in enumerate(batch["lang"].to_pylist()):
        rows_by_lang[
            int.from_bytes(xxh64_digest(lang.encode(), _SPARK_HASH_SEED), signed=True)
        ].append(row)
    for lang, rows in rows_by_lang.items():
        padded = [BEGIN * (order - 1) + texts[row] + END for row in rows]
        data = np.frombuffer(b"".join(padded), np.uint8)
        offsets = np.cumsum([0, *map(len, padded)])
        for start in range(order - 1, len(data), _BYTES_PER_BATCH):
            end = min(start + _BYTES_PER_BATCH, len(data))
            codes = np.repeat(np.array(rows, "<u8"), np.diff(offsets.clip(start, end)))
            for lag in range(order):
                codes.view(np.uint8)[int(_ROW_BITS) // 8 + lag :: 8] = data[
                    start - lag : end - lag
                ]
            codes = np.sort(codes[data[start:end] != BEGIN[0]])
            runs = find_run_boundaries(codes >> _ROW_BITS)
            yield lang, codes[runs[:-1]] >> _ROW_BITS, np.diff(runs), codes.view(
                np.int64
            ) & (1 << int(_ROW_BITS)) - 1
