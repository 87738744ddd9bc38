"""Exact top-k lexical search using integer BM25 scores over a document-partitioned inverted index.

Each task indexes its own documents, so building the index needs no shuffle, and a term that occurs in every document is
distributed as evenly as the documents. Queries run against the stored shards in size-bounded blocks: one pass computes
the document frequencies of their terms, and a second runs the Best Position Algorithm on every shard. A task carries
each query's top scores across shards, allowing progressively earlier termination, and emits only ``k`` rows per query.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.llm.best_position import ImpactLists
from tillbook.llm.parcels import (
    argsort_hashes,
    pack_array,
    encode_varints,
    find_run_boundaries,
    concat_ranges,
    unpack_array,
    decode_varints,
)
from tillbook.llm.tasks import (
    Batches,
    chunk_by_size,
    collect_in_blocks,
    map_batches,
    stored,
    get_texts,
)
from tillbook.llm.words import NOT_ALPHANUMERIC, hash_words
from tillbook.operators.keyed import union_by_name

_SHARD_SCHEMA = """
    doc_count long, term_count long, doc_ids array<long>, lengths binary,
    terms binary, list_sizes binary, docs binary, frequencies binary
"""
# Number of per-task top-k lists merged at a time for each query.
_FAN_IN = 1000


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in hundredths. Scores are integers, so their sums are exact."""

    k1_tenths: int = 8
    b_hundredths: int = 90

    def weight(self, holders: int, doc_count: int) -> int:
        """Return the inverse document frequency, in thousandths, of a term that occurs in ``holders`` documents."""
        return math.floor(1000 * math.log((2 * doc_count + 2) / (2 * holders + 1)))

    def dampings(
        self, lengths: np.ndarray, doc_count: int, term_count: int
    ) -> np.ndarray:
        """Return each document's length norm: the term frequency at half saturation, in thousandths."""
        relative_lengths = (
            self.b_hundredths * doc_count * lengths.astype(object) // term_count
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_hundredths + relative_lengths)

    def saturations(
        self, frequencies: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return the term frequency saturation (the fraction of its weight a term contributes), in millionths."""
        return 10**9 * frequencies // (1000 * frequencies + length_norms)


@dataclass(frozen=True)
class _QueryBatch:
    """A block of queries: their ids, their distinct ``terms``, and each query's indices into ``terms``."""

    item_ids: pa.Array
    terms: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def of(cls, block: pa.Table) -> _QueryBatch:
        texts_by_item = defaultdict(list)
        for item_id, text in zip(block["item_id"].to_pylist(), get_texts(block)):
            texts_by_item[item_id].append(text)
        hashes, offsets = hash_words(
            list(map(" ".join, texts_by_item.values())), NOT_ALPHANUMERIC
        )
        terms, term_indices = np.unique(hashes, return_inverse=True)
        item_ids = pa.array(texts_by_item, block["item_id"].type)
        return cls(
            item_ids,
            terms,
            [np.unique(term_indices[start:end]) for start, end in pairwise(offsets)],
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index. ``doc_count`` counts documents with any terms; ``term_count`` is their total length."""

    shards: DataFrame
    shard_count: int
    doc_count: int
    term_count: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        scoring: Bm25 = Bm25(),
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return the top ``k`` documents for each item's ``text`` as ``item_id``, ``rank``, ``doc_id``, ``score``.

        Each query term counts once and only positive scores are returned, so an item with null or empty text produces
        no rows. Ties are broken by ascending ``doc_id``, nulls last. Rows with the same ``item_id``, including null,
        are merged into one query. Other columns are ignored. The result is empty if there are no items or documents.
        About ``block_bytes`` of query text are broadcast at a time; a longer item is never split.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        items = queries.select("item_id", "text").distinct()
        schema = (
            f"{items.drop('text').schema.toNullable().toDDL()}, doc_id long, score long"
        )
        blocks = collect_in_blocks(
            items, "item_id", zero_if_null(F.octet_length("text")), block_bytes
        )
        hits = union_by_name(
            self._best_of_each_task(_QueryBatch.of(block), k, scoring, schema)
            for block in blocks
        )

        list_count = self.shard_count
        while True:
            list_count = math.ceil(list_count / _FAN_IN) or 1
            merge_window = Window.partitionBy("item_id", F.col("task") % list_count)
            rank = F.row_number().over(
                merge_window.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            )
            hits = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
            if list_count == 1:
                return hits.select("item_id", "rank", "doc_id", "score")

    def _best_of_each_task(
        self, queries: _QueryBatch, k: int, scoring: Bm25, schema: str
    ) -> DataFrame:
        broadcast = self.shards.sparkSession.sparkContext.broadcast
        queries_bc = broadcast(queries)
        dictionaries = self.shards.select("terms", "list_sizes")
        counts = map_batches(
            dictionaries,
            partial(_count_document_frequencies, asked=queries_bc),
            "place long, holders long",
        )
        weights = np.zeros(len(queries.terms), np.int64)
        for term_index, doc_freq in counts.groupBy("place").sum("holders").collect():
            weights[term_index] = scoring.weight(doc_freq, self.doc_count)

        weights_bc = broadcast(weights)
        totals = self.doc_count, self.term_count
        search_fn = partial(
            _search_shards,
            asked=queries_bc,
            weights=weights_bc,
            k=k,
            scoring=scoring,
            totals=totals,
        )
        top_k = stored(
            map_batches(self.shards, search_fn, schema).withColumn(
                "task", F.spark_partition_id()
            )
        )
        queries_bc.destroy()
        weights_bc.destroy()
        return top_k


def build_index(docs: DataFrame, postings_per_shard: int = 1_500_000) -> LexicalIndex:
    """Build a reusable inverted index over the full ``text`` of every row, identified by ``doc_id``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are identified by 64-bit
    hashes. Null or empty text has no terms and never matches. Every row is a separate document, even if it is a
    duplicate or its id is null. Other columns are ignored. A shard is closed after the batch that brings it to
    ``postings_per_shard``. A very long text is indexed without splitting, using about 15 times its size in memory.
    """
    texts = docs.select(docs["doc_id"].cast("long"), "text")
    shards = stored(
        map_batches(
            texts,
            partial(_build_index_shards, postings_per_shard=postings_per_shard),
            _SHARD_SCHEMA,
        )
    )
    totals = shards.agg(
        F.count("*"),
        zero_if_null(F.sum("doc_count")),
        zero_if_null(F.sum("term_count")),
    ).first()
    return LexicalIndex(shards, *totals)


@dataclass(frozen=True)
class _Postings:
    """Postings for a batch of documents: one (term, document index, frequency) per distinct term in each document."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Postings:
        terms, offsets = hash_words(get_texts(batch), NOT_ALPHANUMERIC)
        for start, end in pairwise(offsets.tolist()):
            terms[start:end].sort()
        runs = find_run_boundaries(terms, also=offsets)
        docs = np.repeat(
            np.arange(len(batch), dtype=np.int32),
            np.diff(np.searchsorted(runs, offsets)),
        )
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        return cls(
            doc_ids,
            np.diff(offsets),
            terms[runs[:-1]],
            docs,
            np.diff(runs).astype(np.int32),
        )

    def __len__(self) -> int:
        return len(self.terms) + len(self.lengths)


def _build_index_shards(batches: Batches, postings_per_shard: int) -> Batches:
    for parts in chunk_by_size(map(_Postings.of, batches), len, postings_per_shard):
        lengths = np.concatenate([part.lengths for part in parts])
        terms = np.concatenate([part.terms for part in parts])
        if not len(terms):
            continue
        term_order = argsort_hashes(terms)
        terms = terms[term_order]
        list_offsets, doc_offsets = (
            find_run_boundaries(terms),
            np.cumsum([0, *(len(part.lengths) for part in parts)]).tolist(),
        )
        docs = np.concatenate(
            [part.docs + offset for part, offset in zip(parts, doc_offsets)]
        )[term_order]
        frequencies = np.concatenate([part.frequencies for part in parts])[term_order]
        shard = {
            "doc_count": [np.count_nonzero(lengths)],
            "term_count": [lengths.sum()],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(lengths)], pa.concat_arrays([part.doc_ids for part in parts])
            ),
            "lengths": encode_varints(lengths),
            "terms": pack_array(terms[list_offsets[:-1]]),
            "list_sizes": encode_varints(np.diff(list_offsets)),
            "docs": pack_array(docs),
            "frequencies": encode_varints(frequencies),
        }
        yield pa.record_batch(shard)


def _iter_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _locate_posting_lists(
    shard: pa.RecordBatch, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each term's posting list in the shard."""
    shard_terms = unpack_array(shard["terms"], np.uint64)
    sizes = decode_varints(shard["list_sizes"])
    indices = np.searchsorted(shard_terms[:-1], terms)
    return (sizes.cumsum() - sizes)[indices], np.where(
        shard_terms[indices] == terms, sizes[indices], 0
    )


def _count_document_frequencies(batches: Batches, asked: Broadcast) -> Batches:
    terms = asked.value.terms
    doc_freqs = sum(
        (_locate_posting_lists(shard, terms)[1] for shard in _iter_shards(batches)),
        np.zeros(len(terms), np.int64),
    )
    yield pa.record_batch(
        {"place": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _search_shards(
    batches: Batches,
    asked: Broadcast,
    weights: Broadcast,
    k: int,
    scoring: Bm25,
    totals: tuple[int, int],
) -> Batches:
    queries = asked.value
    # Each query's rows are (negated score, id is null, id), so an ascending sort puts the best hits first.
    top_k = [np.empty((0, 3), np.int64)] * len(queries.places)
    for shard in _iter_shards(batches):
        impact_lists = _build_impact_lists(
            shard, queries.terms, weights.value, scoring, totals
        )
        doc_ids = shard["doc_ids"].flatten()
        tie_breakers = np.column_stack([doc_ids.is_null(), doc_ids.fill_null(0)])
        for query_index, term_indices in enumerate(queries.places):
            docs, scores = impact_lists.search(
                term_indices, k, rivals=-top_k[query_index][:, 0]
            )
            candidates = np.concatenate(
                [top_k[query_index], np.column_stack([-scores, tie_breakers[docs]])]
            )
            top_k[query_index] = candidates[np.lexsort(candidates.T[::-1])[:k]]
    if top_k:
        scores, is_null, doc_ids = np.concatenate(top_k).T
        item_ids = queries.item_ids.take(
            np.repeat(np.arange(len(top_k)), list(map(len, top_k)))
        )
        yield pa.record_batch(
            {
                "item_id": item_ids,
                "doc_id": pa.array(doc_ids, mask=is_null > 0),
                "score": -scores,
            }
        )


def _build_impact_lists(
    shard: pa.RecordBatch,
    terms: np.ndarray,
    weights: np.ndarray,
    scoring: Bm25,
    totals: tuple[int, int],
) -> ImpactLists:
    starts, sizes = _locate_posting_lists(shard, terms)
    postings = concat_ranges(starts, starts + sizes)
    term_indices = np.repeat(np.arange(len(terms), dtype=np.int32), sizes)
    docs = unpack_array(shard["docs"], np.int32)[postings]
    frequencies = decode_varints(shard["frequencies"])[postings]
    length_norms = scoring.dampings(decode_varints(shard["lengths"]), *totals)
    impacts = weights[term_indices] * scoring.saturations(
        frequencies, length_norms[docs]
    )
    is_positive = impacts > 0
    return ImpactLists(
        term_indices[is_positive], docs[is_positive], impacts[is_positive], len(terms)
    )
