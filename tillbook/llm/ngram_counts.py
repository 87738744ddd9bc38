"""Compute the corpus-wide counts of the n-grams ending at each token.

Documents are encoded into blocks of bounded size. For each order, a block sends its distinct n-grams, as 64-bit hashes
with local counts, to the shards that own them. Each shard sums the counts and returns them in request order, so the
responses need no keys. Pre-aggregation avoids skew: an n-gram costs its shard at most one entry per block, however
frequent it is. Blocks and shards have contiguous ids and are partitioned by id, so they are spread evenly across tasks
and the number of tasks scales with the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillbook.llm.parcels import (
    partition_by_shard,
    argsort_hashes,
    mix_hash64,
    pack_array,
    encode_varints,
    find_run_boundaries,
    unpack_array,
    decode_varints,
)
from tillbook.llm.tasks import Batches, map_batches, shard_count, stored, get_texts
from tillbook.operators.keyed import union_by_name

_ENTRIES_PER_SHARD = 1_000_000
_SHARDS_PER_TASK = 4
_TOKENS_PER_TASK = 2_000_000
_ROUTING_SCHEMA = "shard int, block int, deleted boolean"
# Words never contain a space, so it is safe to use as the end-of-text token.
_END_TOKEN = b" "
_START_SENTINEL = 1


class _HashGroups:
    """Hashes grouped by value: ``distinct`` holds the sorted unique hashes and ``repeats`` their counts."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = argsort_hashes(hashes)
        self._borders = find_run_boundaries(hashes[self._order])
        self.first_seen, self.repeats = self._order[self._borders[:-1]], np.diff(
            self._borders
        )
        self.distinct = hashes[self.first_seen]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per input hash, by distinct hash."""
        return np.diff(np.cumsum(values[self._order])[self._borders[1:] - 1], prepend=0)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter ``values``, one per distinct hash, back to the positions of the input hashes."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.repeats)
        return result


class TokenBlock:
    """The concatenated tokens of a group of whole documents. Deleted documents go in separate blocks."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.held_out = row["held_out"][0].values.to_numpy(zero_copy_only=False)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._word_hashes = unpack_array(row["words"], np.uint64)[
            decode_varints(row["tokens"])
        ]

    def grams(self, order: int) -> _HashGroups:
        """Hash the n-gram ending at each token and group the hashes by value."""
        hashes = self._word_hashes
        for _ in range(order - 1):
            hashes = mix_hash64(self.of_previous_token(hashes, _START_SENTINEL))
            hashes += self._word_hashes
        return _HashGroups(hashes)

    def of_previous_token(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted


class CountedBlock(TokenBlock):
    """A token block with the corpus-wide counts returned by the shards."""

    def __init__(
        self,
        row: pa.Table,
        responses: pa.Table,
        order: int,
        totals: Row,
        vocabulary: int,
    ) -> None:
        super().__init__(row)
        self.order = order
        self.train_tokens = totals.train_tokens
        self.vocabulary = vocabulary
        self._answers = responses.sort_by("shard")
        self._totals = totals

    def counts(
        self, without_deleted: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the training counts of each token's n-gram and of its context, for each order starting at 1."""
        context_counts = np.full(
            self.lengths.sum(),
            self.train_tokens - without_deleted * self._totals.deleted_tokens,
        )
        num_docs = (
            self._totals.train_documents
            - without_deleted * self._totals.deleted_documents
        )
        for order in range(1, self.order + 1):
            responses = self._answers.filter(pc.equal(self._answers["order"], order))
            totals = decode_varints(
                responses["undeleted_counts" if without_deleted else "counts"]
            )
            ngram_counts = self.grams(order).spread(totals)
            yield ngram_counts, context_counts
            # Every word is followed by a word or the end token, so a context's count equals its count as an n-gram.
            context_counts = self.of_previous_token(ngram_counts, num_docs)


@dataclass(frozen=True)
class CountedCorpus:
    """Token blocks and their n-gram counts. ``blocks`` are numbered from 0, with deleted documents' blocks first.

    ``vocabulary`` is the number of distinct training tokens. ``carried`` is the schema of ``doc_id`` and ``held_out``.
    """

    blocks: DataFrame
    answers: DataFrame
    order: int
    totals: Row
    vocabulary: int
    carried: str

    def map_blocks(
        self,
        func: Callable[[CountedBlock], pa.Table],
        schema: str,
        only_deleted: bool = False,
    ) -> DataFrame:
        make_block = partial(
            CountedBlock,
            order=self.order,
            totals=self.totals,
            vocabulary=self.vocabulary,
        )
        block_filter = F.col("deleted") | F.lit(not only_deleted)
        num_tokens = self.totals.deleted_tokens if only_deleted else self.totals.tokens
        shuffle_partitions = int(
            self.blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_blocks = self.totals.deleted_blocks if only_deleted else self.totals.blocks
        num_tasks = max(
            math.ceil(num_tokens / _TOKENS_PER_TASK),
            min(shuffle_partitions, num_blocks),
            1,
        )
        blocks, responses = (
            df.filter(block_filter).repartitionById(num_tasks, "block").groupBy("block")
            for df in (self.blocks, self.answers)
        )
        return blocks.cogroup(responses).applyInArrow(
            lambda row, counts: func(make_block(row, counts)), schema
        )


def count_ngrams(texts: DataFrame, order: int, block_tokens: int) -> CountedCorpus:
    """Count n-grams over the (``doc_id``, ``held_out``, ``deleted``, ``text``) rows that are not held out.

    Rows marked ``deleted`` also receive counts that exclude all deleted documents.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, lengths array<long>, held_out array<boolean>, deleted boolean"
    encode_blocks = partial(_blocks, block_tokens=block_tokens)
    blocks = _numbered(
        map_batches(
            texts, encode_blocks, f"{schema}, place int, words binary, tokens binary"
        )
    )
    totals = (
        blocks.select("block", "deleted", F.inline(F.arrays_zip("lengths", "held_out")))
        .selectExpr(
            "coalesce(max(block) + 1, 0) AS blocks",
            "coalesce(max(block) FILTER (WHERE deleted) + 1, 0) AS deleted_blocks",
            "coalesce(sum(lengths), 0) AS tokens",
            "coalesce(sum(lengths) FILTER (WHERE NOT held_out), 0) AS train_tokens",
            "coalesce(sum(lengths) FILTER (WHERE deleted), 0) AS deleted_tokens",
            "count_if(NOT held_out) AS train_documents",
            "count_if(deleted) AS deleted_documents",
        )
        .first()
    )

    # Process one order at a time so that only one order's requests are on disk at once.
    shards = shard_count(texts.sparkSession, totals.tokens, _ENTRIES_PER_SHARD)
    responses = []
    for ngram_order in range(order, 0, -1):
        build_requests = partial(
            _build_count_requests, order=ngram_order, shards=shards
        )
        requests = map_batches(
            blocks, build_requests, f"{_ROUTING_SCHEMA}, hashes binary, counts binary"
        )
        requests = requests.repartitionById(
            math.ceil(shards / _SHARDS_PER_TASK), "shard"
        ).groupBy("shard")
        order_responses = requests.applyInArrow(
            _answers,
            f"{_ROUTING_SCHEMA}, counts binary, undeleted_counts binary, types long",
        )
        responses.append(
            stored(order_responses.withColumn("order", F.lit(ngram_order)))
        )
    vocab_size = responses[-1].agg(F.sum("types")).first()[0] or 0
    doc_schema = f"doc_id {id_type}, held_out boolean"
    return CountedCorpus(
        blocks,
        union_by_name(responses).drop("types"),
        order,
        totals,
        vocab_size,
        doc_schema,
    )


def _numbered(blocks: DataFrame) -> DataFrame:
    """Materialise the blocks and convert ``place``, an index within (task, deleted), to a global ``block`` id."""
    blocks = stored(blocks.withColumn("task", F.spark_partition_id()))
    group_keys = ["deleted", "task"]
    # The unpartitioned window is small: at most two rows per task that produced blocks.
    offset = F.sum("count").over(Window.orderBy(F.desc("deleted"), "task")) - F.col(
        "count"
    )
    offsets = stored(
        blocks.groupBy(*group_keys)
        .count()
        .select(*group_keys, offset.cast("int").alias("first"))
    )
    numbered = blocks.join(F.broadcast(offsets), group_keys).withColumn(
        "block", F.col("first") + F.col("place")
    )
    return numbered.drop("task", "place", "first")


class _BlockBuilder:
    """Accumulates documents into a block, dictionary-encoding words in order of first appearance."""

    def __init__(self) -> None:
        self.size = 0
        self._documents = []
        self._numbers = defaultdict(count().__next__)

    def add(self, doc_id: pa.Scalar, held_out: bool, text: str) -> None:
        words = [*text.encode().lower().split(), _END_TOKEN]
        tokens = np.fromiter(
            map(self._numbers.__getitem__, words), np.int64, len(words)
        )
        self._documents.append((doc_id, held_out, tokens))
        self.size += len(words)

    def finish(self, deleted: bool, local_index: int) -> pa.RecordBatch:
        ids, held_out, tokens = map(list, zip(*self._documents))
        columns = {
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(ids)], pa.array(ids, ids[0].type)
            ),
            "lengths": [list(map(len, tokens))],
            "held_out": [held_out],
            "deleted": [deleted],
            "place": pa.array([local_index], pa.int32()),
            "words": pack_array(
                np.fromiter(map(xxh3_64_intdigest, self._numbers), np.uint64),
                [0, len(self._numbers)],
            ),
            "tokens": encode_varints(np.concatenate(tokens), np.array([0, self.size])),
        }
        return pa.record_batch(columns)


def _blocks(batches: Batches, block_tokens: int) -> Batches:
    builders = defaultdict(_BlockBuilder)
    counters = defaultdict(count)
    for batch in batches:
        documents = zip(
            batch["doc_id"], batch["held_out"].to_pylist(), get_texts(batch)
        )
        for deleted, document in zip(batch["deleted"].to_pylist(), documents):
            builders[deleted].add(*document)
            if builders[deleted].size >= block_tokens:
                yield builders.pop(deleted).finish(deleted, next(counters[deleted]))
    yield from (
        builder.finish(deleted, next(counters[deleted]))
        for deleted, builder in builders.items()
    )


def _build_count_requests(batches: Batches, order: int, shards: int) -> Batches:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = TokenBlock(row)
        ngrams = block.grams(order)
        shard_ids, boundaries = partition_by_shard(ngrams.distinct, shards)
        block_columns = {
            name: pa.repeat(row[name][0], len(shard_ids))
            for name in ("block", "deleted")
        }
        counts = encode_varints(
            ngrams.sums(np.repeat(~block.held_out, block.lengths)), boundaries
        )
        payload = {"hashes": pack_array(ngrams.distinct, boundaries), "counts": counts}
        yield pa.record_batch(
            {"shard": shard_ids.astype(np.int32)} | block_columns | payload
        )


def _answers(questions: pa.Table) -> pa.Table:
    """Return the total counts for each request. The first row also holds the shard's distinct training n-gram count."""
    ngrams = _HashGroups(unpack_array(questions["hashes"], np.uint64))
    local_counts = decode_varints(questions["counts"])
    sizes = pc.binary_length(questions["hashes"]).to_numpy() // 8
    deleted = questions["deleted"].to_numpy()
    totals = ngrams.sums(local_counts)
    counts = ngrams.spread(totals)
    types = np.zeros(len(questions), np.int64)
    types[0] = np.count_nonzero(totals)

    deleted_mask = np.repeat(deleted, sizes)
    deleted_ngrams = _HashGroups(
        unpack_array(questions["hashes"].filter(deleted), np.uint64)
    )
    undeleted_counts = counts[deleted_mask] - deleted_ngrams.spread(
        deleted_ngrams.sums(local_counts[deleted_mask])
    )
    columns = {
        "counts": encode_varints(counts, np.cumsum([0, *sizes])),
        "undeleted_counts": encode_varints(
            undeleted_counts, np.cumsum([0, *sizes * deleted])
        ),
        "types": types,
    }
    return pa.table(
        {name: questions[name] for name in ("shard", "block", "deleted")} | columns
    )
