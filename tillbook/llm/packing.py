"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Packing is global rather than per partition. Spark builds a histogram of piece lengths, the driver computes a plan
from it, and Spark then ranks the pieces within each length and joins them to the plan's slots.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.packing_plan import PackingPattern, plan_sequences
from tillbook.llm.tasks import Batches, map_batches, shard_count, stored, get_texts
from tillbook.llm.vocabularies import ID_BYTES, TokenizerFile, pack_ids

_PIECES_PER_BUCKET = 200_000
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length`` and ``ids`` as little-endian 32-bit integers. Null
    or empty text yields only ``end_id``. Null ids and duplicate rows are processed normally, other columns are ignored,
    and empty input gives an empty result. Very long texts are encoded in full, in linear time.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    end_token = pack_ids([end_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, piece_indices, pieces = [], [], []
            for row_index, ids in enumerate(
                map(tokenizer.load().encode, get_texts(batch))
            ):
                ids += end_token
                for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
                    row_indices.append(row_index)
                    piece_indices.append(piece_index)
                    pieces.append(ids[start : start + piece_bytes])
            if row_indices:
                columns = [
                    batch["doc_id"].take(row_indices),
                    pa.array(piece_indices, pa.int32()),
                    pieces,
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    schema = f"{docs.select('doc_id').schema.toDDL()}, piece int, ids binary"
    return map_batches(
        docs.select("doc_id", "text"), tokenize_batches, schema, tokenises=True
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by ``length``, assigning each a zero-based ``sequence_id`` and an ``offset`` in it, with no gaps.

    Existing columns with those names are replaced and all others are preserved. Raises ``ValueError`` if a length is
    null or outside 1 to ``capacity``. The result does not depend on row order or partitioning.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    rows = stored(
        pieces.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: each length adds a few patterns with few distinct lengths, so capacity bounds the table size.
    slots = np.array(
        list(_iter_slot_assignments(plan_sequences(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))
    )
    joined = _rank_within_length(rows, histogram).join(slots, "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training examples with ``sequence_id``, concatenated ``ids``, and the pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    columns = [
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    ]
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def _iter_slot_assignments(
    plan: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` tuples that map each length's rank ranges to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, per_sequence in pattern:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            yield length, first_rank, next_rank[
                length
            ], first_sequence, per_sequence, offset
            offset += per_sequence * length
        first_sequence += num_sequences


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank rows from 0 within each length. Skewed lengths are salted into buckets with consecutive rank ranges."""
    total = sum(histogram.values())
    bucket_size = math.ceil(
        total / shard_count(df.sparkSession, total, _PIECES_PER_BUCKET)
    )
    bucket_counts = np.ones(max(histogram, default=0) + 1, np.int64)
    bucket_counts[list(histogram)] = [
        math.ceil(count / bucket_size) for count in histogram.values()
    ]
    buckets_by_length = F.expr(f"array({', '.join(map(str, bucket_counts))})")

    salted = df.withColumn("lot", F.xxhash64(F.col("row").cast("string")))
    salted = salted.withColumn(
        "bucket", F.pmod("lot", buckets_by_length[F.col("length")])
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("start"))
    )
    numbered = salted.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("length", "bucket").orderBy("lot")),
    )
    return numbered.join(offsets, ["length", "bucket"]).selectExpr(
        "length", "row", "start + number - 1 AS rank"
    )
