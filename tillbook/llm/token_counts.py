"""Token counting backed by a digest cache, so the same tokenizer never encodes the same content twice.

The cache is a Parquet table of (``digest``, ``n_tokens``), partitioned by ``tokenizer`` version. It is append-only,
and duplicate entries written by concurrent runs are harmless.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.folders import HadoopDirectory
from tillbook.llm.tasks import append, map_texts, stored
from tillbook.llm.vocabularies import ID_BYTES, TokenizerFile
from tillbook.operators.keyed import join_salted

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, cache_dir: str, num_passes: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS, EOS and added special tokens) per row.

    ``cache_dir`` must be shared by all executors and need not exist yet. The cache key is the SHA-256 of the text after
    the tokenizer's normalisation. Cache misses are deduplicated, encoded once and appended to the cache. Null text is
    treated as empty. Rows with null ids and duplicate rows are counted as usual, other columns are ignored, and empty
    input gives an empty result. Very long texts are encoded in full, in linear time.

    Cache misses are processed in ``num_passes`` passes, which limits how much text is shuffled at once and lets an
    interrupted run keep the results of completed passes.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    partition = f"tokenizer={tokenizer.version}"

    def compute_digests(texts: list[str]) -> dict:
        normalise = tokenizer.load().normalise
        return {
            "digest": pa.array(
                [hashlib.sha256(normalise(text).encode()).digest() for text in texts],
                pa.binary(),
            )
        }

    def compute_token_counts(texts: list[str]) -> dict:
        encode = tokenizer.load().encode
        return compute_digests(texts) | {
            "n_tokens": pa.array(
                [len(encode(text)) // ID_BYTES for text in texts], pa.int64()
            )
        }

    text = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(text).cast("long").alias("n_bytes")
    raw_digest = F.unhex(F.sha2(text, 256)).alias("raw_digest")
    hashed_docs = stored(
        map_texts(
            docs.select("doc_id", n_bytes, raw_digest, "text"),
            compute_digests,
            "digest binary",
        )
    )
    distinct_digests = hashed_docs.groupBy("digest").agg(
        F.min("raw_digest").alias("raw_digest")
    )
    cache_misses = stored(
        distinct_digests.join(
            _read_cache(spark, cache_dir, partition), "digest", "left_anti"
        ).select("raw_digest")
    )
    for pass_index in range(0 if cache_misses.isEmpty() else num_passes):
        texts = docs.filter(
            F.pmod(F.xxhash64(text), F.lit(num_passes)) == pass_index
        ).select(raw_digest, "text")
        # Deduplication starts map-side, before the shuffle. With few misses, Spark joins first and shuffles only those.
        uncached_texts = texts.dropDuplicates(["raw_digest"]).join(
            cache_misses, "raw_digest", "left_semi"
        )
        append(
            map_texts(
                uncached_texts.select("text"),
                compute_token_counts,
                _CACHE_SCHEMA,
                tokenises=True,
            ),
            f"{cache_dir}/{partition}",
        )

    cached_counts = (
        _read_cache(spark, cache_dir, partition)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_salted(hashed_docs, cached_counts, ["digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cache(spark: SparkSession, cache_dir: str, partition: str) -> DataFrame:
    paths = (
        [f"{cache_dir}/{partition}"]
        if HadoopDirectory(spark, cache_dir).has_folder(partition)
        else []
    )
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
