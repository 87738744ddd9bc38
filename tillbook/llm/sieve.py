"""Prefiltering with a single-hash Bloom filter, to avoid shuffling rows that a join would drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter size in 64-bit words, which also caps the number of rows broadcast.
_FILTER_WORDS = 1 << 20


def prefilter_by_hash(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key``, a 64-bit hash, is in ``keys_df``, plus some false positives."""
    return split_by_hash_filter(df, df[key], keys_df.select(key))[0]


def split_by_hash_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of hash ``key`` in the single-column ``keys_df``."""

    def word_index(key_hash: Column) -> Column:
        return F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))

    def bit_mask(key_hash: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
        )

    words = (
        keys_df.toDF("key")
        .groupBy(word_index(F.col("key")))
        .agg(F.bit_or(bit_mask(F.col("key"))))
    )
    bloom_filter = F.broadcast(words.toDF("word", "bits")).alias("sieve")
    might_match = (word_index(key) == F.col("sieve.word")) & (
        F.col("sieve.bits").bitwiseAND(bit_mask(key)) != 0
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )
