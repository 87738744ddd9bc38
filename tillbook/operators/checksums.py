"""Checksums over blocks of contiguous keys, used to locate changes in a table without shuffling its rows."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise
from statistics import median

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.operators.keyed import join_null_safe

CHECKSUM_COLUMNS = ["row_count", "sum_1", "sum_2", "sum_3"]

_ROWS_PER_BLOCK = 64
_MAX_BROADCAST_BLOCKS = 1_000_000
# Hash bits each row contributes to each sum. Unlike XOR, a sum also detects the same change to two duplicate rows.
_HASH_BITS = 40
_QUANTILES = 32


def block_bits(df: DataFrame, key: str) -> int:
    """Estimate how many low bits of an integer key to drop to reach the target block size, even for sparse keys."""
    probabilities = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    count, quantiles = df.agg(
        F.count(key),
        F.percentile_approx(F.col(key).cast("double"), probabilities, 1000),
    ).first()
    key_spacing = (
        median(high - low for low, high in pairwise(quantiles)) * _QUANTILES / count
        if count
        else 1
    )
    return min(round(math.log2(max(key_spacing, 1) * _ROWS_PER_BLOCK)), 63)


def compute_block_checksums(df: DataFrame, key: str, bits: int) -> DataFrame:
    """Compute :data:`CHECKSUM_COLUMNS` for each ``block``. Rows with a null key are grouped into the null block."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*df.columns, *map(F.isnull, df.columns)]
    count_col, *sum_cols = CHECKSUM_COLUMNS
    sums = (
        F.try_sum(
            F.shiftright(F.xxhash64(F.lit(name), *hash_inputs), 64 - _HASH_BITS)
        ).alias(name)
        for name in sum_cols
    )
    return df.groupBy(_block_id(key, bits)).agg(F.count("*").alias(count_col), *sums)


def build_block_filter(
    blocks: DataFrame, key: str, bits: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps all rows in ``blocks``. Blocks are widened until there are few enough to broadcast.

    The blocks' key range is pushed down to the scan, so files and pages outside it are skipped.
    """
    blocks = blocks.select("block")
    while (stats := _get_block_stats(blocks)).size > _MAX_BROADCAST_BLOCKS:
        blocks, bits = blocks.select(_block_id("block", 2)).distinct(), bits + 2
    in_range = F.isnull(key) if stats.has_null else F.lit(False)
    if stats.lowest is not None:
        in_range |= F.col(key).between(
            stats.lowest << bits, ((stats.highest + 1) << bits) - 1
        )

    def filter_to_blocks(df: DataFrame) -> DataFrame:
        candidates = df.filter(in_range).select("*", _block_id(key, bits))
        return join_null_safe(
            candidates, F.broadcast(blocks), ["block"], "left_semi"
        ).drop("block")

    return filter_to_blocks


def _get_block_stats(blocks: DataFrame) -> Row:
    bounds = F.min("block").alias("lowest"), F.max("block").alias("highest")
    return blocks.agg(
        F.count("*").alias("size"),
        F.bool_or(F.isnull("block")).alias("has_null"),
        *bounds,
    ).first()


def _block_id(key: str, bits: int) -> Column:
    return F.shiftright(key, bits).alias("block")
