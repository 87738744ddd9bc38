"""Look up stored rows by a batch's keys without a full table scan or shuffle."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.sinks.table import ROWS_PER_PAGE

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASH_ENTRY = 40
# Keys are grouped into this many blocks per doubling of their distance from the median, under 2 ** 19 blocks in total.
_BLOCKS_PER_DOUBLING = 4096
# Beyond this many ranges, the query planning overhead outweighs the savings.
_MAX_RANGES = 512
_BRANCHING_FACTOR = 8


class KeySet:
    """The key ranges and estimated broadcast size of a DataFrame's keys. The DataFrame should be cached.

    Most keys in a batch are recent and clustered, while older keys are sparse. Integer keys are therefore split into
    ranges at the widest gaps, and an isolated key gets its own range. For files sorted by key, predicate pushdown then
    lets the Parquet reader skip row groups and pages with no matching keys, regardless of the spacing between IDs.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._rows, self._key = df, key
        self._is_whole_number = isinstance(df.schema[key].dataType, IntegralType)
        block_id = F.lit(0)
        if self._is_whole_number:
            (median,) = df.agg(
                F.percentile_approx(F.col(key).cast("double"), 0.5, 100)
            ).first()
            distance = F.col(key) - F.lit(median)
            block_id = F.floor(
                F.signum(distance) * F.log2(F.abs(distance) + 1) * _BLOCKS_PER_DOUBLING
            )
        size = estimate_broadcast_bytes(key)
        stats_df = (
            df.filter(F.col(key).isNotNull())
            .groupBy(block_id.alias("block"))
            .agg(F.min(key), F.max(key), size)
        )
        _, min_keys, max_keys, sizes = stats_df.toArrow().to_pydict().values()
        self._blocks = sorted(zip(min_keys, max_keys))
        self._is_small = sum(sizes) <= MAX_BROADCAST_BYTES

    def is_near(self, margin: int = 0) -> Column:
        """Return a scan predicate that matches at least every row whose key is within ``margin`` of a key in the set."""
        if not self._blocks:
            return F.lit(False)
        if not self._is_whole_number:
            return F.col(self._key).between(self._blocks[0][0], self._blocks[-1][1])
        ranges = [
            (min_key - margin, max_key + margin) for min_key, max_key in self._blocks
        ]
        key = f"`{self._key}`"
        if len(ranges) > _BRANCHING_FACTOR:
            ranges = _merge_blocks_into_ranges(ranges)
        # A lambda excludes the filter from whole-stage codegen, which fails with many ranges in one generated method.
        codegen_barrier = (
            F.exists(F.array(key), lambda _: F.lit(True))
            if len(ranges) > _BRANCHING_FACTOR
            else F.lit(True)
        )
        return F.expr(_build_range_predicate(key, ranges)) & codegen_barrier

    def rows_in(self, target_df: DataFrame) -> DataFrame:
        """Return the rows of ``target_df`` whose key is in this set."""
        return target_df.filter(self.is_near()).join(
            self.keys_of(self._rows), self._key, "left_semi"
        )

    def keys_of(self, subset_df: DataFrame) -> DataFrame:
        """Select the keys of a subset of the rows. If the key set is small, broadcast them to avoid a shuffle."""
        keys_df = subset_df.select(self._key)
        return F.broadcast(keys_df) if self._is_small else keys_df


def estimate_broadcast_bytes(key: str) -> Column:
    """Return an aggregate expression estimating the memory, in bytes, needed to broadcast a group's keys."""
    return F.sum(F.octet_length(F.col(key).cast("string")) + _BYTES_PER_HASH_ENTRY)


def _merge_blocks_into_ranges(
    blocks: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Merge sorted blocks into ranges, splitting only at the widest gaps and only where data skipping would benefit."""
    gaps = {
        i: right[0] - left[1] - 1 for i, (left, right) in enumerate(pairwise(blocks), 1)
    }
    widest_indices = heapq.nlargest(_MAX_RANGES - 1, gaps, key=gaps.get)
    # Exclude the largest gaps as outliers, since they may come from sentinel keys.
    typical_gap = sum(gaps[i] for i in widest_indices[_BRANCHING_FACTOR:]) / _MAX_RANGES
    split_indices = sorted(
        i for i in widest_indices if gaps[i] > max(typical_gap / 100, ROWS_PER_PAGE)
    )
    return [
        (blocks[start][0], blocks[end - 1][1])
        for start, end in pairwise([0, *split_indices, len(blocks)])
    ]


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a nested SQL predicate that tests a key against n sorted ranges in O(log n) comparisons."""
    min_key, max_key = ranges[0][0], ranges[-1][1]
    bounds_check = (
        f"{key} = {min_key}"
        if min_key == max_key
        else f"{key} >= {min_key} AND {key} <= {max_key}"
    )
    if len(ranges) == 1:
        return bounds_check
    branches = (
        _build_range_predicate(key, chunk)
        for chunk in batched(ranges, math.ceil(len(ranges) / _BRANCHING_FACTOR))
    )
    return f"{bounds_check} AND ({' OR '.join(branches)})"
