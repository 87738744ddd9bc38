"""Running aggregates and lag functions for skewed keys that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module uses sampled range bounds to split the rows
into slices of roughly equal size, even when they are skewed by key or time. The window runs per key and slice, and each
slice of a split key is then combined with the aggregate of its preceding slices. Sampling only affects load
balancing: results are exact for any range bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from tillbook.operators.keyed import join_null_safe

# Range for the number of binary splits, giving 32 to 16,384 slices. The maximum also limits the size of the collected
# sample and of the broadcast prefix aggregates, which have at most two rows per range bound.
_MIN_HALVINGS, _MAX_HALVINGS = 5, 14
_ROWS_PER_SLICE = 500_000
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` over a key's rows, up to either the current or the previous row."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool = True
    is_positional: bool = False

    def of_slice(self, sort_key: Column) -> Column:
        """Return an expression that aggregates a whole slice without requiring sorted input."""
        if self.is_positional:
            return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))
        return self.fold(self.value)


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda local_sum, prefix_sum: F.coalesce(
            local_sum + prefix_sum, local_sum, prefix_sum
        ),
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def preceding_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, include_current=False)


def preceding_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, include_current=False)


def last_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value up to and including the current row."""
    return RunningAggregate(
        value, partial(F.last, ignorenulls=True), F.coalesce, is_positional=True
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return an aggregate for the previous row's ``columns`` as a struct, which is null for a key's first row."""
    last = partial(F.last, ignorenulls=True)
    return RunningAggregate(
        F.struct(*columns), last, F.coalesce, include_current=False, is_positional=True
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, computed per key in ascending ``order_by`` order.

    End ``order_by`` with a unique tiebreaker: tied rows cannot be split across slices, and their order is arbitrary.
    """
    return RangePartitioner(df, keys, order_by).scan(df, **aggregates)


class RangePartitioner:
    """Samples range bounds from ``like`` to scan any DataFrame with a similar distribution of keys and sort values.

    ``like`` is counted and sampled eagerly. Pass the raw table and scan the cleaned one to avoid running the cleaning
    for those actions. The same bounds can be reused for several consecutive scans.
    """

    def __init__(
        self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order_by = list(order_by)
        self._slice = "_".join(["_slice", *keys, *order_by])
        key_hash = f"xxhash64({', '.join(['0', *keys])})"
        # Range bounds are serialised as JSON, which would truncate timestamps to milliseconds.
        timestamp_columns = {
            name for name in order_by if like.schema[name].dataType == TimestampType()
        }
        sort_columns = (
            F.unix_micros(name).alias(name) if name in timestamp_columns else name
            for name in order_by
        )
        sort_key = F.struct(F.expr(key_hash).alias("key_hash"), *sort_columns)
        sort_key_type = like.select(sort_key).schema.toNullable()[0].dataType
        self._position = sort_key.cast(sort_key_type)
        self._cuts_type = ArrayType(sort_key_type)

        row_count = like.count()
        self._halvings = min(
            max((row_count // _ROWS_PER_SLICE).bit_length(), _MIN_HALVINGS),
            _MAX_HALVINGS,
        )
        sample = like.sample(
            min(1.0, 2**self._halvings * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
        )
        bounds = _compute_range_bounds(sample, self._position, 2**self._halvings)
        self._cuts = [bound_json for _, bound_json in bounds]
        split_key_hashes = ", ".join(
            f"{bound_hash}L"
            for bound_hash in sorted({bound_hash for bound_hash, _ in bounds})
        )
        self._is_divided = (
            F.expr(f"{key_hash} IN ({split_key_hashes})") if bounds else F.lit(False)
        )

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """See :func:`scan`. The result retains the slice id column so that a subsequent scan can reuse it."""
        df = self._numbered(df)
        group_keys = [*self._keys, self._slice]

        # This window has one row per slice, so it stays small even without keys, when Spark warns of a single partition.
        preceding_slices = (
            Window.partitionBy(*self._keys)
            .orderBy(self._slice)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            df.filter(self._is_divided)
            .groupBy(*group_keys)
            .agg(
                *(
                    agg.of_slice(F.struct(*self._order_by)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                *group_keys,
                *(
                    agg.fold(F.col(name)).over(preceding_slices).alias(f"_{name}")
                    for name, agg in aggregates.items()
                ),
            )
        )

        slice_window = Window.partitionBy(*group_keys).orderBy(*self._order_by)
        local_aggregates = df.withColumns(
            {
                name: agg.fold(agg.value).over(
                    slice_window.rowsBetween(
                        Window.unboundedPreceding, 0 if agg.include_current else -1
                    )
                )
                for name, agg in aggregates.items()
            }
        )
        return (
            join_null_safe(
                local_aggregates, F.broadcast(prefix_aggregates), group_keys, "left"
            )
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(f"_{name}"))
                    for name, agg in aggregates.items()
                }
            )
            .drop(*(f"_{name}" for name in aggregates))
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice id by binary search over the range bounds."""
        if self._slice in df.columns:
            return df
        df = df.withColumns({self._slice: F.lit(0), "_position": self._position})
        slice_id = F.col(self._slice)
        for remaining_steps in range(self._halvings, 0, -1):
            midpoints = self._cuts[2 ** (remaining_steps - 1) - 1 :: 2**remaining_steps]
            midpoint = F.get(
                F.from_json(F.lit(f"[{','.join(midpoints)}]"), self._cuts_type),
                slice_id,
            )
            df = df.withColumn(
                self._slice,
                slice_id * 2 + F.when(midpoint <= F.col("_position"), 1).otherwise(0),
            )
        return df.drop("_position")


def _compute_range_bounds(
    sample: DataFrame, sort_key: Column, slice_count: int
) -> list[tuple[int, str]]:
    """Return the key hash and JSON-encoded sort key of each bound between ``slice_count`` slices, in order."""
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(sort_key)).alias("positions")
    )
    sample_size = F.size("positions")
    bound_indices = F.sequence(F.lit(1), F.lit(slice_count - 1))
    bounds = F.transform(
        bound_indices,
        lambda index: F.col("positions")[
            (index / slice_count * sample_size).cast("int")
        ],
    )
    bounds_df = sorted_sample.filter(sample_size > 0).select(
        F.explode(bounds).alias("cut")
    )
    return bounds_df.select("cut.key_hash", F.to_json("cut")).collect()
