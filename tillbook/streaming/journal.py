"""Streaming state stored in a table that appends one part per batch to avoid full rewrites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sinks.lookup import KeySet
from tillbook.sinks.reports import Reports

# Incremental compaction skips parts with at least this many rows, so no trigger has to rewrite a long history.
_ROWS_PER_PART = 100_000_000


class Journal:
    """A state table sorted by an integer ``key``, so key lookups read only the matching pages.

    Compaction is size-tiered: a batch is merged with the most recent parts while each is less than twice the size
    merged so far. This keeps the part count and write amplification low, and a small batch never rewrites a large
    initial load.

    Use ``is_sorted=False`` for a journal that is only read in full, to avoid a shuffle on append.
    """

    def __init__(
        self,
        reports: Reports,
        name: str,
        schema: StructType,
        key: str,
        *,
        is_sorted: bool = True,
    ) -> None:
        self.table = reports.table(
            f"streams/{name}", schema, sorted_by=key if is_sorted else None
        )
        self._key = key

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last committed batch, which indicates a replay after a restart."""
        return self.table.label("batch_id") == batch_id

    def next_batch_id(self) -> int:
        """Return the next batch id, for jobs without a streaming query to assign one."""
        return self.table.label("batch_id") + 1 if self.table.exists() else 0

    def find(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``batch``."""
        stored = self.table.read()
        return (
            KeySet(batch, self._key).rows_in(stored) if self.table.exists() else stored
        )

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        merge_all: bool = False,
        **labels: str | int,
    ) -> None:
        """Append a batch idempotently. When parts are merged, ``compact_fn`` may drop or aggregate redundant rows."""
        if self.has(batch_id):
            return
        parts_to_merge, row_count = [], max(df.count(), 1)
        for part in reversed(self.table.parts()):
            if not (
                merge_all
                or _parse_rows_added(part) < min(2 * row_count, _ROWS_PER_PART)
            ):
                break
            parts_to_merge.append(part)
            row_count += _parse_rows_added(part)
        df = df.to(self.table.schema)
        if parts_to_merge:
            df = compact_fn(self.table.read(parts_to_merge).unionByName(df))
        self.table.add_part(
            f"{batch_id:012d}-{row_count}",
            df,
            parts_to_merge,
            batch_id=batch_id,
            **labels,
        )

    def clear(self, column: str, is_stale: Column) -> None:
        """Set stale values of ``column`` to null in parts where at least half of its non-null values are stale.

        Those parts are compacted into one. The threshold means a value is rewritten only once or twice, and a part
        where the column is entirely null is never rewritten by this method again.
        """
        parts = self.table.parts()
        part_by_folder = {
            folder.rpartition("/")[2]: part
            for folder, part in zip(self.table.folders(), parts)
        }
        if not parts:
            return
        folder_col = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        non_null_by_folder = (
            self.table.read().filter(F.col(column).isNotNull()).groupBy(folder_col)
        )
        counts = non_null_by_folder.agg(F.count_if(is_stale), F.count("*")).collect()
        if stale_parts := sorted(
            part_by_folder[folder]
            for folder, stale_count, non_null_count in counts
            if 2 * stale_count >= non_null_count
        ):
            cleared = self.table.read(stale_parts).withColumn(
                column, F.when(is_stale, None).otherwise(F.col(column))
            )
            self.table.add_part(
                f"{stale_parts[0].partition('-')[0]}-{sum(map(_parse_rows_added, stale_parts))}",
                cleared,
                stale_parts,
            )


def _parse_rows_added(part: str) -> int:
    return int(part.partition("-")[2])
