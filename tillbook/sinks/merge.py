"""Atomic, idempotent merges of a batch into a stored table.

For a table partitioned by day, only the affected partitions or files are rewritten. A file with few superseded
rows is copied with those rows filtered out, so late-arriving updates do not shuffle old partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence, Set
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.operators.keyed import newest, anti_join
from tillbook.session import cached
from tillbook.sinks.lookup import MAX_BROADCAST_BYTES, KeySet, estimate_broadcast_bytes
from tillbook.sinks.table import StoredTable

# Files below this size are compacted with their partition's new rows to avoid accumulating small files.
_MIN_THINNED_BYTES = 256 << 10
# Copy a file only if it is at least this many times the size of its deleted keys, since those must be broadcast.
_MIN_PRUNING_RATIO = 8


def upsert_latest(
    table: StoredTable,
    batch: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    unaffected: Set[str] = frozenset(),
    **labels: str | int,
) -> None:
    """Upsert ``batch``, keeping the latest existing or incoming row per key by ``order_by``. Nulls rank lowest.

    Keys absent from the batch are unchanged, and incoming rows with a null key are ignored. An update may move a row
    to another day. For a table partitioned by day, only files with superseded rows are rewritten, and the
    ``unaffected`` files returned by :func:`isolate_unaffected_files` are not scanned.
    """
    batch = batch.filter(F.col(key).isNotNull()).to(table.schema)
    if table.day is None:
        table.replace(
            newest(table.read().unionByName(batch), [key], order_by), **labels
        )
    elif not table.exists():
        table.replace_days(newest(batch, [key], order_by), **labels)
    else:
        with cached(newest(batch, [key], order_by)) as source_df:
            _merge_across_days(table, source_df, key, order_by, unaffected, labels)


def isolate_unaffected_files(
    table: StoredTable, backlog_df: DataFrame, key: str
) -> set[str]:
    """Prepare a table partitioned by day for a backlog of batches, and return the files with no backlog keys.

    Rows matching the backlog's keys are moved from large files into small ones up front. Otherwise, every batch would
    scan and copy the same large files for a few late-arriving updates. The table's contents are unchanged.
    """
    with (
        cached(backlog_df.select(key).distinct()) as keys_df,
        cached(
            KeySet(keys_df, key)
            .rows_in(table.located())
            .select(key, "file", "file_size")
        ) as matched_df,
    ):
        file_stats = (
            matched_df.groupBy("file", "file_size")
            .agg(estimate_broadcast_bytes(key).alias("key_bytes"))
            .collect()
        )
        unaffected = table.files() - {row.file for row in file_stats}
        if files_to_split := _select_files_for_broadcast_delete(file_stats):
            moved_keys_df = F.broadcast(
                matched_df.filter(F.col("file").isin(files_to_split)).select(key)
            )
            unaffected |= table.split_files(
                files_to_split,
                thin=lambda target_df: target_df.join(moved_keys_df, key, "left_anti"),
                take=lambda target_df: target_df.join(moved_keys_df, key, "left_semi"),
            )
    return unaffected


def upsert(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> list[date]:
    """Upsert ``batch`` on ``keys`` and return the affected days.

    Rows for which ``keep`` is false or null are treated as deletes. A key must always map to the same day partition.
    """
    days = table.days_of(batch)
    if days:
        upserts_df = batch if keep is None else batch.filter(keep)
        unchanged_df = anti_join(table.read(days), batch, keys)
        table.replace_days(unchanged_df.unionByName(upserts_df.to(table.schema)), days)
    return days


def accumulate_deltas(
    table: StoredTable,
    deltas_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    batch_id: int,
) -> list[date]:
    """Add a micro-batch of signed deltas to the stored totals and return the affected days.

    All non-key columns are summed, and rows whose ``count_col`` reaches 0 are deleted. The batch ID is committed
    with the totals, so a batch replayed after a restart is not counted twice.
    """
    days = table.days_of(deltas_df)
    if days and table.label("batch_id") != batch_id:
        sum_exprs = (
            F.sum(name).alias(name) for name in table.schema.names if name not in keys
        )
        totals_df = (
            table.read(days)
            .unionByName(deltas_df.to(table.schema))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        table.replace_days(
            totals_df.filter(F.col(count_col) > 0), days, batch_id=batch_id
        )
    return days


def _merge_across_days(
    table: StoredTable,
    source_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    unaffected: Set[str],
    labels: dict[str, str | int],
) -> None:
    source_keys = KeySet(source_df, key)
    rank = F.struct(*order_by)
    match_metadata = F.struct(rank.alias("rank"), "file", "file_size").alias("rival")
    matched_df = source_keys.rows_in(table.located(unaffected)).select(
        key, match_metadata
    )
    should_upsert = F.col("rival").isNull() | (rank > F.col("rival.rank"))
    with cached(
        source_df.join(matched_df, key, "left").filter(should_upsert)
    ) as upserts_df:
        grouped_upserts = upserts_df.groupBy(
            "rival.file", "rival.file_size", table.day.alias("day")
        )
        file_stats = grouped_upserts.agg(
            estimate_broadcast_bytes(key).alias("key_bytes")
        ).collect()
        files_to_filter = _select_files_for_broadcast_delete(file_stats)

        def apply_upserts(target_df: DataFrame) -> DataFrame:
            superseded_keys_df = source_keys.keys_of(
                upserts_df.filter(F.col("rival").isNotNull())
            )
            return target_df.join(superseded_keys_df, key, "left_anti").unionByName(
                upserts_df.drop("rival")
            )

        def drop_superseded_rows(target_df: DataFrame) -> DataFrame:
            superseded_keys_df = upserts_df.filter(
                F.col("rival.file").isin(files_to_filter)
            ).select(key)
            return target_df.join(F.broadcast(superseded_keys_df), key, "left_anti")

        if file_stats:
            files = [row.file for row in file_stats if row.file]
            days = [row.day for row in file_stats]
            table.rewrite_files(
                files,
                days,
                apply_upserts,
                files_to_filter,
                drop_superseded_rows,
                **labels,
            )


def _select_files_for_broadcast_delete(file_stats: Sequence[Row]) -> list[str]:
    """Select the large files with the lowest ratio of deleted key bytes to file size, within the broadcast limit."""
    key_bytes_by_file = Counter()
    for row in file_stats:
        if row.file and row.file_size >= _MIN_THINNED_BYTES:
            key_bytes_by_file[row.file, row.file_size] += row.key_bytes
    files, remaining_bytes = [], MAX_BROADCAST_BYTES
    for ratio, key_bytes, file in sorted(
        (nbytes / size, nbytes, file)
        for (file, size), nbytes in key_bytes_by_file.items()
    ):
        if ratio * _MIN_PRUNING_RATIO <= 1 and key_bytes <= remaining_bytes:
            files.append(file)
            remaining_bytes -= key_bytes
    return files
