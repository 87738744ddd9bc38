"""Storage for the payment change feed, and the nightly compaction that keeps replays short."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.keyed import newest
from tillbook.sinks.table import StoredTable
from tillbook.sources.schemas import SCHEMAS


def open_feed_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, SCHEMAS["payment_changes"])


def append_changes(feed: StoredTable, changes: DataFrame) -> None:
    """Append a batch of changes as a new part. Safe to call during compaction."""
    feed.add_part(uuid.uuid4().hex, changes)


def compact_feed(feed: StoredTable, cutoff: datetime) -> None:
    """Rewrite the current parts into well-sized files, keeping the rows from :func:`select_changes_to_retain`.

    The commit is atomic, so a failure leaves the feed unchanged. Parts appended concurrently are not affected.
    """
    parts = feed.parts()
    if parts:
        feed.add_part(
            uuid.uuid4().hex,
            select_changes_to_retain(feed.read(parts), cutoff),
            instead_of=parts,
        )


def select_changes_to_retain(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each payment's highest version received before ``cutoff`` and all those received since, deduplicated."""
    dedup_group = F.when(F.col("received_at") >= cutoff, F.col("version"))
    return newest(
        changes.withColumn("group", dedup_group), ["payment_id", "group"], ["version"]
    ).drop("group")
