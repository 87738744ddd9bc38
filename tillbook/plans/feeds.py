"""Queries that ingest payment exports and the change feed, and analyze the feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillbook.clock import Clock
from tillbook.jobs import accounting, compaction, load
from tillbook.operators import feeds
from tillbook.plans.defaults import PINNED_CLOCK, get_reports, get_store
from tillbook.sources.readers import (
    FileSource,
    Source,
    as_source,
    read_table,
    read_tables,
)


def ingest_payment_export(
    spark: SparkSession, source: Source | str, *, output: str | None = None
) -> DataFrame:
    """Ingest a raw payment export, quarantine invalid lines and return each line's validation result."""
    lines = read_table(spark, source, "payment_export")
    return load.ingest_export(lines, get_reports(spark, output)).verdicts


def merge_payment_changes(
    spark: SparkSession, source: Source | str, *, output: str | None = None
) -> DataFrame:
    """Merge the full change feed into the payments and write the resulting table."""
    return load.merge_payment_changes(
        as_source(spark, source), get_store(spark, output)
    ).read()


def compact_payment_feed(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Append source changes to the stored feed, then compact it to the rows needed to replay from ``clock.day_start``."""
    feed = compaction.open_feed_table(
        spark, f"{get_reports(spark, output).folder}/payment_feed"
    )
    compaction.append_changes(feed, read_table(spark, source, "payment_changes"))
    compaction.compact_feed(feed, clock.day_start)
    return feed.read()


def post_accounting_journal(
    spark: SparkSession, source: Source | str, *, output: str | None = None
) -> DataFrame:
    """Post the payment and adjustment feeds to the double-entry journal, correcting changed payments with reversals."""
    source = as_source(spark, source)
    read_feed = source.table
    if isinstance(source, FileSource):
        # The effective version depends on every record received, so all new files must be read in one micro-batch.
        read_feed = replace(
            source, options={**source.options, "maxBytesPerTrigger": str(2**62)}
        ).stream
    return accounting.post_feeds_to_journal(
        read_feed("payment_changes"),
        read_feed("adjustment_feed"),
        get_reports(spark, output),
    ).read()


def payment_feed_reconciliation(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find payments that differ between the extract and the change feed."""
    return feeds.payment_feed_reconciliation(
        *read_tables(spark, source, "payments", "payment_changes")
    )


def closed_day_restatements(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find merchant-days whose paid totals changed after the day closed."""
    return feeds.closed_day_restatements(read_table(spark, source, "payment_changes"))


def payment_status_transitions(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute the count and mean duration of each status transition."""
    return feeds.payment_status_transitions(
        read_table(spark, source, "payment_changes")
    )


def feed_lateness_profile(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute the paid volume that each candidate watermark delay would have dropped as late data."""
    return feeds.feed_lateness_profile(read_table(spark, source, "payment_changes"))
