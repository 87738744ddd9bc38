"""Convert a feed with duplicates and multiple versions per key into an additive changelog.

A new version of a payment may reverse or reassign the previous one, which must then be retracted from running totals.
:func:`start_changelog_stream` joins each batch to a journal of current entries and, where an entry changes, emits the
old entry with sign -1 and the new one with sign +1. Processing runs entirely in the JVM, and only the payments in the
batch are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.numbers import MONEY, zero_if_null
from tillbook.operators.keyed import newest, all_not_null
from tillbook.session import cached, spooled
from tillbook.sinks.reports import Reports
from tillbook.streaming.journal import Journal
from tillbook.streaming.runner import Trigger, start


def to_payment_versions(changes: DataFrame, entry: Column) -> DataFrame:
    """Project the change feed to the input schema of :func:`start_changelog_stream`.

    ``entry`` is a struct, or null for a version that does not contribute to the totals.
    """
    return changes.select(
        F.col("payment_id").alias("id"), "version", entry.alias("entry")
    )


def open_version_journal(name: str, versions: DataFrame, reports: Reports) -> Journal:
    """Return the journal in which :func:`start_changelog_stream` stores the latest version and entry per key."""
    return Journal(reports, f"{name}/versions", versions.schema, "id")


def start_changelog_stream(
    name: str,
    versions: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    reports: Reports,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` with signed entries summing to each key's latest ``entry`` by ``version``.

    The key is ``id`` plus any other columns except ``version`` and ``entry``. ``write_fn`` receives ``sign`` and the
    entry's fields. After a restart, the same rows may be replayed with the same batch id.
    """
    keys = [column for column in versions.columns if column not in ("version", "entry")]
    journal = open_version_journal(name, versions, reports)
    get_latest_versions = partial(newest, keys=keys, order_by=["version"])
    signed_entries = F.expr(
        "array(struct(1L AS sign, entry), struct(-1L AS sign, held.entry AS entry))"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The journal is written last, so a batch recorded there has been fully processed.
        if journal.has(batch_id):
            return
        stored_versions = get_latest_versions(journal.find(batch)).select(
            *keys, F.struct("version", "entry").alias("held")
        )
        newer_versions = (
            get_latest_versions(batch)
            .join(stored_versions, keys, "left")
            .filter("held IS NULL OR version > held.version")
        )
        # Truncate the lineage, because the lookup's query plan contains hundreds of id ranges.
        with spooled(newer_versions) as updates:
            changelog = updates.filter(
                ~F.col("entry").eqNullSafe(F.col("held.entry"))
            ).select(F.inline(signed_entries))
            write_fn(
                changelog.filter(all_not_null("entry")).select("sign", "entry.*"),
                batch_id,
            )
            if not updates.isEmpty():
                journal.add(updates, batch_id, get_latest_versions)

    return start(name, versions, write_batch, reports, trigger)


def start_deduplicated_stream(
    name: str,
    feed: DataFrame,
    keys: Sequence[str],
    write_fn: Callable[[DataFrame, int], None],
    reports: Reports,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that deduplicates ``feed`` by ``keys`` across batches and passes new rows to ``write_fn``.

    The first key must be an integer column, and rows with equal keys must be exact duplicates. Unlike streaming
    ``dropDuplicates``, each task deduplicates before the shuffle, so a heavily duplicated row does not cause skew.
    After a restart, a batch may be replayed unchanged.
    """
    journal = Journal(reports, f"{name}/delivered", feed.select(*keys).schema, keys[0])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if journal.has(batch_id):
            return
        with cached(
            batch.distinct().join(journal.find(batch), list(keys), "left_anti")
        ) as new_rows:
            if not new_rows.isEmpty():
                write_fn(new_rows, batch_id)
                journal.add(new_rows, batch_id)

    return start(name, feed, write_batch, reports, trigger)


def to_deltas(changelog: DataFrame) -> DataFrame:
    """Replace ``sign`` and ``amount`` with count and volume deltas.

    ``priced_count`` counts entries with a non-null amount and is used by :func:`nullable_volume`.
    """
    sign = F.col("sign")
    delta_columns = {
        "txn_count": sign,
        "priced_count": F.when(F.col("amount").isNotNull(), sign).otherwise(0),
        "volume": (sign * zero_if_null("amount")).cast(MONEY),
    }
    return changelog.withColumns(delta_columns).drop("sign", "amount")


def build_changelog_template(versions: DataFrame) -> DataFrame:
    """Return a DataFrame with the output schema of :func:`start_changelog_stream`, for deriving table schemas."""
    return versions.select(F.lit(1).cast("long").alias("sign"), "entry.*")


def nullable_volume() -> Column:
    """Return the volume of aggregated deltas with SQL ``SUM`` semantics: null if no payment has an amount."""
    return F.when(F.col("priced_count") > 0, F.col("volume"))
