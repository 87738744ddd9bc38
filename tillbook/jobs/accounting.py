"""Post the payment and adjustment feeds to the append-only accounting journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.accounting import (
    ENTRY_KEYS,
    build_entry_versions,
    build_journal_rows,
    get_effective_versions,
)
from tillbook.operators.keyed import newest
from tillbook.session import cached
from tillbook.sinks.reports import Reports
from tillbook.sinks.table import StoredTable
from tillbook.streaming.journal import Journal
from tillbook.streaming.runner import AVAILABLE_NOW, start


def post_feeds_to_journal(
    changes: DataFrame, adjustment_feed: DataFrame, reports: Reports
) -> StoredTable:
    """Append unposted entries to the journal as a single new part and return the journal table.

    With streaming inputs, a run reads only the files added since the previous run. With batch inputs, it scans the
    full feeds and skips entries that are already posted.

    Each run first commits the effective versions to a write-ahead log, then derives its postings only from that log.
    If it fails between the two steps, the next run recovers exactly the same postings, even if new data has arrived.
    """
    versions = build_entry_versions(changes, adjustment_feed)
    schema_template = versions.withColumns(
        {"replaced": F.col("booking"), "run": F.lit(0).cast("long")}
    )
    version_log = Journal(
        reports, "accounting/effects", schema_template.schema, "entry_id"
    )
    journal = reports.table(
        "accounting_journal", build_journal_rows(schema_template).schema
    )

    def post_pending_run() -> None:
        if (run_id := version_log.table.label("batch_id")) != journal.label("run"):
            journal.add_part(
                f"{run_id:012d}",
                build_journal_rows(
                    version_log.table.read().filter(F.col("run") == run_id)
                ),
                run=run_id,
            )

    def process_batch(batch_df: DataFrame, _: int = 0) -> None:
        post_pending_run()
        run_id = version_log.next_batch_id()

        def compact_versions(df: DataFrame) -> DataFrame:
            unposted_version = F.when(F.col("run") == run_id, F.col("version"))
            return newest(
                df.withColumn("unposted", unposted_version),
                [*ENTRY_KEYS, "unposted"],
                ["version"],
            )

        with cached(version_log.find(batch_df)) as existing_df, cached(
            get_effective_versions(batch_df, existing_df)
        ) as new_df:
            if not new_df.isEmpty():
                version_log.add(
                    new_df.withColumn("run", F.lit(run_id)), run_id, compact_versions
                )
                post_pending_run()

    if versions.isStreaming:
        start(
            "accounting", versions, process_batch, reports, AVAILABLE_NOW
        ).awaitTermination()
    else:
        process_batch(versions)
    return journal
