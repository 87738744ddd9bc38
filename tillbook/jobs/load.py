"""Ingestion jobs: replicate the source tables, load a raw payment export, and merge the payment change feed."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.numbers import zero_if_null
from tillbook.functions.times import floor_to, to_micros
from tillbook.operators.audit import control_totals
from tillbook.operators.keyed import union_by_name
from tillbook.session import empty_dataframe, run_concurrently
from tillbook.sinks.merge import isolate_unaffected_files, upsert_latest
from tillbook.sinks.reports import Reports
from tillbook.sinks.table import StoredTable
from tillbook.sources.export import LOADED, REJECTION_REASONS, validate_export
from tillbook.sources.readers import FileSource, Source, StoredSource, last_active_day
from tillbook.sources.schemas import TIMESTAMP, LONG, SCHEMAS, TEXT, build_schema
from tillbook.streaming.runner import AVAILABLE_NOW, start

# Isolating unaffected rows reads their files twice, so it only pays off with at least this many batches.
_MIN_BACKLOG_BATCHES = 3


def copy_source(source: Source, store: StoredSource) -> DataFrame:
    """Replicate the four database tables with their declared names and types; return the replicas' control totals."""
    tables = dict(
        zip(
            store.copies,
            run_concurrently(
                source.spark, [partial(source.table, name) for name in store.copies]
            ),
        )
    )
    run_concurrently(
        source.spark,
        [
            partial(_overwrite_replica, store.copies[name], df)
            for name, df in tables.items()
        ],
    )
    return control_totals({name: store.table(name) for name in tables})


@dataclass(frozen=True)
class IngestionResult:
    """The result of ingesting an export: per-line validation results, typed payments and quarantined lines."""

    verdicts: DataFrame
    payments: StoredTable
    quarantine: StoredTable


def ingest_export(lines: DataFrame, output: Reports) -> IngestionResult:
    """Upsert the valid lines of a payment export into a typed table, and quarantine invalid ones with their raw text.

    An export is identified by a checksum of its lines and timestamped when first loaded. Each payment keeps the row
    from its latest export, so reloading an export is idempotent and never overwrites newer data.
    """
    (checksum,) = lines.agg(
        F.hex(zero_if_null(F.bit_xor(F.xxhash64("line_id", "line"))))
    ).first()
    quarantine = output.table(
        f"quarantine/{checksum}", build_schema(line_id=LONG, verdict=TEXT, line=TEXT)
    )
    loaded_at = quarantine.label("loaded_at") or datetime.now(UTC).isoformat()
    schema = StructType(
        [*SCHEMAS["payments"], *build_schema(loaded_at=TIMESTAMP, line_id=LONG)]
    )
    payments = output.table(
        "exported_payments", schema, day=last_active_day(), sorted_by="payment_id"
    )

    validated = validate_export(lines)
    accepted = validated.filter(F.col("verdict") == LOADED).withColumn(
        "loaded_at", F.lit(loaded_at).cast(TIMESTAMP)
    )
    writes = [
        partial(upsert_latest, payments, accepted, "payment_id", ["loaded_at"]),
        partial(
            quarantine.replace,
            validated.filter(F.col("verdict").isin(*REJECTION_REASONS)),
            loaded_at=loaded_at,
        ),
    ]
    run_concurrently(output.spark, writes)
    return IngestionResult(validated.drop("line"), payments, quarantine)


def merge_payment_changes(
    source: Source, store: StoredSource, span: timedelta = timedelta(days=3)
) -> StoredTable:
    """Upsert the change feed into the payments replica.

    A missing replica is bootstrapped from the source extract with a null ``version``. A change replaces the entire row
    of a lower version.

    New changes are batched into ``received_at`` windows of length ``span``, and each batch is committed before the next
    is merged. Progress is checkpointed per replica by feed file rather than by timestamp, so late-arriving files are
    merged however old their rows are. A database feed is reprocessed in full, which is redundant but idempotent.
    """
    table = store.copies["payments"]
    if not table.exists():
        _overwrite_replica(table, source.table("payments"))

    def merge_changes(changes: DataFrame, _: int = 0) -> None:
        window_starts = (
            changes.select(floor_to(F.unix_micros("received_at"), to_micros(span)))
            .distinct()
            .collect()
        )
        # A database feed may gain keys between two reads, so no target file can be pruned in advance.
        is_backlog = len(window_starts) >= _MIN_BACKLOG_BATCHES and isinstance(
            source, FileSource
        )
        unaffected = (
            isolate_unaffected_files(table, changes, "payment_id")
            if is_backlog
            else set()
        )
        for (window_start,) in sorted(window_starts):
            bounds = (
                F.timestamp_micros(F.lit(micros))
                for micros in (window_start, window_start + to_micros(span) - 1)
            )
            batch = changes.filter(F.col("received_at").between(*bounds))
            upsert_latest(
                table, batch, "payment_id", ["version"], unaffected=unaffected
            )

    if isinstance(source, FileSource):
        query_name = f"merge_{table.label('copy_id')}"
        checkpoint_store = Reports(store.spark, store.folder)
        start(
            query_name,
            source.stream("payment_changes"),
            merge_changes,
            checkpoint_store,
            AVAILABLE_NOW,
        ).awaitTermination()
    else:
        merge_changes(source.table("payment_changes"))
    return table


def _overwrite_replica(copy: StoredTable, rows: DataFrame) -> None:
    """Overwrite the replica with ``rows``, filling replica-only columns with nulls."""
    copy.replace(
        union_by_name([rows, empty_dataframe(copy.spark, copy.schema)]),
        copy_id=uuid.uuid4().hex,
    )
