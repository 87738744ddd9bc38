"""Snapshot-based change data capture (CDC) for a payments table that has no version or update timestamp column.

Each poll writes its changes to an outbox, commits them to the state journal, and only then moves the files into the
change feed. The journal entry is the commit point: a poll that fails before it leaves nothing in the feed, and if one
fails after it, the next poll finishes publishing its files.

Few payments change between polls, so each poll also stores a 120-bit checksum per block of adjacent ids. The next poll
shuffles and compares only the payments in blocks whose checksum has changed.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.clock import Clock
from tillbook.folders import HadoopDirectory
from tillbook.functions.numbers import zero_if_null
from tillbook.functions.times import to_micros
from tillbook.operators.checksums import (
    CHECKSUM_COLUMNS,
    block_bits,
    compute_block_checksums,
    build_block_filter,
)
from tillbook.operators.keyed import newest
from tillbook.session import cached, materialise_compact_parquet
from tillbook.sinks.reports import Reports
from tillbook.sources.readers import FileSource, Source
from tillbook.sources.schemas import LONG, SCHEMAS, conform_to_schema, build_schema
from tillbook.streaming.journal import Journal

_FEED_DIR = "payment_changes.parquet"
_CHECKSUM_SCHEMA = build_schema(
    **dict.fromkeys(["block", *CHECKSUM_COLUMNS, "batch_id"], LONG)
)
_get_latest_versions = partial(newest, keys=["payment_id"], order_by=["version"])
_get_latest_checksums = partial(newest, keys=["block"], order_by=["batch_id"])


def capture_changes(source: Source, output: Reports, clock: Clock) -> FileSource:
    """Append payments inserted or updated since the last poll to the feed, and return it as a streaming source.

    The table is scanned once in full, since a payment of any age may change. Nothing is appended if no payment has
    changed, or if the clock is earlier than that of the last poll that committed changes.
    """
    root = HadoopDirectory(output.spark, output.folder)
    state = Journal(
        output,
        "capture/seen",
        SCHEMAS["payment_changes"],
        "payment_id",
        is_sorted=False,
    )
    checksums = Journal(
        output, "capture/checksums", _CHECKSUM_SCHEMA, "block", is_sorted=False
    )
    _publish_outbox(root, state)
    if to_micros(clock.now) >= (state.table.label("polled_at") or to_micros(clock.now)):
        payments = conform_to_schema(source.table("payments"), "payments")
        if state.table.exists():
            _capture_snapshot_diff(payments, root, state, checksums, clock)
        else:
            _commit_changes(
                detect_payment_changes(payments, state.table.read(), clock),
                root,
                state,
                clock,
            )
            _overwrite_checksums(
                state.table.read().select(payments.columns), state, checksums
            )
    return FileSource(output.spark, output.folder)


def detect_payment_changes(
    payments: DataFrame, feed: DataFrame, clock: Clock
) -> DataFrame:
    """Return the next version of each payment that is new or differs from its latest version in the feed."""
    latest = _get_latest_versions(feed).select(
        "payment_id", "version", F.struct(payments.columns).alias("last_seen")
    )
    changed = payments.join(latest, "payment_id", "left").filter(
        ~F.struct(payments.columns).eqNullSafe(latest.last_seen)
    )
    timestamps = (
        F.lit(clock.now).alias(name) for name in ("changed_at", "received_at")
    )
    return changed.select(
        *payments.columns, (zero_if_null("version") + 1).alias("version"), *timestamps
    )


def _capture_snapshot_diff(
    payments: DataFrame,
    root: HadoopDirectory,
    state: Journal,
    checksums: Journal,
    clock: Clock,
) -> None:
    """Commit the changes since the last poll, using a single snapshot because the table may be updated concurrently."""
    staging_dir = f"streams/capture/polls/{uuid.uuid4().hex}"
    get_label = checksums.table.label
    try:
        snapshot, row_count = _write_and_count(
            payments, f"{root.path}/{staging_dir}/payments"
        )
        # Fall back to a full diff if a failed run left the checksums stale or the table has outgrown its block size.
        if get_label(
            "valid_before"
        ) != state.next_batch_id() or row_count > 2 * get_label("cut_for_rows"):
            _commit_changes(
                detect_payment_changes(snapshot, state.table.read(), clock).hint(
                    "rebalance"
                ),
                root,
                state,
                clock,
            )
            _overwrite_checksums(snapshot, state, checksums)
            return
        bits = get_label("block_bits")
        stored_checksums = _get_latest_checksums(checksums.table.read())
        changed_blocks = compute_block_checksums(snapshot, "payment_id", bits).join(
            stored_checksums, ["block", *CHECKSUM_COLUMNS], "left_anti"
        )
        changed_blocks, changed_block_count = _write_and_count(
            changed_blocks, f"{root.path}/{staging_dir}/blocks"
        )
        if changed_block_count:
            block_filter = build_block_filter(changed_blocks, "payment_id", bits)
            changes = detect_payment_changes(
                block_filter(snapshot), block_filter(state.table.read()), clock
            )
            _commit_changes(changes.hint("rebalance"), root, state, clock)
            batch_id = checksums.next_batch_id()
            changed_blocks = changed_blocks.withColumn("batch_id", F.lit(batch_id))
            checksums.add(
                changed_blocks,
                batch_id,
                _get_latest_checksums,
                valid_before=state.next_batch_id(),
            )
    finally:
        root.remove(staging_dir)


def _write_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Materialise ``df`` as Parquet and return it with its row count, which is observed during the write."""
    observation = Observation()
    materialised = materialise_compact_parquet(
        df.observe(observation, F.count("*").alias("row_count")), path
    )
    return materialised, observation.get["row_count"]


def _overwrite_checksums(
    snapshot: DataFrame, state: Journal, checksums: Journal
) -> None:
    """Overwrite all block checksums with those of an already committed snapshot."""
    bits = block_bits(snapshot, "payment_id")
    batch_id = checksums.next_batch_id()
    with cached(
        compute_block_checksums(snapshot, "payment_id", bits).withColumn(
            "batch_id", F.lit(batch_id)
        )
    ) as new_checksums:
        (row_count,) = new_checksums.agg(zero_if_null(F.sum("row_count"))).first()
        labels = {
            "valid_before": state.next_batch_id(),
            "block_bits": bits,
            "cut_for_rows": row_count,
        }
        checksums.add(
            new_checksums,
            batch_id,
            lambda df: df.filter(df.batch_id == batch_id),
            merge_all=True,
            **labels,
        )


def _commit_changes(
    changes: DataFrame, root: HadoopDirectory, state: Journal, clock: Clock
) -> None:
    outbox = f"streams/capture/outbox/{uuid.uuid4().hex}"
    changes.write.parquet(f"{root.path}/{outbox}", compression="zstd")
    changes = state.table.spark.read.schema(state.table.schema).parquet(
        f"{root.path}/{outbox}"
    )
    if not state.table.exists() or not changes.isEmpty():
        state.add(
            changes,
            state.next_batch_id(),
            _get_latest_versions,
            outbox=outbox,
            polled_at=to_micros(clock.now),
        )
        _publish_outbox(root, state)
    root.remove(outbox)


def _publish_outbox(root: HadoopDirectory, state: Journal) -> None:
    if outbox := state.table.label("outbox"):
        for name in root.names_in(outbox):
            if name.endswith(".parquet"):
                root.move(f"{outbox}/{name}", f"{_FEED_DIR}/{name}")
