"""Tests for batch job idempotency, crash recovery and handling of empty or unavailable input."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.golden import CLOCK, TABLES
from tests.support import (
    append_data_file,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    stop_at_publication,
)
from tillbook import FileSource, Reports, StoredSource
from tillbook.jobs import backfill, compaction, load, refresh
from tillbook.plans.catalog import get_named_statements
from tillbook.plans.defaults import PINNED_CLOCK
from tillbook.sinks.table import StoredTable
from tillbook.sources.window import RefreshWindow

YESTERDAY = replace(CLOCK, now=CLOCK.day_start - timedelta(seconds=1))
NEXT_MONTH = replace(CLOCK, now=CLOCK.now + timedelta(days=31))


class FlakySource:
    """Source backed by the golden test tables, with a configurable number of failed reads per table."""

    def __init__(self, spark, frame):
        self.spark, self._frame = spark, frame
        self.rows, self.failures = dict(TABLES), {}

    def table(self, name, since=None):
        if self.failures.get(name):
            self.failures[name] -= 1
            raise ConnectionError(name)
        return self._frame(name, self.rows[name])


@pytest.fixture
def source(spark, frame):
    return FlakySource(spark, frame)


def test_indicator_table_is_overwritten_atomically(source, reports):
    refresh.refresh_indicators(source, reports, CLOCK)
    published_rows = collect_rows(reports.indicators.read())
    assert [(row[0], row[-1]) for row in published_rows] == [
        (n, "15/03/2024 12:00:00") for n in (1, 2, 3, 5)
    ]

    refresh.refresh_indicators(source, reports, CLOCK)
    with stop_at_publication(1):
        refresh.refresh_indicators(source, reports, NEXT_MONTH)
    assert collect_rows(reports.indicators.read()) == published_rows

    refresh.refresh_indicators(source, reports, NEXT_MONTH)
    assert (
        reports.indicators.read().isEmpty()
        and reports.indicators.label("refreshed_at") == NEXT_MONTH.stamp
    )


def test_interrupted_ledger_refresh_is_completed_by_next_run(spark, source, reports):
    refresh.refresh_ledger(source, reports, YESTERDAY)
    with stop_at_publication(2):
        refresh.refresh_ledger(source, reports, CLOCK)
    refresh.refresh_ledger(source, Reports(spark, reports.folder), CLOCK)

    days = [date(2024, 3, 14), date(2024, 3, 15)]
    assert_rows_equal(
        reports.payment_log.read().groupBy("day").sum("txn_count"), zip(days, (1, 6))
    )
    assert_rows_equal(
        reports.adjustment_log.read().groupBy("day").sum("total_amount"),
        zip(days, (9, 7)),
    )
    assert_rows_equal(
        reports.balances.read().groupBy("refreshed_at").count(), [(CLOCK.stamp, 5)]
    )


def test_empty_ledger_refresh_preserves_existing_data(source, reports):
    tables = (reports.payment_log, reports.adjustment_log, reports.balances)
    refresh.refresh_ledger(source, reports, CLOCK)
    data_dirs = [table.folders() for table in tables]
    source.rows = dict.fromkeys(TABLES, [])
    refresh.refresh_ledger(source, reports, CLOCK)
    assert all(data_dirs) and [table.folders() for table in tables] == data_dirs


def test_bank_board_keeps_balance_of_missing_account_but_applies_explicit_null(
    source, reports
):
    assert refresh.refresh_bank_board(source, reports, CLOCK) == []
    source.rows["bank_balances"] = [(9, "bank_b", None, "2024-03-15 14:00")]
    assert refresh.refresh_bank_board(source, reports, CLOCK) == ["bank_a"]
    board_df = reports.bank_board(["bank_a", "bank_b"]).read()
    assert_rows_equal(
        board_df, [(datetime(2024, 3, 15, 11, 59), 15, None, CLOCK.stamp)]
    )


def test_bank_refresh_raises_after_three_consecutive_failures(source, reports):
    source.failures["bank_balances"] = 5
    with pytest.raises(ConnectionError):
        refresh.refresh_bank_board(source, reports, CLOCK, retry_pause=0)
    assert source.failures["bank_balances"] == 2
    assert refresh.refresh_bank_board(source, reports, CLOCK, retry_pause=0) == []


def test_refresh_all_reruns_only_failed_reports(source, reports):
    source.failures["adjustments"] = 3
    with pytest.raises(ConnectionError):
        refresh.refresh_all(source, reports, CLOCK, retry_pause=0)
    assert refresh.refresh_all(source, reports, CLOCK) == ["adjustment_log"]
    assert_rows_equal(
        refresh.get_publication_status(reports, CLOCK),
        [
            ("indicators", CLOCK.stamp, True, 4, 2),
            ("payment_log", CLOCK.stamp, True, 4, 172),
            ("adjustment_log", CLOCK.stamp, True, 2, 7),
            ("balances", CLOCK.stamp, True, 5, Decimal("102.50")),
            ("bank_board", CLOCK.stamp, True, 1, 22),
        ],
    )


def test_backfill_overwrites_only_affected_day_partitions(source, reports):
    backfill.backfill_payment_log(source, reports)
    full_history = collect_rows(reports.payment_log.read())
    source.rows["payments"] = [
        row for row in TABLES["payments"] if row[6] >= "2024-03-10"
    ]
    backfill.backfill_payment_log(source, reports)
    refresh.refresh_payment_log(source, reports, CLOCK)
    assert_rows_equal(reports.payment_log.read(), full_history)


def test_reingesting_dump_is_idempotent_and_preserves_newer_data(frame, reports):
    # Synthetic dump lines; one is deliberately malformed.
    older_dump = frame(
        "payment_export",
        [(1, "id,"), (8, "1,,PENDING,,,,,"), (3, "2,,PENDING,,,,,"), (4, "3,oops")],
    )
    newer_dump = frame("payment_export", [(1, "1,,PAID,,,,2024-01-30 20:45:30-03:00,")])
    for dump in (older_dump, newer_dump, older_dump):
        ingestion = load.ingest_export(dump, reports)
    assert_rows_equal(
        ingestion.payments.read().select("payment_id", "status"),
        [(1, "PAID"), (2, "PENDING")],
    )
    assert_rows_equal(ingestion.quarantine.read(), [(4, "malformed", "3,oops")])


@pytest.mark.parametrize("file_times", [(1.5e9, 1.6e9), (1.6e9, 1.5e9)])
def test_change_feed_merge_resumes_after_crash_and_applies_new_changes(
    spark, tmp_path, file_times
):
    def make_change(payment_id, version, created_at, received_at):
        return (
            payment_id,
            None,
            f"v{version}",
            None,
            None,
            None,
            created_at,
            None,
            version,
            received_at,
            received_at,
        )

    source = FileSource(spark, str(tmp_path), options={"maxBytesPerTrigger": "1"})
    store = StoredSource(spark, f"{tmp_path}/store")
    append_data_file(tmp_path, "payments", TABLES["payments"])
    change_specs = [
        (1, 2, "2024-02-01"),
        (1, 1, None),
        (50, 1, None),
        (10, 3, "2024-03-15"),
        (1, 2, "2024-02-01"),
    ]
    changes = [make_change(*row, f"2024-03-2{n}") for n, row in enumerate(change_specs)]
    for batch, mtime in zip((changes[:2], changes[2:]), file_times):
        append_data_file(tmp_path, "payment_changes", batch)
        os.utime(max((tmp_path / "payment_changes.parquet").iterdir()), (mtime, mtime))
    with stop_at_publication(3):
        load.merge_payment_changes(source, store)
    load.merge_payment_changes(source, store)

    # This file arrives last but has the oldest rows and the oldest modification time.
    append_data_file(
        tmp_path,
        "payment_changes",
        [
            make_change(*row, "2024-03-19")
            for row in [(50, 2, None), (10, 2, None), (60, 1, None)]
        ],
    )
    os.utime(max((tmp_path / "payment_changes.parquet").iterdir()), (1e9, 1e9))
    merged_table = load.merge_payment_changes(
        source, StoredSource(spark, f"{tmp_path}/store")
    )
    assert_matches_sql(
        merged_table.read(), get_named_statements()["merge_payment_changes"], tmp_path
    )


def test_single_feed_file_is_committed_in_batches_ordered_by_received_at(
    spark, tmp_path
):
    source = FileSource(spark, str(tmp_path))
    store = StoredSource(spark, f"{tmp_path}/store")
    append_data_file(tmp_path, "payments", [])
    changes = [
        {"payment_id": day, "version": 1, "received_at": f"2024-03-{day}"}
        for day in (30, 10, 20)
    ]
    append_data_file(tmp_path, "payment_changes", changes)
    with stop_at_publication(4):
        load.merge_payment_changes(source, store)
    assert_rows_equal(store.table("payments").select("payment_id"), [(10,), (20,)])
    assert_rows_equal(
        load.merge_payment_changes(source, store).read().select("payment_id"),
        [(10,), (20,), (30,)],
    )


def test_backlog_merge_rewrites_and_scans_large_existing_file_only_once(
    spark, tmp_path, monkeypatch
):
    existing_rows = [
        {"payment_id": n, "merchant_id": n**5 % 2**61, "created_at": "2024-01-01"}
        for n in range(50_000)
    ]
    append_data_file(tmp_path, "payments", existing_rows)
    backlog = [
        (7, 1, 10),
        (20_000, 1, 15),
        (7, 2, 20),
        (40_000, 3, 20),
        (40_000, 2, 25),
        (60_000, 1, 25),
    ]
    changes = [
        {"payment_id": n, "version": version, "received_at": f"2024-03-{day}"}
        for n, version, day in backlog
    ]
    append_data_file(tmp_path, "payment_changes", changes)
    scanned_dfs = []
    original_located = StoredTable.located
    monkeypatch.setattr(
        StoredTable,
        "located",
        lambda *args: scanned_dfs.append(df := original_located(*args)) or df,
    )

    merged_table = load.merge_payment_changes(
        FileSource(spark, str(tmp_path)), StoredSource(spark, f"{tmp_path}/store")
    )

    assert_matches_sql(
        merged_table.read(), get_named_statements()["merge_payment_changes"], tmp_path
    )
    assert (
        sum(
            file.stat().st_size > 256 << 10
            for file in (tmp_path / "store").rglob("part-*.parquet")
        )
        == 2
    )
    assert sum(df.count() > 10 for df in scanned_dfs) == 1


@pytest.mark.parametrize("last_write", [2, 3])
def test_backlog_merge_preserves_null_and_duplicate_ids_after_crash(
    spark, tmp_path, monkeypatch, last_write
):
    monkeypatch.setattr("tillbook.sinks.merge._MIN_THINNED_BYTES", 0)
    source = FileSource(spark, str(tmp_path))
    store = StoredSource(spark, f"{tmp_path}/store")
    payment_ids = [None, None, 1, 2, *range(1, 1000)]
    append_data_file(tmp_path, "payments", [{"payment_id": n} for n in payment_ids])
    backlog = [
        (1, 1, 10),
        (None, 1, 15),
        (3, None, 15),
        (4, 2, 20),
        (4, 2, 20),
        (4, 1, 25),
    ]
    changes = [
        {"payment_id": n, "version": version, "received_at": f"2024-03-{day}"}
        for n, version, day in backlog
    ]
    append_data_file(tmp_path, "payment_changes", changes)
    with stop_at_publication(last_write):
        load.merge_payment_changes(source, store)
    assert_rows_equal(
        store.table("payments").select("payment_id"), [(n,) for n in payment_ids]
    )
    merged_df = (
        load.merge_payment_changes(source, store).read().select("payment_id", "version")
    )
    assert_rows_equal(merged_df, [(n, {1: 1, 4: 2}.get(n)) for n in payment_ids])


def test_compaction_is_crash_safe_and_preserves_concurrent_appends(
    spark, frame, tmp_path, monkeypatch
):
    def make_changes(*rows):
        columns = ("payment_id", "version", "received_at")
        return frame("payment_changes", [dict(zip(columns, row)) for row in rows])

    def write_with_concurrent_append(df):
        compaction.append_changes(
            compaction.open_feed_table(spark, tmp_path),
            make_changes((2, 2, before_cutoff)),
        )
        return StoredTable._write(feed, df)

    feed = compaction.open_feed_table(spark, tmp_path)
    cutoff = CLOCK.day_start
    before_cutoff = YESTERDAY.now
    compaction.append_changes(
        feed,
        make_changes(
            (1, 1, cutoff),
            (1, 2, before_cutoff),
            (1, 3, before_cutoff),
            (2, 1, before_cutoff),
        ),
    )
    compaction.append_changes(
        feed, make_changes((1, 3, before_cutoff), (1, 4, cutoff), (1, 4, cutoff))
    )
    with stop_at_publication(1):
        compaction.compact_feed(feed, cutoff)
    assert feed.read().count() == 7

    monkeypatch.setattr(feed, "_write", write_with_concurrent_append)
    compaction.compact_feed(feed, cutoff)
    assert_rows_equal(
        feed.read().select("payment_id", "version"),
        [(1, 1), (1, 3), (1, 4), (2, 1), (2, 2)],
    )
    assert len(feed.parts()) == 2


def test_refresh_window_produces_same_reports_as_full_source(
    spark, awkward_folder, tmp_path
):
    full_source = FileSource(spark, awkward_folder)
    window_source = RefreshWindow(full_source, PINNED_CLOCK)
    results = []
    for source, reports in (
        (full_source, Reports(spark, tmp_path / "whole")),
        (window_source, Reports(spark, tmp_path / "window")),
    ):
        refresh.refresh_all(source, reports, PINNED_CLOCK)
        tables = (
            reports.indicators,
            reports.payment_log,
            reports.adjustment_log,
            reports.bank_board(["bank_a", "bank_b"]),
        )
        results.append([table.read() for table in tables])
    for expected_df, actual_df in zip(*results):
        assert_rows_equal(actual_df, collect_rows(expected_df))
    assert (
        window_source.table("payments").count() < full_source.table("payments").count()
    )


def test_stored_source_reports_reflect_merged_changes_and_prune_old_partitions(
    spark, source, reports, tmp_path
):
    store = StoredSource(spark, f"{tmp_path}/store")
    with pytest.raises(FileNotFoundError):
        store.table("merchants")
    refund = (
        3,
        1,
        "REFUNDED",
        "PIXOUT",
        "p",
        100,
        "2024-03-15 14:30",
        None,
        2,
        CLOCK.now,
        CLOCK.now,
    )
    source.rows["payment_changes"] = [refund]
    for job in (
        load.merge_payment_changes,
        load.copy_source,
        load.merge_payment_changes,
    ):
        job(source, store)

    refresh.refresh_indicators(store, reports, CLOCK)
    assert_rows_equal(
        reports.indicators.read().filter("merchant_id = 1").select("withdrawn_24h"),
        [(300,)],
    )
    assert len(store.table("payments", since=CLOCK.day_start).inputFiles()) == 1
    assert store.table("payments").count() == len(TABLES["payments"])
