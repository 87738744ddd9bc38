"""Test the polling jobs: bank balances, change data capture (CDC) and the accounting journal."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace
from unittest import mock

import duckdb
import pytest

from tests.awkward import generate_edge_case_tables
from tests.golden import CLOCK, TABLES
from tests.support import (
    append_data_file,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    measure_shuffle_bytes,
    stop_at_publication,
    utc,
)
from tillbook import FileSource, JdbcSource, Reports
from tillbook.folders import HadoopDirectory
from tillbook.jobs.accounting import post_feeds_to_journal
from tillbook.jobs.capture import capture_changes
from tillbook.jobs.refresh import refresh_bank_board
from tillbook.operators import checksums
from tillbook.plans import bank, feeds, live
from tillbook.plans.catalog import get_named_statements
from tillbook.plans.defaults import PINNED_CLOCK
from tillbook.sources.schemas import DATABASE_COLUMNS, MissingColumnError
from tillbook.sources.window import RefreshWindow, poll_accounts


def make_fake_bank_database(spark, snapshots, row_counts):
    """Return a DuckDB-backed JDBC source that records each query's row count. The URL is a placeholder."""
    db_table = snapshots.rename_columns(DATABASE_COLUMNS["bank_balances"])

    def load(**options):
        statement = (
            options.get("query") or f"SELECT * FROM {options['dbtable']} WHERE false"
        )
        with duckdb.connect() as connection:
            result = (
                connection.register("core_bankbalance", db_table)
                .sql(statement)
                .to_arrow_table()
            )
        row_counts.append(len(result))
        return spark.createDataFrame(result)

    session = SimpleNamespace(read=SimpleNamespace(load=load), range=spark.range)
    return JdbcSource(session, "jdbc:postgresql://db.example/pay")


def clock_after_minutes(minutes):
    return replace(CLOCK, now=CLOCK.now + timedelta(minutes=minutes))


@pytest.fixture
def poll(spark, frame, tmp_path):
    """Return a function that runs CDC on (id, status, amount) rows ``minutes`` after CLOCK, as a new process would."""

    def run_poll(minutes, *rows):
        df = frame(
            "payments",
            [
                (id_, 1, status, "PIX", "p", amount, CLOCK.now)
                for id_, status, amount in rows
            ],
        )
        source = SimpleNamespace(spark=spark, table=lambda name: df)
        feed = capture_changes(
            source, Reports(spark, tmp_path), clock_after_minutes(minutes)
        ).table("payment_changes")
        return feed.select("payment_id", "version", "status", "changed_at")

    return run_poll


def test_jdbc_source_fetches_one_row_per_account_per_poll(
    spark, awkward_folder, reports
):
    row_counts = []
    source = make_fake_bank_database(
        spark,
        make_arrow_table("bank_balances", generate_edge_case_tables()["bank_balances"]),
        row_counts,
    )
    assert_matches_sql(
        bank.poll_bank_source(spark, source),
        get_named_statements()["poll_bank_source"],
        awkward_folder,
    )
    assert sum(row_counts) == 6
    for polled_source in (source, RefreshWindow(source, PINNED_CLOCK)):
        assert (
            refresh_bank_board(polled_source, reports, PINNED_CLOCK, retry_pause=0)
            == []
        )
    assert sum(row_counts) == 10

    latest = bank.latest_bank_balances(spark, source)
    assert_matches_sql(
        latest, get_named_statements()["latest_bank_balances"], awkward_folder
    )
    assert sum(row_counts) == 10 + latest.count()


def test_poll_breaks_ties_keeps_null_balance_and_includes_account_without_valid_snapshot(
    spark,
):
    account = "it's' OR '' = '"
    future_ts = CLOCK.now + timedelta(microseconds=1)
    rows = [
        (1, account, 5, CLOCK.now),
        (2, account, None, CLOCK.now),
        (3, account, 7, future_ts),
        (4, "undated", 1, None),
    ]
    snapshots = make_arrow_table("bank_balances", rows)
    result = poll_accounts(
        make_fake_bank_database(spark, snapshots, []),
        CLOCK,
        [account, "undated", account],
    )
    assert_rows_equal(
        result,
        [
            (CLOCK.now, account, 2, CLOCK.now, None),
            (CLOCK.now, "undated", None, None, None),
        ],
    )
    with pytest.raises(MissingColumnError):
        poll_accounts(
            make_fake_bank_database(spark, snapshots.drop_columns("balance"), []), CLOCK
        )


def test_changes_between_polls_are_versioned_and_streamed(spark, poll, tmp_path):
    def get_streamed_volume():
        return live.stream_daily_payment_summary(
            spark, str(tmp_path), output=f"{tmp_path}/live"
        ).select("volume")

    append_data_file(tmp_path, "merchants", TABLES["merchants"])
    initial = [
        (1, 1, "PAID", CLOCK.now),
        (2, 1, None, CLOCK.now),
        (3, 1, None, CLOCK.now),
    ]
    assert_rows_equal(poll(0, (1, "PAID", 5), (2, None, None), (3, None, 1)), initial)
    assert_rows_equal(get_streamed_volume(), [(5,)])

    changed = [(1, "PAID ", 5), (2, None, None), (3, "", 1), (4, "PAID", 9)]
    later = clock_after_minutes(1).now
    for minutes, rows in (
        (1, changed),
        (1, changed),
        (2, changed),
        (0, [(1, "stale", 5)]),
    ):
        assert_rows_equal(
            poll(minutes, *rows),
            [
                *initial,
                (1, 2, "PAID ", later),
                (3, 2, "", later),
                (4, 1, "PAID", later),
            ],
        )
    assert_rows_equal(get_streamed_volume(), [(9,)])


def test_poll_interrupted_before_or_after_commit_causes_no_loss_or_duplicates(poll):
    poll(0, (1, "a", 1))
    with stop_at_publication(1):
        poll(1, (1, "b", 1))
    with mock.patch.object(
        HadoopDirectory, "move", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        poll(2, (1, "b", 1))
    times = [clock_after_minutes(minutes).now for minutes in range(4)]
    assert_rows_equal(
        poll(3, (1, "a", 1)),
        [(1, 1, "a", times[0]), (1, 2, "b", times[2]), (1, 3, "a", times[3])],
    )


@pytest.mark.parametrize("spacing", [1, 10**13])
def test_poll_shuffles_only_blocks_with_changed_payments(
    spark, frame, reports, spacing
):
    def run_capture(minutes, status_expr):
        ids = spark.range(-100_000, 100_000).selectExpr(
            f"id * {spacing} AS payment_id", f"{status_expr} AS status"
        )
        df = ids.crossJoin(frame("payments", [{"amount": 5}]).drop(*ids.columns))
        source = SimpleNamespace(spark=spark, table=lambda name: df)
        capture_changes(source, reports, clock_after_minutes(minutes))

    run_capture(0, "'PAID'")
    assert (
        measure_shuffle_bytes(
            spark, lambda: run_capture(1, "if(id IN (-70000, 3), 'paid', 'PAID')")
        )
        < 600_000
    )
    feed = (
        FileSource(spark, reports.folder)
        .table("payment_changes")
        .select("payment_id", "version", "status")
    )
    assert_rows_equal(
        feed.filter("version > 1"),
        [(-70_000 * spacing, 2, "paid"), (3 * spacing, 2, "paid")],
    )
    assert feed.count() == 200_002


def test_reverted_change_is_detected_after_crash_before_checksum_commit(poll):
    poll(0, (1, "a", 1))
    with stop_at_publication(2):
        poll(1, (1, "b", 1))
    assert_rows_equal(
        poll(2, (1, "a", 1)).select("version", "status"), [(1, "a"), (2, "b"), (3, "a")]
    )


def test_checksums_detect_null_position_and_changes_to_duplicate_rows(frame):
    tables = [
        [(1, 1, "a", None)],
        [(1, 1, None, "a")],
        [(1, 1, "a")] * 2,
        [(1, 1, "b")] * 2,
    ]
    assert (
        len(
            {
                checksums.compute_block_checksums(
                    frame("payments", rows), "payment_id", 6
                ).first()
                for rows in tables
            }
        )
        == 4
    )


def test_block_filter_widens_blocks_over_broadcast_limit_without_dropping_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(checksums, "_MAX_BROADCAST_BLOCKS", 2)
    block_filter = checksums.build_block_filter(
        spark.range(-1, 2).toDF("block"), "id", 1
    )
    assert_rows_equal(
        block_filter(spark.range(-50, 50)), [(id_,) for id_ in range(-8, 8)]
    )


def test_block_filter_pushes_down_key_range(spark, tmp_path):
    spark.range(0, 100_000, numPartitions=10).write.parquet(path := f"{tmp_path}/rows")
    block_filter = checksums.build_block_filter(
        spark.createDataFrame([(1500,), (1502,)], "block long"), "id", 6
    )
    filtered_df = block_filter(spark.read.parquet(path))
    assert sorted(row.id for row in filtered_df.collect()) == [
        *range(96_000, 96_064),
        *range(96_128, 96_192),
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,96000), LessThanOrEqual(id,96191)" in plan


@pytest.mark.parametrize("ids", [[], [None], [None, 5, 5], [-(2**63), 2**63 - 1]])
def test_block_filter_keeps_null_duplicate_and_extreme_keys(spark, ids):
    df = spark.createDataFrame([(id_,) for id_ in [*ids, 1000]], "id long")
    blocks = spark.createDataFrame([(id_ and id_ >> 6,) for id_ in ids], "block long")
    assert_rows_equal(
        checksums.build_block_filter(blocks, "id", 6)(df), [(id_,) for id_ in ids]
    )


def test_poll_handles_empty_table_and_null_ids(poll):
    for minutes in range(2):
        assert_rows_equal(poll(minutes), [])
    rows = [(1, "a", 1), (None, "b", 1)]
    poll(2, *rows)
    assert_rows_equal(
        poll(3, *rows).select("payment_id", "version"), [(1, 1), (None, 1), (None, 1)]
    )


def test_journal_contains_expected_postings_and_reversals(frame, reports):
    def post(*changes, adjustments=()):
        rows = [
            (7, 1, *codes, "p", amount, None, None, version, ts, ts)
            for version, *codes, amount, ts in changes
        ]
        journal = post_feeds_to_journal(
            frame("payment_changes", rows),
            frame("adjustment_feed", adjustments),
            reports,
        )
        return journal.read().drop("entry_id", "merchant_id", "provider")

    days = [utc(f"2024-03-0{day}") for day in range(1, 7)]
    first_batch = [
        (1, "PAID", "PIX", 99, days[0]),
        (2, "PAID", "PIX", 10, days[0]),
        (4, "PAID", "PIX", 10, days[1]),
    ]
    second_batch = [
        (3, "FAIL", "PIX", 10, days[2]),
        (5, "PAID", "FEE", 3, days[3]),
        (6, "REFUNDED", "FEE", 3, days[4]),
    ]
    expected = [
        ("payment", 2, "posting", days[0], "bank", "merchant", 10),
        ("adjustment", 1, "posting", days[5], "adjustments", "merchant", -2),
    ]
    adjustments = [(7, 1, None, -2, None, days[5]), (8, None, None, 1, None, days[5])]
    assert_rows_equal(
        post(*first_batch, *first_batch, adjustments=adjustments), expected
    )
    with stop_at_publication(2):
        post(*first_batch, *second_batch)
    expected += [
        ("payment", 5, "reversal", days[3], "merchant", "bank", 10),
        ("payment", 5, "posting", days[3], "merchant", "revenue", 3),
        ("payment", 6, "reversal", days[4], "revenue", "merchant", 3),
        ("payment", 9, "posting", days[5], "merchant", "bank", 0),
    ]
    for _ in range(2):
        assert_rows_equal(
            post(*first_batch, *second_batch, (9, "PAID", "PIXOUT", 0, days[5])),
            expected,
        )


@pytest.mark.parametrize("last_write", [1, 2])
def test_incremental_run_only_appends_journal_files(spark, tmp_path, last_write):
    def append_feed_rows(predicate):
        for name in ("payment_changes", "adjustment_feed"):
            rows = make_arrow_table(name, generate_edge_case_tables()[name]).to_pylist()
            append_data_file(
                tmp_path, name, [row for row in rows if predicate(row["received_at"])]
            )

    def run_job():
        return feeds.post_accounting_journal(
            spark, str(tmp_path), output=f"{tmp_path}/books"
        )

    append_feed_rows(PINNED_CLOCK.day_start.__gt__)
    initial_files = run_job().inputFiles()
    append_feed_rows(PINNED_CLOCK.day_start.__le__)
    with stop_at_publication(last_write):
        run_job()
    journal = run_job()
    assert initial_files and set(initial_files) < set(journal.inputFiles())
    assert_matches_sql(
        journal, get_named_statements()["post_accounting_journal"], tmp_path
    )
