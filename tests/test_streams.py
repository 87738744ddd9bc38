"""Test streaming jobs with incremental, out-of-order input and mid-batch interruptions."""

from __future__ import annotations

import re
import time
from datetime import date, timedelta
from functools import partial

import pytest

from tests.awkward import generate_edge_case_tables
from tests.golden import CLOCK, TABLES
from tests.support import (
    append_data_file,
    assert_rows_equal,
    collect_rows,
    run_sql,
    utc,
)
from tillbook import Clock, FileSource
from tillbook.operators.indicators import merchant_indicators
from tillbook.plans import live
from tillbook.plans.catalog import get_named_statements
from tillbook.plans.defaults import PINNED_CLOCK
from tillbook.streaming.changelog import start_deduplicated_stream
from tillbook.streaming.indicators import maintain_indicators
from tillbook.streaming.journal import Journal
from tillbook.streaming.ledger import maintain_payment_log
from tillbook.streaming.runner import AVAILABLE_NOW

FEEDS = ("payment_changes", "adjustment_feed", "bank_balances", "merchant_snapshots")
# Number of tables each job writes per micro-batch. The job is interrupted just before the last write.
WRITES_PER_BATCH = {
    "stream_merchant_indicators": 4,
    "stream_daily_payment_summary": 3,
    "stream_backoffice_adjustments": 3,
    "stream_latest_bank_balances": 1,
    "stream_merchant_net_flow": 2,
    "stream_merchant_balances": 2,
    "stream_withdrawal_alerts": 3,
    "stream_withdrawal_bursts": 3,
    "stream_provider_failure_rates": 2,
    "stream_stuck_payments": 3,
}
EARLY_FAILURE_POINTS = [
    ("stream_merchant_indicators", 2),
    ("stream_daily_payment_summary", 2),
    ("stream_backoffice_adjustments", 2),
    ("stream_withdrawal_bursts", 2),
    ("stream_provider_failure_rates", 1),
    ("stream_stuck_payments", 2),
]


def write_feed_batch(source_dir, batch_index, pieces=2):
    """Append one slice of each edge-case feed. Write the static tables in full with the first batch."""
    for name, rows in generate_edge_case_tables().items():
        if name in FEEDS:
            append_data_file(source_dir, name, rows[batch_index::pieces])
        elif batch_index == 0:
            append_data_file(source_dir, name, rows)


def make_payment_change(payment_id, version, status, event_time, amount=10):
    return (
        payment_id,
        1,
        status,
        "PIXOUT",
        "p",
        amount,
        event_time,
        event_time,
        version,
        event_time,
        event_time,
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends payment changes, resumes a job from its checkpoint, and returns its output."""

    def run_job(job, *changes):
        append_data_file(tmp_path, "payment_changes", changes)
        return job(spark, tmp_path, output=f"{tmp_path}/live")

    return run_job


def test_streaming_indicators_match_batch_report_as_clock_advances(spark, tmp_path):
    run_job = partial(
        live.stream_merchant_indicators, spark, tmp_path, output=f"{tmp_path}/live"
    )
    for batch_index, hours in enumerate([-26.3, 0.25, 27.6]):
        clock = Clock(PINNED_CLOCK.now + timedelta(hours=hours), "Asia/Kathmandu")
        write_feed_batch(tmp_path, batch_index, pieces=3)
        append_data_file(
            tmp_path,
            "payment_changes",
            [make_payment_change(77_000 + batch_index, 1, "PAID", clock.now)],
        )
        actual_df = run_job(read_clock=lambda batch_clock=clock: batch_clock)

        payments = spark.createDataFrame(
            run_sql(get_named_statements()["merge_payment_changes"], tmp_path)
        )
        expected = collect_rows(
            merchant_indicators(
                payments, FileSource(spark, tmp_path).table("merchants"), clock
            )
        )
        assert expected
        assert_rows_equal(actual_df, expected)


def test_indicator_windows_advance_while_stream_is_idle(
    spark, frame, reports, tmp_path
):
    def wait_for_refresh(clock):
        deadline = time.monotonic() + 120
        while reports.indicators.label("refreshed_at") != clock.stamp:
            assert (
                not stream.query.awaitTermination(0.2) and time.monotonic() < deadline
            )
        return (
            reports.indicators.read()
            .where("merchant_id = 1")
            .select("withdrawn_1h", "withdrawn_24h")
        )

    (tmp_path / "payment_changes.parquet").mkdir()
    clocks = [CLOCK]
    stream = maintain_indicators(
        frame("payments", TABLES["payments"]),
        FileSource(spark, tmp_path).stream("payment_changes"),
        lambda: frame("merchants", TABLES["merchants"]),
        reports,
        lambda: clocks[-1],
        trigger={"processingTime": "1 second"},
    )
    try:
        assert_rows_equal(wait_for_refresh(CLOCK), [(100, 400)])
        clocks.append(Clock(CLOCK.now + timedelta(hours=6)))
        assert_rows_equal(wait_for_refresh(clocks[-1]), [(None, 100)])
    finally:
        stream.query.stop()


def test_multi_batch_run_clears_old_day_when_payment_date_changes(
    spark, frame, reports, tmp_path
):
    for version, day, amount in (
        (1, "2024-03-01", 10),
        (3, "2024-03-02", None),
        (2, "2024-03-03", 30),
    ):
        append_data_file(
            tmp_path,
            "payment_changes",
            [make_payment_change(1, version, "PAID", f"{day} 12:00", amount)],
        )
    changes = FileSource(spark, tmp_path, options={"maxBytesPerTrigger": "1"}).stream(
        "payment_changes"
    )
    stream = maintain_payment_log(
        changes,
        lambda: frame("merchants", TABLES["merchants"]),
        reports,
        trigger=AVAILABLE_NOW,
    )
    assert_rows_equal(
        stream.result(), [(date(2024, 3, 2), "Alfa", "p", "PIXOUT", 1, None)]
    )
    assert stream.query.lastProgress["batchId"] == 2


def test_journal_compacts_parts_and_ignores_replayed_batches(spark, reports):
    journal = Journal(reports, "numbers", spark.range(1).schema, "id")
    for batch_id in (0, 1, 2, 2, 3, 4):
        journal.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert len(journal.table.parts()) == 2
    assert_rows_equal(
        journal.find(
            spark.createDataFrame([(-(2**63),), (2,), (4,), (2**63 - 1,)], "id long")
        ),
        [(2,), (4,)],
    )

    journal.add(spark.range(5, 6), 5, lambda df: df.where("id > 3"), merge_all=True)
    assert len(journal.table.parts()) == 1
    assert_rows_equal(journal.table.read(), [(4,), (5,)])


def test_state_retains_only_id_and_version_for_payments_outside_all_windows(
    spark, reports, tmp_path
):
    def run_job(clock, *changes):
        append_data_file(tmp_path, "payment_changes", changes)
        indicators = live.stream_merchant_indicators(
            spark, tmp_path, output=reports.folder, read_clock=lambda: clock
        )
        return indicators.select("withdrawn_1h")

    append_data_file(tmp_path, "payments", [])
    append_data_file(tmp_path, "merchants", TABLES["merchants"])
    later = Clock(CLOCK.now + timedelta(days=40))
    run_job(
        CLOCK,
        make_payment_change(1, 2, "PAID", CLOCK.now),
        make_payment_change(2, 2, "PAID", CLOCK.now),
    )
    assert_rows_equal(
        run_job(later, make_payment_change(3, 1, "PAID", later.now, 7)), [(7,)]
    )
    schema = spark.createDataFrame(
        [], "id long, version long, entry struct<merchant_id long>"
    ).schema
    state_df = reports.table("streams/indicators/versions", schema).read()
    assert_rows_equal(
        state_df.select("id", "version", "entry.merchant_id"),
        [(1, 2, None), (2, 2, None), (3, 1, 1)],
    )
    assert_rows_equal(
        run_job(
            later,
            make_payment_change(1, 1, "PAID", later.now, 100),
            make_payment_change(2, 3, "PAID", later.now, 20),
        ),
        [(27,)],
    )


def test_hot_key_is_deduplicated_in_jvm_before_shuffle(spark, reports, tmp_path):
    def capture_batch(batch_df, _):
        ids_per_batch.append(sorted(row.adjustment_id for row in batch_df.collect()))
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())

    ids_per_batch, plans = [], []
    for ids in ([1] * 20_000 + [2], [1, 3]):
        append_data_file(tmp_path, "adjustment_feed", [(n,) for n in ids])
        stream_df = FileSource(spark, tmp_path).stream("adjustment_feed")
        start_deduplicated_stream(
            "flood", stream_df, ["adjustment_id"], capture_batch, reports, AVAILABLE_NOW
        ).awaitTermination()
    assert ids_per_batch == [[1, 2], [3]]
    assert not re.search("Python|Arrow|Pandas", plans[0])
    assert re.search(
        r"Exchange hashpartitioning\(adjustment_id.*\n.*HashAggregate", plans[0]
    )


def test_newer_snapshot_resets_opening_balance_without_double_counting(feed, tmp_path):
    job = live.stream_merchant_balances
    snapshot_times = [utc("2024-03-01 02:55"), utc("2024-03-02 02:55")]
    append_data_file(
        tmp_path,
        "merchant_snapshots",
        [(1, "Alfa", "100", snapshot_times[0]), (2, "Beta", " 7", snapshot_times[0])],
    )
    append_data_file(
        tmp_path,
        "adjustment_feed",
        [(1, 1, None, 5, snapshot_times[1], snapshot_times[1])] * 2
        + [(2, 2, None, 9, None, snapshot_times[1])],
    )
    withdrawals = [
        make_payment_change(1, 1, "PAID", snapshot_times[0]),
        make_payment_change(2, 1, "PAID", "2024-03-01 12:00", 30),
    ]
    assert_rows_equal(
        feed(job, *withdrawals),
        [(1, snapshot_times[0], 100, -30, 5, 75), (2, None, 0, 0, 0, 0)],
    )

    append_data_file(
        tmp_path, "merchant_snapshots", [(1, "Alfa", "75", snapshot_times[1])]
    )
    balances_after_refund = feed(
        job, make_payment_change(2, 2, "REFUNDED", "2024-03-02 09:00", 30)
    )
    assert_rows_equal(
        balances_after_refund,
        [(1, snapshot_times[1], 75, 30, 0, 105), (2, None, 0, 0, 0, 0)],
    )


def test_late_request_completes_burst_without_rewriting_later_partitions(feed):
    def make_requests(day, *minutes):
        return [
            make_payment_change(
                100 * day + minute, 1, "PENDING", f"2024-03-{day} 12:{minute}"
            )
            for minute in minutes
        ]

    job = live.stream_withdrawal_bursts
    files = feed(
        job, *make_requests(10, 10, 20), *make_requests(15, 10, 11, 12)
    ).inputFiles()
    bursts = feed(job, *make_requests(10, 30))
    assert_rows_equal(
        bursts.select("started_at", "request_count"),
        [(utc(f"2024-03-{day} 12:10"), 3) for day in (10, 15)],
    )
    assert files and set(files) < set(bursts.inputFiles())


def test_late_request_merges_sessions_across_midnight(feed):
    def make_request(payment_id, event_time):
        return make_payment_change(payment_id, 1, "PENDING", event_time)

    job = live.stream_withdrawal_bursts
    before_midnight = [
        make_request(n, f"2024-03-01 23:{minute}")
        for n, minute in enumerate((40, 45, 55))
    ]
    assert feed(job, *before_midnight, make_request(7, "2024-03-02 00:15")).count() == 1
    bursts = feed(job, make_request(8, "2024-03-02 00:05"))
    assert_rows_equal(
        bursts, [(1, utc("2024-03-01 23:40"), utc("2024-03-02 00:15"), 5, 50)]
    )


def test_stuck_payment_is_flagged_as_event_time_advances_and_cleared_by_late_event_within_timeout(
    feed,
):
    job = live.stream_stuck_payments
    assert feed(
        job,
        make_payment_change(1, 1, "PENDING", "2024-03-01 23:50"),
        make_payment_change(2, 1, "PAID", "2024-03-02 00:20"),
    ).isEmpty()
    assert_rows_equal(
        feed(job, make_payment_change(3, 1, "PAID", "2024-03-05 10:00")),
        [(1, 1, "PIXOUT", utc("2024-03-01 23:50"), None)],
    )
    assert feed(job, make_payment_change(1, 2, "PAID", "2024-03-02 00:20")).isEmpty()
