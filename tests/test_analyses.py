"""Boundary-case tests for the analyses, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, utc
from tillbook import Clock
from tillbook.operators import (
    audit,
    bank,
    feeds,
    merchants,
    reliability,
    risk,
    statements,
)

START = utc("2024-03-01 03:00")
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def withdrawals(frame):
    """Return a factory that builds paid withdrawals for one merchant and bank from (offset from START, amount) pairs."""
    return lambda *pairs: frame(
        "payments",
        [
            (n, 1, "PAID", "PIXOUT", "bank", amount, START + offset, START + offset)
            for n, (offset, amount) in enumerate(pairs)
        ],
    )


def test_trailing_totals_include_both_bounds_and_ties(withdrawals):
    payments = withdrawals(
        (0 * HOUR, 1),
        (HOUR, 10),
        (HOUR, None),
        (HOUR + MICROSECOND, 100),
        (25 * HOUR, 1000),
    )
    assert_rows_equal(
        risk.trailing_withdrawal_totals(payments).drop("merchant_id", "finalized_at"),
        [
            (0, 1, 1, 1),
            (1, 11, 11, 11),
            (2, 11, 11, 11),
            (3, 110, 111, 111),
            (4, 1000, 1000, 1110),
        ],
    )


def test_z_score_of_exactly_three_does_not_alert(withdrawals):
    payments = withdrawals(
        *(
            (n * HOUR, amount)
            for n, amount in enumerate(["0.10", "0.20", "0.30", "0.50", "9.00"])
        )
    )
    scored_rows = (
        risk.withdrawal_alert_backtest(payments).orderBy("hour_start").collect()
    )
    assert [row.is_alert for row in scored_rows] == [False, False, False, False, True]
    assert scored_rows[3].z_score == pytest.approx(3)


def test_sigma_clipping_iterates_until_convergence(withdrawals):
    amounts = [5] * 20 + [20**power for power in range(1, 13)]
    payments = withdrawals(*((n * HOUR, amount) for n, amount in enumerate(amounts)))
    assert_rows_equal(
        risk.clipped_withdrawal_baselines(payments, Clock(START + 99 * HOUR)),
        [(1, 32, 20, 12, 5.0, 0.0)],
    )


def test_peak_throughput_excludes_window_start_and_breaks_ties_by_earliest_time(
    withdrawals,
):
    payments = withdrawals(
        *((timedelta(seconds=seconds), 1) for seconds in (0, 30, 60, 60, 200, 201, 202))
    )
    assert_rows_equal(
        reliability.peak_throughput(payments),
        [(1, 3, START + timedelta(seconds=60), 7)],
    )


def test_new_bank_snapshot_resets_cumulative_withdrawals(frame, withdrawals):
    payments = withdrawals((-HOUR, 5), (HOUR, 60), (HOUR, 50), (2 * HOUR, 7))
    reset_at = START + 2 * HOUR
    snapshots = frame(
        "bank_balances",
        [(1, "bank", 100, START), (2, "bank", 0, reset_at), (3, "bank", 7, reset_at)],
    )
    assert_rows_equal(
        bank.withdrawal_bank_cover(payments, snapshots).drop(
            "provider", "finalized_at"
        ),
        [
            (0, None, None, None, None),
            (1, 1, 100, 110, False),
            (2, 1, 100, 110, False),
            (3, 3, 7, 7, True),
        ],
    )


def test_mean_bank_balance_is_time_weighted_on_23_hour_dst_day(frame):
    snapshots = frame(
        "bank_balances",
        [(1, "bank", 23, "2018-11-03 15:00"), (2, "bank", 46, "2018-11-05 01:00")],
    )
    assert_rows_equal(
        bank.bank_closing_balances(snapshots, Clock(utc("2018-11-06 02:00"))).drop(
            "account"
        ),
        [
            (date(2018, 11, 3), 1, 23, 23, 23, 23.0),
            (date(2018, 11, 4), 1, 46, 46, 46, 24.0),
            (date(2018, 11, 5), 0, None, None, 46, 46.0),
            (date(2018, 11, 6), 0, None, None, 46, None),
        ],
    )


def test_reconciliation_skips_unparseable_snapshots_and_flags_one_cent_difference(
    frame, withdrawals
):
    raw_balances = ["100", "n/a", "90.009", "80.019"]
    snapshots = frame(
        "merchant_snapshots",
        [
            (1, "Alfa", text, START + 24 * n * HOUR)
            for n, text in enumerate(raw_balances)
        ],
    )
    payments = withdrawals(
        (0 * HOUR, 999), (48 * HOUR, 10), (48 * HOUR + MICROSECOND, 10)
    )
    reconciled_df = statements.balance_reconciliation(
        snapshots, payments, frame("adjustments", [])
    )
    expected = [(-10, Decimal("0.009"), False), (-10, Decimal("0.01"), True)]
    assert_rows_equal(
        reconciled_df.select("net_flow", "difference", "is_break"), expected
    )


def test_audit_sample_includes_sampling_point_at_payment_upper_bound(withdrawals):
    payments = withdrawals(
        *(
            (HOUR, amount)
            for amount in ("4999.99", "0.01", "9999.99", "20000.01", "-50000")
        )
    )
    assert_rows_equal(
        audit.payment_audit_sample(payments).select("payment_id", "hit_count"),
        [(1, 1), (3, 3)],
    )


def test_reverted_merchant_name_starts_new_validity_period(frame):
    snapshot_times = [START + 24 * n * HOUR for n in range(5)]
    names = ["A", None, None, "A", None]
    snapshots = frame(
        "merchant_snapshots",
        [(1, name, "", ts) for name, ts in zip(names, snapshot_times)] * 2,
    )
    assert_rows_equal(
        merchants.merchant_name_history(snapshots).drop("merchant_id"),
        [
            ("A", snapshot_times[0], snapshot_times[1], 1),
            (None, snapshot_times[1], snapshot_times[3], 2),
            ("A", snapshot_times[3], snapshot_times[4], 1),
            (None, snapshot_times[4], None, 1),
        ],
    )


def test_duplicate_detection_window_is_one_minute_inclusive(withdrawals):
    minute = timedelta(minutes=1)
    payments = withdrawals(
        (0 * minute, 5),
        (0 * minute, 5),
        (minute, 5),
        (2 * minute + MICROSECOND, 5),
        (minute, 6),
    )
    assert_rows_equal(
        audit.duplicate_payment_suspects(payments),
        [(1, 0, 1, 5, 0.0), (2, 1, 1, 5, 60.0)],
    )


def test_snapshot_interval_of_exactly_one_day_is_not_a_gap(frame):
    snapshot_times = [START, START + 24 * HOUR, START + 48 * HOUR + MICROSECOND]
    snapshots = frame(
        "bank_balances", [(n, "bank", None, ts) for n, ts in enumerate(snapshot_times)]
    )
    gaps = bank.bank_snapshot_gaps(snapshots, Clock(START + 78 * HOUR))
    assert_rows_equal(
        gaps,
        [
            ("bank", snapshot_times[1], snapshot_times[2], 24.0),
            ("bank", snapshot_times[2], None, 30.0),
        ],
    )


def test_change_received_at_midnight_restates_previous_day(frame):
    def make_change(payment_id, version, status, received_at):
        return (
            payment_id,
            payment_id,
            status,
            "PIX",
            "bank",
            10,
            START,
            None,
            version,
            START,
            received_at,
        )

    midnight = START + 24 * HOUR
    changes = [make_change(payment_id, 1, "PAID", START) for payment_id in (1, 2)] + [
        make_change(1, 2, "REFUNDED", midnight - MICROSECOND),
        make_change(2, 2, "REFUNDED", midnight),
        make_change(3, 1, "PAID", midnight),
    ]
    restatements = feeds.closed_day_restatements(frame("payment_changes", changes))
    assert_rows_equal(restatements.drop("day"), [(2, 1, 0, 10, 0), (3, 0, 1, 0, 10)])


def test_open_payment_interval_includes_created_at_and_excludes_finalized_at(frame):
    payments = frame(
        "payments",
        [
            (1, 1, "PAID", "PIX", "bank", 10, START, START + 2 * HOUR),
            (
                2,
                1,
                "PENDING",
                "PIX",
                "bank",
                None,
                START + 2 * HOUR + MICROSECOND,
                None,
            ),
            (3, 1, "EXPIRED", "PIX", "bank", 99, START, None),
        ],
    )
    assert_rows_equal(
        reliability.open_payment_backlog(payments, Clock(START + 3 * HOUR)).drop(
            "provider"
        ),
        [(START, 1, 10), (START + HOUR, 1, 10), (START + 3 * HOUR, 1, 0)],
    )


def test_outage_ends_at_low_volume_hour_and_counts_distinct_merchants(frame):
    hourly_counts = [(3, 3), (5, 0), (4, 0), (3, 2), (2, 3)]
    payments = [
        (
            None,
            merchant_id,
            "FAIL" if merchant_id < failed_count else "PAID",
            "PIX",
            "bank",
            1,
            START + hour * HOUR,
        )
        for hour, (failed_count, paid_count) in enumerate(hourly_counts)
        for merchant_id in range(failed_count + paid_count)
    ]
    assert_rows_equal(
        reliability.provider_outages(frame("payments", payments)).drop("provider"),
        [
            (START, START + 2 * HOUR, 11, 8, 8, 5),
            (START + 3 * HOUR, START + 4 * HOUR, 5, 3, 3, 3),
        ],
    )
