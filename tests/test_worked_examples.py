"""Test the named queries against hand-computed results on small inputs that cover boundaries, ties and nulls."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from math import sqrt

import pytest

from tests.support import append_data_file, assert_rows_equal, utc
from tillbook.plans.catalog import get_named_queries

# The default as-of time, the preceding local midnight, and the timestamps one microsecond outside that range.
NOW = "2024-01-30 23:45:30"
MIDNIGHT = "2024-01-30 03:00"
TOO_LATE = "2024-01-30 23:45:30.000001"
YESTERDAY = "2024-01-30 02:59:59.999999"
JAN_29 = date(2024, 1, 29)
JAN_30 = date(2024, 1, 30)
MERCHANTS = [(1, "Alfa", 100), (2, None, None), (3, "Alfa", 0)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables, generating ids where omitted, and runs a named query."""

    def run_query(name, **tables):
        for table, rows in {"merchants": MERCHANTS, **tables}.items():
            needs_ids = table in ("payments", "adjustments", "bank_balances")
            append_data_file(
                tmp_path,
                table,
                [(n, *row) if needs_ids else row for n, row in enumerate(rows, 1)],
            )
        return get_named_queries()[name](spark, str(tmp_path))

    return run_query


def payment(
    merchant_id,
    method,
    amount,
    created_at,
    finalized_at=None,
    status="PAID",
    provider="p",
):
    return merchant_id, status, method, provider, amount, created_at, finalized_at


def make_withdrawal(merchant_id, amount, finalized_at):
    return payment(merchant_id, "PIXOUT", amount, None, finalized_at)


def make_payment_change(payment_id, version, values, changed_at=NOW, received_at=NOW):
    return payment_id, *values, version, changed_at, received_at


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("conversion_rate", [(1, "Alfa", 0.5), (2, None, 0.5), (3, "Alfa", 0.0)]),
        ("failure_rate", [(2, None, 0.5), (1, "Alfa", 0.0), (3, "Alfa", 0.0)]),
    ],
)
def test_current_day_rates(run, name, expected):
    outcomes = [
        (1, "PAID", MIDNIGHT),
        (1, None, NOW),
        (1, "FAIL", YESTERDAY),
        (1, "FAIL", TOO_LATE),
        (1, "PAID", None),
    ]
    outcomes += [
        (2, "PAID", NOW),
        (2, "FAIL", MIDNIGHT),
        (3, "paid", NOW),
        (9, "PAID", NOW),
    ]
    payments = [
        payment(merchant_id, None, None, ts, status=status)
        for merchant_id, status, ts in outcomes
    ]
    assert_rows_equal(run(name, payments=payments), expected, ordered=True)


def test_hourly_withdrawals(run):
    payments = [
        make_withdrawal(1, 5, "2023-12-31 23:45:30"),
        make_withdrawal(1, 50, "2023-12-31 23:45:29.999999"),
    ]
    payments += [
        make_withdrawal(1, 7, NOW),
        make_withdrawal(1, 7, NOW),
        make_withdrawal(1, 70, TOO_LATE),
        make_withdrawal(2, None, MIDNIGHT),
    ]
    expected = [
        (1, "Alfa", datetime(2023, 12, 31, 20), "PIXOUT", 1, 5),
        (1, "Alfa", datetime(2024, 1, 30, 20), "PIXOUT", 2, 14),
        (2, None, datetime(2024, 1, 30, 0), "PIXOUT", 1, None),
    ]
    assert_rows_equal(
        run("hourly_withdrawals", payments=payments), expected, ordered=True
    )


def test_recent_withdrawals(run):
    times = [
        NOW,
        NOW,
        "2024-01-30 22:45:30",
        "2024-01-30 22:45:29",
        "2024-01-29 23:45:30",
        "2024-01-29 23:45:29",
    ]
    payments = [
        *(make_withdrawal(1, 2**n, ts) for n, ts in enumerate(times)),
        make_withdrawal(2, None, "2024-01-30 11:45:30"),
    ]
    assert_rows_equal(
        run("recent_withdrawals", payments=payments),
        [(1, "Alfa", 7, 15, 31), (2, None, None, 0, 0)],
    )


def test_indicator_backfill(run):
    payments = [
        payment(1, "FEE", 9, "2024-01-01 02:59:59"),
        payment(1, "FEE", 2, YESTERDAY),
        payment(1, "FEE", 5, None),
    ]
    payments += [payment(1, method, None, MIDNIGHT) for method in ("FEE", "PIX")]
    payments += [
        payment(1, "PIX", 1, MIDNIGHT, status=status) for status in ("FAIL", None)
    ]
    expected = [
        (date(2023, 12, 31), 1, "Alfa", 9, 9, 0, 1.0, 0.0),
        (JAN_29, 1, "Alfa", 2, 2, 0, 1.0, 0.0),
        (JAN_30, 1, "Alfa", 0, 2, 1, 0.5, 0.25),
    ]
    assert_rows_equal(run("indicator_backfill", payments=payments), expected)


def test_adjustment_log_backfill(run):
    end_of_minute = "2024-01-30 03:00:59.999999"
    adjustments = [
        (1, "x", 2, MIDNIGHT),
        (1, "x", 3, end_of_minute),
        (3, "x", 5, end_of_minute),
        (9, None, None, YESTERDAY),
        (1, "x", 1, None),
    ]
    expected = [
        (JAN_30, "2024-01-30 00:00", 1, "Alfa", "x", 2, 5, utc(end_of_minute)),
        (JAN_30, "2024-01-30 00:00", 3, "Alfa", "x", 1, 5, utc(end_of_minute)),
        (JAN_29, "2024-01-29 23:59", 9, None, None, 1, None, utc(YESTERDAY)),
    ]
    assert_rows_equal(run("adjustment_log_backfill", adjustments=adjustments), expected)


def test_adjustment_reversals(run):
    entries = [
        (1, 5, NOW),
        (1, 5, NOW),
        (1, 5, MIDNIGHT),
        (1, -5, TOO_LATE),
        (1, -5, YESTERDAY),
    ]
    entries += [
        (1, -5, None),
        (None, 5, NOW),
        (None, -5, NOW),
        (2, -5, NOW),
        (1, 0, NOW),
        (1, "-5.01", NOW),
    ]
    pairs = run(
        "adjustment_reversals",
        adjustments=[
            (merchant_id, None, amount, ts) for merchant_id, amount, ts in entries
        ],
    )
    assert_rows_equal(
        pairs,
        [
            (3, 5, 1, 5, utc(MIDNIGHT), utc(YESTERDAY)),
            (1, 4, 1, 5, utc(NOW), utc(TOO_LATE)),
        ],
    )


def test_bank_coverage(run):
    snapshots = [
        (1, None, "40", NOW),
        (1, None, "40", NOW),
        (2, None, "-9", NOW),
        (3, None, " 1", NOW),
        (1, None, None, YESTERDAY),
    ]
    balances = [
        ("a", 99, NOW),
        ("a", 30, NOW),
        ("a", 999, TOO_LATE),
        ("b", -10, MIDNIGHT),
        ("b", None, NOW),
        (None, 5, NOW),
    ]
    coverage = run(
        "bank_coverage", merchant_snapshots=snapshots, bank_balances=balances
    )
    assert_rows_equal(
        coverage, [(utc(YESTERDAY), 0, 1, 0, None), (utc(NOW), 40, 1, 20, 0.5)]
    )


# One merchant's ledger: +50, then -20 and -100 at the same timestamp, then -1 and +171. The other rows are not posted.
ACCOUNT = {
    "payments": [
        payment(1, "PIX", 50, YESTERDAY),
        payment(1, "PIXOUT", 100, YESTERDAY, MIDNIGHT),
        payment(1, "FEE", 1, NOW),
        payment(1, "PIX", 171, NOW),
        payment(1, "PIX", None, NOW),
        payment(1, "CARD", 7, NOW),
        payment(None, "PIX", 7, NOW),
    ],
    "adjustments": [(1, None, -20, MIDNIGHT), (1, None, 7, None)],
}
ACCOUNT_REPORTS = {
    "merchant_statement": [
        ("payment", 1, 1, utc(YESTERDAY), 50, 50),
        ("adjustment", 1, 1, utc(MIDNIGHT), -20, 30),
        ("payment", 2, 1, utc(MIDNIGHT), -100, -70),
        ("payment", 3, 1, utc(NOW), -1, -71),
        ("payment", 4, 1, utc(NOW), 171, 100),
    ],
    "merchant_closing_balances": [
        (1, JAN_29, 50, 0, 0, 0, 50, 50),
        (1, JAN_30, 171, 100, 1, -20, 50, 100),
    ],
    "merchant_overdrafts": [(1, "Alfa", 1, 70, -70, utc(MIDNIGHT), utc(MIDNIGHT))],
    "merchant_fund_tracing": [
        (1, "payment", 1, "adjustment", 1, 20, 0.000001),
        (1, "payment", 1, "payment", 2, 30, 0.000001),
        (1, "payment", 4, "payment", 2, 70, -74_730.0),
        (1, "payment", 4, "payment", 3, 1, 0.0),
        (1, "payment", 4, None, None, 100, None),
    ],
}


@pytest.mark.parametrize("name", ACCOUNT_REPORTS)
def test_merchant_account_reports(run, name):
    assert_rows_equal(run(name, **ACCOUNT), ACCOUNT_REPORTS[name])


def test_withdrawal_to_zero_balance_is_not_an_overdraft(run):
    payments = [
        make_withdrawal(3, 10, NOW),
        make_withdrawal(2, 4, MIDNIGHT),
        make_withdrawal(2, 6, MIDNIGHT),
        payment(2, "PIX", 7, NOW),
    ]
    overdrafts = run("merchant_overdrafts", payments=payments, adjustments=[])
    assert_rows_equal(overdrafts, [(2, None, 2, 7, -7, utc(MIDNIGHT), utc(MIDNIGHT))])


def test_withdrawal_alerts(run):
    payments = [
        make_withdrawal(1, 1, f"2024-01-{day} 12:00") for day in range(10, 25)
    ] + [make_withdrawal(1, 17, "2024-01-30 22:45:30")]
    payments += [
        make_withdrawal(2, None, MIDNIGHT),
        make_withdrawal(3, 5, "2024-01-29 23:45:30"),
        make_withdrawal(3, 5, "2024-01-02"),
    ]
    expected = [(1, grain, 17, 2.0, 4.0, 3.75, True) for grain in ("1h", "12h", "1d")]
    expected += [
        (2, "1d", 0, 0.0, None, None, False),
        (3, "1d", 5, 5.0, 0.0, None, False),
    ]
    assert_rows_equal(run("withdrawal_alerts", payments=payments), expected)


def test_seasonal_withdrawal_baselines(run):
    payments = [make_withdrawal(1, 15, "2023-12-31 03:00")] * 2 + [
        make_withdrawal(1, None, YESTERDAY)
    ]
    payments += [
        make_withdrawal(1, 9, MIDNIGHT),
        make_withdrawal(1, 9, "2023-12-31 02:59:59"),
        make_withdrawal(None, 9, YESTERDAY),
    ]
    assert_rows_equal(
        run("seasonal_withdrawal_baselines", payments=payments),
        [(1, 0, 1, 1.0, sqrt(30)), (1, 23, 1, 0.0, 0.0)],
    )


def test_failure_drift(run):
    outcomes = [
        ("PAID", YESTERDAY),
        *[("FAIL", MIDNIGHT)] * 13,
        *[("PAID", MIDNIGHT)] * 7,
        ("PAID", NOW),
        (None, NOW),
    ]
    payments = [payment(1, None, None, ts, status=status) for status, ts in outcomes]
    expected = [
        ("p", utc("2024-01-30 02:00"), 1, 0, 0, False),
        ("p", utc(MIDNIGHT), 20, 13, 10, True),
        ("p", utc("2024-01-30 23:00"), 1, 0, Decimal("9.85"), False),
    ]
    assert_rows_equal(
        run(
            "failure_drift",
            payments=[*payments, payment(1, None, None, NOW, provider=None)],
        ),
        expected,
    )


def test_settlement_latency(run):
    settlement_times = [
        MIDNIGHT,
        "2024-01-30 03:00:02",
        "2024-01-30 03:00:02",
        "2024-01-30 03:00:10.5",
        YESTERDAY,
        None,
    ]
    latency = run(
        "settlement_latency",
        payments=[payment(1, None, 1, MIDNIGHT, ts) for ts in settlement_times],
    )
    assert_rows_equal(latency, [(JAN_30, "p", None, 4, 3.625, 2.0, 10.5, 10.5, 10.5)])


def test_payment_volume_cube(run):
    december = [payment(1, None, 5, "2024-01-01 02:59:59")]
    january = [
        payment(1, None, None, "2024-01-01 03:00"),
        payment(None, None, 9, NOW, status="FAIL"),
    ]
    metrics = {
        (0, "2023-12"): (1, 1, 0, 5, 1),
        (0, "2024-01"): (2, 1, 1, 0, 1),
        (4, None): (3, 2, 1, 5, 1),
    }
    expected = [
        (month_level + level, month, provider, None, *values)
        for (month_level, month), values in metrics.items()
        for level, provider in enumerate(["p", "p", None, None])
    ]
    assert_rows_equal(
        run(
            "payment_volume_cube",
            payments=[*december, *january, payment(2, "PIX", 1, None)],
        ),
        expected,
    )


def test_fee_revenue_ranking(run):
    fees = [
        (1, 4, NOW),
        (3, 4, "2024-01-01 03:00"),
        (2, 2, NOW),
        (9, 99, NOW),
        (1, None, "2024-01-01 02:59:59"),
    ]
    expected = [
        ("2024-01", 1, "Alfa", 4, 1, 0.4, 0.8),
        ("2024-01", 3, "Alfa", 4, 1, 0.4, 0.8),
        ("2024-01", 2, None, 2, 3, 0.2, 1.0),
        ("2023-12", 1, "Alfa", 0, 1, None, None),
    ]
    assert_rows_equal(
        run(
            "fee_revenue_ranking",
            payments=[
                payment(merchant_id, "FEE", fee, ts) for merchant_id, fee, ts in fees
            ],
        ),
        expected,
    )


def test_fee_month_comparison(run):
    payments = [
        payment(1, "FEE", 3, NOW),
        payment(1, "FEE", 3, NOW),
        payment(1, "PIX", 60, "2024-01-01 03:00"),
    ]
    payments += [
        payment(1, "FEE", 4, "2023-12-30 23:45:30"),
        payment(1, "PIXOUT", 9, "2023-12-30 23:45:31"),
    ]
    comparison = run(
        "fee_month_comparison",
        payments=[*payments, payment(2, "FEE", None, "2023-12-01 03:00")],
    )
    assert_rows_equal(
        comparison,
        [
            (1, "Alfa", 6, 4, 60, 0, 0.1, None, 0.5),
            (2, None, 0, 0, 0, 0, None, None, None),
        ],
    )


def test_merchant_cohort_retention(run):
    sunday = "2024-01-22 02:59:59"
    monday = "2024-01-22 03:00"
    fees = [
        (1, 2, sunday),
        (9, 3, sunday),
        (1, None, NOW),
        (3, 7, monday),
        (None, 9, NOW),
        (3, 9, None),
    ]
    cohorts = run(
        "merchant_cohort_retention",
        payments=[
            payment(merchant_id, "FEE", fee, ts) for merchant_id, fee, ts in fees
        ],
    )
    week_1 = date(2024, 1, 15)
    week_2 = date(2024, 1, 22)
    assert_rows_equal(
        cohorts,
        [
            (week_1, 0, 2, 2, 1.0, 5),
            (week_1, 2, 2, 1, 0.5, 0),
            (week_2, 0, 1, 1, 1.0, 7),
        ],
    )


def test_payment_feed_reconciliation(run):
    original = payment(None, "PIX", 1, NOW)
    modified = payment(1, "PIX", None, NOW)
    payments = [
        original,
        original,
        payment(1, "PIX", 1, MIDNIGHT),
        payment(1, "PIX", 1, YESTERDAY),
        payment(1, "PIX", 1, None),
    ]
    changes = [
        make_payment_change(1, 2, original),
        make_payment_change(1, 1, modified, MIDNIGHT),
        make_payment_change(2, 3, modified),
        make_payment_change(2, 3, modified),
        make_payment_change(9, 1, original),
    ]
    expected = [
        (2, "differs", "merchant_id,amount", 3),
        (3, "not_in_feed", None, None),
        (9, "not_in_extract", None, 1),
    ]
    assert_rows_equal(
        run("payment_feed_reconciliation", payments=payments, payment_changes=changes),
        expected,
    )


def test_payment_status_transitions(run):
    versions = [
        (1, 1, None, 10),
        (1, 2, "PAID", 20),
        (1, 2, "PAID", 20),
        (1, 3, "PAID", 20),
        (2, 3, "PAID", 10),
        (2, 1, None, 14),
    ]
    changes = [
        make_payment_change(
            payment_id,
            version,
            payment(1, "PIX", 1, NOW, status=status),
            f"{MIDNIGHT}:{second}",
        )
        for payment_id, version, status, second in versions
    ]
    transitions = run(
        "payment_status_transitions",
        payment_changes=[
            *changes,
            make_payment_change(3, 1, payment(1, "PIX", 1, NOW)),
        ],
    )
    assert_rows_equal(
        transitions,
        [("PIX", None, "PAID", 2, 1, 3.0), ("PIX", "PAID", "PAID", 1, 0, 0.0)],
    )


def test_feed_lateness_profile(run):
    # The second row has the same arrival time as the first, so it is not late. The next three are late by 1, 10 and
    # just over 60 minutes.
    arrivals = [
        (1, "12:00", MIDNIGHT),
        (2, "01:00", MIDNIGHT),
        (4, "11:59", NOW),
        (8, "11:50", NOW),
        (None, "10:59:59", NOW),
    ]
    changes = [
        make_payment_change(
            n,
            1,
            payment(1, "PIX", amount, f"2024-01-29 {time}"),
            received_at=received_at,
        )
        for n, (amount, time, received_at) in enumerate(arrivals)
    ]
    profile = run(
        "feed_lateness_profile",
        payment_changes=[
            *changes,
            changes[3],
            make_payment_change(9, 1, payment(1, "PIX", 1, None)),
        ],
    )
    assert_rows_equal(
        profile,
        [
            (1, 5, 2, 8),
            (10, 5, 1, 0),
            (60, 5, 1, 0),
            (360, 5, 0, 0),
            (1440, 5, 0, 0),
            (10080, 5, 0, 0),
        ],
    )


def test_source_quality_audit(run):
    audit = run(
        "source_quality_audit",
        payments=[
            payment(1, "PIX", "0.01", NOW, NOW),
            payment(9, " fee", 0, TOO_LATE, NOW),
            payment(None, None, None, None),
        ],
        adjustments=[(1, None, None, NOW), (9, None, 0, NOW)],
        bank_balances=[
            ("a", 1, NOW),
            ("a", None, NOW),
            ("a", 1, TOO_LATE),
            (None, 1, NOW),
            (None, 1, NOW),
        ],
    )
    single_failure_rules = "null_amount null_time non_positive_amount paid_not_finalized finalized_before_created near_miss_code".split()
    failures = {
        ("payments", 3): {
            "unknown_merchant": 2,
            **dict.fromkeys(single_failure_rules, 1),
        },
        ("adjustments", 2): {"unknown_merchant": 1, "null_amount": 1, "null_time": 0},
        ("merchants", 3): {"null_balance": 1, "shared_name": 2},
        ("bank_balances", 5): {"incomplete": 3, "same_instant": 2},
    }
    assert_rows_equal(
        audit,
        [
            (table, rule, row_count, count)
            for (table, row_count), rules in failures.items()
            for rule, count in rules.items()
        ],
    )


def test_stream_backoffice_adjustments(run):
    # 100 totals share a timestamp, so description breaks the tie. The midnight total pushes the last past the limit.
    tied_rows = [(n, 1, f"note {n:02d}", 1, NOW, NOW) for n in range(100)]
    other_rows = [
        (100, 9, None, None, MIDNIGHT),
        (101, 1, "x", 2, YESTERDAY),
        (102, 3, "x", 2, YESTERDAY),
        (103, 1, "x", 2, None),
    ]
    log = run(
        "stream_backoffice_adjustments",
        adjustment_feed=[
            *tied_rows,
            tied_rows[0],
            *((*row, NOW) for row in other_rows),
        ],
    )
    earliest = [
        (JAN_29, "Alfa", "x", 2, "2024-01-29 23:59"),
        (JAN_30, None, None, None, "2024-01-30 00:00"),
    ]
    assert_rows_equal(
        log,
        [
            *earliest,
            *(
                (JAN_30, "Alfa", f"note {n:02d}", 1, "2024-01-30 20:45")
                for n in range(99)
            ),
        ],
    )


def test_stream_merchant_net_flow(run):
    versions = [
        make_payment_change(1, 2, payment(1, "PIX", 10, YESTERDAY, MIDNIGHT)),
        make_payment_change(1, 1, payment(1, "PIX", 99, YESTERDAY)),
    ]
    changes = [
        *versions,
        *versions,
        make_payment_change(2, 1, payment(1, "FEE", 1, NOW)),
        make_payment_change(3, 1, payment(1, "PIX", None, NOW)),
    ]
    adjustments = [(1, 1, None, -4, NOW, NOW)] * 2 + [
        (2, 9, None, 3, YESTERDAY, NOW),
        (3, None, None, 3, NOW, NOW),
    ]
    flows = run(
        "stream_merchant_net_flow", payment_changes=changes, adjustment_feed=adjustments
    )
    assert_rows_equal(flows, [(1, JAN_30, 3, 9, -4, 5), (9, JAN_29, 1, 0, 3, 3)])


def test_stream_withdrawal_alerts(run):
    # Hourly totals of 0, 2 and 4 give a mean of 2 and a standard deviation of 2.
    start = "2024-01-22 03:00"
    history = [
        make_withdrawal(1, None, "2023-12-23 03:00"),
        make_withdrawal(1, 2, "2024-01-10"),
        make_withdrawal(1, 4, "2024-01-22 02:59"),
    ]
    history += [make_withdrawal(1, 99, start), make_withdrawal(2, 1, "2024-01-10")]
    stream_rows = [
        (1, 9, start),
        (1, None, start),
        (1, 8, NOW),
        (1, 99, "2024-01-22 02:59"),
        (2, 99, NOW),
    ]
    changes = [
        make_payment_change(n, 2, make_withdrawal(*row))
        for n, row in enumerate(stream_rows)
    ] + [make_payment_change(2, 1, make_withdrawal(1, 99, NOW))]
    assert_rows_equal(
        run("stream_withdrawal_alerts", payments=history, payment_changes=changes),
        [(1, utc(start), 2, 9, 8.0)],
    )


def test_stream_provider_failure_rates(run):
    outcomes = [
        (1, "FAIL", YESTERDAY),
        (1, "FAIL", YESTERDAY),
        (2, "PAID", MIDNIGHT),
        (3, None, MIDNIGHT),
    ]
    changes = [
        make_payment_change(
            1, version, payment(1, None, 1, None, None, status, None), ts
        )
        for version, status, ts in outcomes
    ]
    windows = {
        "02:45": (1, 1, 1.0),
        "02:50": (2, 1, 0.5),
        "02:55": (2, 1, 0.5),
        "03:00": (1, 0, 0.0),
    }
    expected = [
        (None, utc(f"2024-01-30 {start}"), *metrics)
        for start, metrics in windows.items()
    ]
    assert_rows_equal(
        run("stream_provider_failure_rates", payment_changes=changes), expected
    )


def test_bank_daily_close_spans_missing_days_and_nets_simultaneous_flows(run):
    balances = [
        ("p", 100, "2024-01-27 12:00"),
        ("p", 1, YESTERDAY),
        ("p", 90, YESTERDAY),
        ("p", 95, NOW),
    ]
    flows = [
        make_withdrawal(1, 999, "2024-01-27 12:00"),
        make_withdrawal(None, 30, "2024-01-28 09:00"),
        make_withdrawal(1, 50, "2024-01-28 10:00"),
        payment(1, "PIX", 45, "2024-01-28 10:00"),
        payment(1, "PIX", 20, "2020-01-01", YESTERDAY),
        payment(1, "FEE", 7, MIDNIGHT),
        make_withdrawal(1, 999, TOO_LATE),
    ]
    closes = run(
        "bank_daily_close",
        bank_balances=[*balances, ("p", None, NOW), ("p", 5, TOO_LATE)],
        payments=flows,
    )
    assert_rows_equal(
        closes,
        [("p", JAN_29, 100, 90, 65, 80, 5, 35), ("p", JAN_30, 90, 95, 0, 0, 5, 0)],
    )
