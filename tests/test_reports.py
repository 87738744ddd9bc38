"""Test the daily reports against manually calculated results."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.golden import CLOCK, TABLES
from tests.support import assert_rows_equal, utc
from tillbook import Codes
from tillbook.operators import bank, indicators, ledger, merchants, withdrawals

TODAY = date(2024, 3, 15)


@pytest.fixture(scope="module")
def tables(frame):
    return {name: frame(name, rows) for name, rows in TABLES.items()}


@pytest.fixture(scope="module")
def trade(tables):
    return tables["payments"], tables["merchants"]


def test_merchant_indicators(trade):
    baselines = [200, math.sqrt(20_000), 1, 0] * 3
    no_withdrawals = [None] * 15
    assert_rows_equal(
        indicators.merchant_indicators(*trade, CLOCK),
        [
            (
                1,
                "Alfa",
                Decimal("1.5"),
                1.5,
                3,
                Decimal("3.5"),
                0.8,
                0.2,
                *baselines,
                100,
                100,
                400,
            ),
            (2, "Beta", None, None, None, None, 0.5, 0.0, *no_withdrawals),
            (3, "Gama", None, None, None, 4, None, None, *no_withdrawals),
            (
                5,
                "Alfa",
                Decimal("0.5"),
                0.0,
                0,
                Decimal("0.5"),
                1.0,
                0.0,
                *no_withdrawals,
            ),
        ],
        ordered=True,
    )


def test_individual_metrics_include_merchants_without_fees_today(trade):
    assert_rows_equal(
        indicators.pix_per_minute(*trade, CLOCK),
        [(1, "Alfa", 1.5), (2, "Beta", 1.0)],
        ordered=True,
    )
    assert_rows_equal(
        indicators.daily_pix_count(*trade, CLOCK),
        [(1, "Alfa", 3), (2, "Beta", 1)],
        ordered=True,
    )


def test_trailing_hour_crosses_midnight_and_spans_61_minute_buckets(frame, tables):
    def make_payment(method, created_at):
        return {
            "merchant_id": 1,
            "status": "PAID",
            "method": method,
            "created_at": created_at,
        }

    rows = [
        make_payment("PIX", "2024-02-29 23:59"),
        make_payment("FEE", "2024-03-01 03:00"),
    ]
    rows += [
        make_payment("PIX", f"2024-03-01 {time}")
        for time in ("02:10:30", "02:10:59", "03:10:30")
    ]
    clock = replace(CLOCK, now=utc("2024-03-01 03:10:30"))
    result = indicators.merchant_indicators(
        frame("payments", rows), tables["merchants"], clock
    )
    assert_rows_equal(result.select(result.columns[2:6]), [(0, 1.5, 1, None)])


def test_fee_revenue_supports_custom_period_boundaries(trade):
    clock = replace(
        CLOCK, day_from=utc("2024-03-14 21:00"), month_from=utc("2024-03-15 00:00")
    )
    expected = [(1, "Alfa", Decimal("3.5")), (5, "Alfa", Decimal("0.5"))]
    assert_rows_equal(
        indicators.daily_fee_revenue(*trade, clock), expected, ordered=True
    )
    assert_rows_equal(
        indicators.monthly_fee_revenue(*trade, clock), expected, ordered=True
    )


def test_fee_revenue_supports_custom_status_and_method_codes(trade):
    payments_df, merchants_df = trade
    recoded_df = payments_df.withColumns(
        {"status": F.lower("status"), "method": F.lower("method")}
    )
    revenue = indicators.daily_fee_revenue(
        recoded_df, merchants_df, CLOCK, codes=Codes(paid="paid", fee="fee")
    )
    assert_rows_equal(
        revenue, [(1, "Alfa", Decimal("1.5")), (5, "Alfa", Decimal("0.5"))]
    )


def test_single_bucket_has_mean_and_null_stddev(trade):
    baselines = withdrawals.withdrawal_baselines(*trade, CLOCK).filter(
        "merchant_id = 4"
    )
    assert_rows_equal(baselines, [(4, "Delta", *[50, None, 1, None] * 3)])


def test_buckets_start_at_local_hours_noon_and_midnight(trade):
    buckets = withdrawals.withdrawal_buckets(*trade, CLOCK, days=2).select(
        "grain", "bucket_start", "volume"
    )
    start_hours = {"1h": (17, 12), "12h": (12, 12), "1d": (0, 0)}
    expected = [
        (grain, datetime(2024, 3, day, hour), volume)
        for grain, hours in start_hours.items()
        for day, hour, volume in zip((14, 15), hours, (300, 100))
    ]
    assert_rows_equal(buckets, expected)


def test_payment_summary_groups_by_merchant_name(trade):
    assert_rows_equal(
        ledger.daily_payment_summary(*trade, CLOCK),
        [
            (TODAY, "Alfa", "p", "PIX", 2, 30),
            (TODAY, "Alfa", "p", "PIXOUT", 1, 100),
            (TODAY, "Alfa", "p", "FEE", 2, 2),
            (TODAY, "Beta", "p", "PIX", 1, 40),
        ],
    )


@pytest.mark.parametrize(("limit", "shown"), [(None, 2), (100, 2), (2, 1)])
def test_adjustments_with_same_display_values_are_aggregated_after_limit(
    tables, limit, shown
):
    report = ledger.backoffice_adjustments(
        tables["adjustments"], tables["merchants"], CLOCK, limit=limit
    )
    expected = [
        ("Alfa", "refund", 6, "2024-03-15 09:00"),
        (None, "fix", 1, "2024-03-15 10:00"),
    ]
    assert_rows_equal(report, expected[:shown], ordered=True)


def test_balances_round_half_to_even(tables):
    assert_rows_equal(
        merchants.merchant_balance_report(tables["merchants"]),
        [
            ("Alfa", Decimal("100.12"), 1),
            ("Alfa", 7, 5),
            ("Beta", Decimal("0.38"), 2),
            ("Delta", -5, 4),
            ("Gama", 0, 3),
        ],
        ordered=True,
    )


def test_min_balance_applies_limit_and_keeps_nulls(tables):
    min_balances = merchants.merchant_min_balance(tables["merchants"], limit=3)
    assert_rows_equal(
        min_balances,
        [(1, Decimal("100.125")), (2, Decimal("0.375")), (3, None)],
        ordered=True,
    )


def test_latest_bank_balances_keep_stale_snapshots_but_exclude_null_and_future_timestamps(
    tables,
):
    latest = bank.latest_bank_balances(tables["bank_balances"], CLOCK)
    assert_rows_equal(
        latest,
        [
            ("bank_a", datetime(2024, 3, 15, 11, 59), 15),
            ("bank_b", datetime(2024, 2, 29, 21, 30), 7),
        ],
    )
    board = bank.bank_balance_board(latest, ["bank_b", "bank_a", "new.bank"])
    assert_rows_equal(board, [(datetime(2024, 2, 29, 21, 30), 7, 15, None)])
