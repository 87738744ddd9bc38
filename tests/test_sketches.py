"""Compare sketch estimates with exact results, using groups large enough to force approximation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from zoneinfo import ZoneInfo

import pytest

from tests.support import collect_rows
from tillbook.clock import LOCAL_ZONE
from tillbook.operators import sketches
from tillbook.sources.readers import read_table

COLUMNS = ["merchant_id", "status", "method", "provider", "amount", "created_at"]


@pytest.fixture(scope="module")
def payments(spark, awkward_folder):
    """Union the edge-case payments with a large synthetic dataset whose merchant IDs follow a power law."""
    synthetic_df = spark.range(0, 150_000, numPartitions=6).selectExpr(
        "CAST(pow(100000, pow(rand(1), 1.5)) AS LONG)",
        "if(id % 3 = 0, 'FAIL', 'PAID')",
        "if(id % 50 = 0, NULL, 'PIX')",
        "if(id % 7 = 0, NULL, 'bank_a')",
        "CAST(exp(4 * randn(2)) - 1 AS DECIMAL(18, 2))",
        "timestamp_seconds(1704067200 + CAST(pow(rand(3), 4) * 40 * 86400 AS LONG))",
    )
    return (
        read_table(spark, awkward_folder, "payments")
        .select(*COLUMNS)
        .union(synthetic_df)
    )


@pytest.fixture(scope="module")
def rows(payments):
    return [
        dict(zip(COLUMNS, row)) for row in collect_rows(payments) if row[0] is not None
    ]


def test_active_merchant_estimates_are_within_five_percent(payments, rows):
    paid = defaultdict(list)
    for row in rows:
        if row["status"] == "PAID" and row["created_at"]:
            paid[
                row["provider"],
                row["created_at"].astimezone(ZoneInfo(LOCAL_ZONE)).date(),
            ].append(row["merchant_id"])

    estimates = collect_rows(sketches.approx_active_merchants(payments))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(merchants) for group, merchants in paid.items()
    }
    for provider, day, _, *active_counts in estimates:
        for estimate, window_days in zip(active_counts, (1, 7, 30), strict=True):
            exact = len(
                {
                    m
                    for lag in range(window_days)
                    for m in paid.get((provider, day - timedelta(days=lag)), [])
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05)


def test_percentiles_are_observed_amounts_within_half_percent_rank_error(
    payments, rows
):
    groups = defaultdict(list)
    for row in rows:
        if row["status"] == "PAID" and row["amount"] is not None:
            groups[row["merchant_id"], row["method"]].append(row["amount"])

    estimates = collect_rows(sketches.approx_amount_quantiles(payments))
    assert len(estimates) == len(groups) and max(map(len, groups.values())) > 10_000
    for merchant_id, method, count, min_amount, *percentiles, max_amount in estimates:
        amounts = sorted(groups[merchant_id, method])
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.99), strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_merchants_and_exclude_infrequent_ones(
    payments, rows
):
    failures = Counter(
        (row["provider"], row["merchant_id"]) for row in rows if row["status"] == "FAIL"
    )
    totals = Counter(provider for provider, _ in failures.elements())

    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.approx_heavy_merchants(payments))
    }
    assert {
        group for group, count in failures.items() if 100 * count >= totals[group[0]]
    } <= heavy_hitters.keys()
    for group, (estimate, total) in heavy_hitters.items():
        assert total == totals[group[0]]
        assert (
            0.009 * total
            <= failures[group]
            <= estimate
            <= failures[group] + 0.001 * total
        )
