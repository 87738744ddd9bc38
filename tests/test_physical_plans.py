"""Test physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import sample_data_dir
from tillbook import FileSource
from tillbook.operators import bank, indicators, ledger
from tillbook.plans.defaults import PINNED_CLOCK


@pytest.fixture(scope="module")
def table(spark):
    """Return a table reader with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return FileSource(session, sample_data_dir("sf0.001")).table


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_indicators_scan_payments_twice_with_pushed_filters_and_shuffle_only_aggregates(
    table, plan_of
):
    plan = plan_of(
        indicators.merchant_indicators(
            table("payments"), table("merchants"), PINNED_CLOCK
        )
    )
    created_filters, finalized_filters = re.findall(
        r"FileScan.*payments\.parquet.*PushedFilters: (.*)", plan
    )
    assert (
        "GreaterThanOrEqual(created_at" in created_filters
        and "finalized_at" not in created_filters
    )
    assert (
        "GreaterThanOrEqual(finalized_at" in finalized_filters
        and "created_at" not in finalized_filters
    )
    assert len(re.findall(r"Exchange hashpartitioning.*\n.*HashAggregate", plan)) == 3
    sort_plan, aggregation_plan = plan.split("REBALANCE_PARTITIONS_BY_COL")
    assert re.findall(r"Exchange (\w+)", sort_plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert "Aggregate" not in sort_plan and aggregation_plan.count("Exchange") == 4
    assert "Python" not in plan and "Broadcast" not in plan


def test_adjustment_limit_avoids_single_task_sort_per_day(table, plan_of):
    adjustments = table("adjustments")
    merchants = table("merchants")
    assert "TakeOrderedAndProject" in plan_of(
        ledger.backoffice_adjustments(adjustments, merchants, PINNED_CLOCK)
    )
    full_log = ledger.adjustment_log(ledger.adjustment_totals(adjustments), merchants)
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(full_log))


def test_latest_balances_push_down_account_filter_and_aggregate_before_shuffle(
    table, plan_of
):
    plan = plan_of(
        bank.latest_bank_balances(
            table("bank_balances"), PINNED_CLOCK, bank.MAIN_ACCOUNTS
        )
    )
    assert "In(account, [bank_a,bank_b])" in plan and "partial_max_by" in plan
