"""Tests for how much journal data the indicator stream scans and shuffles per trigger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillbook.functions.codes import CODES
from tillbook.functions.times import HOUR, to_micros
from tillbook.plans.defaults import PINNED_CLOCK as CLOCK
from tillbook.session import setting
from tillbook.streaming.indicators import _to_events, _event_day, _IndicatorRefresh
from tillbook.streaming.journal import Journal


def refresh_over(reports, withdrawals):
    """Build an indicator refresh whose journal has a paid withdrawal of 1 for each ``merchant_id`` and ``at``."""
    literal_exprs = [
        "1L AS sign",
        "'PAID' AS status",
        "'PIXOUT' AS method",
        "CAST(1 AS decimal(18, 2)) AS amount",
    ]
    timestamp_exprs = [
        "CAST(NULL AS timestamp) AS created_at",
        "timestamp_micros(at) AS finalized_at",
    ]
    events = _to_events(
        withdrawals.selectExpr("merchant_id", *literal_exprs, *timestamp_exprs),
        CLOCK,
        CODES,
    )
    journal = Journal(reports, "marks", events.schema, "slot")
    journal.add(events, 0)
    return _IndicatorRefresh(journal, None, CLOCK, CODES)


def test_late_changes_across_many_days_scan_only_parquet_pages_of_affected_merchants(
    spark, reports
):
    row_count, span_micros = 1_000_000, 25 * 24 * HOUR
    event_time = to_micros(CLOCK.hours_ago(72)) - F.col("id") * (
        span_micros // row_count
    )
    refresh = refresh_over(
        reports,
        spark.range(row_count)
        .select(F.col("id") % 1000, event_time)
        .toDF("merchant_id", "at"),
    )
    days = [CLOCK.today - timedelta(days=5 + offset) for offset in range(20)]
    affected_keys = spark.range(20).select(
        F.col("id") * 7, F.lit(days[0]) - F.col("id").cast("int")
    )
    affected_keys = affected_keys.toDF("merchant_id", "day")

    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        actual_df = refresh._marks_like(affected_keys, days).select("merchant_id", "at")
        rows = actual_df.collect()
    scan = actual_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(rows) <= scan.metrics().apply("numOutputRows").value() < row_count // 10
    expected_df = (
        refresh.journal.table.read()
        .select("*", _event_day(CLOCK))
        .join(affected_keys, ["merchant_id", "day"])
    )
    assert len(rows) == 800 and sorted(rows) == sorted(
        expected_df.select("merchant_id", "at").collect()
    )


def test_hourly_aggregation_respects_window_boundaries(spark, reports):
    bounds = [to_micros(CLOCK.hours_ago(hours)) for hours in (0, 1, 12, 24, 720)]
    event_time = F.explode(F.array(*(bound + F.col("id") for bound in bounds)))
    refresh = refresh_over(
        reports,
        spark.range(-50, 50).select(
            F.lit(1).alias("merchant_id"), event_time.alias("at")
        ),
    )
    events = refresh.journal.table.read()
    aggregated_df = refresh._condensed(events, by_hour=True)
    window_totals = [
        F.sum(F.when(F.col("at").between(start, bounds[0]), F.col("txn_count")))
        for start in bounds[1:]
    ]
    assert aggregated_df.count() == 9
    assert_rows_equal(aggregated_df.agg(*window_totals), [(101, 201, 301, 401)])
