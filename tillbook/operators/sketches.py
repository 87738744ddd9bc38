"""Approximate aggregations using mergeable sketches. Each scans once and shuffles a bounded-size sketch per group."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.times import local_day
from tillbook.operators.keyed import all_not_null
from tillbook.sources.schemas import AMOUNT

# HyperLogLog with 2^14 registers: a standard error of 0.8%, and near-exact counts for small sets.
_HLL_BITS = 14
# KLL sketch parameter k: a rank error of about 0.15%, and exact results for groups of up to k values.
_KLL_SIZE = 2048


def approx_active_merchants(
    payments: DataFrame,
    *,
    spans: Sequence[int] = (1, 7, 30),
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Estimate distinct merchants with paid payments per provider and local day, over trailing ``spans`` of days."""
    daily_sketches = (
        payments.filter(codes.is_paid & all_not_null("merchant_id", "created_at"))
        .groupBy("provider", local_day("created_at", zone).alias("day"))
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg("merchant_id", _HLL_BITS).alias("merchants"),
        )
        .withColumn("day_number", F.unix_date("day"))
    )

    def estimate_active_count(window_days: int) -> Column:
        trailing_window = (
            Window.partitionBy("provider")
            .orderBy("day_number")
            .rangeBetween(1 - window_days, 0)
        )
        return F.hll_sketch_estimate(
            F.hll_union_agg("merchants").over(trailing_window)
        ).alias(f"active_{window_days}d")

    return daily_sketches.select(
        "provider", "day", "txn_count", *map(estimate_active_count, spans)
    )


def approx_amount_quantiles(
    payments: DataFrame,
    *,
    percentiles: Sequence[int] = (50, 90, 99),
    codes: Codes = CODES,
) -> DataFrame:
    """Compute the minimum, maximum and approximate percentiles of paid amounts per merchant and method.

    The sketch stores integer cents, so each percentile is an actual payment amount.
    """
    cents = (F.col("amount") * 100).cast("long")
    ranks = F.lit([percent / 100 for percent in percentiles])
    amount_stats = (
        payments.filter(codes.is_paid & all_not_null("merchant_id", "amount"))
        .groupBy("merchant_id", "method")
        .agg(
            F.count("*").alias("txn_count"),
            F.min("amount").alias("min_amount"),
            F.kll_sketch_get_quantile_bigint(
                F.kll_sketch_agg_bigint(cents, _KLL_SIZE), ranks
            ).alias("cents"),
            F.max("amount").alias("max_amount"),
        )
    )
    percentile_cols = [
        (F.col("cents")[index] * Decimal("0.01")).cast(AMOUNT).alias(f"p{percent}")
        for index, percent in enumerate(percentiles)
    ]
    return amount_stats.select(
        "merchant_id",
        "method",
        "txn_count",
        "min_amount",
        *percentile_cols,
        "max_amount",
    )


def approx_heavy_merchants(
    payments: DataFrame, *, min_percent: float = 1, codes: Codes = CODES
) -> DataFrame:
    """Find the heavy hitters: merchants that account for at least ``min_percent`` of a provider's failures.

    The frequent-items sketch never undercounts, so there are no false negatives. It is sized to overcount by at most a
    tenth of the threshold, so merchants just below it may also be returned.
    """
    max_heavy_hitters = math.ceil(100 / min_percent)
    k = F.lit(2 * max_heavy_hitters)
    max_items_tracked = F.lit(30 * max_heavy_hitters)
    top_merchants = F.call_function(
        "approx_top_k", F.col("merchant_id"), k, max_items_tracked
    )
    return (
        payments.filter(codes.is_failed & all_not_null("merchant_id"))
        .groupBy("provider")
        .agg(top_merchants.alias("frequent"), F.count("*").alias("provider_failures"))
        .select(
            "provider",
            F.inline("frequent").alias("merchant_id", "estimated_failures"),
            "provider_failures",
        )
        .filter(
            F.col("estimated_failures") * 100
            >= F.col("provider_failures") * min_percent
        )
    )
