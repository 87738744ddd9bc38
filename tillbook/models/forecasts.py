"""Daily cash flow forecasts, modelled as a per-provider or per-merchant level times a shared weekly seasonality.

Individual series are short and noisy, so seasonality is fitted across all of them. Each series is weighted by its
number of active days, not its volume, so a spike in one series cannot skew another's forecast. Each level is an
exponentially weighted mean over the full history, with a half-life of four weeks.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE, Clock, midnight
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import (
    MONEY,
    zero_if_null,
    integer_divide,
    safe_divide,
    sum_or_zero,
)
from tillbook.functions.times import DAY, local_day, micros_between
from tillbook.operators.bank import latest_snapshots
from tillbook.operators.keyed import all_not_null, union_by_name
from tillbook.session import checkpoint_dataframe

PROVIDER_ACCOUNTS = ("bank_a", "bank_b", "bank_c", "bank_d", "bank_e", "bank_f")

_HALF_LIFE_DAYS = 28
# Prior weight, in weeks, for shrinking each day-of-week mean towards its group mean (working days or weekend).
_SEASONALITY_PRIOR_WEEKS = 12
# Prior weight, in days, for shrinking those two group means towards the overall mean.
_PEER_PRIOR_DAYS = 0.1
_IS_WEEKEND = np.array([0, 0, 0, 0, 0, 1, 1])
_RUNWAY_DAYS = 30
# A day is a spike if it exceeds all but one of its neighbours (_NEIGHBOURS on each side) by a factor of _SPIKE_FACTOR.
_SPIKE_FACTOR, _NEIGHBOURS = 3, 7


def withdrawal_forecast(
    payments: DataFrame,
    first_day: date,
    *,
    days: int = 7,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Forecast each provider's daily withdrawal volume for ``days`` days from ``first_day``, using earlier history.

    ``actual_volume`` is the observed volume for those days, so a past week can be used as a backtest.
    """
    last_day = first_day + timedelta(days=days - 1)
    daily = _aggregate_daily_volumes(
        payments.filter(codes.is_withdrawal), "provider", "finalized_at", last_day, zone
    )
    history = daily.filter(F.col("day") < first_day)
    seasonality = _WeeklySeasonality.fit(history, "provider", first_day)
    return (
        _estimate_levels(history, "provider", seasonality)
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .join(daily, ["provider", "day"], "left")
        .select(
            "provider",
            "day",
            zero_if_null("volume").cast(MONEY).alias("actual_volume"),
            (F.col("level") * F.lit(list(seasonality.factors))[F.weekday("day")]).alias(
                "forecast_volume"
            ),
        )
    )


def fee_month_end_forecast(
    payments: DataFrame,
    known_through: date,
    *,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Forecast each merchant's total fees for the month of ``known_through``, using data up to the end of that day.

    ``actual_fees`` is the observed total for the month, so a completed month can be used as a backtest. The forecast
    targets the typical outcome: a merchant with few active days falls below its mean more often than above it.
    """
    forecast_start = known_through + timedelta(days=1)
    month_end = known_through.replace(
        day=calendar.monthrange(known_through.year, known_through.month)[1]
    )
    daily = _aggregate_daily_volumes(
        payments.filter(codes.is_revenue), "merchant_id", "created_at", month_end, zone
    )
    is_known = F.col("day") < forecast_start
    in_month = F.col("day") >= known_through.replace(day=1)
    seasonality = _WeeklySeasonality.fit(
        daily.filter(is_known), "merchant_id", forecast_start
    )

    weighted_days_left = sum(
        seasonality.of(forecast_start + timedelta(days=n))
        for n in range((month_end - known_through).days)
    )
    remaining_fees = (
        F.col("level")
        * weighted_days_left
        * F.col("active_days")
        / (F.col("active_days") + 1)
    )
    monthly_fees = daily.groupBy("merchant_id").agg(
        sum_or_zero(F.when(in_month & is_known, F.col("volume"))).alias("fees_to_date"),
        sum_or_zero(F.when(in_month, F.col("volume"))).alias("actual_fees"),
    )
    return monthly_fees.join(
        _estimate_levels(daily.filter(is_known), "merchant_id", seasonality),
        "merchant_id",
    ).select(
        *monthly_fees.columns,
        (F.col("fees_to_date") + remaining_fees).alias("forecast_fees"),
    )


def bank_runway(
    bank_balances: DataFrame,
    payments: DataFrame,
    clock: Clock,
    accounts: Sequence[str] = PROVIDER_ACCOUNTS,
    *,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute each account's runway in days of forecast withdrawals, and the top-up needed to cover 30 days.

    An account funds the withdrawals of the provider with the same name, and no inflows are assumed. Runway and top-up
    are null if the balance is unknown. Runway is also null if no withdrawals are expected.

    Weekly seasonality averages out over 30 days, so the forecast uses an exponentially weighted mean of the last 30.
    A single withdrawal that causes a daily spike is treated as a one-off. If corrections make the weighted mean
    negative, the unweighted sum is used instead.
    """
    is_recent = F.col("finalized_at").between(
        clock.hours_ago(24 * _RUNWAY_DAYS), clock.now
    )
    recent_withdrawals = payments.filter(
        codes.is_withdrawal & F.col("provider").isin(*accounts) & is_recent
    )
    age_days = integer_divide(micros_between("finalized_at", F.lit(clock.now)), DAY)
    daily = recent_withdrawals.groupBy(
        F.col("provider").alias("account"), (-age_days).alias("day")
    )
    daily = daily.agg(
        sum_or_zero("amount").alias("amount"),
        F.greatest(F.max("amount"), F.lit(0)).alias("largest"),
    )
    weights = 0.5 ** (np.arange(_RUNWAY_DAYS) / _HALF_LIFE_DAYS)
    weight = F.get(
        F.lit((weights / weights.mean()).tolist()), -F.col("day").cast("int")
    )
    expected = F.greatest("volume", F.col("amount") - F.col("largest")) * weight
    snapshots = bank_balances.filter(
        F.col("account").isin(*accounts) & (F.col("observed_at") <= clock.now)
    )
    account_dfs = [
        payments.sparkSession.range(1).select(
            F.explode(F.lit(list(accounts))).alias("account")
        ),
        latest_snapshots(snapshots.filter(all_not_null("balance"))).select(
            "account", "balance"
        ),
        _dampen_spikes(
            daily.withColumn("volume", F.col("amount")), "account"
        ).withColumn("expected", expected),
    ]

    balance = F.max("balance")
    withdrawn = sum_or_zero("amount")
    weighted_total = F.sum("expected")
    forecast = F.when(weighted_total > 0, weighted_total).otherwise(
        F.greatest(withdrawn, F.lit(0.0))
    )
    return (
        union_by_name(account_dfs)
        .groupBy("account")
        .agg(
            balance.alias("balance"),
            withdrawn.alias("withdrawn_30d"),
            forecast.alias("forecast_30d"),
            safe_divide(
                _RUNWAY_DAYS * F.when(balance < 0, 0).otherwise(balance), forecast
            ).alias("runway_days"),
            F.when(forecast < balance, 0.0)
            .otherwise(forecast - balance)
            .alias("top_up"),
        )
    )


@dataclass(frozen=True)
class _WeeklySeasonality:
    """Day-of-week seasonal factors, Monday first, fitted on history up to ``end`` (exclusive).

    ``exposure`` is the exponentially weighted total of a series with level 1 over that history.
    """

    end: date
    factors: tuple[float, ...]
    exposure: float

    @classmethod
    def fit(cls, history: DataFrame, series_col: str, end: date) -> _WeeklySeasonality:
        volume = F.greatest("volume", F.lit(0.0))
        relative_volume = F.coalesce(
            safe_divide(volume, F.avg(volume).over(Window.partitionBy(series_col))),
            F.lit(1.0),
        )
        relative_volumes = _dampen_spikes(history, series_col).select(
            F.datediff(F.lit(end), "day").alias("age"), relative_volume.alias("vote")
        )
        daily_stats = (
            relative_volumes.groupBy("age").agg(F.sum("vote"), F.count("*")).collect()
        )
        if not daily_stats:
            return cls(end, (1.0,) * 7, 0.0)

        observed_ages, *sums = zip(*daily_stats)
        relative_volumes, active_counts = (
            np.bincount(observed_ages, values)[1:] for values in sums
        )
        ages = np.arange(1, len(relative_volumes) + 1)
        weekdays = (end.weekday() - ages) % 7
        weeks = (ages - 1) // 7
        # Down-weight sparse weeks so that a few backdated payments do not prepend months of empty days to the history.
        # A week gets full weight only if it has as many active series as the week of a typical active day.
        weekly_activity = (np.bincount(weeks, active_counts) / np.bincount(weeks))[
            weeks
        ]
        day_weights = np.minimum(
            weekly_activity / np.average(weekly_activity, weights=active_counts), 1
        )

        weekday_totals = np.bincount(weekdays, relative_volumes, 7)
        weekday_weights = np.bincount(weekdays, day_weights, 7)
        peer_totals = (
            np.bincount(_IS_WEEKEND, weekday_totals)
            + _PEER_PRIOR_DAYS * relative_volumes.sum() / day_weights.sum()
        )
        peer_means = peer_totals / (
            np.bincount(_IS_WEEKEND, weekday_weights) + _PEER_PRIOR_DAYS
        )
        means = (
            weekday_totals + _SEASONALITY_PRIOR_WEEKS * peer_means[_IS_WEEKEND]
        ) / (weekday_weights + _SEASONALITY_PRIOR_WEEKS)
        factors = means / means.mean()
        return cls(
            end,
            tuple(factors.tolist()),
            float(factors[weekdays] * day_weights @ 0.5 ** (ages / _HALF_LIFE_DAYS)),
        )

    def of(self, day: date) -> float:
        return self.factors[day.weekday()]


def _aggregate_daily_volumes(
    payments: DataFrame, series_col: str, time_col: str, last_day: date, zone: str
) -> DataFrame:
    return checkpoint_dataframe(
        payments.filter(
            all_not_null(series_col)
            & (F.col(time_col) < midnight(last_day + timedelta(days=1), zone))
        )
        .groupBy(series_col, local_day(time_col, zone).alias("day"))
        .agg(sum_or_zero("amount").alias("volume"))
    )


def _estimate_levels(
    history: DataFrame, series_col: str, seasonality: _WeeklySeasonality
) -> DataFrame:
    """Estimate each series' seasonally adjusted daily volume, floored at 0. Missing days count as 0."""
    weight = F.pow(
        F.lit(0.5), F.datediff(F.lit(seasonality.end), "day") / _HALF_LIFE_DAYS
    )
    level = F.greatest(
        safe_divide(F.sum(F.col("volume") * weight), F.lit(seasonality.exposure)),
        F.lit(0.0),
    )
    return (
        _dampen_spikes(history, series_col)
        .groupBy(series_col)
        .agg(level.alias("level"), F.count("*").alias("active_days"))
    )


def _dampen_spikes(days: DataFrame, series_col: str) -> DataFrame:
    """Cap isolated spikes relative to neighbouring active days. Sustained increases raise the cap and are preserved."""
    volume = F.col("volume").cast("double")
    window = (
        Window.partitionBy(series_col)
        .orderBy("day")
        .rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
    )
    top_volumes = F.slice(
        F.sort_array(
            F.collect_list(F.nullif(F.abs(volume), F.lit(0.0))).over(window), asc=False
        ),
        1,
        3,
    )
    cap = _SPIKE_FACTOR * F.array_min(top_volumes)
    return days.withColumn("volume", F.greatest(F.least(volume, cap), -cap))
