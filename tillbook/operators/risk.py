"""Withdrawal anomaly detection: alerts, baselines and metrics for setting limits."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import Clock, midnight
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import (
    MONEY,
    deviation,
    exceeds_threshold,
    mean,
    zero_if_null,
    sum_or_zero,
    z_score,
)
from tillbook.functions.times import (
    HOUR,
    local_day,
    local_hour_of_day,
    to_micros,
    utc_floor,
)
from tillbook.operators.keyed import all_not_null
from tillbook.operators.ordered import running_sum, scan
from tillbook.operators.withdrawals import (
    BASELINE_DAYS,
    GRAINS,
    RECENT_COLUMNS,
    grain_buckets,
    grain_statistics,
)

# A volume is anomalous when it is more than this many standard deviations from the mean.
ALERT_DEVIATIONS = 3.0


def withdrawal_alerts(
    payments: DataFrame,
    merchants: DataFrame,
    clock: Clock,
    *,
    deviations: float = ALERT_DEVIATIONS,
    codes: Codes = CODES,
) -> DataFrame:
    """Score each known merchant's withdrawal volume in the last 1, 12 and 24 hours against that grain's baseline."""
    statistics = grain_statistics(grain_buckets(payments, clock, codes=codes))
    volume_stats = statistics.filter(all_not_null("withdrawn")).drop(
        "mean_count", "std_count"
    )
    return _with_alert_scores(
        volume_stats.join(merchants, "merchant_id", "left_semi"),
        "withdrawn",
        deviations,
    )


def withdrawal_alert_backtest(
    payments: DataFrame,
    *,
    days: int = BASELINE_DAYS,
    deviations: float = ALERT_DEVIATIONS,
    codes: Codes = CODES,
) -> DataFrame:
    """Score every historical merchant-hour against that merchant's active hours in the preceding ``days``."""
    baseline_window = (
        Window.partitionBy("merchant_id")
        .orderBy("hour_micros")
        .rangeBetween(-24 * days * HOUR, -HOUR)
    )
    volume = F.col("volume").cast("double")
    hourly_stats = (
        hourly_volumes(payments, codes=codes)
        .withColumn("hour_micros", F.unix_micros("hour_start"))
        .select(
            "merchant_id",
            "hour_start",
            "volume",
            F.count("*").over(baseline_window).alias("baseline_hours"),
            F.avg(volume).over(baseline_window).alias("mean_volume"),
            F.stddev_samp(volume).over(baseline_window).alias("std_volume"),
        )
    )
    return _with_alert_scores(hourly_stats, "volume", deviations)


def alert_thresholds(
    payments: DataFrame,
    until: datetime,
    *,
    days: int = BASELINE_DAYS,
    deviations: float = ALERT_DEVIATIONS,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute hourly alert thresholds for merchants with at least two active hours in the ``days`` before ``until``."""
    settled_at = F.col("finalized_at")
    history = payments.filter(
        (settled_at >= Clock(until).hours_ago(24 * days)) & (settled_at < until)
    )
    threshold = mean(F.col("volume")) + deviations * deviation(F.col("volume"))
    thresholds = (
        hourly_volumes(history, codes=codes)
        .groupBy("merchant_id")
        .agg(threshold.alias("threshold"))
    )
    return thresholds.filter(all_not_null("threshold"))


def trailing_withdrawal_totals(
    payments: DataFrame, *, codes: Codes = CODES
) -> DataFrame:
    """Compute the merchant's trailing 1, 12 and 24 hour totals at each withdrawal, with both bounds inclusive.

    The totals are running sums: an amount is added to all three at settlement and subtracted from each just after that
    window expires. Totals are read after all deltas with the same timestamp have been applied.
    """
    # Each withdrawal emits five events: one expiry per window (0 to 2), one add to all windows, and one read.
    add_event = len(GRAINS)
    read_event = len(GRAINS) + 1
    event_offsets = F.lit([hours * HOUR + 1 for hours in GRAINS.values()] + [0, 0])
    event = F.col("event")
    amount = zero_if_null("amount")
    events = (
        _filter_withdrawals(payments, codes)
        .withColumn("event", F.explode(F.lit(list(range(read_event + 1)))))
        .withColumn("at", F.unix_micros("finalized_at") + event_offsets[event])
    )
    running_totals = {
        name: running_sum(
            F.when(event == add_event, amount).when(event == expiry_event, -amount)
        )
        for expiry_event, name in enumerate(RECENT_COLUMNS)
    }
    return (
        scan(events, ["merchant_id"], ["at", "event", "payment_id"], **running_totals)
        .filter(event == read_event)
        .select(
            "payment_id",
            "merchant_id",
            "finalized_at",
            *(F.col(name).cast(MONEY) for name in RECENT_COLUMNS),
        )
    )


def seasonal_withdrawal_baselines(
    payments: DataFrame,
    clock: Clock,
    *,
    days: int = BASELINE_DAYS,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute volume mean and standard deviation per merchant and local hour of day over the last full ``days``.

    Inactive days count as 0. They are never materialised: their contribution to the variance is derived from their count.
    """
    start = midnight(clock.today - timedelta(days=days), clock.zone)
    end = midnight(clock.today, clock.zone)
    volume = F.col("volume")
    active_days = F.count("*")
    sum_of_squares = active_days * (
        F.var_pop(volume) + mean(volume) ** 2 * (days - active_days) / days
    )
    return (
        _filter_withdrawals(payments, codes)
        .filter((F.col("finalized_at") >= start) & (F.col("finalized_at") < end))
        .groupBy(
            "merchant_id",
            local_hour_of_day("finalized_at", clock.zone).alias("hour_of_day"),
            local_day("finalized_at", clock.zone),
        )
        .agg(sum_or_zero("amount").alias("volume"))
        .groupBy("merchant_id", "hour_of_day")
        .agg(
            active_days.alias("active_days"),
            (F.sum(volume).cast("double") / days).alias("mean_volume"),
            F.sqrt(F.try_divide(sum_of_squares, F.lit(days - 1))).alias("std_volume"),
        )
    )


def clipped_withdrawal_baselines(
    payments: DataFrame,
    clock: Clock,
    *,
    days: int = BASELINE_DAYS,
    deviations: float = ALERT_DEVIATIONS,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute hourly baselines with iterative sigma clipping, so that past spikes do not inflate them.

    ``rounds`` counts the passes that removed outliers. A merchant has at most one value per hour of the period, so its
    values fit in an array and all passes run in a single expression, avoiding a shuffle per pass.
    """
    recent_payments = payments.filter(
        F.col("finalized_at").between(clock.hours_ago(24 * days), clock.now)
    )
    volumes = F.sort_array(F.collect_list(F.col("volume").cast("double")))
    return (
        hourly_volumes(recent_payments, codes=codes)
        .groupBy("merchant_id")
        .agg(F.count("*").alias("hour_count"), volumes.alias("volumes"))
        .withColumn("clipped", _sigma_clip(F.col("volumes"), deviations))
        .withColumn(
            "moments", F.aggregate("clipped.kept", _empty_moments(), _update_moments)
        )
        .select(
            "merchant_id",
            "hour_count",
            F.size("clipped.kept").cast("long").alias("kept_count"),
            (F.col("clipped.passes") - 1).alias("rounds"),
            F.col("moments.mean").alias("mean_volume"),
            _sample_stddev(F.col("moments")).alias("std_volume"),
        )
    )


def merge_bursts(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each merchant's withdrawal request intervals that are at most ``gap`` apart.

    An interval has ``started_at``, ``ended_at``, ``request_count`` and ``requested_volume``, and may be a single
    request. Intervals that start in the same ``gap``-sized time bucket always merge, so they are pre-aggregated and
    the window processes only one row per bucket.
    """
    merge_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("request_count").alias("request_count"),
        sum_or_zero("requested_volume").alias("requested_volume"),
    ]
    merchant_window = Window.partitionBy("merchant_id").orderBy("period")
    merge_cutoff = F.unix_micros(
        F.max("ended_at").over(
            merchant_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    ) + to_micros(gap)
    return (
        intervals.groupBy(
            "merchant_id", utc_floor("started_at", to_micros(gap)).alias("period")
        )
        .agg(*merge_aggs)
        .withColumn("starts_anew", F.unix_micros("started_at") > merge_cutoff)
        .withColumn("burst", F.count_if("starts_anew").over(merchant_window))
        .groupBy("merchant_id", "burst")
        .agg(*merge_aggs)
        .drop("burst")
    )


def hourly_volumes(payments: DataFrame, *, codes: Codes = CODES) -> DataFrame:
    """Aggregate withdrawal count and volume per merchant and UTC hour, omitting hours with no withdrawals."""
    return (
        _filter_withdrawals(payments, codes)
        .groupBy("merchant_id", utc_floor("finalized_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("txn_count"), sum_or_zero("amount").alias("volume"))
    )


def _filter_withdrawals(payments: DataFrame, codes: Codes) -> DataFrame:
    return payments.filter(
        codes.is_withdrawal & all_not_null("merchant_id", "finalized_at")
    )


def _with_alert_scores(df: DataFrame, volume_col: str, deviations: float) -> DataFrame:
    score = z_score(F.col(volume_col), F.col("mean_volume"), F.col("std_volume"))
    return df.withColumns(
        {"z_score": score, "is_alert": exceeds_threshold(score, deviations)}
    )


def _sigma_clip(values: Column, deviations: float) -> Column:
    """Remove outliers until convergence, returning a struct with the ``kept`` values and the number of ``passes``.

    Every pass except the last removes at least one value, so one iteration per array element is enough.
    """

    def build_state(
        inliers: Column, previous_size: Column, pass_count: Column
    ) -> Column:
        return F.struct(
            inliers.alias("kept"),
            previous_size.alias("size_before"),
            pass_count.alias("passes"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        def remove_outliers(moments: Column) -> Column:
            threshold = deviations * _sample_stddev(moments)
            inliers = F.filter(
                state["kept"],
                lambda value: ~exceeds_threshold(
                    F.abs(value - moments["mean"]), threshold
                ),
            )
            return build_state(inliers, F.size(state["kept"]), state["passes"] + 1)

        next_state = F.aggregate(
            state["kept"], _empty_moments(), _update_moments, remove_outliers
        )
        return F.when(F.size(state["kept"]) == state["size_before"], state).otherwise(
            next_state
        )

    return F.aggregate(values, build_state(values, F.lit(0), F.lit(0)), clip_once)


def _moments_struct(
    count: Column, mean_value: Column, sum_of_squares: Column
) -> Column:
    return F.struct(
        count.alias("count"), mean_value.alias("mean"), sum_of_squares.alias("squares")
    )


def _empty_moments() -> Column:
    return _moments_struct(F.lit(0), F.lit(0.0), F.lit(0.0))


def _update_moments(moments: Column, value: Column) -> Column:
    """Update the moments using Welford's algorithm, which is numerically stable even with extreme values."""
    count = moments["count"] + 1
    delta = value - moments["mean"]
    return _moments_struct(
        count,
        moments["mean"] + delta / count,
        moments["squares"] + delta * (delta - delta / count),
    )


def _sample_stddev(moments: Column) -> Column:
    return F.sqrt(F.try_divide(moments["squares"], moments["count"] - 1))
