"""Reports on the processor's bank accounts: latest balances, daily balances and liability coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import Clock
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import (
    HIGH_PRECISION_MONEY,
    MONEY,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tillbook.functions.times import (
    HOUR,
    MINUTE,
    end_of_day,
    floor_to,
    local_day,
    to_local_micros,
    to_micros,
    micros_between,
    start_of_day,
    utc_floor,
    micros_to_timestamp_ntz,
)
from tillbook.operators.keyed import newest, all_not_null, union_by_name
from tillbook.operators.ordered import (
    RangePartitioner,
    last_non_null,
    previous_row,
    running_sum,
    scan,
)
from tillbook.operators.statements import nightly_balances
from tillbook.session import checkpoint_dataframe

MAIN_ACCOUNTS = ("bank_a", "bank_b")
# Bank timestamps are displayed at this fixed UTC offset, with no daylight saving time.
BANK_TIME_OFFSET = "-03:00"


def observed_minute() -> Column:
    """Return the snapshot timestamp in bank time, truncated to the minute."""
    return micros_to_timestamp_ntz(
        floor_to(to_local_micros("observed_at", BANK_TIME_OFFSET), MINUTE)
    )


def latest_snapshots(bank_balances: DataFrame) -> DataFrame:
    """Return the latest snapshot for each account, breaking ties by highest id."""
    return newest(
        bank_balances.filter(all_not_null("account", "observed_at")),
        ["account"],
        ["observed_at", "snapshot_id"],
    )


def latest_bank_balances(
    bank_balances: DataFrame,
    clock: Clock | None = None,
    accounts: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest balance and its snapshot minute for every account, or for ``accounts``, regardless of age."""
    if clock is not None:
        bank_balances = bank_balances.filter(F.col("observed_at") <= clock.now)
    if accounts is not None:
        bank_balances = bank_balances.filter(F.col("account").isin(*accounts))
    return latest_snapshots(bank_balances).select(
        "account", observed_minute().alias("observed_minute"), "balance"
    )


def bank_balance_board(
    latest: DataFrame, accounts: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Pivot :func:`latest_bank_balances` to one row: the first account's snapshot minute, then a balance per account.

    Accounts missing from ``latest`` fall back to their values in the ``stored`` board.
    """
    balance_dfs = [latest.withColumn("is_fresh", F.lit(True))]
    if stored is not None:
        account_structs = [
            F.struct(F.lit(name).alias("account"), F.col(f"`{name}`").alias("balance"))
            for name in accounts
        ]
        balance_dfs.append(
            stored.select("observed_minute", F.inline(F.array(*account_structs)))
        )

    def get_account_value(account: str, column: str) -> Column:
        return F.max(F.when(F.col("account") == account, F.struct("is_fresh", column)))[
            column
        ]

    return union_by_name(balance_dfs).agg(
        get_account_value(accounts[0], "observed_minute").alias("observed_minute"),
        *(get_account_value(account, "balance").alias(account) for account in accounts),
    )


def bank_snapshot_gaps(
    bank_balances: DataFrame,
    clock: Clock,
    *,
    longer_than: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find gaps in each account's snapshots that exceed ``longer_than``. ``gap_end`` is null for an ongoing gap."""
    threshold_micros = to_micros(longer_than)
    # A reportable gap cannot fit inside a threshold-sized bucket, so only each bucket's first and last snapshot matter.
    buckets = (
        bank_balances.filter(
            all_not_null("account") & (F.col("observed_at") <= clock.now)
        )
        .groupBy("account", utc_floor("observed_at", threshold_micros).alias("period"))
        .agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("gap_start"),
        )
    )
    gaps = buckets.withColumn(
        "gap_end",
        F.lead("first_at").over(Window.partitionBy("account").orderBy("period")),
    )
    gap_micros = micros_between("gap_start", F.coalesce("gap_end", F.lit(clock.now)))
    return gaps.filter(gap_micros > threshold_micros).select(
        "account", "gap_start", "gap_end", (gap_micros / HOUR).alias("gap_hours")
    )


def bank_closing_balances(bank_balances: DataFrame, clock: Clock) -> DataFrame:
    """Compute the low, high, closing and time-weighted mean balance per account and local day, through ``clock.today``.

    Balances are forward-filled until the next snapshot. Days without snapshots have a null low and high.
    """
    day_end = F.least(end_of_day("day", clock.zone), F.lit(clock.now))
    # The area under a day's balance curve is the opening balance's area plus each delta times the time remaining.
    daily_stats = (
        _compute_balance_deltas(bank_balances.filter(F.col("observed_at") <= clock.now))
        .withColumn("day", local_day("observed_at", clock.zone))
        .groupBy("account", F.col("day").alias("reported_day"))
        .agg(
            F.count("*").alias("snapshot_count"),
            F.min("balance").alias("low"),
            F.max("balance").alias("high"),
            F.max_by("balance", "observed_at").alias("closing"),
            F.min("observed_at").alias("first_at"),
            F.sum(F.col("step") * micros_between("observed_at", day_end)).alias(
                "step_area"
            ),
        )
    )
    window = Window.partitionBy("account").orderBy("reported_day")
    last_day = F.coalesce(
        F.date_sub(F.lead("reported_day").over(window), 1), F.lit(clock.today)
    )
    filled_days = daily_stats.withColumns(
        {"opening": F.lag("closing").over(window), "last_day": last_day}
    ).withColumn("day", F.explode(F.sequence("reported_day", "last_day")))
    is_reported = F.col("day") == F.col("reported_day")
    is_first_day = is_reported & F.col("opening").isNull()
    period_start = F.when(is_first_day, F.col("first_at")).otherwise(
        start_of_day("day", clock.zone)
    )
    duration = micros_between(period_start, day_end)
    area = F.when(
        is_reported, zero_if_null("opening") * duration + F.col("step_area")
    ).otherwise(F.col("closing") * duration)
    return filled_days.select(
        "account",
        "day",
        F.when(is_reported, F.col("snapshot_count"))
        .otherwise(0)
        .alias("snapshot_count"),
        F.when(is_reported, F.col("low")).alias("low"),
        F.when(is_reported, F.col("high")).alias("high"),
        "closing",
        safe_divide(area, duration).alias("avg_balance"),
    )


def bank_daily_close(
    bank_balances: DataFrame, payments: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Reconcile each account's balance change between consecutive daily closes with the payments in that period.

    ``unexplained`` is the change not accounted for by the deposits and withdrawals of the provider with the same name.
    ``peak_outflow`` is the maximum cumulative net outflow, and therefore the minimum opening balance required. Payments
    are timed by settlement, falling back to creation time. Each account's first close is omitted.
    """
    snapshots = (
        _filter_complete_snapshots(bank_balances)
        .filter(F.col("observed_at") <= clock.now)
        .withColumnRenamed("observed_at", "at")
    )
    closes = newest(
        snapshots.withColumn("day", local_day("at", clock.zone)),
        ["account", "day"],
        ["at", "snapshot_id"],
    )
    transfers = payments.filter(
        codes.is_transfer & all_not_null("provider", "amount")
    ).select(
        F.col("provider").alias("account"),
        F.coalesce("finalized_at", "created_at").alias("at"),
        F.when(codes.is_deposit, F.col("amount")).alias("paid_in"),
        F.when(codes.is_withdrawal, F.col("amount")).alias("paid_out"),
    )
    flow_aggs = [sum_or_zero(name).alias(name) for name in ("paid_in", "paid_out")]
    close_aggs = [F.max("day").alias("day"), F.max("balance").alias("balance")]
    events = union_by_name([closes, transfers.filter(F.col("at") <= clock.now)])
    totals_by_timestamp = checkpoint_dataframe(
        events.groupBy("account", "at").agg(*flow_aggs, *close_aggs)
    )

    net_outflow = F.col("paid_out") - F.col("paid_in")
    close_flag = all_not_null("day").cast("long")
    timeline = scan(
        totals_by_timestamp,
        ["account"],
        ["at"],
        drawn=running_sum(net_outflow),
        closes=running_sum(close_flag),
    )
    periods = timeline.groupBy(
        "account", (F.col("closes") - close_flag).alias("period")
    )
    periods = periods.agg(
        *flow_aggs,
        *close_aggs,
        (F.max("drawn") - F.max_by("drawn", "at")).alias("recovered"),
    )
    opening = F.lag("balance").over(Window.partitionBy("account").orderBy("period"))
    return (
        periods.withColumn("opening", opening)
        .filter(all_not_null("day", "opening"))
        .select(
            "account",
            "day",
            "opening",
            F.col("balance").alias("closing"),
            "paid_in",
            "paid_out",
            (F.col("balance") - F.col("opening") + net_outflow)
            .cast(MONEY)
            .alias("unexplained"),
            F.greatest(net_outflow + F.col("recovered"), F.lit(0))
            .cast(MONEY)
            .alias("peak_outflow"),
        )
    )


def bank_coverage(snapshots: DataFrame, bank_balances: DataFrame) -> DataFrame:
    """Compare the total owed to merchants with the total bank balance at each nightly merchant snapshot."""
    liabilities = (
        nightly_balances(snapshots)
        .groupBy(F.col("taken_at").alias("at"))
        .agg(
            F.sum(F.greatest("balance", F.lit(0)))
            .cast(HIGH_PRECISION_MONEY)
            .alias("owed"),
            F.count_if(F.col("balance").isNull()).alias("unusable_count"),
        )
        .withColumn("is_night", F.lit(True))
    )
    # The running sum of deltas across all accounts equals the sum of their latest balances at that time.
    deltas = (
        _compute_balance_deltas(bank_balances)
        .filter(F.col("step") != 0)
        .select(
            F.col("observed_at").alias("at"),
            F.lit(False).alias("is_night"),
            "snapshot_id",
            "step",
        )
    )
    timeline = checkpoint_dataframe(union_by_name([deltas, liabilities]))
    return (
        scan(
            timeline,
            [],
            ["at", "is_night", "snapshot_id"],
            held=running_sum(zero_if_null("step")),
        )
        .filter("is_night")
        .select(
            F.col("at").alias("taken_at"),
            "owed",
            "unusable_count",
            F.col("held").cast(MONEY),
            safe_divide(F.col("held"), F.col("owed")).alias("coverage"),
        )
    )


def withdrawal_bank_cover(
    payments: DataFrame, bank_balances: DataFrame, *, codes: Codes = CODES
) -> DataFrame:
    """Return each withdrawal with its bank's last known balance and whether that covers all withdrawals since.

    Snapshots and withdrawals are merged into one timeline per bank. At equal timestamps the snapshot sorts first, then
    all debits, then one check per withdrawal, so simultaneous withdrawals are included in each other's totals.
    """
    snapshot_kind, debit_kind, check_kind = range(3)
    withdrawals = payments.filter(
        codes.is_withdrawal & all_not_null("finalized_at")
    ).select(
        "provider",
        "finalized_at",
        "payment_id",
        "amount",
        F.explode(F.lit([debit_kind, check_kind])).alias("kind"),
    )

    def build_timeline(snapshots: DataFrame) -> DataFrame:
        column_mapping = {"account": "provider", "observed_at": "finalized_at"}
        return union_by_name(
            [
                withdrawals,
                snapshots.withColumnsRenamed(column_mapping).withColumn(
                    "kind", F.lit(snapshot_kind)
                ),
            ]
        )

    partitioner = RangePartitioner(
        build_timeline(bank_balances),
        ["provider"],
        ["finalized_at", "kind", "payment_id"],
    )
    cumulative_debits = running_sum(
        zero_if_null(F.when(F.col("kind") == debit_kind, F.col("amount")))
    )
    timeline = partitioner.scan(
        build_timeline(_deduplicate_snapshots(bank_balances)), debited=cumulative_debits
    )
    timeline = checkpoint_dataframe(
        timeline.filter(F.col("kind") != debit_kind).drop("amount")
    )
    last_snapshot = last_non_null(
        F.when(
            F.col("kind") == snapshot_kind,
            F.struct("snapshot_id", "balance", "debited"),
        )
    )
    withdrawn_since = (F.col("debited") - F.col("reading.debited")).cast(MONEY)
    return (
        partitioner.scan(timeline, reading=last_snapshot)
        .filter(F.col("kind") == check_kind)
        .select(
            "payment_id",
            "provider",
            "finalized_at",
            "reading.snapshot_id",
            F.col("reading.balance").alias("bank_balance"),
            withdrawn_since.alias("withdrawn_since"),
            (F.col("reading.balance") >= withdrawn_since).alias("is_covered"),
        )
    )


def _filter_complete_snapshots(bank_balances: DataFrame) -> DataFrame:
    return bank_balances.filter(all_not_null("account", "balance", "observed_at"))


def _deduplicate_snapshots(bank_balances: DataFrame) -> DataFrame:
    """Deduplicate complete snapshots by account and timestamp, keeping the one with the highest id."""
    return (
        _filter_complete_snapshots(bank_balances)
        .groupBy("account", "observed_at")
        .agg(
            F.max("snapshot_id").alias("snapshot_id"),
            F.max_by("balance", "snapshot_id").alias("balance"),
        )
    )


def _compute_balance_deltas(bank_balances: DataFrame) -> DataFrame:
    """Return each snapshot with its delta (``step``) from the account's previous balance, or from 0 for the first."""
    partitioner = RangePartitioner(
        _filter_complete_snapshots(bank_balances), ["account"], ["observed_at"]
    )
    snapshots = partitioner.scan(
        _deduplicate_snapshots(bank_balances), before=previous_row("balance")
    )
    delta = F.col("balance") - zero_if_null("before.balance")
    return snapshots.select(
        "account", "observed_at", "snapshot_id", "balance", delta.alias("step")
    )
