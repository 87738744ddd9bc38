"""Streaming monitors for unusual withdrawal volume, request bursts, provider failure rates and stuck payments."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import MONEY, exceeds_threshold
from tillbook.functions.times import (
    DAY,
    HOUR,
    floor_to,
    local_day,
    to_micros,
    add_micros,
    utc_floor,
    clamp_to_python_date_range,
)
from tillbook.operators.keyed import all_not_null, union_by_name
from tillbook.operators.risk import alert_thresholds, merge_bursts
from tillbook.session import cached
from tillbook.sinks.lookup import KeySet
from tillbook.sinks.merge import accumulate_deltas, upsert
from tillbook.sinks.reports import Reports
from tillbook.streaming.changelog import (
    to_deltas,
    start_deduplicated_stream,
    start_changelog_stream,
    to_payment_versions,
    build_changelog_template,
)
from tillbook.streaming.journal import Journal
from tillbook.streaming.runner import EVERY_MINUTE, LiveTable, Trigger, start


def maintain_withdrawal_alerts(
    changes: DataFrame,
    history: DataFrame,
    reports: Reports,
    since: datetime,
    *,
    trigger: Trigger = EVERY_MINUTE,
    codes: Codes = CODES,
) -> LiveTable:
    """Maintain alerts for UTC hours, from ``since`` on, in which a merchant's withdrawals exceed its threshold.

    Thresholds are computed from the payments in ``history`` before ``since``, persisted on the first run and reused
    after a restart. An alert is retracted if later payment versions bring the hourly volume back within the threshold.
    """
    computed_thresholds = alert_thresholds(history, since, codes=codes)
    thresholds_table = reports.table(
        "withdrawal_thresholds", computed_thresholds.schema
    )
    if not thresholds_table.exists():
        thresholds_table.replace(computed_thresholds, since=since.isoformat())

    keys = ["merchant_id", "hour_start"]
    changes_with_hour = changes.withColumn(
        "hour_start", utc_floor("finalized_at", HOUR)
    )
    is_monitored = all_not_null("merchant_id") & (
        F.col("hour_start") >= datetime.fromisoformat(thresholds_table.label("since"))
    )
    versions = to_payment_versions(
        changes_with_hour,
        F.when(codes.is_withdrawal & is_monitored, F.struct(*keys, "amount")),
    )
    deltas = to_deltas(build_changelog_template(versions)).drop("priced_count")
    hourly_table = reports.table(
        "streams/withdrawal_alerts/hours",
        deltas.schema,
        day=local_day("hour_start", "UTC"),
    )
    alerts_table = reports.table(
        "withdrawal_alerts",
        StructType([*deltas.schema, computed_thresholds.schema["threshold"]]),
        day=hourly_table.day,
    )

    def write_batch(changelog: DataFrame, batch_id: int) -> None:
        if affected_days := accumulate_deltas(
            hourly_table, to_deltas(changelog), keys, "txn_count", batch_id
        ):
            hourly_totals = hourly_table.read(affected_days).join(
                thresholds_table.read(), "merchant_id"
            )
            alerts_table.replace_days(
                hourly_totals.filter(
                    exceeds_threshold(
                        F.col("volume").cast("double"), F.col("threshold")
                    )
                ),
                affected_days,
            )

    return LiveTable(
        alerts_table,
        start_changelog_stream(
            "withdrawal_alerts", versions, write_batch, reports, trigger
        ),
    )


def maintain_withdrawal_bursts(
    changes: DataFrame,
    reports: Reports,
    *,
    gap: timedelta = timedelta(minutes=10),
    min_requests: int = 3,
    trigger: Trigger = EVERY_MINUTE,
    codes: Codes = CODES,
) -> LiveTable:
    """Maintain bursts of at least ``min_requests`` withdrawal requests, each within ``gap`` of the previous one.

    A request is the first version of a withdrawal, regardless of its outcome. A late-arriving request can extend a
    burst or merge two, so each batch is merged with the same merchants' requests from around the same times. Only the
    day partitions in which the affected bursts end are rewritten.
    """
    is_request = (
        (F.col("version") == 1)
        & (F.col("method") == codes.pay_out)
        & all_not_null("merchant_id", "created_at")
    )
    requests = changes.filter(is_request).withColumn("at", F.unix_micros("created_at"))
    requests = requests.select("payment_id", "merchant_id", "at", "amount")
    journal = Journal(
        reports, "withdrawal_bursts/requests", requests.drop("payment_id").schema, "at"
    )
    bursts_table = reports.table(
        "withdrawal_bursts",
        _to_intervals(requests).schema,
        day=local_day("ended_at", "UTC"),
    )
    # A sequence too short to be stored as a burst lies entirely within this margin of any request that extends it.
    margin_micros = max(min_requests - 1, 1) * to_micros(gap)

    def find_merge_candidates(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored bursts the batch may affect, and nearby journaled requests that are not in any burst."""
        by_merchant_day = batch.groupBy("merchant_id", floor_to(F.col("at"), DAY))
        search_intervals = by_merchant_day.agg(
            (F.min("at") - margin_micros).alias("first"),
            (F.max("at") + margin_micros).alias("last"),
        )
        (first_day,) = search_intervals.agg(
            clamp_to_python_date_range(
                local_day(F.timestamp_micros(F.min("first")), "UTC")
            )
        ).first()
        burst_bounds = {
            "first": F.unix_micros("started_at"),
            "last": F.unix_micros("ended_at"),
        }
        candidate_bursts = _join_on_overlap(
            bursts_table.read(bursts_table.days(since=first_day)),
            *burst_bounds.values(),
            search_intervals,
            "left_semi",
        )
        nearby_requests = journal.table.read().filter(
            KeySet(batch, "at").is_near(margin_micros)
        )
        request_micros = F.col("at")
        nearby_requests = _join_on_overlap(
            nearby_requests,
            request_micros,
            request_micros,
            search_intervals,
            "left_semi",
        )
        return candidate_bursts, _join_on_overlap(
            nearby_requests,
            request_micros,
            request_micros,
            candidate_bursts.withColumns(burst_bounds),
            "left_anti",
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if journal.has(batch_id):
            return
        if bursts_table.label("batch_id") != batch_id:
            candidate_bursts, nearby_requests = (
                find_merge_candidates(batch)
                if journal.table.exists()
                else (bursts_table.read(), journal.table.read())
            )
            sessions = merge_bursts(
                union_by_name(
                    [
                        candidate_bursts,
                        _to_intervals(nearby_requests),
                        _to_intervals(batch),
                    ]
                ),
                gap,
            )
            with cached(
                sessions.filter(F.col("request_count") >= min_requests)
            ) as merged_bursts:
                affected_days = bursts_table.days_of(
                    merged_bursts.unionByName(candidate_bursts)
                )
                unchanged_bursts = bursts_table.read(affected_days).join(
                    candidate_bursts, ["merchant_id", "started_at"], "left_anti"
                )
                bursts_table.replace_days(
                    unchanged_bursts.unionByName(merged_bursts),
                    affected_days,
                    batch_id=batch_id,
                )
        journal.add(batch, batch_id)

    query = start_deduplicated_stream(
        "withdrawal_bursts", requests, ["payment_id"], write_batch, reports, trigger
    )
    return LiveTable(bursts_table, query)


def maintain_provider_failure_rates(
    changes: DataFrame,
    reports: Reports,
    *,
    window: str = "15 minutes",
    slide: str = "5 minutes",
    trigger: Trigger = EVERY_MINUTE,
    codes: Codes = CODES,
) -> LiveTable:
    """Maintain each provider's failure rate over sliding windows of ``changed_at``.

    Every paid or failed version counts as an outcome. It reflects the provider's behavior at that time, so later
    versions do not retract it.
    """
    dedup_keys = ["payment_id", "version"]
    group_keys = ["provider", "window_start"]
    outcomes = changes.filter(codes.is_attempt).select(
        *dedup_keys, "provider", "status", "changed_at"
    )

    def count_outcomes(df: DataFrame) -> DataFrame:
        by_provider_window = df.groupBy(
            "provider",
            F.window("changed_at", window, slide)["start"].alias("window_start"),
        )
        return by_provider_window.agg(
            F.count("*").alias("outcome_count"),
            F.count_if(codes.is_failed).alias("fail_count"),
        )

    def compute_failure_rates(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*group_keys).agg(
            *(F.sum(column).alias(column) for column in ("outcome_count", "fail_count"))
        )
        return totals.withColumn(
            "failure_rate", F.col("fail_count") / F.col("outcome_count")
        )

    name = "provider_failure_rates"
    rates_table = reports.table(
        name,
        compute_failure_rates(count_outcomes(outcomes)).schema,
        day=local_day("window_start", "UTC"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if rates_table.label("batch_id") != batch_id:
            existing_rates = rates_table.read(
                rates_table.days_of(count_outcomes(batch))
            )
            rates_table.replace_days(
                compute_failure_rates(
                    union_by_name([existing_rates, count_outcomes(batch)])
                ),
                batch_id=batch_id,
            )

    return LiveTable(
        rates_table,
        start_deduplicated_stream(
            name, outcomes, dedup_keys, write_batch, reports, trigger
        ),
    )


def maintain_stuck_payments(
    changes: DataFrame,
    reports: Reports,
    *,
    timeout: timedelta = timedelta(minutes=30),
    trigger: Trigger = EVERY_MINUTE,
    codes: Codes = CODES,
) -> LiveTable:
    """Maintain a table of payments that were opened as pending and not resolved within ``timeout``.

    Timeouts use event time: the maximum ``changed_at`` seen in the feed. Payments not resolved on time are kept in a
    watchlist, so they are flagged once event time passes their deadline, even if they receive no further updates. The
    state of all other payments is stored in a journal and looked up only when a new row arrives for that payment.
    """
    is_opening = (F.col("version") == 1) & (F.col("status") == codes.pending)
    opening = F.when(
        is_opening,
        F.struct("merchant_id", "method", F.col("changed_at").alias("opened_at")),
    )
    resolved_at = F.when(~codes.is_open, F.col("changed_at")).alias("resolved_at")
    events = changes.select(
        "payment_id", opening.alias("opening"), resolved_at, "changed_at"
    )
    journal = Journal(
        reports,
        "stuck_payments/histories",
        _aggregate_payment_states(events).schema,
        "payment_id",
    )
    deadline = add_micros("opened_at", to_micros(timeout))
    schema = events.select("payment_id", "opening.*", "resolved_at").schema
    watchlist_table = reports.table(
        "streams/stuck_payments/watched", schema, day=local_day(deadline, "UTC")
    )
    stuck_table = reports.table("stuck_payments", schema, day=watchlist_table.day)
    is_unresolved_or_late = F.col("resolved_at").isNull() | (
        F.col("resolved_at") > deadline
    )

    def flag_stuck_payments(updates: DataFrame, batch_time_micros: int) -> None:
        previous_time_micros = stuck_table.label("feed_time") or batch_time_micros
        event_time_micros = max(previous_time_micros, batch_time_micros)
        upserted_days = upsert(
            watchlist_table,
            updates.filter(all_not_null("opened_at")),
            ["payment_id"],
            keep=is_unresolved_or_late,
        )
        # All deadlines in partitions before this day had already passed as of the previous batch.
        first_open_day = date(1970, 1, 1) + timedelta(microseconds=previous_time_micros)
        affected_days = {
            *upserted_days,
            first_open_day,
            *watchlist_table.days(since=first_open_day),
        }
        is_stuck = all_not_null("resolved_at") | (
            F.unix_micros(deadline) < event_time_micros
        )
        stuck_table.replace_days(
            watchlist_table.read(affected_days).filter(is_stuck),
            affected_days,
            feed_time=event_time_micros,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch_time_micros,) = batch.agg(F.unix_micros(F.max("changed_at"))).first()
        if batch_time_micros is not None:
            with cached(
                _aggregate_payment_states(union_by_name([journal.find(batch), batch]))
            ) as payment_states:
                flag_stuck_payments(
                    payment_states.select("payment_id", "opening.*", "resolved_at"),
                    batch_time_micros,
                )
                journal.add(payment_states, batch_id, _aggregate_payment_states)

    return LiveTable(
        stuck_table, start("stuck_payments", events, write_batch, reports, trigger)
    )


def _aggregate_payment_states(news: DataFrame) -> DataFrame:
    return news.groupBy("payment_id").agg(
        F.max("opening").alias("opening"), F.min("resolved_at").alias("resolved_at")
    )


def _to_intervals(requests: DataFrame) -> DataFrame:
    requested_at = F.timestamp_micros("at")
    count = F.lit(1).cast("long")
    volume = F.col("amount").cast(MONEY)
    intervals = requests.select(
        "merchant_id", requested_at, requested_at, count, volume
    )
    return intervals.toDF(
        "merchant_id", "started_at", "ended_at", "request_count", "requested_volume"
    )


def _join_on_overlap(
    df: DataFrame, start_col: Column, end_col: Column, intervals: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``df`` to the same merchant's overlapping intervals. Each merchant has only a few per day."""
    merchant_intervals = intervals.select(
        F.col("merchant_id").alias("owner"), "first", "last"
    )
    overlaps = (start_col <= F.col("last")) & (end_col >= F.col("first"))
    return df.join(
        merchant_intervals, (F.col("merchant_id") == F.col("owner")) & overlaps, how
    )
