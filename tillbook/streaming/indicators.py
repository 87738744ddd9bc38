"""Maintain the indicator table from an initial payments extract and the subsequent change feed.

A payment produces up to two events: its creation and, for a withdrawal, its settlement. Each batch of signed events is
appended to a journal sorted by day and merchant. Once no reporting window starts or ends within a day, that day is
aggregated once per merchant, and a late change rereads only the pages for its merchant and day. A refresh combines
these summaries with the events of today, yesterday and the first baseline day, so window boundaries are exact to the
microsecond. Once a payment is outside all windows, only its id and version are retained, to detect late-arriving older
versions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import batched
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.clock import Clock, midnight
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import total
from tillbook.functions.times import (
    HOUR,
    floor_to,
    local_day,
    to_local_micros,
    to_micros,
    start_of_day,
)
from tillbook.operators.indicators import (
    aggregate_activity,
    horizon,
    build_indicator_table,
)
from tillbook.operators.keyed import union_by_name
from tillbook.operators.withdrawals import (
    GRAINS,
    baseline_start,
    compute_daily_moments,
    grain_buckets,
    pool_daily_moments,
)
from tillbook.sinks.lookup import KeySet
from tillbook.sinks.reports import Reports, write_snapshot
from tillbook.sinks.table import StoredTable
from tillbook.sources.schemas import SCHEMAS
from tillbook.streaming.changelog import (
    to_deltas,
    start_changelog_stream,
    to_payment_versions,
    nullable_volume,
    build_changelog_template,
    open_version_journal,
)
from tillbook.streaming.journal import Journal
from tillbook.streaming.runner import (
    EVERY_MINUTE,
    LiveTable,
    Trigger,
    create_heartbeat_stream,
)

_DIMENSION_COLUMNS = ["merchant_id", "status", "method", "is_settlement"]
# Extract rows get the lowest possible version, so any version from the feed supersedes them.
_EXTRACT_VERSION = -(2**63)
# The journal's sort key, ``slot``, orders rows by day and then by merchant hash. Each merchant-day is salted across
# many slots, so the sort can distribute a hot key over that many tasks.
_SLOTS_PER_MERCHANT = 2**10
_SLOTS_PER_DAY = 2**34


def maintain_indicators(
    extract: DataFrame,
    changes: DataFrame,
    load_merchants: Callable[[], DataFrame],
    reports: Reports,
    get_clock: Callable[[], Clock] = Clock.current,
    *,
    trigger: Trigger = EVERY_MINUTE,
    codes: Codes = CODES,
) -> LiveTable:
    """Overwrite the indicator table on every trigger, so its windows advance even when the feed is idle.

    ``extract`` is read only on the first run. ``get_clock`` and ``load_merchants`` are called on every refresh. The
    clock must not go backwards, because data older than all windows is not retained.
    """
    entry = F.struct(
        "merchant_id", "status", "method", "amount", "created_at", "finalized_at"
    )
    is_in_scope = F.col("merchant_id").isNotNull() & _is_payment_in_scope(
        get_clock(), codes
    )
    payments = union_by_name(
        [
            changes,
            _build_bootstrap_stream(extract, reports, get_clock(), codes),
            create_heartbeat_stream(reports.spark),
        ]
    )
    versions = to_payment_versions(payments, F.when(is_in_scope, entry))
    journal = Journal(
        reports,
        "indicators/marks",
        _to_events(build_changelog_template(versions), get_clock(), codes).schema,
        "slot",
    )
    summary_schema = _summaries(journal.table.read(), get_clock(), codes).schema
    summaries = reports.table(
        "streams/indicators/days", summary_schema, day=F.col("day")
    )

    def write_batch(changelog: DataFrame, batch_id: int) -> None:
        refresh = _IndicatorRefresh(journal, summaries, get_clock(), codes)
        any_day_closed = refresh.record(
            _to_events(changelog, refresh.clock, codes), batch_id
        )
        write_snapshot(
            reports.indicators,
            refresh.indicators(load_merchants()),
            refresh.clock,
            keep_if_empty=False,
        )
        if any_day_closed:
            open_version_journal("indicators", versions, reports).clear(
                "entry", _is_expired(refresh.clock, codes)
            )

    return LiveTable(
        reports.indicators,
        start_changelog_stream("indicators", versions, write_batch, reports, trigger),
    )


@dataclass(frozen=True)
class _IndicatorRefresh:
    """A single refresh over the event journal and the closed-day summaries, as of ``clock``."""

    journal: Journal
    summaries: StoredTable
    clock: Clock
    codes: Codes

    def record(self, events: DataFrame, batch_id: int) -> bool:
        """Idempotently append a batch and update the daily summaries. Return whether any day was newly closed."""
        summarized_until = date.fromisoformat(
            self.summaries.label("until") or date.min.isoformat()
        )
        newly_closed_days = [
            day for day in self._closed_days if day >= summarized_until
        ]
        affected_keys = events.select("merchant_id", _event_day(self.clock))
        affected_days = self.summaries.days_of(affected_keys)
        if affected_days or newly_closed_days:
            # A daily full compaction drops events outside all windows, which bounds the journal's size.
            self.journal.add(
                events, batch_id, self._condensed, merge_all=bool(newly_closed_days)
            )

        late_days = [day for day in affected_days if day < summarized_until]
        if newly_closed_days or late_days:
            join_keys = ["merchant_id", "day"]
            affected_keys = affected_keys.filter(F.col("day").isin(late_days))
            events_to_summarize = self._marks_of(newly_closed_days)
            if late_days:
                events_to_summarize = events_to_summarize.unionByName(
                    self._marks_like(affected_keys, late_days)
                )
            new_summaries = _summaries(
                self._condensed(events_to_summarize, by_hour=True),
                self.clock,
                self.codes,
            )
            unchanged_summaries = self.summaries.read(late_days).join(
                affected_keys, join_keys, "left_anti"
            )
            expired_days = set(self.summaries.days()) - set(self._closed_days)
            until = self._first_open_day.isoformat()
            self.summaries.replace_days(
                union_by_name([unchanged_summaries, new_summaries]),
                [*late_days, *expired_days],
                until=until,
            )
        return bool(newly_closed_days)

    def indicators(self, merchants: DataFrame) -> DataFrame:
        clock = self.clock
        codes = self.codes
        is_settlement = F.col("is_settlement")
        fees, creations = self._since(clock.month_start, ~is_settlement)
        fees = fees.select(
            *_DIMENSION_COLUMNS,
            "txn_count",
            "amount",
            start_of_day("day", clock.zone).alias("created_at"),
        )
        activities = aggregate_activity(
            union_by_name([fees, _to_weighted_payments(creations)]),
            clock,
            weight=F.col("txn_count"),
            codes=codes,
        )
        moments, settlements = self._since(baseline_start(clock), is_settlement)
        profiles = pool_daily_moments(
            union_by_name(
                [moments, _compute_settlement_moments(settlements, clock, codes)]
            )
        )
        return build_indicator_table(activities, profiles, merchants)

    def _since(self, start: datetime, condition: Column) -> tuple[DataFrame, DataFrame]:
        """Return summaries for the closed days fully inside the window from ``start``, and events for the rest."""
        full_days = [
            day for day in self._closed_days if midnight(day, self.clock.zone) >= start
        ]
        partial_days = {self._day_of(start)} - set(full_days)
        is_open = F.col("slot") >= _first_day_slot(self._first_open_day)
        events = self._marks_of(partial_days, or_else=is_open).filter(condition)
        return self.summaries.read(full_days).filter(condition), self._condensed(
            events, by_hour=True
        )

    @property
    def _first_open_day(self) -> date:
        return self._day_of(min(self.clock.day_start, self.clock.hours_ago(24)))

    @property
    def _closed_days(self) -> list[date]:
        first_day = self._day_of(horizon(self.clock))
        return [
            first_day + timedelta(days=offset)
            for offset in range((self._first_open_day - first_day).days)
        ]

    def _day_of(self, timestamp: datetime) -> date:
        return timestamp.astimezone(ZoneInfo(self.clock.zone)).date()

    def _marks_of(
        self, days: Collection[date], or_else: Column | bool = False
    ) -> DataFrame:
        # The symmetric difference gives the start and exclusive end of each range of consecutive days.
        boundaries = set(days) ^ {day + timedelta(days=1) for day in days}
        range_filters = (
            F.col("slot").between(start, end - 1)
            for start, end in batched(map(_first_day_slot, sorted(boundaries)), 2)
        )
        return self.journal.table.read().filter(
            reduce(or_, range_filters, F.lit(or_else))
        )

    def _marks_like(
        self, affected_keys: DataFrame, days: Collection[date]
    ) -> DataFrame:
        """Read the events for each ``merchant_id`` and ``day`` in ``affected_keys``. All must fall within ``days``."""
        slots = KeySet(
            affected_keys.select(_first_merchant_slot(F.col("day")).alias("slot")),
            "slot",
        )
        candidates = self._marks_of(days).filter(slots.is_near(_SLOTS_PER_MERCHANT))
        return (
            candidates.select("*", _event_day(self.clock))
            .join(affected_keys, ["merchant_id", "day"], "left_semi")
            .drop("day")
        )

    def _condensed(self, events: DataFrame, by_hour: bool = False) -> DataFrame:
        """Aggregate in-scope events, rolling up each day's creations older than an hour to their earliest timestamp.

        ``by_hour`` also aggregates settlements by local hour, splitting hours at window boundaries. The boundaries
        move with the clock, so that result is valid only for this refresh and must not be written back to the journal.
        """
        clock, event_micros = self.clock, F.col("at")
        # Derive the day from the slot to avoid two time zone conversions per event.
        boundary_offset = sum(
            (event_micros >= to_micros(start)).cast("long")
            for start in (clock.day_start, clock.month_start)
        )
        day_bucket = F.col("slot").bitwiseAND(-_SLOTS_PER_DAY) + boundary_offset
        is_exact = F.when(F.col("is_settlement"), not by_hour).otherwise(
            event_micros >= to_micros(clock.hours_ago(1))
        )
        time_bucket = (
            F.when(is_exact, event_micros)
            .when(F.col("is_settlement"), _sub_hour_bucket(clock))
            .otherwise(day_bucket)
        )
        agg_exprs = [
            *(F.sum(name).alias(name) for name in ("txn_count", "priced_count")),
            total("volume").alias("volume"),
        ]
        bucketed = events.filter(_is_event_in_scope(clock, self.codes)).withColumns(
            {"is_exact": is_exact, "stretch": time_bucket}
        )
        grouped = bucketed.groupBy(*_DIMENSION_COLUMNS, "is_exact", "stretch")
        aggregated = grouped.agg(F.min("at").alias("at"), *agg_exprs).drop(
            "is_exact", "stretch"
        )
        return _with_slots(
            aggregated.filter("txn_count != 0 OR priced_count != 0 OR volume != 0"),
            clock,
        )


def _build_bootstrap_stream(
    extract: DataFrame, reports: Reports, clock: Clock, codes: Codes
) -> DataFrame:
    """Snapshot the in-scope extract rows on the first run and return them as a single-batch stream."""
    snapshot_table = reports.table("streams/indicators/extract", SCHEMAS["payments"])
    if not snapshot_table.exists():
        snapshot_table.replace(extract.filter(_is_payment_in_scope(clock, codes)))
    stream = reports.spark.readStream.schema(snapshot_table.schema).parquet(
        *snapshot_table.folders()
    )
    return stream.withColumn("version", F.lit(_EXTRACT_VERSION))


def _is_creation_in_scope(event_time: Column, clock: Clock, codes: Codes) -> Column:
    return (event_time >= min(clock.day_start, clock.hours_ago(1))) | (
        codes.is_revenue & (event_time >= clock.month_start)
    )


def _is_settlement_in_scope(event_time: Column, clock: Clock, codes: Codes) -> Column:
    return codes.is_withdrawal & (event_time >= baseline_start(clock))


def _is_payment_in_scope(clock: Clock, codes: Codes) -> Column:
    """Return a predicate for payments that contribute to an indicator at or after ``clock``."""
    created_at = F.col("created_at")
    finalized_at = F.col("finalized_at")
    return _is_creation_in_scope(created_at, clock, codes) | _is_settlement_in_scope(
        finalized_at, clock, codes
    )


def _is_expired(clock: Clock, codes: Codes) -> Column:
    """Return a predicate for stored entries outside all windows, which later versions no longer need to retract."""
    entry = F.col("entry")
    in_fee_period = (entry.method == codes.fee) & (
        entry.created_at >= clock.month_start
    )
    in_baselines = (entry.method == codes.pay_out) & (
        entry.finalized_at >= baseline_start(clock)
    )
    is_recent = entry.created_at >= min(clock.day_start, clock.hours_ago(1))
    return ~(
        is_recent | (entry.status == codes.paid) & (in_fee_period | in_baselines)
    ).eqNullSafe(True)


def _is_event_in_scope(clock: Clock, codes: Codes) -> Column:
    event_time = F.timestamp_micros("at")
    return F.when(
        F.col("is_settlement"), _is_settlement_in_scope(event_time, clock, codes)
    ).otherwise(_is_creation_in_scope(event_time, clock, codes))


def _to_events(changelog: DataFrame, clock: Clock, codes: Codes) -> DataFrame:
    """Explode changelog rows into in-scope creation and settlement events, with ``at`` in epoch microseconds."""
    explode_expr = "inline(array(struct(false, unix_micros(created_at)), struct(true, unix_micros(finalized_at))))"
    events = (
        to_deltas(changelog)
        .selectExpr("*", f"{explode_expr} AS (is_settlement, at)")
        .drop("created_at", "finalized_at")
    )
    return _with_slots(events.filter(_is_event_in_scope(clock, codes)), clock)


def _first_day_slot(day: date) -> int:
    return (day - date(1970, 1, 1)).days * _SLOTS_PER_DAY


def _first_merchant_slot(day: Column) -> Column:
    """Return the first slot for ``merchant_id`` on the given day."""
    merchant_offset = F.xxhash64("merchant_id").bitwiseAND(
        _SLOTS_PER_DAY - _SLOTS_PER_MERCHANT
    )
    return F.unix_date(day).cast("long") * _SLOTS_PER_DAY + merchant_offset


def _with_slots(events: DataFrame, clock: Clock) -> DataFrame:
    return events.withColumn(
        "slot",
        _first_merchant_slot(_event_day(clock))
        + F.xxhash64("at").bitwiseAND(_SLOTS_PER_MERCHANT - 1),
    )


def _sub_hour_bucket(clock: Clock) -> Column:
    """Return a bucket id that groups events by local hour, split at every trailing window boundary."""
    bounds = [
        *(to_micros(clock.hours_ago(hours)) for hours in GRAINS.values()),
        to_micros(clock.now) + 1,
    ]
    hour = floor_to(to_local_micros(F.timestamp_micros("at"), clock.zone), HOUR)
    return sum(((F.col("at") >= bound).cast("long") for bound in bounds), hour)


def _event_day(clock: Clock) -> Column:
    return local_day(F.timestamp_micros("at"), clock.zone).alias("day")


def _to_weighted_payments(events: DataFrame) -> DataFrame:
    """Convert aggregated events of a single type to payment rows weighted by ``txn_count``."""
    event_time = F.timestamp_micros("at")
    return events.withColumns(
        {
            "amount": nullable_volume(),
            "created_at": event_time,
            "finalized_at": event_time,
        }
    )


def _compute_settlement_moments(
    settlements: DataFrame, clock: Clock, codes: Codes
) -> DataFrame:
    return compute_daily_moments(
        grain_buckets(
            _to_weighted_payments(settlements),
            clock,
            weight=F.col("txn_count"),
            codes=codes,
        )
    )


def _summaries(events: DataFrame, clock: Clock, codes: Codes) -> DataFrame:
    """Aggregate events into one withdrawal row and one fee row per merchant and closed day."""
    agg_exprs = [
        F.sum("txn_count").alias("txn_count"),
        total(nullable_volume()).alias("amount"),
    ]
    fees = (
        events.filter(~F.col("is_settlement"))
        .groupBy(*_DIMENSION_COLUMNS, _event_day(clock))
        .agg(*agg_exprs)
    )
    withdrawals = _compute_settlement_moments(
        events.filter("is_settlement"), clock, codes
    )
    return union_by_name([fees, withdrawals.withColumn("is_settlement", F.lit(True))])
