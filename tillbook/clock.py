"""The as-of time of a report and the calendar periods derived from it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

LOCAL_ZONE = "America/Sao_Paulo"


def midnight(day: date, zone: str = LOCAL_ZONE) -> datetime:
    """Return the start of a local day in UTC, even when a DST transition skips 00:00."""
    return datetime.combine(day, time(), ZoneInfo(zone)).astimezone(UTC)


@dataclass(frozen=True)
class Clock:
    """A fixed as-of time, shared by all metrics in a refresh to make the refresh reproducible.

    Periods are inclusive of both their start and ``now``. ``day_from`` and ``month_from`` override the start of the
    current day and month, for accounting cutoffs other than local midnight.
    """

    now: datetime
    zone: str = LOCAL_ZONE
    day_from: datetime | None = None
    month_from: datetime | None = None

    def __post_init__(self) -> None:
        for timestamp in (self.now, self.day_from, self.month_from):
            if timestamp is not None and timestamp.utcoffset() is None:
                raise ValueError(
                    f"{timestamp} has no UTC offset, so it names no instant"
                )

    @classmethod
    def current(cls, zone: str = LOCAL_ZONE) -> Clock:
        return cls(datetime.now(UTC), zone)

    @property
    def local_now(self) -> datetime:
        return self.now.astimezone(ZoneInfo(self.zone))

    @property
    def today(self) -> date:
        return self.local_now.date()

    @property
    def day_start(self) -> datetime:
        return self.day_from or midnight(self.today, self.zone)

    @property
    def month_start(self) -> datetime:
        return self.month_from or midnight(self.today.replace(day=1), self.zone)

    @property
    def last_week(self) -> date:
        """The Monday of the last complete week."""
        return self.today - timedelta(days=self.today.weekday() + 7)

    @property
    def stamp(self) -> str:
        """The local refresh time, formatted for display in reports."""
        return self.local_now.strftime("%d/%m/%Y %H:%M:%S")

    def hours_ago(self, hours: int) -> datetime:
        """Return ``now`` minus ``hours`` of elapsed time, regardless of DST transitions."""
        return self.now.astimezone(UTC) - timedelta(hours=hours)

    def month_earlier(self) -> Clock:
        """Return a clock at the same local day and time in the previous month, clamped to the end of that month."""
        first_day = self.today.replace(day=1)
        prev_month_end = first_day - timedelta(days=1)
        if self.today.day > prev_month_end.day:
            return Clock(
                midnight(first_day, self.zone) - timedelta(microseconds=1), self.zone
            )
        return Clock(
            self.local_now.replace(
                year=prev_month_end.year, month=prev_month_end.month
            ),
            self.zone,
        )
