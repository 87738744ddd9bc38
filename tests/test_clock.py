from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from tests.support import utc
from tillbook import Clock


def test_local_day_and_month_start_three_hours_after_utc():
    clock = Clock(utc("2024-03-01 02:59:59"))
    assert clock.today == date(2024, 2, 29)
    assert clock.day_start == utc("2024-02-29 03:00")
    assert clock.month_start == utc("2024-02-01 03:00")
    assert clock.stamp == "29/02/2024 23:59:59"
    assert clock.last_week == date(2024, 2, 19)


def test_day_starts_at_first_valid_instant_when_dst_skips_midnight():
    assert Clock(utc("2018-11-04 15:00")).day_start == utc("2018-11-04 03:00")


def test_hours_ago_uses_elapsed_time_across_dst_transition():
    noon = datetime(2018, 11, 4, 12, tzinfo=ZoneInfo("America/Sao_Paulo"))
    assert Clock(noon).hours_ago(24) == utc("2018-11-03 14:00")


@pytest.mark.parametrize(
    ("now", "earlier"),
    [
        ("2024-01-30 23:45:30", "2023-12-30 23:45:30"),
        ("2024-03-29 12:00:00", "2024-02-29 12:00:00"),
        ("2024-03-31 12:00:00", "2024-03-01 02:59:59.999999"),
    ],
)
def test_month_earlier_shifts_back_and_clamps_to_month_end(now, earlier):
    assert Clock(utc(now)).month_earlier().now == utc(earlier)


def test_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no UTC offset"):
        Clock(datetime(2024, 1, 1))
