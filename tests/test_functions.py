from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, utc
from tillbook.clock import midnight
from tillbook.functions import times
from tillbook.functions.numbers import deviation, exceeds_threshold, mean
from tillbook.operators.merchants import clean_numeric

# Boundary timestamps: local midnight, both São Paulo DST transitions, one in the session time zone, and pre-epoch.
INSTANTS = [
    utc(text) + timedelta(microseconds=offset)
    for text in (
        "2024-02-01 03:00",
        "2018-11-04 03:00",
        "2019-02-17 02:00",
        "2023-10-01 05:30",
        "1969-12-31 12:00",
    )
    for offset in (-1, 0)
]

# Synthetic, deliberately dirty balance strings mapped to their expected values; None means rejected.
DIRTY_NUMBERS = {
    None: "0",
    "": "0",
    " \t\n": "0",
    "None": "0",
    " nAn\u00a0": "0",
    " 12.5 ": "12.5",
    "\u2003-3\u0085": "-3",
    "+7.": "7",
    "-.5": "-0.5",
    "1e3": "1000",
    "102204650E-4": "10220.465",
    "0.00005": "0.0001",
    "-0.00005": "-0.0001",
    "0.0000499999999999999999999999999999999999999999": "0",
    "99999999999999.99994": "99999999999999.9999",
    "0" * 60 + "1": "1",
    "1" + "0" * 50 + "e-49": "10",
    "0e50": "0",
    "0.0e99999999999999999999": "0",
    "1e-999999999": "0",
    "1e-" + "9" * 400: "0",
    "99999999999999.99995": None,
    "1e14": None,
    "1e999999999999": None,
    "1,5": None,
    "1 000": None,
    "1_000": None,
    "1.2.3": None,
    ".": None,
    "e5": None,
    "1e": None,
    "1d": None,
    "inf": None,
    "١٢": None,
    "R$ 5": None,
}


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Kathmandu"])
def test_local_time_functions_match_standard_library(frame, zone):
    df = frame("payments", [{"created_at": instant} for instant in INSTANTS])
    day = times.local_day("created_at", zone)
    actual = df.select(
        times.micros_to_timestamp_ntz(times.to_local_micros("created_at", zone)),
        day,
        times.local_hour_of_day("created_at", zone),
        times.format_local_minute("created_at", zone),
        times.format_month(day),
        times.start_of_day(day, zone),
    )
    expected = [
        (
            ts.replace(tzinfo=None),
            ts.date(),
            ts.hour,
            f"{ts:%Y-%m-%d %H:%M}",
            f"{ts:%Y-%m}",
            midnight(ts.date(), zone),
        )
        for ts in (instant.astimezone(ZoneInfo(zone)) for instant in INSTANTS)
    ]
    assert_rows_equal(actual, expected)


def test_clean_numeric_parses_or_flags_dirty_strings(frame):
    df = frame(
        "merchant_snapshots",
        [{"merchant": text, "balance": text} for text in DIRTY_NUMBERS],
    )
    cleaned_df = clean_numeric(df, ["balance"]).select(
        "merchant", "balance", "balance_rejected"
    )
    assert_rows_equal(
        cleaned_df,
        [
            (text, Decimal(value or 0), value is None)
            for text, value in DIRTY_NUMBERS.items()
        ],
    )


def test_clean_numeric_applies_default_across_columns_of_mixed_types(spark):
    df = spark.sql("SELECT double('NaN') AS low, 'n/a' AS high, 2.5 AS mid")
    assert_rows_equal(
        clean_numeric(df, ["low", "high", "mid"], default=-1),
        [(-1, -1, Decimal("2.5"), False, True, False)],
    )


def test_stddev_of_equal_values_is_exactly_zero_across_partitions(spark):
    value = F.lit(Decimal("0.10")) * F.sign(F.col("id") + 1).cast("int")
    assert spark.range(0, 49, numPartitions=5).agg(
        mean(value), deviation(value)
    ).first() == (0.1, 0.0)
    assert spark.range(1).agg(deviation(value)).first() == (None,)


def test_score_equal_to_threshold_does_not_exceed_it(spark):
    scores = [F.lit(0.1 + 0.2) * 10, F.lit(3.000001), F.lit(None).cast("double")]
    assert spark.range(1).select(
        *(exceeds_threshold(score, 3.0) for score in scores)
    ).first() == (False, True, False)
