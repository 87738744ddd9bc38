"""Small synthetic input tables that exercise edge cases.

Timestamps cluster on the default clock's period boundaries and one microsecond either side. The data also includes tied
timestamps and amounts, a hot key with a third of the rows, nulls, malformed codes and the maximum amounts the types allow.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tillbook.plans.defaults import PINNED_CLOCK

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Alfa",
    "alfa ",
    "Alfa",
    "B\t Two",
    "b two",
    'Say "hi", ok',
    "a\\b\r\nc",
    "Éva",
    "éva",
    "𝔘",
]

_TIME_BOUNDARIES = [
    PINNED_CLOCK.day_start,
    PINNED_CLOCK.month_start,
    PINNED_CLOCK.month_earlier().now,
    PINNED_CLOCK.day_start - timedelta(minutes=1),
    *(PINNED_CLOCK.day_start - timedelta(days=days) for days in (1, 8, 30)),
    *(PINNED_CLOCK.hours_ago(hours) for hours in (0, 1, 12, 24, 720)),
]
_STATUSES = (
    ["PAID"] * 10
    + ["FAIL"] * 4
    + ["PENDING", "PENDING", "PROCESSING", "REFUNDED", "paid", "PAID ", "", None]
)
_METHODS = ["PIXOUT"] * 7 + ["PIX"] * 4 + ["FEE"] * 3 + ["CARD", " FEE", "pıx", None]
_PROVIDERS = ["bank_a"] * 5 + ["bank_b"] * 2 + ["Bank_A", "", None]
_BALANCE_TEXTS = [
    None,
    "",
    " nan",
    "None",
    "inf",
    "1,5",
    "1e3",
    " 12.5\n",
    "7.",
    "-.5",
    "0.00005",
    "9" * 15,
]
_CSV_FIELDS = ['""', '"a,""b"""', '"open', 'x"y', "1,5", "1e3", " 7", "id", '"12"']


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = _RandomRowGenerator(seed)
    payments = [(payment_id, *rng.payment()) for payment_id in rng.ids(2500)]
    adjustments = [(adjustment_id, *rng.adjustment()) for adjustment_id in rng.ids(900)]
    changed_ids = [row[0] for row in payments[::4]] + list(range(10_000, 10_200))
    changes = [
        row for payment_id in changed_ids for row in rng.versions(payment_id, 4)
    ] + rng.versions(-5, 500)
    nightly_times = [
        PINNED_CLOCK.day_start - timedelta(days=days, minutes=1) for days in range(9)
    ]
    snapshots = [
        rng.snapshot(merchant_id, taken_at)
        for merchant_id in range(2, 45)
        for taken_at in nightly_times
        if rng.chance(0.8)
    ]
    snapshots += [
        rng.snapshot(1, taken_at)
        for taken_at in sorted({rng.instant() for _ in range(150)})
    ]
    return {
        "payments": payments,
        "merchants": [(merchant_id, *rng.merchant()) for merchant_id in range(1, 36)],
        "adjustments": adjustments,
        "bank_balances": [
            (snapshot_id, *rng.reading()) for snapshot_id in rng.ids(400)
        ],
        "payment_changes": rng.delivered(changes),
        "adjustment_feed": rng.delivered(
            [(*row, rng.instant()) for row in adjustments]
        ),
        "merchant_snapshots": rng.delivered(snapshots),
        "payment_export": [(line_id, rng.line()) for line_id in rng.ids(400)],
    }


class _RandomRowGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, value: object) -> object:
        return None if self.chance(0.05) else value

    def ids(self, count: int) -> list[int]:
        return self.sample(range(3 * count), count - 2) + [-(2**62), 2**63 - 1]

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        """Simulate at-least-once delivery: shuffle the rows, duplicating some once and one many times."""
        with_duplicates = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 200
        return self.sample(with_duplicates, len(with_duplicates))

    def instant(self) -> datetime:
        if self.chance(0.3):
            boundary = self.choice(_TIME_BOUNDARIES)
            return boundary + timedelta(
                microseconds=self.choice([-1, 0, 1]),
                minutes=self.choice([0, 0, 1, 10, 30]),
            )
        lookback_hours = self.choice([2, 30, 24 * 35])
        return PINNED_CLOCK.now + timedelta(hours=0.5 - lookback_hours * self.random())

    def amount(self) -> object:
        if self.chance(0.002):
            return "9999999999999999.99"
        return self.maybe(
            self.choice(
                ["10.00", "0.00", "-10.00", *[self.randrange(1, 99_999) / 100] * 4]
            )
        )

    def merchant_id(self) -> object:
        return self.maybe(1 if self.chance(0.33) else int(self.triangular(2, 40, 2)))

    def name(self) -> object:
        return (
            self.choice(EDGE_CASE_NAMES)
            if self.chance(0.5)
            else f"Shop {self.randrange(60)}"
        )

    def merchant(self) -> tuple:
        return self.name(), self.maybe(self.randrange(-9999, 9999) / 200)

    def payment(self) -> tuple:
        base_time = self.instant()
        shifted_time = base_time + timedelta(
            seconds=self.choice([0, 0.25, 0.75, 3, -3, 3600, -5000, -90 * 3600])
        )
        timestamps = map(
            self.maybe,
            self.choice([(base_time, shifted_time), (shifted_time, base_time)]),
        )
        codes = [self.choice(options) for options in (_STATUSES, _METHODS, _PROVIDERS)]
        if codes[2] == "bank_b" and self.chance(0.4):
            codes[0] = "FAIL"
        return self.merchant_id(), *codes, self.amount(), *timestamps

    def versions(self, payment_id: int, max_versions: int) -> list[tuple]:
        rows, payment, opened_at = [], list(self.payment()), self.instant()
        for version in range(1, self.randint(max_versions // 2, max_versions) + 1):
            payment = [
                new if self.chance(0.2) else old
                for old, new in zip(payment, self.payment())
            ]
            payment[1] = (
                "PENDING"
                if version == 1 and self.chance(0.8)
                else self.choice(_STATUSES)
            )
            changed_at = opened_at + timedelta(
                minutes=(version - 1) * self.choice([-1, 5, 30, 31])
            )
            if self.chance(0.85):
                rows.append((payment_id, *payment, version, changed_at, self.instant()))
        return rows

    def adjustment(self) -> tuple:
        description = self.choice(
            [
                "refund",
                "Refund",
                "fee waiver, ticket 12",
                "fee waiver",
                "two\nlines",
                "",
                None,
            ]
        )
        return (
            self.merchant_id(),
            description,
            self.amount(),
            self.maybe(self.instant()),
        )

    def reading(self) -> tuple:
        account = self.choice([*_PROVIDERS, f"sub_{self.randrange(20)}"])
        return account, self.amount(), self.maybe(self.instant())

    def snapshot(self, merchant_id: int, taken_at: datetime) -> tuple:
        name = self.name() if self.chance(0.1) else f"Stall {merchant_id}"
        balance = (
            self.choice(_BALANCE_TEXTS)
            if self.chance(0.3)
            else f"{self.randrange(-9999, 99_999) / 200:.4f}"
        )
        return merchant_id, name, balance, taken_at

    def line(self) -> object:
        fields = [
            str(self.randrange(150)),
            *("" if value is None else str(value) for value in self.payment()),
        ]
        if self.chance(0.4):
            fields[self.randrange(8)] = self.choice(_CSV_FIELDS)
        return self.maybe(",".join(fields))
