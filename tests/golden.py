"""Synthetic golden dataset for one reporting day, small enough to verify by hand. Times are UTC (local is UTC-3)."""

from tests.support import utc
from tillbook import Clock

CLOCK = Clock(utc("2024-03-15 15:00:00"))

TABLES = {
    "merchants": [
        (1, "Alfa", "100.125"),
        (2, "Beta", "0.375"),
        (3, "Gama", None),
        (4, "Delta", -5),
        (5, "Alfa", 7),
    ],
    "payments": [
        (1, 1, "PAID", "PIX", "p", "10.00", "2024-03-15 14:00:00", None),
        (2, 1, "PAID", "PIX", "p", "20.00", "2024-03-15 14:00:30", None),
        (
            3,
            1,
            "PAID",
            "PIXOUT",
            "p",
            "100.00",
            "2024-03-15 14:30:00",
            "2024-03-15 15:00:00",
        ),
        (4, 1, "PAID", "FEE", "p", "1.50", "2024-03-15 03:00:00", None),
        (5, 1, "PAID", "FEE", "p", "2.00", "2024-03-15 02:59:59", None),
        (6, 1, "FAIL", "PIX", "p", "5.00", "2024-03-15 10:00:00", None),
        (
            7,
            1,
            "PAID",
            "PIXOUT",
            "p",
            "300.00",
            "2024-01-02 20:00:00",
            "2024-03-14 20:01:00",
        ),
        (8, 2, "PAID", "PIX", "p", "40.00", "2024-03-15 14:10:00", None),
        (9, 2, "PENDING", "PIX", "p", "9.00", "2024-03-15 14:20:00", None),
        (10, 3, "PAID", "FEE", "p", "4.00", "2024-03-02 12:00:00", None),
        (
            11,
            4,
            "PAID",
            "PIXOUT",
            "p",
            "50.00",
            "2024-03-10 12:00:00",
            "2024-03-10 12:01:00",
        ),
        (12, 5, "PAID", "FEE", "p", "0.50", "2024-03-15 09:00:00", None),
        (13, 99, "PAID", "PIX", "p", "77.00", "2024-03-15 14:15:00", None),
    ],
    "adjustments": [
        (1, 1, "refund", "10.00", "2024-03-15 12:00:05"),
        (2, 1, "refund", "-4.00", "2024-03-15 12:00:50"),
        (3, 5, "refund", "6.00", "2024-03-15 12:00:55"),
        (4, 99, "fix", "1.00", "2024-03-15 13:00:00"),
        (5, 2, "fix", "9.00", "2024-03-15 02:00:00"),
    ],
    "bank_balances": [
        (1, "bank_a", "10.00", "2024-03-15 14:58:59"),
        (2, "bank_a", "12.00", "2024-03-15 14:59:10"),
        (3, "bank_a", "15.00", "2024-03-15 14:59:50"),
        (4, "bank_b", "7.00", "2024-03-01 00:30:00"),
        (5, "bank_b", "99.00", None),
        (6, "bank_b", "98.00", "2024-03-15 15:00:01"),
    ],
}
