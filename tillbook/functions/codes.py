"""Payment status and method codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Codes:
    """The payment database's status and method codes, and the column predicates built from them.

    Matching is exact: ``paid`` and a whitespace-padded ``PAID`` do not match ``PAID``. The source audit counts them.
    """

    # Statuses.
    paid: str = "PAID"
    failed: str = "FAIL"
    pending: str = "PENDING"
    processing: str = "PROCESSING"
    # Methods: an instant payment to the merchant, a withdrawal by the merchant, and the processor's revenue.
    pay_in: str = "PIX"
    pay_out: str = "PIXOUT"
    fee: str = "FEE"

    @property
    def is_paid(self) -> Column:
        return F.col("status") == self.paid

    @property
    def is_failed(self) -> Column:
        return F.col("status") == self.failed

    @property
    def is_attempt(self) -> Column:
        """Whether the provider returned an outcome for the payment, either paid or failed."""
        return F.col("status").isin(self.paid, self.failed)

    @property
    def is_open(self) -> Column:
        return F.col("status").isin(self.pending, self.processing)

    @property
    def is_deposit(self) -> Column:
        return self.is_paid & (F.col("method") == self.pay_in)

    @property
    def is_withdrawal(self) -> Column:
        return self.is_paid & (F.col("method") == self.pay_out)

    @property
    def is_transfer(self) -> Column:
        """Whether the payment is a paid deposit or withdrawal."""
        return self.is_paid & F.col("method").isin(self.pay_in, self.pay_out)

    @property
    def is_revenue(self) -> Column:
        return self.is_paid & (F.col("method") == self.fee)


CODES = Codes()
