"""Source data quality checks: control totals, rule violations, duplicate detection and audit sampling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import MONEY, zero_if_null
from tillbook.functions.text import ascii_upper
from tillbook.functions.times import SECOND, to_micros, micros_between
from tillbook.operators.keyed import all_not_null, union_by_name
from tillbook.operators.ordered import previous_row, running_sum, scan
from tillbook.sources.schemas import TIMESTAMP, TEXT


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and exact sum of every column, to reconcile a copy with its source.

    Strings are summed by character length, and timestamps as microseconds since the Unix epoch.
    """

    def build_column_totals(field: StructField) -> Column:
        to_numeric = {TEXT: F.length, TIMESTAMP: F.unix_micros}.get(
            field.dataType, F.col
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            F.sum(to_numeric(field.name).cast("decimal(28,4)")).alias("total"),
        )

    return union_by_name(
        _aggregate_findings(name, df, list(map(build_column_totals, df.schema)))
        for name, df in tables.items()
    )


def source_quality_audit(
    payments: DataFrame,
    merchants: DataFrame,
    adjustments: DataFrame,
    bank_balances: DataFrame,
    *,
    codes: Codes = CODES,
) -> DataFrame:
    """Count the rows that reports would silently drop, merge or misinterpret, per table and rule."""
    null_rules = {
        "null_amount": F.col("amount").isNull(),
        "null_time": F.col("created_at").isNull(),
    }
    payment_rules = null_rules | {
        "non_positive_amount": F.col("amount") <= 0,
        "paid_not_finalized": codes.is_paid & F.col("finalized_at").isNull(),
        "finalized_before_created": F.col("finalized_at") < F.col("created_at"),
        "near_miss_code": _is_malformed_code("status", codes.paid, codes.failed)
        | _is_malformed_code("method", codes.pay_in, codes.pay_out, codes.fee),
    }
    merchant_rules = {"null_balance": F.col("balance").isNull()}
    bank_rules = {"incomplete": ~all_not_null("account", "balance", "observed_at")}
    known_merchants = merchants.select("merchant_id", F.lit(True).alias("is_listed"))

    def audit_with_merchant_check(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
        counts = _count_violations_by_key(df, ["merchant_id"], rules).join(
            known_merchants, "merchant_id", "left"
        )
        return _add_group_rule(
            counts, "unknown_merchant", F.col("is_listed").isNull()
        ).drop("merchant_id", "is_listed")

    def audit_with_duplicate_check(
        df: DataFrame, rules: dict[str, Column], rule: str, *keys: str
    ) -> DataFrame:
        return _add_group_rule(
            _count_violations_by_key(df, list(keys), rules),
            rule,
            all_not_null(*keys) & (F.col("rows") > 1),
        ).drop(*keys)

    counts_by_table = {
        "payments": audit_with_merchant_check(payments, payment_rules),
        "adjustments": audit_with_merchant_check(adjustments, null_rules),
        "merchants": audit_with_duplicate_check(
            merchants, merchant_rules, "shared_name", "merchant"
        ),
        "bank_balances": audit_with_duplicate_check(
            bank_balances, bank_rules, "same_instant", "account", "observed_at"
        ),
    }
    return union_by_name(
        _sum_rule_violations(table_name, counts)
        for table_name, counts in counts_by_table.items()
    )


def duplicate_payment_suspects(
    payments: DataFrame,
    *,
    within: timedelta = timedelta(seconds=60),
    codes: Codes = CODES,
) -> DataFrame:
    """Find paid deposits and withdrawals that closely follow one with the same merchant, method, provider and amount."""
    match_keys = ["merchant_id", "method", "provider", "amount"]
    order_by = ["created_at", "payment_id"]
    transfers = payments.filter(
        codes.is_transfer & all_not_null("merchant_id", "amount", "created_at")
    )
    gap_micros = micros_between("before.created_at", "created_at")
    return (
        scan(transfers, match_keys, order_by, before=previous_row(*order_by))
        .filter(gap_micros <= to_micros(within))
        .select(
            "payment_id",
            F.col("before.payment_id").alias("previous_payment_id"),
            "merchant_id",
            "amount",
            (gap_micros / SECOND).alias("gap_seconds"),
        )
    )


def payment_audit_sample(
    payments: DataFrame,
    *,
    first_point: Decimal = Decimal(5_000),
    interval: Decimal = Decimal(10_000),
    codes: Codes = CODES,
) -> DataFrame:
    """Draw a monetary-unit sample: accumulate paid amounts in id order and select the payment at every interval.

    Selection probability is proportional to amount, and payments of ``interval`` or more are always selected.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval")

    def count_sampling_points(upper_bound: Column) -> Column:
        return F.floor((upper_bound + (interval - first_point)) / interval).cast("long")

    paid = payments.filter(codes.is_paid & (F.col("amount") > 0)).select(
        "payment_id", "merchant_id", "amount"
    )
    cumulative_amount = F.col("cumulative_amount").cast(MONEY)
    hit_count = count_sampling_points(cumulative_amount) - count_sampling_points(
        cumulative_amount - F.col("amount")
    )
    return (
        scan(paid, [], ["payment_id"], cumulative_amount=running_sum(F.col("amount")))
        .select(*paid.columns, cumulative_amount, hit_count.alias("hit_count"))
        .filter(F.col("hit_count") > 0)
    )


def _is_malformed_code(column: str, *codes: str) -> Column:
    return ~F.col(column).isin(*codes) & ascii_upper(F.trim(column)).isin(*codes)


def _count_violations_by_key(
    df: DataFrame, keys: list[str], rules: dict[str, Column]
) -> DataFrame:
    """Return each key's row count (``rows``) and one violation count column per rule."""
    violation_counts = (
        F.count_if(condition).alias(rule) for rule, condition in rules.items()
    )
    return df.groupBy(*keys).agg(F.count("*").alias("rows"), *violation_counts)


def _add_group_rule(counts: DataFrame, rule: str, condition: Column) -> DataFrame:
    """Add a group-level rule that counts all of a key's rows as violations when ``condition`` is true."""
    return counts.withColumn(rule, F.when(condition, F.col("rows")))


def _sum_rule_violations(table_name: str, counts: DataFrame) -> DataFrame:
    row_count = zero_if_null(F.sum("rows")).alias("row_count")
    totals = [
        F.struct(
            F.lit(rule).alias("rule"),
            row_count,
            zero_if_null(F.sum(rule)).alias("failed_count"),
        )
        for rule in counts.drop("rows").columns
    ]
    return _aggregate_findings(table_name, counts, totals)


def _aggregate_findings(
    table_name: str, df: DataFrame, aggregates: list[Column]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per struct, even if the input is empty."""
    findings = df.agg(F.array(*aggregates).alias("findings"))
    return findings.select(F.lit(table_name).alias("table_name"), F.inline("findings"))
