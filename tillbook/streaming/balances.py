"""Maintain each merchant's balance from its latest nightly snapshot and the payment and adjustment feeds.

A payment contributes the signed amount of its latest version, minus that of its latest version as of the snapshot,
which the snapshot already includes. Adjustments work the same way but have a single version. A batch therefore needs
only the previous versions of its own ids. A new snapshot needs the versions of the ids that changed after it was taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import (
    HIGH_PRECISION_MONEY,
    MONEY,
    zero_if_null,
    sum_or_zero,
)
from tillbook.functions.text import parse_decimal_strict
from tillbook.operators.keyed import newest, all_not_null, union_by_name
from tillbook.session import cached, setting
from tillbook.sinks.reports import Reports
from tillbook.sources.schemas import BALANCE, TIMESTAMP, LONG, build_schema
from tillbook.streaming.journal import Journal
from tillbook.streaming.runner import EVERY_MINUTE, LiveTable, Trigger, start

_KEY_COLUMNS = ["id", "is_payment"]
_OPENING_COLUMNS = ["merchant_id", "snapshot_at", "opening_balance"]
_NET_COLUMNS = ["payment_net", "adjustment_net"]
_SCHEMA = build_schema(
    merchant_id=LONG,
    snapshot_at=TIMESTAMP,
    opening_balance=BALANCE,
    **dict.fromkeys(_NET_COLUMNS, MONEY),
    balance=HIGH_PRECISION_MONEY,
)


def maintain_merchant_balances(
    snapshots: DataFrame,
    changes: DataFrame,
    adjustment_feed: DataFrame,
    reports: Reports,
    *,
    trigger: Trigger = EVERY_MINUTE,
    codes: Codes = CODES,
) -> LiveTable:
    """Maintain one balance row for every merchant that appears in any of the three streams.

    A snapshot is valid only if its balance is a plain number. A merchant without a valid snapshot has an opening
    balance of 0, and its full history is counted.
    """
    signed_amount = F.when(codes.is_deposit, F.col("amount")).when(
        codes.is_withdrawal | codes.is_revenue, -F.col("amount")
    )
    payments = changes.withColumn("payment_net", signed_amount).selectExpr(
        "payment_id AS id",
        "true AS is_payment",
        "version",
        "changed_at",
        "merchant_id",
        "payment_net",
    )
    dated_amount = F.when(all_not_null("created_at"), F.col("amount"))
    adjustments = adjustment_feed.withColumn("adjustment_net", dated_amount).selectExpr(
        "adjustment_id AS id",
        "false AS is_payment",
        "created_at AS changed_at",
        "merchant_id",
        "adjustment_net",
    )
    opening_balances = snapshots.select(
        "merchant_id", "taken_at", parse_decimal_strict(F.col("balance"), BALANCE)
    ).toDF(*_OPENING_COLUMNS)
    opening_balances = opening_balances.withColumn(
        "snapshot_at", F.when(all_not_null("opening_balance"), F.col("snapshot_at"))
    )
    versions = union_by_name([payments, adjustments])
    balances = reports.table("merchant_balances", _SCHEMA)
    journal = Journal(reports, "merchant_balances/versions", versions.schema, "id")

    def rebase_deltas(
        deltas: DataFrame, incoming: DataFrame, new_snapshots: DataFrame
    ) -> DataFrame:
        """Recompute the deltas of merchants with a new snapshot relative to it, leaving the others unchanged."""
        (min_snapshot_micros,) = new_snapshots.agg(
            F.unix_micros(F.min("snapshot_at"))
        ).first()
        if min_snapshot_micros is None:
            return deltas
        is_after_snapshot = F.col("changed_at") > F.timestamp_micros(
            F.lit(min_snapshot_micros)
        )
        changed = union_by_name(
            [journal.table.read().filter(is_after_snapshot), incoming]
        )
        recomputed = _compute_deltas_since_snapshot(
            journal.find(changed).unionByName(incoming), new_snapshots
        )
        return deltas.join(new_snapshots, "merchant_id", "left_anti").union(
            recomputed.join(new_snapshots, "merchant_id", "left_semi")
        )

    def update_balances(batch: DataFrame, incoming: DataFrame, batch_id: int) -> None:
        stored = balances.read()
        candidate_snapshots = (
            union_by_name([stored, batch])
            .select(*_OPENING_COLUMNS)
            .filter(all_not_null("merchant_id"))
        )
        latest_snapshots = newest(candidate_snapshots, ["merchant_id"], ["snapshot_at"])
        with cached(latest_snapshots), cached(
            journal.find(incoming)
        ) as previous_versions:
            old_deltas, new_deltas = (
                _compute_deltas_since_snapshot(history, latest_snapshots)
                for history in (
                    previous_versions,
                    previous_versions.unionByName(incoming),
                )
            )
            deltas = union_by_name(
                [
                    stored.select("merchant_id", *_NET_COLUMNS),
                    new_deltas,
                    _negate_deltas(old_deltas),
                ]
            )
            if journal.table.exists():
                new_snapshots = latest_snapshots.filter(
                    all_not_null("snapshot_at")
                ).join(stored, _OPENING_COLUMNS, "left_anti")
                deltas = rebase_deltas(deltas, incoming, new_snapshots)
            # Force AQE to split skewed payment or merchant keys, even though the joins share a shuffle with an aggregate.
            with setting(
                reports.spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
            ):
                balances.replace(
                    _compute_balances(latest_snapshots, deltas), batch_id=batch_id
                )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.filter(all_not_null("id")).select(*versions.columns)
        if balances.label("batch_id") != batch_id:
            update_balances(batch, incoming, batch_id)
        journal.add(incoming.distinct(), batch_id, lambda df: df.distinct())

    return LiveTable(
        balances,
        start(
            "merchant_balances",
            union_by_name([versions, opening_balances]),
            write_batch,
            reports,
            trigger,
        ),
    )


def _compute_deltas_since_snapshot(
    versions: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Return delta rows that sum to each merchant's net change from ``versions`` since its snapshot."""
    has_net_amount = F.coalesce(*_NET_COLUMNS).isNotNull()
    snapshot_times = (
        versions.filter(has_net_amount)
        .join(opening_balances, "merchant_id")
        .select(*_KEY_COLUMNS, "snapshot_at")
        .distinct()
    )
    versions_at_snapshot = versions.join(snapshot_times, _KEY_COLUMNS).filter(
        F.col("changed_at") <= F.col("snapshot_at")
    )
    latest_at_snapshot = newest(
        versions_at_snapshot, [*_KEY_COLUMNS, "snapshot_at"], ["version"]
    ).join(opening_balances, ["merchant_id", "snapshot_at"])
    return union_by_name(
        [
            newest(versions, _KEY_COLUMNS, ["version"]).select(
                "merchant_id", *_NET_COLUMNS
            ),
            _negate_deltas(latest_at_snapshot),
        ]
    )


def _negate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.select(
        "merchant_id", *((-F.col(name)).alias(name) for name in _NET_COLUMNS)
    )


def _compute_balances(opening_balances: DataFrame, deltas: DataFrame) -> DataFrame:
    opening_balance = zero_if_null(F.max("opening_balance"))
    net_totals = [sum_or_zero(name) for name in _NET_COLUMNS]
    agg_exprs = [
        F.max("snapshot_at"),
        opening_balance,
        *net_totals,
        sum(net_totals, opening_balance).cast(HIGH_PRECISION_MONEY),
    ]
    combined = union_by_name([opening_balances, deltas]).filter(
        all_not_null("merchant_id")
    )
    return combined.groupBy("merchant_id").agg(*agg_exprs).toDF(*_SCHEMA.names)
