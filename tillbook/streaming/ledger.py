"""Streaming ledgers: paid volume, manual adjustments, net flows and bank balances.

``load_merchants`` reads the merchant list. It is called for every batch, so new merchants are picked up while a job
runs.

The live logs include only rows delivered by their feed. They are stored separately from the batch jobs' logs, because
a single late row would otherwise overwrite a complete daily partition that predates the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import MONEY
from tillbook.functions.times import local_day
from tillbook.operators.bank import latest_snapshots, observed_minute
from tillbook.operators.keyed import all_not_null, union_by_name
from tillbook.operators.ledger import (
    adjustment_log,
    adjustment_totals,
    merge_candidate_totals,
    aggregate_volumes_by_name,
)
from tillbook.operators.statements import adjustment_entries, payment_entry
from tillbook.sinks.merge import accumulate_deltas, upsert_latest
from tillbook.sinks.reports import Reports
from tillbook.streaming.changelog import (
    to_deltas,
    start_deduplicated_stream,
    start_changelog_stream,
    to_payment_versions,
    nullable_volume,
    build_changelog_template,
)
from tillbook.streaming.runner import EVERY_MINUTE, LiveTable, Trigger, start


def maintain_payment_log(
    changes: DataFrame,
    load_merchants: Callable[[], DataFrame],
    reports: Reports,
    *,
    trigger: Trigger = EVERY_MINUTE,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> LiveTable:
    """Maintain the payment log for all days, using the latest version of each payment.

    Totals are keyed by merchant id and names are joined at write time, so renaming a merchant cannot orphan a total.
    """
    keys = ["day", "merchant_id", "provider", "method"]
    changes_with_day = changes.withColumn("day", local_day("created_at", zone))
    versions = to_payment_versions(
        changes_with_day,
        F.when(
            codes.is_paid & all_not_null("day", "merchant_id"),
            F.struct(*keys, "amount"),
        ),
    )
    totals = reports.table(
        "streams/payment_log/totals",
        to_deltas(build_changelog_template(versions)).schema,
        day=F.col("day"),
    )
    log = reports.table(
        "live_payment_log", reports.payment_log.schema, day=F.col("day")
    )

    def write_batch(changelog: DataFrame, batch_id: int) -> None:
        if affected_days := accumulate_deltas(
            totals, to_deltas(changelog), keys, "txn_count", batch_id
        ):
            totals_by_id = totals.read(affected_days).withColumn(
                "volume", nullable_volume()
            )
            log.replace_days(
                aggregate_volumes_by_name(totals_by_id, load_merchants()), affected_days
            )

    return LiveTable(
        log,
        start_changelog_stream("payment_log", versions, write_batch, reports, trigger),
    )


def maintain_adjustment_log(
    feed: DataFrame,
    load_merchants: Callable[[], DataFrame],
    reports: Reports,
    *,
    trigger: Trigger = EVERY_MINUTE,
    zone: str = LOCAL_ZONE,
) -> LiveTable:
    """Maintain each day's earliest adjustment totals.

    Only the totals for a day's earliest minutes are stored, since late data cannot move a later minute into the log.
    A batch therefore rewrites about a hundred rows per affected day, regardless of that day's volume.
    """
    adjustments = feed.drop("received_at")
    totals = reports.table(
        "streams/adjustment_log/totals",
        adjustment_totals(adjustments).schema,
        day=F.col("day"),
    )
    log = reports.table(
        "live_adjustment_log", reports.adjustment_log.schema, day=F.col("day")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_totals = adjustment_totals(batch, zone=zone)
        if affected_days := totals.days_of(batch_totals):
            if totals.label("batch_id") != batch_id:
                totals.replace_days(
                    merge_candidate_totals(
                        totals.read(affected_days).unionByName(batch_totals)
                    ),
                    batch_id=batch_id,
                )
            log.replace_days(
                adjustment_log(totals.read(affected_days), load_merchants()),
                affected_days,
            )

    query = start_deduplicated_stream(
        "adjustment_log", adjustments, ["adjustment_id"], write_batch, reports, trigger
    )
    return LiveTable(log, query)


def maintain_net_flows(
    changes: DataFrame,
    adjustment_feed: DataFrame,
    reports: Reports,
    *,
    trigger: Trigger = EVERY_MINUTE,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> LiveTable:
    """Maintain the net flow from payments and adjustments per merchant and local day."""
    payments = to_payment_versions(
        changes, payment_entry(codes).withField("source", F.lit("payment"))
    )
    adjustments = adjustment_entries(adjustment_feed).selectExpr(
        "entry_id AS id",
        "1L AS version",
        "struct(merchant_id, booked_at, signed_amount, source) AS entry",
    )
    versions = union_by_name(
        df.withColumn("feed", F.lit(feed_id))
        for feed_id, df in enumerate([payments, adjustments])
    )

    def to_flow_deltas(changelog: DataFrame) -> DataFrame:
        flow = (F.col("sign") * F.col("signed_amount")).cast(MONEY)
        is_payment = F.col("source") == "payment"
        return changelog.select(
            "merchant_id",
            local_day("booked_at", zone).alias("day"),
            F.col("sign").alias("entry_count"),
            F.when(is_payment, flow).otherwise(0).alias("payment_net"),
            F.when(~is_payment, flow).otherwise(0).alias("adjustment_net"),
            flow.alias("net_flow"),
        )

    flows = reports.table(
        "net_flows",
        to_flow_deltas(build_changelog_template(versions)).schema,
        day=F.col("day"),
    )

    def write_batch(changelog: DataFrame, batch_id: int) -> None:
        accumulate_deltas(
            flows,
            to_flow_deltas(changelog),
            ["merchant_id", "day"],
            "entry_count",
            batch_id,
        )

    return LiveTable(
        flows,
        start_changelog_stream("net_flows", versions, write_batch, reports, trigger),
    )


def maintain_bank_balances(
    snapshots: DataFrame, reports: Reports, *, trigger: Trigger = EVERY_MINUTE
) -> LiveTable:
    """Upsert the latest snapshot per account. Older snapshots never replace newer ones, so no other state is needed."""
    snapshots_with_minute = snapshots.withColumn("observed_minute", observed_minute())
    balances = reports.table("bank_balances", snapshots_with_minute.schema)

    def write_batch(batch: DataFrame, _: int) -> None:
        upsert_latest(
            balances, latest_snapshots(batch), "account", ["observed_at", "snapshot_id"]
        )

    return LiveTable(
        balances,
        start("bank_balances", snapshots_with_minute, write_batch, reports, trigger),
    )
