"""Payment change feed reports: reconciliation with the extract, restatements, status transitions and late arrivals.

The feed has one row per delivery of a payment version. Repeated deliveries of the same version are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import sum_or_zero
from tillbook.functions.times import (
    MINUTE,
    SECOND,
    end_of_day,
    local_day,
    micros_between,
)
from tillbook.operators.keyed import newest, all_not_null
from tillbook.operators.ordered import (
    RangePartitioner,
    preceding_min,
    previous_row,
    running_max,
)
from tillbook.sources.schemas import SCHEMAS

_VALUE_COLUMNS = SCHEMAS["payments"].names[1:]


def payment_feed_reconciliation(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return payments missing from the feed or the extract, or whose latest feed version differs from the extract.

    Payments created before the feed's first change are not reported as missing from the feed.
    """
    bounds = changes.agg(
        F.unix_micros(F.min("changed_at")), F.min("payment_id"), F.max("payment_id")
    ).first()
    first_change_micros, min_id, max_id = map(F.lit, bounds)
    feed_start = F.timestamp_micros(first_change_micros.cast("long"))
    # The extract has far more history than the feed, so prune rows outside both its time and id ranges at the scan.
    in_feed_range = (F.col("created_at") >= feed_start) | F.col("payment_id").between(
        min_id, max_id
    )
    extract = payments.filter(in_feed_range).select(
        "payment_id", F.struct(*_VALUE_COLUMNS).alias("stored")
    )
    latest_versions = newest(
        changes.select("payment_id", "version", *_VALUE_COLUMNS),
        ["payment_id"],
        ["version"],
    )
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)
            for name in _VALUE_COLUMNS
        ),
    )
    finding = (
        F.when(F.col("stored").isNull(), "not_in_extract")
        .when(
            F.col("version").isNull(),
            F.when(F.col("stored.created_at") >= feed_start, "not_in_feed"),
        )
        .when(differing_columns != "", "differs")
    )
    return (
        extract.join(latest_versions, "payment_id", "full")
        .withColumn("finding", finding)
        .filter(all_not_null("finding"))
        .withColumn(
            "differing_columns",
            F.when(F.col("finding") == "differs", differing_columns),
        )
        .select("payment_id", "finding", "differing_columns", "version")
    )


def closed_day_restatements(
    changes: DataFrame, *, zone: str = LOCAL_ZONE, codes: Codes = CODES
) -> DataFrame:
    """Return the merchant-days whose final paid count or volume differs from what the feed showed at end of day."""
    versions = changes.select(
        "payment_id",
        (-F.col("version")).alias("age"),
        "received_at",
        "merchant_id",
        F.when(codes.is_paid, local_day("created_at", zone)).alias("day"),
        "amount",
    )
    partitioner = RangePartitioner(versions, ["payment_id"], ["age"])
    day_end = end_of_day("day", zone)
    is_final = F.col("replaced_at").isNull()
    was_reported = (F.col("received_at") < day_end) & (
        is_final | (F.col("replaced_at") >= day_end)
    )
    return (
        partitioner.scan(
            versions.distinct(), replaced_at=preceding_min(F.col("received_at"))
        )
        .filter(all_not_null("merchant_id", "day"))
        .groupBy("merchant_id", "day")
        .agg(
            F.count_if(was_reported).alias("reported_count"),
            F.count_if(is_final).alias("final_count"),
            sum_or_zero(F.when(was_reported, F.col("amount"))).alias("reported_volume"),
            sum_or_zero(F.when(is_final, F.col("amount"))).alias("final_volume"),
        )
        .filter(
            (F.col("reported_count") != F.col("final_count"))
            | (F.col("reported_volume") != F.col("final_volume"))
        )
    )


def payment_status_transitions(changes: DataFrame) -> DataFrame:
    """Return the count and mean duration of each status transition, per payment method.

    ``gap_count`` counts the transitions for which the feed is missing an intermediate version.
    """
    versions = changes.select("payment_id", "version", "status", "method", "changed_at")
    partitioner = RangePartitioner(versions, ["payment_id"], ["version"])
    return (
        partitioner.scan(
            versions.distinct(), before=previous_row("version", "status", "changed_at")
        )
        .filter(all_not_null("before"))
        .groupBy(
            "method",
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_if(F.col("version") - 1 > F.col("before.version")).alias(
                "gap_count"
            ),
            (F.avg(micros_between("before.changed_at", "changed_at")) / SECOND).alias(
                "mean_seconds"
            ),
        )
    )


def feed_lateness_profile(
    changes: DataFrame,
    *,
    allowed_minutes: Sequence[int] = (1, 10, 60, 360, 1440, 10080),
    codes: Codes = CODES,
) -> DataFrame:
    """Return the count and volume of paid versions that a streaming report would drop at each watermark delay.

    A version's lateness is how far its ``created_at`` lags the maximum ``created_at`` received before it. Versions
    received at the same time are processed in event-time order, so they never make each other late.
    """
    order_by = ["received_at", "created_at", "payment_id", "version"]
    paid_versions = changes.filter(codes.is_paid & all_not_null("created_at")).select(
        *order_by, "amount"
    )
    arrivals = RangePartitioner(paid_versions, [], order_by).scan(
        paid_versions.distinct(), newest_seen=running_max(F.col("created_at"))
    )
    lag = micros_between("created_at", "newest_seen")
    metrics_by_delay = [
        F.struct(
            F.lit(minutes).alias("allowed_minutes"),
            F.count("*").alias("row_count"),
            F.count_if(lag > minutes * MINUTE).alias("late_count"),
            sum_or_zero(F.when(lag > minutes * MINUTE, F.col("amount"))).alias(
                "late_volume"
            ),
        )
        for minutes in allowed_minutes
    ]
    return arrivals.agg(F.array(*metrics_by_delay).alias("profile")).select(
        F.inline("profile")
    )
