"""Payment volume and fee revenue breakdowns and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE, Clock
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import safe_divide, total, sum_or_zero
from tillbook.functions.times import local_day, format_month
from tillbook.operators.keyed import join_salted, all_not_null, with_merchant_names
from tillbook.operators.ordered import RangePartitioner, running_sum
from tillbook.session import checkpoint_dataframe


def payment_volume_cube(
    payments: DataFrame, *, zone: str = LOCAL_ZONE, codes: Codes = CODES
) -> DataFrame:
    """Aggregate counts, paid volume and distinct merchants by month, provider and method, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions (4 for month, 2 for provider, 1 for method) that distinguishes
    subtotals from null values. ``cube`` with a distinct count would shuffle every merchant's aggregates eight times.
    Instead, this repartitions by merchant once, builds each merchant's cube within its partition, and then shuffles
    only the partial aggregates across merchants.
    """
    dimension_bits = {"month": 4, "provider": 2, "method": 1}
    grouping_cols = [
        F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in dimension_bits.items()
    ]
    count_aggs = [
        F.sum(name).alias(name) for name in ("txn_count", "paid_count", "fail_count")
    ]
    volume_agg = sum_or_zero("paid_volume").alias("paid_volume")
    return (
        payments.filter(all_not_null("created_at"))
        .groupBy(_month_start(zone), "provider", "method", "merchant_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(codes.is_paid).alias("paid_count"),
            F.count_if(codes.is_failed).alias("fail_count"),
            total(F.when(codes.is_paid, F.col("amount"))).alias("paid_volume"),
        )
        .repartition("merchant_id")
        .withColumn(
            "level",
            F.explode(F.sequence(F.lit(0), F.lit(sum(dimension_bits.values())))),
        )
        .groupBy("level", *grouping_cols, "merchant_id")
        .agg(*count_aggs, volume_agg)
        .groupBy("level", *dimension_bits)
        .agg(*count_aggs, volume_agg, F.count("merchant_id").alias("merchant_count"))
        .withColumn("month", format_month(F.col("month")))
    )


def fee_revenue_ranking(
    payments: DataFrame,
    merchants: DataFrame,
    *,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Rank known merchants by monthly fee revenue, with their share and cumulative share (including ties).

    Merchants with equal revenue are grouped into one tier, so only the tiers need to be sorted.
    """
    monthly_fees = (
        payments.filter(codes.is_revenue & all_not_null("created_at"))
        .groupBy(_month_start(zone), "merchant_id")
        .agg(sum_or_zero("amount").alias("fee_revenue"))
    )
    merchant_revenue = checkpoint_dataframe(
        with_merchant_names(monthly_fees, merchants)
    ).withColumn("tier", -F.col("fee_revenue"))
    tiers = merchant_revenue.groupBy("month", "tier").agg(
        F.count("*").alias("size"), total("fee_revenue").alias("earned")
    )
    ranked_tiers = RangePartitioner(merchant_revenue, ["month"], ["tier"]).scan(
        tiers,
        size_so_far=running_sum(F.col("size")),
        earned_so_far=running_sum(F.col("earned")),
    )
    # One row per calendar month, so it is safe to broadcast.
    monthly_totals = merchant_revenue.groupBy("month").agg(
        total("fee_revenue").alias("month_total")
    )
    return (
        join_salted(merchant_revenue, ranked_tiers, ["month", "tier"])
        .join(F.broadcast(monthly_totals), "month")
        .select(
            format_month(F.col("month")).alias("month"),
            "merchant_id",
            "merchant",
            "fee_revenue",
            (F.col("size_so_far") - F.col("size") + 1).alias("revenue_rank"),
            safe_divide(F.col("fee_revenue"), F.col("month_total")).alias("share"),
            safe_divide(F.col("earned_so_far"), F.col("month_total")).alias(
                "cumulative_share"
            ),
        )
    )


def fee_month_comparison(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Compare each known merchant's month-to-date fees, volume and take rate with the same period last month."""
    in_current_period, in_previous_period = (
        F.col("created_at").between(as_of.month_start, as_of.now)
        for as_of in (clock, clock.month_earlier())
    )

    def sum_amount_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("amount")))

    period_totals = (
        payments.filter(
            (in_current_period | in_previous_period)
            & (codes.is_revenue | codes.is_transfer)
        )
        .groupBy("merchant_id")
        .agg(
            sum_amount_if(in_current_period & codes.is_revenue).alias("fees"),
            sum_amount_if(in_previous_period & codes.is_revenue).alias("previous_fees"),
            sum_amount_if(in_current_period & codes.is_transfer).alias("volume"),
            sum_amount_if(in_previous_period & codes.is_transfer).alias(
                "previous_volume"
            ),
        )
    )
    return with_merchant_names(period_totals, merchants).withColumns(
        {
            "take_rate": safe_divide(F.col("fees"), F.col("volume")),
            "previous_take_rate": safe_divide(
                F.col("previous_fees"), F.col("previous_volume")
            ),
            "fee_growth": safe_divide(
                F.col("fees") - F.col("previous_fees"), F.col("previous_fees")
            ),
        }
    )


def merchant_cohort_retention(
    payments: DataFrame, *, zone: str = LOCAL_ZONE, codes: Codes = CODES
) -> DataFrame:
    """Compute weekly retention and fee revenue, cohorting merchants by the local week of their first paid payment."""
    active_weeks = (
        payments.filter(codes.is_paid & all_not_null("merchant_id", "created_at"))
        .groupBy(
            "merchant_id", F.trunc(local_day("created_at", zone), "week").alias("week")
        )
        .agg(total(F.when(codes.is_revenue, F.col("amount"))).alias("fees"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("merchant_id"))
        )
    )
    # Every merchant is active in its cohort's first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_merchants").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(
            F.count("*").alias("active_merchants"),
            sum_or_zero("fees").alias("fee_revenue"),
        )
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_merchants",
            (F.col("active_merchants") / cohort_size).alias("retention"),
            "fee_revenue",
        )
    )


def _month_start(zone: str) -> Column:
    return F.trunc(local_day("created_at", zone), "month").alias("month")
