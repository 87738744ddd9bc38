"""Merchant balances, name history and identity resolution by shared name."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.functions.text import is_missing, parse_decimal_lenient, normalise_name
from tillbook.operators.components import connected_components
from tillbook.operators.keyed import join_salted, union_by_name
from tillbook.operators.ordered import RangePartitioner, previous_row, running_sum
from tillbook.session import checkpoint_dataframe
from tillbook.sources.schemas import AMOUNT, BALANCE


def merchant_balances(merchants: DataFrame) -> DataFrame:
    """Return each merchant's full-precision balance, defaulting nulls to 0, ordered by name."""
    balances = merchants.select(
        "merchant_id",
        "merchant",
        zero_if_null("balance").cast(BALANCE).alias("balance"),
    )
    return balances.orderBy(F.asc_nulls_last("merchant"), "merchant_id")


def merchant_balance_report(merchants: DataFrame) -> DataFrame:
    """Format :func:`merchant_balances` for publishing: name, balance rounded half-even to cents, and id."""
    rounded_balance = F.bround("balance", 2).cast(AMOUNT)
    return merchant_balances(merchants).select(
        "merchant", rounded_balance.alias("balance"), "merchant_id"
    )


def merchant_min_balance(merchants: DataFrame, *, limit: int = 1000) -> DataFrame:
    """Return the minimum recorded balance for each of the ``limit`` lowest merchant ids."""
    min_balances = merchants.groupBy("merchant_id").agg(
        F.min("balance").alias("min_balance")
    )
    return min_balances.orderBy("merchant_id").limit(limit)


def clean_numeric(
    df: DataFrame, columns: Sequence[str], *, default: Decimal | int = 0
) -> DataFrame:
    """Parse raw text columns as ``BALANCE`` decimals, using ``default`` for missing or invalid values.

    Adds a ``<column>_rejected`` flag per column, true where a value was present but malformed or out of range.
    """
    raw_columns = {name: F.col(name).cast("string") for name in columns}
    parsed = df.withColumns(
        {
            f"_{name}": parse_decimal_lenient(text, BALANCE)
            for name, text in raw_columns.items()
        }
    )
    rejected_flags = {
        f"{name}_rejected": F.col(f"_{name}").isNull() & ~is_missing(text)
        for name, text in raw_columns.items()
    }
    cleaned_columns = {
        name: F.coalesce(f"_{name}", F.lit(default).cast(BALANCE)) for name in columns
    }
    return parsed.withColumns(cleaned_columns | rejected_flags).drop(
        *(f"_{name}" for name in columns)
    )


def merchant_name_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history: one row per run of a merchant's consecutive snapshots with the same name."""
    snapshot_rows = snapshots.select(
        "merchant_id", F.lit(False).alias("is_end"), "taken_at", "merchant"
    )
    # A sentinel row after each merchant's last snapshot closes its final run; a name change closes the others.
    sentinel_rows = snapshots.select("merchant_id", F.lit(True).alias("is_end"))
    partitioner = RangePartitioner(
        snapshot_rows, ["merchant_id"], ["is_end", "taken_at"]
    )
    numbered = partitioner.scan(
        union_by_name([snapshot_rows, sentinel_rows]).distinct(),
        night=running_sum(F.lit(1)),
        night_before=previous_row("merchant"),
    )
    is_same_name = F.col("merchant").eqNullSafe(F.col("night_before.merchant"))
    run_boundaries = checkpoint_dataframe(
        numbered.filter((F.col("night") == 1) | ~is_same_name | F.col("is_end")).drop(
            "night_before"
        )
    )
    return (
        partitioner.scan(
            run_boundaries, run=previous_row("merchant", "taken_at", "night")
        )
        .filter(F.col("run").isNotNull())
        .select(
            "merchant_id",
            "run.merchant",
            F.col("run.taken_at").alias("valid_from"),
            F.col("taken_at").alias("valid_to"),
            (F.col("night") - F.col("run.night")).alias("snapshot_count"),
        )
    )


def merchant_identity_groups(merchants: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Group merchant ids that are transitively linked by a shared current or historical name.

    Logs keyed by name conflate the metrics of these ids. ``group_id`` is the lowest id in the group.
    """
    raw_names = union_by_name(
        table.select("merchant_id", "merchant") for table in (merchants, snapshots)
    ).distinct()
    normalised_names = checkpoint_dataframe(
        raw_names.select("merchant_id", normalise_name(F.col("merchant")).alias("name"))
    )
    # Linking each id to the lowest id with the same name takes one edge per id instead of one per pair.
    non_empty_names = normalised_names.filter(F.col("name") != "")
    min_id_by_name = non_empty_names.groupBy("name").agg(
        F.min("merchant_id").alias("first_id")
    )
    edges = join_salted(non_empty_names, min_id_by_name, ["name"]).select(
        "merchant_id", "first_id"
    )
    components = connected_components(edges).toDF(
        "merchant_id", "group_id", "group_size"
    )
    return (
        normalised_names.select("merchant_id")
        .distinct()
        .join(components, "merchant_id", "left")
        .select(
            "merchant_id",
            F.coalesce("group_id", "merchant_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
