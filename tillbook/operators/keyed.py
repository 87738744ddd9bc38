"""Join, union and deduplication helpers for keyed DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 1000


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def newest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. Each task shuffles only one row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_winner")
    )
    return latest.select(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so null keys match each other as they do in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join skewed ``rows`` to a lookup table with one row per key, salting the hot keys.

    Adaptive query execution cannot split a skewed join that shares its shuffle with an aggregate. Instead, one pass
    over ``rows`` detects the hot keys. Each gets one salt bucket per 0.1% of all rows, and its lookup row is replicated
    to every bucket. Pass ``like`` to run the detection on a cheaper DataFrame with the same hot keys.
    """
    key_hash = F.xxhash64(*keys)
    top_keys = F.call_function(
        "approx_top_k",
        key_hash,
        F.lit(_NUM_SALT_BUCKETS),
        F.lit(10 * _NUM_SALT_BUCKETS),
    )
    row_count, candidates = (
        (rows if like is None else like).agg(F.count("*"), top_keys).first()
    )
    hot_key_buckets = {
        hash_value: buckets
        for hash_value, count in candidates
        if (buckets := count * _NUM_SALT_BUCKETS // row_count) > 1
    }
    map_entries = ", ".join(
        f"{hash_value}L, {buckets}" for hash_value, buckets in hot_key_buckets.items()
    )
    bucket_count = F.coalesce(
        F.expr(f"CAST(map({map_entries}) AS MAP<BIGINT, INT>)")[key_hash], F.lit(1)
    )
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), bucket_count))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have no null-safe match in ``right``."""
    return join_null_safe(rows, right.select(*keys), keys, "left_anti")


def with_merchant_names(rows: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the ``merchant`` name column after ``merchant_id`` in aggregated rows, dropping unmatched merchants.

    The merchants table grows over time, so there is no broadcast hint. Spark broadcasts it automatically while small.
    """
    columns = list(rows.columns)
    columns.insert(columns.index("merchant_id") + 1, "merchant")
    return rows.join(merchants.select("merchant_id", "merchant"), "merchant_id").select(
        *columns
    )
