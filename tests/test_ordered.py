"""Range-partitioned scans match native window functions and split skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from tillbook.operators.ordered import (
    RangePartitioner,
    last_non_null,
    preceding_min,
    previous_row,
    running_max,
    running_sum,
    scan,
)

ORDER = ["at", "id"]
ROW_COUNT = 9000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third share a key and timestamp, a third have a null key, and most values are null."""
    return spark.range(0, ROW_COUNT, numPartitions=3).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "timestamp_micros(if(id % 3 = 0, 5, hash(id) % 1000)) AS at",
        "if(hash(id, 1) % 97 = 0, CAST(hash(id, 2) / 100 AS DECIMAL(18, 2)), NULL) AS value",
    )


def make_window_measures():
    value = F.col("value")
    return {
        "total": running_sum(value),
        "highest": running_max(value),
        "lowest": preceding_min(value),
        "known": last_non_null(value),
        "before": previous_row("id"),
    }


def assert_matches_native_windows(result_df, input_df, keys):
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    expected = input_df.select(
        "id",
        F.sum("value").over(window),
        F.max("value").over(window),
        F.min("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.last("value", ignorenulls=True).over(window),
        F.lag("id").over(window),
    )
    actual = result_df.select(
        "id",
        "total",
        "highest",
        "lowest",
        "known",
        F.col("before.id").alias("id_before"),
    )
    assert_rows_equal(actual, collect_rows(expected))


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_native_windows(rows, keys):
    assert_matches_native_windows(
        scan(rows, keys, ORDER, **make_window_measures()), rows, keys
    )


@pytest.mark.parametrize("sampled", ["id < 0", "id = 3", "key IS NULL AND id < 400"])
def test_results_do_not_depend_on_partitioner_sample(rows, sampled):
    partitioner = RangePartitioner(rows.filter(sampled), ["key"], ORDER)
    assert_matches_native_windows(
        partitioner.scan(rows, **make_window_measures()), rows, ["key"]
    )


def test_hot_key_is_split_even_with_identical_timestamps(rows):
    result_df = scan(rows, ["key"], ORDER, nth=running_sum(F.lit(1)))
    (partition_col,) = set(result_df.columns) - {*rows.columns, "nth"}
    (max_partition_size,) = (
        result_df.groupBy("key", partition_col).count().agg(F.max("count")).first()
    )
    assert max_partition_size < ROW_COUNT / 12
