from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from tillbook.operators.keyed import join_salted


@pytest.fixture(scope="module")
def tables(spark):
    """Return a skewed DataFrame (1/3 hot key, 1/3 null keys) and a lookup table in a session that forces shuffle joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    return skewed_df, session.range(5000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(tables, how):
    skewed_df, lookup_df = tables
    assert_rows_equal(
        join_salted(skewed_df, lookup_df, ["key"], how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_rows_evenly_across_partitions(tables):
    joined_df = join_salted(*tables, ["key"], "left")
    partition_counts = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 1.3 * 9000 / 8
