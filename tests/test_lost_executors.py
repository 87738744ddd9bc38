"""Query results stay correct after an executor's shuffle output and cached blocks are lost."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tillbook.plans.catalog import get_named_queries, get_named_statements
from tillbook.sinks.table import StoredTable

# One query for each way of reusing intermediate results.
QUERIES_WITH_DATA_REUSE = [
    "balance_reconciliation",
    "merchant_identity_groups",
    "settlement_latency",
    "merge_payment_changes",
    "stream_merchant_net_flow",
]


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize("name", QUERIES_WITH_DATA_REUSE)
def test_recovers_from_executor_loss_before_each_write_and_final_read(
    spark, awkward_folder, monkeypatch, name
):
    original_write = StoredTable._write

    def write_after_executor_loss(table, df):
        simulate_executor_loss(spark)
        return original_write(table, df)

    monkeypatch.setattr(StoredTable, "_write", write_after_executor_loss)
    result = get_named_queries()[name](spark, awkward_folder)
    simulate_executor_loss(spark)
    assert_matches_sql(result, get_named_statements()[name], awkward_folder)
