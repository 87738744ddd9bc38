"""Helpers for starting streaming queries that write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import cached, rebind_to_session
from tillbook.sinks.reports import Reports
from tillbook.sinks.table import StoredTable

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, str | bool]
EVERY_MINUTE: Trigger = MappingProxyType({"processingTime": "60 seconds"})
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that keeps it up to date."""

    table: StoredTable
    query: StreamingQuery

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    name: str,
    updates: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    reports: Reports,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its ID.

    An uncommitted batch is replayed after a restart.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The streaming session disables adaptive query execution, which the writes need to split skewed joins and
        # large day partitions. Rebinding the batch to the main session also drops its sort order, which Spark
        # declares on columns that no longer exist and which would otherwise prevent caching.
        with cached(rebind_to_session(reports.spark, batch)) as cached_batch:
            write_batch(cached_batch, batch_id)

    writer = updates.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{reports.folder}/streams/{name}/checkpoint"
    ).start()


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits an empty micro-batch on every trigger, so a query runs even when its source is idle."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    return rate_stream.filter(F.col("value") < 0).select()


def repeat(
    name: str,
    job: Callable[[], object],
    reports: Reports,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Run a batch job on every trigger until it raises. Use this to poll a source that has no change feed."""
    return start(
        f"repeat_{name}",
        create_heartbeat_stream(reports.spark),
        lambda *_: job(),
        reports,
        trigger,
    )
