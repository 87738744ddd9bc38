"""Default clock and output locations for the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillbook.clock import Clock
from tillbook.session import scratch_path
from tillbook.sinks.reports import Reports
from tillbook.sources.readers import StoredSource

# A fixed timestamp keeps queries over an archived extract reproducible. The CLI passes the current time
# instead.
PINNED_CLOCK = Clock(datetime(2024, 1, 30, 23, 45, 30, tzinfo=UTC))


def get_reports(spark: SparkSession, output: str | None) -> Reports:
    return Reports(spark, output or scratch_path(spark, "reports"))


def get_store(spark: SparkSession, output: str | None) -> StoredSource:
    return StoredSource(spark, output or scratch_path(spark, "store"))
