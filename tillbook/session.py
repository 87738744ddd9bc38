"""Spark session helpers and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.folders import HadoopDirectory

_Result = TypeVar("_Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``.

    A session created elsewhere also works, since no result depends on the session time zone.
    """
    builder = SparkSession.builder.appName("tillbook").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Parquet stores min/max statistics for this type, which enables data skipping on timestamp filters.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Avoid two overheads on each per-minute refresh: capturing the Python call site of every expression, and
            # compiling generated code with a per-session class loader, which only a multi-tenant server needs.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It gets a temporary folder that lasts as long as the process.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or _get_temporary_folder(context.master)
        )
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Unlike :func:`checkpoint_dataframe`, this gives the optimiser accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_compact_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Materialise a full table copy as Parquet at a new ``path``, with delta encoding for IDs and timestamps."""
    with setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        rows.write.option("parquet.writer.version", "v2").parquet(
            path, compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser recognises as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context and unpersist on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` like :func:`materialise_parquet`, and delete the files when the context exits.

    Unlike caching, this truncates the lineage, so downstream steps do not carry the upstream query plan.
    """
    spark = rows.sparkSession
    name = f"spool-{uuid.uuid4().hex}"
    shared_dir = HadoopDirectory(spark, get_shared_folder(spark))
    try:
        rows.write.parquet(f"{shared_dir.path}/{name}")
        yield spark.read.schema(rows.schema).parquet(f"{shared_dir.path}/{name}")
    finally:
        shared_dir.remove(name)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value within the context and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, which apply to its scans regardless of when or where they execute."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to ``spark``."""
    return spark.range(0).select().unionByName(rows, allowMissingColumns=True)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent steps concurrently so small jobs use idle cores. All steps finish before any error is raised."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _get_temporary_folder(master: str) -> str:
    if master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillbook-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
