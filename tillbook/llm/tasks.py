"""Helpers for running Python functions on executors and materialising results so they survive executor loss."""

from __future__ import annotations

import gc
import io
import math
import time
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib.resources import files
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.folders import HadoopDirectory
from tillbook.llm.vocabularies import TokenizerFile
from tillbook.session import scratch_path, setting, get_shared_folder

Batches = Iterable[pa.RecordBatch]
_Item = TypeVar("_Item")

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Processing a batch in Python takes many times its size in memory, so the batch size bounds worker memory usage.
_BATCH_BYTES = 2 << 20
_BYTES_PER_ROW = 64
_MAX_BUFFERED_COUNTS = 1_000_000
_GC_THRESHOLD_SECONDS = 4

# Rows can be several megabytes, so the writer must check the row group size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def map_batches(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    tokenises: bool = False,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, regardless of the session's batch size.

    Each worker first frees memory left by earlier tasks, but keeps its word cache if ``tokenises`` is true.
    """

    def process_partition(batches: Batches) -> Batches:
        if not tokenises and TokenizerFile.load.cache_info().currsize:
            TokenizerFile.load.cache_clear()
            gc.collect()
        _release_unused_memory()
        yield from func(split_batches(batches, _BATCH_BYTES))
        _release_unused_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[list[str]], dict],
    schema: str,
    tokenises: bool = False,
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes from a list of texts. Null text is treated as empty."""
    passthrough_schema = rows.drop("text").schema

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            columns = {name: batch[name] for name in passthrough_schema.names}
            yield pa.record_batch(columns | func(get_texts(batch)))

    return map_batches(
        rows,
        process_batches,
        ", ".join(filter(None, [passthrough_schema.toDDL(), schema])),
        tokenises,
    )


def get_texts(batch: pa.RecordBatch) -> list[str]:
    return batch["text"].fill_null("").to_pylist()


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a new Parquet table in the shared folder and read it back."""
    path = scratch_path(rows.sparkSession, "corpus")
    append(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to a Parquet table and clean up the query's shuffle files."""
    spark = rows.sparkSession
    start_time = time.monotonic()
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(
            spark,
            _BATCH_BYTES_CONFIG_KEY,
            spark.conf.get(_BATCH_BYTES_CONFIG_KEY, str(2 * _BATCH_BYTES // 3)),
        ),
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path, mode="append")
    if time.monotonic() - start_time > _GC_THRESHOLD_SECONDS:
        # Executors retain a finished join's broadcast table until the driver JVM garbage-collects its plan.
        spark._jvm.System.gc()


def shard_count(spark: SparkSession, entries: int, per_shard: int) -> int:
    """Return a shard count large enough to respect ``per_shard`` and balance the session's shuffle partitions."""
    return max(
        math.ceil(entries / per_shard),
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def chunk_by_size(
    items: Iterable[_Item], size: Callable[[_Item], int], target_size: int
) -> Iterator[list[_Item]]:
    """Yield chunks of consecutive items, ending each as soon as its total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def aggregate_counts(
    counts: Iterable[tuple[object, np.ndarray, np.ndarray]], names: list[str]
) -> Batches:
    """Partially aggregate (group, 64-bit keys, counts) tuples into record batches, using a bounded buffer."""
    for chunk in chunk_by_size(
        counts, lambda entry: len(entry[1]), _MAX_BUFFERED_COUNTS
    ):
        for group, group_entries in groupby(
            sorted(chunk, key=itemgetter(0)), itemgetter(0)
        ):
            _, keys, key_counts = zip(*group_entries)
            keys, inverse = np.unique(
                np.concatenate(keys).view(np.int64), return_inverse=True
            )
            totals = np.bincount(inverse, np.concatenate(key_counts)).astype(np.int64)
            yield pa.record_batch([pa.repeat(group, len(keys)), keys, totals], names)


def split_batches(batches: Batches, most_bytes: int) -> Batches:
    """Split batches until each is at most ``most_bytes`` or contains a single row."""
    for batch in filter(len, batches):
        if batch.nbytes <= most_bytes or len(batch) == 1:
            yield batch
        else:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], most_bytes
            )


def collect_in_blocks(
    rows: DataFrame, key: str, size: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect rows for broadcasting in blocks of about ``block_bytes``, hash-partitioned by ``key``.

    ``size`` gives each row's size in bytes. Always yields at least one block, which may be empty.
    """
    (total_bytes,) = rows.agg(F.sum(size + _BYTES_PER_ROW)).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    if num_blocks == 1:
        yield rows.toArrow()
        return
    partitioned = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(num_blocks)))
    partitioned = stored(
        partitioned.repartition(num_blocks, "block").sortWithinPartitions("block")
    )
    for block in range(num_blocks):
        yield partitioned.filter(F.col("block") == block).drop("block").toArrow()


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors."""
    # Pickling the code with each task would also work, but a worker would then lose its word caches between tasks.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("tillbook", files("tillbook"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder, name = (
        HadoopDirectory(spark, get_shared_folder(spark)),
        f"tillbook-{uuid.uuid4().hex}.zip",
    )
    folder.create_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def _release_unused_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
