"""Schema validation and file pruning for Parquet and ORC directories, using cached file footers.

Spark reads a directory with a single schema and fills missing columns with nulls, so a sum would silently omit a file
that lacks the column. Footers give each file's schema without scanning any rows. They also give its maximum timestamp,
so reads of recent data can skip old files, even those with NTZ timestamps that the Parquet reader cannot prune on.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import batched
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillbook.functions.times import to_micros
from tillbook.session import empty_dataframe, run_concurrently
from tillbook.sources.listing import FileInfo, list_files
from tillbook.sources.schemas import (
    TIME_FILTER_COLUMNS,
    TIMESTAMP,
    SCHEMAS,
    MissingColumnError,
    column_names,
    find_source_fields,
)

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_TASK = 64
_MICROS_PER_UNIT = {"milliseconds": 1000, "microseconds": 1}
_EARLIEST, _UNKNOWN = -(2**63), 2**63 - 1


class _FooterSummary(NamedTuple):
    layout: StructType
    latest: int


class ColumnarDirectory:
    """Reader for one table's directory. Footers are cached per instance, so later reads inspect only new files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        file_format: str,
        options: Mapping[str, str],
    ) -> None:
        self._spark = spark
        self._path = path
        self._table = table
        self._format = file_format
        self._options = options
        self._footers: dict[FileInfo, _FooterSummary] = {}
        self._lock = Lock()

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the table with its source column names, skipping files whose timestamps all precede ``since``.

        Raises :class:`MissingColumnError` if any file lacks a declared column.
        """
        with self._lock:
            files = list_files(self._spark, self._path, self._options)
            cached_footers = self._footers | self._inspect(
                [file for file in files if file not in self._footers]
            )
            self._footers = footers = {file: cached_footers[file] for file in files}
        if not footers:
            return self._reader().load(self._path)

        sample_paths = {footer.layout: file.pattern for file, footer in footers.items()}
        schema = next(iter(sample_paths))
        if len(sample_paths) > 1:
            schema = (
                self._reader()
                .load(list(sample_paths.values()), mergeSchema=True)
                .schema
            )
        schema = with_utc_timestamps(schema, self._format)
        selected_paths = [
            file.pattern
            for file, footer in footers.items()
            if since is None or footer.latest >= to_micros(since)
        ]
        if not selected_paths:
            return empty_dataframe(self._spark, schema)
        return self._reader().load(
            self._path if len(selected_paths) == len(footers) else selected_paths,
            schema=schema,
        )

    def _reader(self) -> DataFrameReader:
        return (
            self._spark.read.format(self._format)
            .option("basePath", self._path)
            .options(**self._options)
        )

    def _inspect(self, files: list[FileInfo]) -> dict[FileInfo, _FooterSummary]:
        """Group files by Arrow schema, then infer and validate the Spark schema of one file per group."""
        summaries = self._summaries([file.uri for file in files])
        sample_files = {summaries[file.uri][0]: file for file in files}
        schemas = {}
        for schema_keys in batched(sample_files, _FILES_PER_TASK):
            tasks = [
                partial(self._checked_layout, sample_files[schema_key])
                for schema_key in schema_keys
            ]
            schemas.update(zip(schema_keys, run_concurrently(self._spark, tasks)))
        return {
            file: _FooterSummary(
                schemas[summaries[file.uri][0]], summaries[file.uri][1]
            )
            for file in files
        }

    def _summaries(self, uris: list[str]) -> dict[str, tuple[str, int]]:
        time_columns = [
            name
            for column in TIME_FILTER_COLUMNS.get(self._table, ())
            for name in column_names(self._table, column)
        ]
        summarise = partial(
            _summarise_footers, file_format=self._format, times=time_columns
        )
        uri_table = pa.table({"uri": pa.array(uris, pa.string())})
        if len(uris) <= _FILES_PER_TASK:
            summary_batches = summarise(uri_table.to_batches())
        else:
            uris_df = self._spark.createDataFrame(uri_table).repartition(
                len(uris) // _FILES_PER_TASK + 1
            )
            summary_batches = (
                uris_df.mapInArrow(summarise, "uri string, kind string, latest long")
                .toArrow()
                .to_batches()
            )
        return {
            row["uri"]: (row["kind"], row["latest"])
            for batch in summary_batches
            for row in batch.to_pylist()
        }

    def _checked_layout(self, file: FileInfo) -> StructType:
        schema = self._reader().load(file.pattern).schema
        for name in SCHEMAS[self._table].names:
            if not find_source_fields(schema, self._table, name):
                raise MissingColumnError(
                    f"{self._table} has no column {name} in {file.path}"
                )
        return schema


def with_utc_timestamps(schema: StructType, file_format: str) -> StructType:
    """Return a schema that reads Parquet NTZ timestamps as UTC timestamps.

    Both types have the same physical representation, so no cast is needed after the scan and filters are pushed down.
    """
    ntz_type = TimestampNTZType() if file_format == "parquet" else None
    return StructType(
        [
            StructField(field.name, TIMESTAMP) if field.dataType == ntz_type else field
            for field in schema
        ]
    )


def _summarise_footers(
    batches: Iterable[pa.RecordBatch], file_format: str, times: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        schema_keys, max_timestamps = zip(
            *(_summary(uri, file_format, times) for uri in batch["uri"].to_pylist())
        )
        yield pa.record_batch(
            {"uri": batch["uri"], "kind": schema_keys, "latest": max_timestamps}
        )


def _summary(uri: str, file_format: str, times: Sequence[str]) -> tuple[str, int]:
    """Return a file's schema key and maximum timestamp. If Arrow cannot open the file, its URI is used as the key."""
    try:
        file_system, path = FileSystem.from_uri(uri)
        arrow_format = (
            ds.ParquetFileFormat() if file_format == "parquet" else ds.OrcFileFormat()
        )
        fragment = arrow_format.make_fragment(path, file_system)
        schema_key = ", ".join(
            f"{field.name} {field.type}" for field in fragment.physical_schema
        )
    except (pa.ArrowException, OSError, ValueError):
        return uri, _UNKNOWN
    return schema_key, (
        _get_max_timestamp(fragment, times) if file_format == "parquet" else _UNKNOWN
    )


def _get_max_timestamp(file: ds.ParquetFileFragment, times: Sequence[str]) -> int:
    footer, max_values = file.metadata, []
    for column_index in range(footer.num_columns):
        column = footer.schema.column(column_index)
        if column.path.lower() not in times:
            continue
        scale = _MICROS_PER_UNIT.get(
            json.loads(column.logical_type.to_json()).get("timeUnit")
        )
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            stats = row_group.column(column_index).statistics
            if stats is not None and stats.null_count == row_group.num_rows:
                max_values.append(_EARLIEST)
            else:
                max_values.append(
                    stats.max_raw * scale
                    if scale and stats and stats.has_min_max
                    else _UNKNOWN
                )
    return max(max_values, default=_UNKNOWN)
