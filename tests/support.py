"""Test helpers for building small input tables and comparing results with reference SQL."""

from __future__ import annotations

import itertools
import math
import os
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.folders import HadoopDirectory
from tillbook.sources.schemas import SCHEMAS


def sample_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an input table from tuples or dicts. Decimals and UTC timestamps may be strings; missing fields are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def coerce_value(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            utc(value)
            if isinstance(value, str) and pa.types.is_timestamp(data_type)
            else value
        )

    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist(
        [
            {f.name: coerce_value(row.get(f.name), f.type) for f in schema}
            for row in records
        ],
        schema,
    )


def append_data_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[Sequence | Mapping]
) -> None:
    """Write rows to a new Parquet file in the table's directory, simulating an upstream feed."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet")


@contextmanager
def stop_at_publication(number: int) -> Iterator[None]:
    """Inject and expect a failure at commit ``number`` (1-based), after its files are written but before they are visible."""
    original_create_text = HadoopDirectory.create_text
    commit_counter = itertools.count(1)

    def create_text_or_fail(directory: HadoopDirectory, name: str, text: str) -> None:
        if next(commit_counter) >= number:
            raise InterruptedError("stopped by the test")
        original_create_text(directory, name, text)

    with mock.patch.object(
        HadoopDirectory, "create_text", create_text_or_fail
    ), pytest.raises(Exception, match="stopped by the test"):
        yield


@contextmanager
def cancelled_after(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Fail the block by cancelling any Spark jobs still running after ``seconds``."""
    timer = threading.Timer(seconds, spark.sparkContext.cancelAllJobs)
    timer.start()
    try:
        yield
    finally:
        timer.cancel()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files that an action leaves on disk in a local session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], *, ordered: bool = False
) -> None:
    """Assert that rows match, comparing doubles with a rounding tolerance and all other values exactly."""
    actual_rows = collect_rows(actual)
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement: str, data_dir: Path | str
) -> None:
    """Assert that column names, types and rows match the SQL result, including row order if it ends with ORDER BY."""
    actual_table = _as_arrow(actual)
    expected = run_sql(statement, data_dir)
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows_equal(
        actual_table,
        collect_rows(expected),
        ordered=bool(re.search(r"^ORDER BY", statement, re.MULTILINE)),
    )


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
