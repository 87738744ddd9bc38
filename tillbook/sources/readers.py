"""Input table sources: a directory of files, a relational database, or a stored copy of either."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import reduce
from operator import or_
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook.folders import HadoopDirectory
from tillbook.functions.times import local_day
from tillbook.operators.keyed import union_by_name
from tillbook.sinks.table import StoredTable
from tillbook.sources.csv_files import read_csv
from tillbook.sources.footers import ColumnarDirectory, with_utc_timestamps
from tillbook.sources.formats import read_options
from tillbook.sources.layouts import (
    validate_json_columns,
    validate_stream_columns,
    with_sentinel_defaults,
    with_column_aliases,
)
from tillbook.sources.schemas import (
    TIME_FILTER_COLUMNS,
    DATABASE_TABLES,
    LONG,
    SCHEMAS,
    conform_to_schema,
    find_source_fields,
)

FILE_FORMATS = ("parquet", "orc", "csv", "json")
SOURCE_KINDS = (*FILE_FORMATS, "jdbc", "stored")

# By default Spark ignores new files modified over a week before the latest one, which could skip restored files.
_STREAM_OPTIONS = {"maxBytesPerTrigger": str(16 * 2**30), "maxFileAge": "36500d"}


@runtime_checkable
class Source(Protocol):
    spark: SparkSession

    def table(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read a table with its declared schema. Rows whose timestamps all precede ``since`` may be omitted."""


@dataclass(frozen=True)
class FileSource:
    """A folder with one file, or one folder of files, per table, named like ``payments.parquet``.

    Every file must have all of its table's columns, under either of their names. ``options`` go to Spark's reader.
    Keep one instance for repeated reads: it checks each Parquet or ORC file only once.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    _folders: dict[str, ColumnarDirectory] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def table(self, name: str, since: datetime | None = None) -> DataFrame:
        path = self._path(name)
        file_format = self.file_format
        if file_format == "csv":
            return union_by_name(
                conform_to_schema(df, name)
                for df in read_csv(self.spark, path, self.options)
            )
        is_directory = HadoopDirectory(self.spark, self.folder).has_folder(
            f"{name}.{file_format}"
        )
        if is_directory and file_format != "json":
            directory = self._folders.setdefault(
                name,
                ColumnarDirectory(self.spark, path, name, file_format, self.options),
            )
            return conform_to_schema(directory.read(since), name)
        df = self._as_delivered(name)
        if (schema := with_utc_timestamps(df.schema, file_format)) != df.schema:
            df = self._as_delivered(name, schema)
        if is_directory:
            validate_json_columns(
                self._as_delivered(name, with_sentinel_defaults(schema)), name
            )
        return conform_to_schema(df, name)

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and newly added files with its declared schema.

        Each micro-batch reads whole files, oldest first, up to ``maxBytesPerTrigger`` (16 GiB by default). The
        directory may be empty initially, provided that its files will use the declared column names and types.
        """
        root = HadoopDirectory(self.spark, self.folder)
        relative_path = f"{name}.{self.file_format}"
        is_empty = root.has_folder(relative_path) and not root.names_in(relative_path)
        schema = SCHEMAS[name] if is_empty else self._as_delivered(name).schema
        if not root.has_folder(relative_path):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            relative_path = f"{{{relative_path}}}"
        reader = self.spark.readStream.format(self.file_format).options(
            **_STREAM_OPTIONS | self._options()
        )
        if self.file_format == "csv":
            # Spark already validates each file's header against the schema.
            return conform_to_schema(
                reader.load(f"{self.folder}/{relative_path}", schema=schema), name
            )
        stream_df = reader.load(
            f"{self.folder}/{relative_path}",
            schema=with_sentinel_defaults(with_column_aliases(schema, name)),
        )
        return conform_to_schema(validate_stream_columns(stream_df, name), name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def _as_delivered(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(
            self._path(name),
            self.file_format,
            schema,
            mergeSchema=True,
            **self._options(),
        )

    def _options(self) -> dict[str, str]:
        return {**read_options(self.file_format), **self.options}


@dataclass(frozen=True)
class JdbcSource:
    """The payment database, read in ``connections`` parallel partitions by ID range.

    Partition bounds come from the IDs in the requested period, so a refresh is spread across all connections. The first
    partition has no lower bound, so it also picks up the few old payments that settled recently.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC reader. Projections and filters are
    pushed down to the database. Every scan queries it again and an analysis may scan a table several times, so run
    analyses on a :class:`StoredSource` while the database is receiving writes.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    table_names: Mapping[str, str] = field(default_factory=DATABASE_TABLES.copy)

    def table(self, name: str, since: datetime | None = None) -> DataFrame:
        database_table = self.table_names.get(name, name)
        raw_df = self._load(dbtable=database_table)
        conformed_df = conform_to_schema(raw_df, name)
        id_column, *time_columns = (
            find_source_fields(raw_df.schema, name, declared_name)[0].name
            for declared_name in (
                SCHEMAS[name][0].name,
                *(TIME_FILTER_COLUMNS.get(name, ()) if since else ()),
            )
        )
        bounds_query = f"SELECT MIN({id_column}) AS lowest, MAX({id_column}) AS highest FROM {database_table}"
        if time_columns:
            bounds_query += f" WHERE {time_columns[0]} >= {_to_sql_literal(since)}"
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        if lower_bound != upper_bound:
            partition_options = {
                "partitionColumn": id_column,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
            conformed_df = conform_to_schema(
                self._load(
                    dbtable=database_table,
                    numPartitions=self.connections,
                    **partition_options,
                ),
                name,
            )
        if not time_columns:
            return conformed_df
        return conformed_df.filter(
            reduce(
                or_, (F.col(column) >= since for column in TIME_FILTER_COLUMNS[name])
            )
        )

    def newest_snapshots(
        self, until: datetime, accounts: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest bank snapshot per account as of ``until``, selected in SQL to avoid fetching history.

        With an index on account and timestamp, each of the given ``accounts`` needs one index lookup.
        """
        name = "bank_balances"
        database_table = self.table_names.get("bank_balances", "bank_balances")
        raw_df = self._load(dbtable=database_table)
        conform_to_schema(raw_df, name)
        columns = [
            find_source_fields(raw_df.schema, name, declared_name)[0].name
            for declared_name in SCHEMAS[name].names
        ]
        (snapshot_id, account, _, observed_at), select_clause = (
            columns,
            f"SELECT {', '.join(columns)}",
        )
        from_where_clause = (
            f"FROM {database_table} WHERE {observed_at} <= {_to_sql_literal(until)}"
        )
        order_by_clause = f"ORDER BY {observed_at} DESC, {snapshot_id} DESC"
        if accounts is None:
            row_number = (
                f"ROW_NUMBER() OVER (PARTITION BY {account} {order_by_clause}) AS place"
            )
            query = f"{select_clause} FROM ({select_clause}, {row_number} {from_where_clause} AND {account} IS NOT NULL) AS ranked WHERE place = 1"
        else:
            account_literals = list(map(_to_sql_literal, dict.fromkeys(accounts))) or [
                "NULL"
            ]
            subqueries = (
                f"({select_clause} {from_where_clause} AND {account} = {literal} {order_by_clause} LIMIT 1)"
                for literal in account_literals
            )
            query = " UNION ALL ".join(subqueries)
        return conform_to_schema(self._load(query=query), name)

    def _load(self, **options: object) -> DataFrame:
        # Without a fetch size, the PostgreSQL driver loads a task's entire partition at once.
        jdbc_options = {"url": self.url, "fetchsize": 10_000, **options, **self.options}
        return self.spark.read.load(format="jdbc", **jdbc_options)


class StoredSource:
    """A copy of the four database tables, written and kept up to date by the ingestion jobs.

    Payments are partitioned by the day of the later of their two timestamps. A refresh therefore reads only the last
    month's partitions, regardless of history size, and still finds an old payment that settled today. ``version`` is
    the version of the last merged change. Adjustments are also partitioned by day.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        schemas = SCHEMAS | {
            "payments": StructType([*SCHEMAS["payments"], StructField("version", LONG)])
        }
        table_options = {
            "payments": {"day": last_active_day(), "sorted_by": "payment_id"},
            "adjustments": {"day": local_day("created_at", "UTC")},
        }
        self.copies = {
            name: StoredTable(
                spark, f"{folder}/{name}", schemas[name], **table_options.get(name, {})
            )
            for name in DATABASE_TABLES
        }

    def table(self, name: str, since: datetime | None = None) -> DataFrame:
        stored_table = self.copies.get(name)
        if stored_table is None or not stored_table.exists():
            raise FileNotFoundError(f"{name} has not been copied to this source")
        days = (
            None
            if stored_table.day is None
            else stored_table.days(since.astimezone(UTC).date() if since else date.min)
        )
        return conform_to_schema(stored_table.read(days), name)


def last_active_day() -> Column:
    """Return the UTC date of a payment's ``created_at`` or ``finalized_at``, whichever is later."""
    return local_day(F.greatest("created_at", "finalized_at"), "UTC")


def open_source(
    spark: SparkSession, location: str, kind: str = "parquet", **options: str
) -> Source:
    """Create a source for ``location``, a JDBC URL or a directory. ``kind`` must be one of :data:`SOURCE_KINDS`."""
    if kind not in SOURCE_KINDS:
        raise ValueError(
            f"Unknown kind of source {kind!r}; choose from {', '.join(SOURCE_KINDS)}"
        )
    if kind == "jdbc":
        return JdbcSource(spark, location, options)
    if kind == "stored":
        return StoredSource(spark, location)
    return FileSource(spark, str(location), kind, options)


def as_source(spark: SparkSession, source: Source | str) -> Source:
    """Coerce ``source`` to a :class:`Source`, treating a path as a directory of Parquet tables."""
    return source if isinstance(source, Source) else open_source(spark, source)


def read_table(
    spark: SparkSession, source: Source | str, name: str, since: datetime | None = None
) -> DataFrame:
    return as_source(spark, source).table(name, since)


def read_tables(
    spark: SparkSession,
    source: Source | str,
    *names: str,
    since: datetime | None = None,
) -> list[DataFrame]:
    return [read_table(spark, source, name, since) for name in names]


def read_stream(spark: SparkSession, source: FileSource | str, name: str) -> DataFrame:
    source = as_source(spark, source)
    if not isinstance(source, FileSource):
        raise TypeError("Only a folder of files can be read as a stream")
    return source.stream(name)


def _to_sql_literal(value: str | datetime) -> str:
    text = (
        value.astimezone(UTC).isoformat(" ") if isinstance(value, datetime) else value
    )
    return "'" + text.replace("'", "''") + "'"
