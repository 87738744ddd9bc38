"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a failed job leaves no report, and
a job cannot read the table it overwrites. Instead, each write goes to a new directory and is committed by a version
manifest listing the directories and individual files that make up the table::

    <path>/data/<write id>/[part=2024-01-30/]part-*.parquet
    <path>/versions/0000/000/007.json
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Set
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.folders import HadoopDirectory
from tillbook.functions.times import clamp_to_python_date_range
from tillbook.session import rebind_to_session, empty_dataframe, clone_session
from tillbook.sources.formats import read_options, write_options

# Default retention period for superseded versions, so that in-flight reads can finish.
RETENTION = timedelta(hours=6)
# Sentinel partition for rows with a null day.
UNDATED = date.min
# Keep Parquet pages small, since key lookups in sorted files read whole pages.
ROWS_PER_PAGE = 2000

_UNPARTITIONED = "all"
# Compact a day partition once its files span more writes than this, to avoid accumulating small files.
_MAX_WRITES_PER_DAY = 32
_ROW_GROUP_BYTES = str(32 << 20)
_SORTED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": _ROW_GROUP_BYTES,
    "parquet.page.row.count.limit": str(ROWS_PER_PAGE),
}


@dataclass(frozen=True)
class _TableVersion:
    """The manifest of one table version.

    ``folders`` maps each partition to its directory, and ``files`` to any individual files retained from earlier
    writes. ``dropped`` lists the earlier files that were not retained.
    """

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    labels: dict[str, str | int] = field(default_factory=dict)
    files: dict[str, list[str]] = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)
    published_at: float = field(default_factory=lambda: time.time())

    @property
    def parts(self) -> list[str]:
        return sorted(self.folders.keys() | self.files.keys())

    def paths(self, partitions: Iterable[str]) -> list[str]:
        return [
            path
            for part in sorted(partitions)
            for path in (*self.files.get(part, ()), self.folders.get(part))
            if path
        ]

    def next(
        self,
        removed_partitions: set[str],
        folders: dict[str, str],
        labels: dict[str, str | int],
    ) -> _TableVersion:
        retained_partitions = set(self.parts) - removed_partitions - folders.keys()
        folders = {
            part: folder
            for part, folder in self.folders.items()
            if part in retained_partitions
        } | folders
        files = {
            part: files
            for part, files in self.files.items()
            if part in retained_partitions
        }
        return _TableVersion(self.number + 1, folders, self.labels | labels, files)


class StoredTable:
    """A versioned table with a declared schema, supporting one writer at a time and concurrent readers.

    ``day`` is the date expression to partition by, which allows reading and overwriting individual days. Without it,
    the table can use named partitions instead. Labels are small metadata values, such as a refresh time or batch ID,
    committed atomically with the data. They persist until they are set again or the whole table is replaced. For a
    table used in key lookups, set ``sorted_by`` to the lookup key.

    An instance cleans up only the versions it wrote itself, once they have been superseded for ``retention``. For
    versions written by earlier runs, see :func:`find_expired_paths`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        day: Column | None = None,
        sorted_by: str | None = None,
        file_format: str = "parquet",
        retention: timedelta = RETENTION,
    ) -> None:
        self.spark = spark
        self.schema = schema.toNullable()
        self.day = None if day is None else clamp_to_python_date_range(day)
        self.file_format = file_format
        self._sorted_by = sorted_by
        self._retention = retention
        self._root = HadoopDirectory(spark, path)
        self._own_versions: list[_TableVersion] = []
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        return self._current().number > 0

    def label(self, name: str) -> str | int | None:
        return self._current().labels.get(name)

    def parts(self) -> list[str]:
        return self._current().parts

    def days(self, since: date = date.min) -> list[date]:
        """Return the days on or after ``since`` that contain rows."""
        return [day for day in map(date.fromisoformat, self.parts()) if day >= since]

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the day partitions that ``df`` would be written to."""
        return [day for (day,) in df.select(self.day).distinct().collect()]

    def folders(self, days: Iterable[date | str] | None = None) -> list[str]:
        """Return the current version's directory and file paths, for readers outside Spark."""
        current = self._current()
        return [
            f"{self._root.path}/{path}"
            for path in current.paths(
                current.parts if days is None else _to_partition_names(days)
            )
        ]

    def read(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read the current version, optionally only the given days or named partitions. An unwritten table is empty."""
        paths = self.folders(days)
        return self._load(paths) if paths else empty_dataframe(self.spark, self.schema)

    def files(self) -> set[str]:
        """Return the current data files of a table partitioned by day, as the relative paths used by :meth:`located`."""
        current = self._current()
        return {
            file for part in current.parts for file in self._files_of(current, part)
        }

    def located(self, excluded_files: Set[str] = frozenset()) -> DataFrame:
        """Read a table partitioned by day, adding ``file`` and ``file_size`` metadata columns.

        Files in ``excluded_files`` are not opened.
        """
        paths = (
            [
                f"{self._root.path}/{file}"
                for file in sorted(self.files() - excluded_files)
            ]
            if excluded_files
            else self.folders()
        )
        df = self._load(paths) if paths else empty_dataframe(self.spark, self.schema)
        file_path = F.substring_index("_metadata.file_path", "/", -4)
        file_size = F.col("_metadata.file_size")
        if not paths:
            file_path = F.lit(None).cast("string")
            file_size = F.lit(None).cast("long")
        return df.withColumns({"file": file_path, "file_size": file_size})

    def replace(
        self, df: DataFrame, *, keep_if_empty: bool = False, **labels: str | int
    ) -> bool:
        """Overwrite the table and return whether it was replaced. Row order is preserved unless partitioned by day."""
        write_dir = self._write(df)
        if keep_if_empty and self._load([f"{self._root.path}/{write_dir}"]).isEmpty():
            self._root.remove(write_dir)
            return False
        self._publish(
            _TableVersion(self._current().number + 1, self._adopt(write_dir), labels)
        )
        return True

    def replace_days(
        self, df: DataFrame, days: Iterable[date] = (), **labels: str | int
    ) -> bool:
        """Overwrite the day partitions in ``df``, drop any other ``days``, and return whether a version was committed."""
        current = self._current()
        write_dir = self._write(df)
        partition_dirs = self._adopt(write_dir)
        cleared_partitions = _to_partition_names(days)
        if not partition_dirs and not cleared_partitions:
            return False
        self._publish(current.next(cleared_partitions, partition_dirs, labels))
        return True

    def rewrite_files(
        self,
        files: Iterable[str],
        days: Iterable[date],
        transform: Callable[[DataFrame], DataFrame],
        files_to_filter: Iterable[str] = (),
        thin: Callable[[DataFrame], DataFrame] = lambda df: df,
        **labels: str | int,
    ) -> None:
        """Rewrite ``files`` (paths from :meth:`located`) with ``transform``, retaining their partitions' other files.

        ``days`` must include every partition that receives new rows. ``files_to_filter`` are passed to ``thin``
        instead, which must only remove rows. The remaining rows are copied without a shuffle.
        """
        files_to_filter = set(files_to_filter)
        current, dropped_files, retained_files = (
            self._current(),
            set(files) | files_to_filter,
            {},
        )
        for part in _to_partition_names(days) | set(
            map(_get_file_partition, dropped_files)
        ):
            other_files = set(self._files_of(current, part)) - dropped_files
            if len(set(map(_get_write_dir, other_files))) >= _MAX_WRITES_PER_DAY:
                dropped_files |= other_files
            retained_files[part] = sorted(other_files - dropped_files)
        paths = [
            f"{self._root.path}/{file}" for file in dropped_files - files_to_filter
        ]
        transformed_df = transform(
            self._load(paths) if paths else empty_dataframe(self.spark, self.schema)
        )
        copied_dfs = (
            [thin(self._load_for_copy(files_to_filter))] if files_to_filter else []
        )
        partition_dirs = self._adopt(self._write(transformed_df, *copied_dfs))
        version = current.next(set(retained_files), partition_dirs, labels)
        version.files.update(
            (part, files) for part, files in retained_files.items() if files
        )
        version.dropped.extend(sorted(dropped_files))
        self._publish(version)

    def split_files(
        self,
        files: Iterable[str],
        thin: Callable[[DataFrame], DataFrame],
        take: Callable[[DataFrame], DataFrame],
    ) -> set[str]:
        """Split ``files`` (paths from :meth:`located`) into filtered copies and extracted rows, and return the copies.

        ``take`` must select exactly the rows that ``thin`` filters out. Only those rows are shuffled.
        """
        current = self._current()
        dropped_files = set(files)
        df = self._load_for_copy(dropped_files)
        filtered_dirs = self._adopt(
            self._write(empty_dataframe(self.spark, self.schema), thin(df))
        )
        copied_files = {
            part: self._files_in(folder) for part, folder in filtered_dirs.items()
        }
        partitions = set(map(_get_file_partition, dropped_files))
        version = current.next(partitions, self._adopt(self._write(take(df))), {})
        for part in partitions:
            if retained_files := sorted(
                {*self._files_of(current, part), *copied_files.get(part, ())}
                - dropped_files
            ):
                version.files[part] = retained_files
        version.dropped.extend(sorted(dropped_files))
        self._publish(version)
        return {
            file
            for partition_files in copied_files.values()
            for file in partition_files
        }

    def add_part(
        self,
        name: str,
        df: DataFrame,
        instead_of: Iterable[str] = (),
        **labels: str | int,
    ) -> None:
        """Atomically add a named partition and drop those in ``instead_of``, preserving any added concurrently."""
        (folder,) = self._adopt(self._write(df)).values()
        while True:
            with suppress(FileExistsError):
                return self._publish(
                    self._current().next(
                        _to_partition_names(instead_of), {name: folder}, labels
                    )
                )

    def _files_of(self, version: _TableVersion, part: str) -> list[str]:
        folder = version.folders.get(part)
        return [
            *version.files.get(part, ()),
            *(self._files_in(folder) if folder else ()),
        ]

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._root.names_in(folder)
            if name.startswith("part-")
        ]

    def _current(self) -> _TableVersion:
        return next(_iter_versions_newest_first(self._root), _TableVersion())

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths, self.file_format, self.schema, **read_options(self.file_format)
        )

    def _load_for_copy(self, files: Iterable[str]) -> DataFrame:
        """Read the files with input partitions small enough to sort in memory."""
        reader = clone_session(
            self.spark, {"spark.sql.files.maxPartitionBytes": _ROW_GROUP_BYTES}
        ).read
        paths = [f"{self._root.path}/{file}" for file in files]
        df = reader.load(
            paths, self.file_format, self.schema, **read_options(self.file_format)
        )
        return rebind_to_session(self.spark, df)

    def _write(self, df: DataFrame, *copied_dfs: DataFrame) -> str:
        """Write the data to a new, uncommitted directory and return its relative path.

        ``copied_dfs`` are read from files already partitioned by day, so they need no repartitioning.
        """
        df = df.to(self.schema)
        write_dir = f"data/{int(time.time())}-{uuid.uuid4().hex}"
        sort_keys = [self._sorted_by] if self._sorted_by else []
        options = write_options(self.file_format)
        if self.day is None:
            writer = df.orderBy(sort_keys).write if sort_keys else df.write
        else:
            partition_col = self.day.cast("string")
            # Rebalancing writes a small partition as one file and splits a large one across tasks according to size.
            output_df = df.withColumn("part", partition_col).hint("rebalance", "part")
            for copied_df in copied_dfs:
                output_df = output_df.unionByName(
                    copied_df.to(self.schema).withColumn("part", partition_col)
                )
            writer = output_df.sortWithinPartitions(
                "part", *sort_keys
            ).write.partitionBy("part")
        writer.save(
            f"{self._root.path}/{write_dir}",
            self.file_format,
            **options | (_SORTED_WRITE_OPTIONS if sort_keys else {}),
        )
        return write_dir

    def _adopt(self, write_dir: str) -> dict[str, str]:
        """Track a completed write's directories for cleanup and return them keyed by partition."""
        partition_dirs = {_UNPARTITIONED: write_dir}
        if self.day is not None:
            names = [
                name
                for name in self._root.names_in(write_dir)
                if name.startswith("part=")
            ]
            partition_dirs = {
                name.removeprefix("part="): f"{write_dir}/{name}" for name in names
            }
        if not partition_dirs:
            self._root.remove(write_dir)
        self._own_folders.update(partition_dirs.values())
        return partition_dirs

    def _publish(self, version: _TableVersion) -> None:
        self._root.create_text(
            _get_version_path(version.number),
            json.dumps(asdict(version), indent=1, sort_keys=True),
        )
        self._own_versions.append(version)
        while len(self._own_versions) > 1 and _is_older_than(
            self._own_versions[1].published_at, self._retention
        ):
            self._retire(self._own_versions.pop(0))

    def _retire(self, version: _TableVersion) -> None:
        referenced_paths = _get_referenced_paths(self._own_versions)
        own_files = {
            file
            for file in self._own_versions[0].dropped
            if file.rpartition("/")[0] in self._own_folders
        }
        for name in (
            _get_version_path(version.number),
            *_find_unreferenced_paths(self._own_folders | own_files, referenced_paths),
        ):
            self._root.remove(name)
        self._own_folders &= {
            prefix for path in referenced_paths for prefix in _get_path_prefixes(path)
        }


def find_expired_paths(
    spark: SparkSession, table_path: str, retention: timedelta = RETENTION
) -> list[str]:
    """Return paths that are safe to delete: versions superseded, and writes orphaned, more than ``retention`` ago."""
    root = HadoopDirectory(spark, table_path)
    versions = list(_iter_versions_newest_first(root))
    retained_count = 1 + sum(
        not _is_older_than(version.published_at, retention) for version in versions
    )
    retained = versions[:retained_count]
    expired = versions[retained_count:]
    committed_dirs = set(map(_get_write_dir, _get_referenced_paths(versions)))
    old_dirs = {
        f"data/{name}"
        for name in root.names_in("data")
        if _is_older_than(int(name.partition("-")[0]), retention)
    }
    dropped_files = {
        file
        for version in retained[-1:] + expired
        for file in version.dropped
        if expired and root.has(file)
    }
    paths = [_get_version_path(version.number) for version in reversed(expired)]
    paths += _find_unreferenced_paths(
        _get_referenced_paths(expired) | dropped_files | (old_dirs - committed_dirs),
        _get_referenced_paths(retained),
    )
    return [f"{root.path}/{path}" for path in paths]


def _is_older_than(epoch_seconds: float, age: timedelta) -> bool:
    return time.time() - epoch_seconds >= age.total_seconds()


def _get_version_path(number: int) -> str:
    """Return a version's manifest path. Sharding at 1,000 per directory means three small listings find the latest."""
    return f"versions/{number // 10**6:04d}/{number // 1000 % 1000:03d}/{number % 1000:03d}.json"


def _iter_versions_newest_first(
    root: HadoopDirectory, folder: str = "versions"
) -> Iterator[_TableVersion]:
    for name in sorted(root.names_in(folder), reverse=True):
        if name.endswith(".json"):
            yield _TableVersion(**json.loads(root.read_text(f"{folder}/{name}")))
        elif name.isdigit():
            yield from _iter_versions_newest_first(root, f"{folder}/{name}")


def _get_write_dir(path: str) -> str:
    return _get_path_prefixes(path)[0]


def _get_file_partition(file: str) -> str:
    return file.split("/")[2].removeprefix("part=")


def _get_path_prefixes(path: str) -> list[str]:
    """Return each prefix of ``path``, from its write directory down to the path itself."""
    segments = path.split("/")
    return ["/".join(segments[:depth]) for depth in range(2, len(segments) + 1)]


def _get_referenced_paths(versions: Iterable[_TableVersion]) -> set[str]:
    return {path for version in versions for path in version.paths(version.parts)}


def _find_unreferenced_paths(paths: set[str], referenced_paths: set[str]) -> list[str]:
    """Return the paths containing no referenced data, collapsed to their topmost unreferenced directory."""
    live_prefixes = {
        prefix for path in referenced_paths for prefix in _get_path_prefixes(path)
    }
    return sorted(
        {
            next(
                prefix
                for prefix in _get_path_prefixes(path)
                if prefix not in live_prefixes
            )
            for path in paths - live_prefixes
        }
    )


def _to_partition_names(days: Iterable[date | str]) -> set[str]:
    return set(map(str, days))
