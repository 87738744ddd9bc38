"""Parallel reader for large CSV files with multiline values.

Spark reads such a file in a single task, because a task that starts mid-file cannot distinguish a quoted newline from
a record delimiter. Here a first pass finds each file's header and whether each byte-range split starts inside quotes.
Files with one record per line then use Spark's native splittable reader. For the others, each task joins its own
lines into records, and a third pass is needed only if a record spans a split boundary.
"""

from __future__ import annotations

import logging
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.session import rebind_to_session, clone_session
from tillbook.sources.formats import read_options
from tillbook.sources.listing import FileInfo, list_files

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parser state after a line: at a record boundary, inside a quoted field, or past ambiguous quoting.
_IDENTITY_TRANSITION = [_CLOSED, _OPEN, _IRREGULAR] = [0, 1, 2]
_CHUNK_SCHEMA = (
    "file long, start long, text string, is_continued boolean, is_open boolean"
)
# Encodings in which a line feed is a single byte that never occurs inside another character.
_SPLITTABLE_ENCODINGS = ("utf-8", "us-ascii", "iso-8859-1")

_log = logging.getLogger(__name__)


def read_csv(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> list[DataFrame]:
    """Read CSV files as string columns, returning one DataFrame per header and read strategy.

    A large file falls back to a single task, with a warning, only if its encoding, compression or quoting prevents
    splitting.
    """
    return _CsvFiles(spark, path, options).frames()


class _CsvFiles:
    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._files = list_files(spark, path, options)
        self._settings = {
            key.lower(): value
            for key, value in (read_options("csv") | dict(options)).items()
        }
        self._encoding = self._settings.get(
            "encoding", self._settings.get("charset", "utf-8")
        ).lower()
        self._line_end = self._settings.get("linesep", "\n")
        self._starts_open: dict[str, dict[tuple[int, int], bool]] = {}

        # Use Spark's split size formula, pinned here so that every pass splits a file at the same offsets.
        conf = spark._jconf
        bytes_per_core = (
            sum(file.size for file in self._files)
            // spark.sparkContext.defaultParallelism
        )
        self._range_bytes = min(
            conf.filesMaxPartitionBytes(),
            max(conf.filesOpenCostInBytes(), bytes_per_core),
        )

    def frames(self) -> list[DataFrame]:
        is_single_small_file = len(self._files) < 2 and all(
            file.size <= self._range_bytes for file in self._files
        )
        if is_single_small_file or self._encoding not in _SPLITTABLE_ENCODINGS:
            return [self._by_file(self._files)]
        splits_by_file = self._survey()
        groups = defaultdict(list)
        for file in self._files:
            if splits := splits_by_file[file.uri]:
                groups[splits[0].header, self._way_to_read(file, splits)].append(file)
        return [read(files) for (_, read), files in groups.items()] or [
            self._by_file(self._files)
        ]

    def _survey(self) -> dict[str, list[Row]]:
        """Collect each file's splits in order, with their ``end`` states. The driver holds a split list anyway."""
        lines_df = self._lines(self._files).withColumn(
            "place", F.monotonically_increasing_id()
        )
        transition = F.when(
            F.col("after") != F.lit(_IDENTITY_TRANSITION), F.struct("place", "after")
        )
        splits_df = lines_df.groupBy("uri", "file", "start").agg(
            F.sort_array(F.collect_list(transition))["after"].alias("turns"),
            F.min_by(
                F.when(F.col("start") == 0, F.struct("text", "after")), "place"
            ).alias("first"),
            F.bool_or(
                (F.col("after")[_CLOSED] != _CLOSED)
                | _strip_carriage_return().contains("\r")
            ).alias("has_breaks"),
        )
        end_states = [
            F.aggregate(
                "turns", F.lit(state), lambda state, next_states: next_states[state]
            )
            for state in (_CLOSED, _OPEN)
        ]
        is_header = (F.col("first.after")[_CLOSED] == _CLOSED) & self._is_record(
            F.col("first.text")
        )
        summary_columns = [
            F.when(is_header, F.col("first.text")).alias("header"),
            F.array(*end_states).alias("end"),
            "has_breaks",
        ]
        splits_by_file = defaultdict(list)
        for split in sorted(
            splits_df.select("uri", "file", "start", *summary_columns).collect()
        ):
            splits_by_file[split.uri].append(split)
        return splits_by_file

    def _way_to_read(
        self, file: FileInfo, splits: list[Row]
    ) -> Callable[[list[FileInfo]], DataFrame]:
        if len(splits) == 1:
            return self._by_file
        if (
            not any(split.has_breaks for split in splits)
            or self._settings["multiline"].lower() != "true"
        ):
            return self._by_line
        state, self._starts_open[file.uri] = _CLOSED, {}
        for split in splits:
            self._starts_open[file.uri][split.file, split.start] = state == _OPEN
            state = [*split.end, _IRREGULAR][state]
        drops_malformed = self._settings["mode"].upper() == "DROPMALFORMED"
        return (
            self._by_record
            if state == _CLOSED and splits[0].header and not drops_malformed
            else self._by_file
        )

    def _by_file(self, files: list[FileInfo]) -> DataFrame:
        if large_files := [
            file.path for file in files if file.size > 2 * self._range_bytes
        ]:
            _log.warning(
                "%d CSV files cannot be split and take one task each, such as %s",
                len(large_files),
                large_files[0],
            )
        return self._spark.read.options(**self._settings).csv(
            [file.pattern for file in files] or self._path
        )

    def _by_line(self, files: list[FileInfo]) -> DataFrame:
        return self._spark.read.options(**self._settings).csv(
            [file.pattern for file in files], multiLine=False
        )

    def _by_record(self, files: list[FileInfo]) -> DataFrame:
        is_fragment = F.col("is_continued") | F.col("is_open")
        records_df = self._pieces(files).filter(~is_fragment).select("text")
        if fragmented_files := [
            file for file in files if any(self._starts_open[file.uri].values())
        ]:
            record_number = F.count_if(~F.col("is_continued")).over(
                Window.partitionBy("file").orderBy("start", "is_open")
            )
            fragments = F.sort_array(F.collect_list(F.struct("start", "text")))["text"]
            grouped_fragments = (
                self._pieces(fragmented_files)
                .filter(is_fragment)
                .withColumn("number", record_number)
                .groupBy("file", "number")
            )
            records_df = records_df.union(
                grouped_fragments.agg(
                    F.array_join(fragments, self._line_end).alias("text")
                ).select("text")
            )
        # The inline generator stops the optimiser from re-parsing a record for every column that a filter references.
        fields = F.inline(
            F.array(
                F.from_csv(
                    _strip_carriage_return(),
                    self._by_line(files[:1]).schema.toDDL(),
                    self._settings,
                )
            )
        )
        return rebind_to_session(
            self._spark,
            records_df.filter(self._is_record(F.col("text"))).select(fields),
        )

    def _pieces(self, files: list[FileInfo]) -> DataFrame:
        starts_open = {
            split_key: is_open
            for file in files
            for split_key, is_open in self._starts_open[file.uri].items()
        }
        join_records = partial(
            _join_multiline_records, starts_open=starts_open, line_end=self._line_end
        )
        return self._lines(files).drop("uri").mapInArrow(join_records, _CHUNK_SCHEMA)

    def _lines(self, files: list[FileInfo]) -> DataFrame:
        """Read each line with its split and ``after``, an array of next parser states indexed by previous state."""
        split_conf = {
            "spark.sql.files.maxPartitionBytes": str(self._range_bytes),
            "spark.sql.files.minPartitionNum": "1",
        }
        lines_df = clone_session(self._spark, split_conf).read.text(
            [file.pattern for file in files], lineSep=self._line_end
        )
        text = F.make_valid_utf8("value")
        quote = F.lit(self._settings["quote"] or "\0")
        if self._encoding == "iso-8859-1":
            text = F.decode(F.col("value").cast("binary"), self._encoding)
        lines_df = lines_df.select(
            F.col("_metadata.file_path").alias("uri"),
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            text.alias("text"),
        )
        next_states = [
            self._state_after(_strip_carriage_return()),
            self._state_after(F.concat(quote, _strip_carriage_return())),
            F.lit(_IRREGULAR),
        ]
        preserves_state = ~(
            F.col("text").contains(quote) | _strip_carriage_return().contains("\r")
        )
        return lines_df.withColumn(
            "after",
            F.when(preserves_state, F.lit(_IDENTITY_TRANSITION)).otherwise(
                F.array(next_states)
            ),
        )

    def _state_after(self, line: Column) -> Column:
        """Return the parser state after a line that starts a record. Quotes inside unquoted values are literal."""
        settings = self._settings
        special_chars = (
            settings.get("sep", settings.get("delimiter", ",")),
            settings["quote"],
            settings["escape"],
        )
        delimiter, quote, escape = (
            re.escape(char.replace("\\t", "\t") or "\0") for char in special_chars
        )
        padding = (
            rf"(?:(?!{delimiter})[ \t])*+"
            if self._settings.get("ignoreleadingwhitespace") == "true"
            else ""
        )
        open_field_pattern = rf"{padding}{quote}(?:[^{quote}{escape}]++|{escape}{quote}|(?!{quote}){escape})*+"
        field_pattern = rf"(?:{open_field_pattern}{quote}|(?!{padding}{quote})(?:(?!{delimiter})[^\r])*+)"
        last_field = F.regexp_replace(line, rf"\A(?:{field_pattern}{delimiter})*+", "")
        when_closed = F.when(last_field.rlike(rf"\A{field_pattern}\z"), _CLOSED)
        return when_closed.when(
            last_field.rlike(rf"\A{open_field_pattern}\z"), _OPEN
        ).otherwise(_IRREGULAR)

    def _is_record(self, text: Column) -> Column:
        comment = self._settings.get("comment")
        return ~(text.isin("", "\r") | (text.startswith(comment) if comment else False))


def _strip_carriage_return() -> Column:
    """Strip the trailing carriage return of a CRLF line ending from the ``text`` column."""
    return F.when(
        F.col("text").endswith("\r"), F.left("text", F.length("text") - 1)
    ).otherwise(F.col("text"))


def _join_multiline_records(
    chunks: Iterable[pa.RecordBatch],
    starts_open: Mapping[tuple[int, int], bool],
    line_end: str,
) -> Iterator[pa.RecordBatch]:
    """Join lines separated by quoted newlines within each split, and drop header rows."""

    def build_batch(
        lines: pa.Array, offsets: np.ndarray, is_open: bool
    ) -> pa.RecordBatch:
        num_records = len(offsets) - 1
        columns = {
            "file": np.full(num_records, file_id),
            "start": np.full(num_records, start),
            "text": pc.binary_join(pa.ListArray.from_arrays(offsets, lines), line_end),
            "is_continued": (np.arange(num_records) == 0) & is_continued,
            "is_open": np.full(num_records, is_open),
        }
        return pa.record_batch(columns)

    for (file_id, start), split_batches in groupby(
        _split_by_range(chunks), key=_get_range_key
    ):
        is_continued, buffer, header_lines = (
            starts_open[file_id, start],
            pa.array([], pa.string()),
            int(start == 0),
        )
        for batch in split_batches:
            ends_in_quotes = _compute_quote_states(
                batch["after"], is_continued or len(buffer) > 0
            )
            offsets = np.concatenate(
                [[0], len(buffer) + 1 + np.flatnonzero(~ends_in_quotes)]
            )
            lines = pa.concat_arrays([buffer, batch["text"]])
            yield build_batch(lines, offsets[header_lines:], is_open=False)
            is_continued, buffer, header_lines = (
                is_continued and len(offsets) == 1,
                lines[offsets[-1] :],
                0,
            )
        if len(buffer):
            yield build_batch(buffer, [0, len(buffer)], is_open=True)


def _compute_quote_states(transitions: pa.ListArray, is_open: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or overwrites the previous state."""
    from_closed, from_open, _ = (
        transitions.flatten().to_numpy().reshape(-1, 3).T == _OPEN
    )
    toggle_counts = np.cumsum(np.concatenate([[0, is_open], from_closed]))
    last_reset = np.maximum.accumulate(
        np.where(from_closed == from_open, np.arange(1, len(transitions) + 1), 0)
    )
    return (toggle_counts[2:] - toggle_counts[last_reset]) % 2 == 1


def _get_range_key(lines: pa.RecordBatch) -> tuple[int, int]:
    return lines["file"][0].as_py(), lines["start"][0].as_py()


def _split_by_range(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in filter(len, chunks):
        file_ids = chunk["file"].to_numpy()
        starts = chunk["start"].to_numpy()
        offsets = [
            0,
            *1
            + np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (starts[1:] != starts[:-1])
            ),
            len(chunk),
        ]
        yield from (chunk[begin:end] for begin, end in zip(offsets, offsets[1:]))
