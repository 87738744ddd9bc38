"""Tests for file source I/O costs, file pruning and CSV splitting."""

from __future__ import annotations

import csv
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.golden import CLOCK
from tests.support import (
    append_data_file,
    make_arrow_table,
    assert_rows_equal,
    collect_rows,
)
from tillbook import FileSource, open_source
from tillbook.session import setting
from tillbook.sources import footers
from tillbook.sources.schemas import MissingColumnError


def payments(*rows):
    return make_arrow_table(
        "payments",
        [(n, 1, "PAID", "PIXOUT", "p", 1, *timestamps) for n, *timestamps in rows],
    )


def strip_time_zones(table):
    return table.cast(
        pa.schema(
            f.with_type(pa.timestamp("us")) if "_at" in f.name else f
            for f in table.schema
        )
    )


def bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def write_merchants(file, names, first_id=0, encoding="utf-8", **dialect):
    file.parent.mkdir(exist_ok=True)
    rows = [(n, name, 1) for n, name in enumerate(names, first_id)]
    with file.open("w", newline="", encoding=encoding) as handle:
        csv.writer(handle, **dialect).writerows([("id", "merchant", "balance"), *rows])
    return rows


def count_nonempty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("int96", [False, True])
def test_opening_parquet_directory_reads_only_footers(spark, tmp_path, int96):
    (table_dir := tmp_path / "payments.parquet").mkdir()
    table = payments((1, CLOCK.now, CLOCK.now))
    for file in (table_dir / "a.parquet", table_dir / "b [1] 100%.parquet"):
        pq.write_table(table, file, use_deprecated_int96_timestamps=int96)
        # Deliberately corrupt everything except the footer.
        content = file.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(content), b"\xff"))
    source = FileSource(spark, tmp_path)
    assert len(source.table("payments", since=CLOCK.day_start).inputFiles()) == 2

    pq.write_table(
        table.drop_columns("finalized_at"),
        table_dir / "a.parquet",
        use_deprecated_int96_timestamps=int96,
    )
    for _ in range(2):
        with pytest.raises(
            MissingColumnError, match="no column finalized_at in .*a.parquet"
        ):
            source.table("payments")


def test_each_footer_is_read_once(spark, tmp_path, monkeypatch):
    files_read = []
    original_summary = footers._summary
    source = FileSource(spark, tmp_path)
    monkeypatch.setattr(
        footers,
        "_summary",
        lambda uri, *args: files_read.append(uri[-12:]) or original_summary(uri, *args),
    )
    for count in (1, 2, 3):
        append_data_file(tmp_path, "payments", payments((count,)))
        assert source.table("payments").count() == count
    assert files_read == ["0000.parquet", "0001.parquet", "0002.parquet"]


def test_footers_of_many_files_are_read_on_executors(spark, tmp_path):
    for age_days in range(150):
        append_data_file(
            tmp_path,
            "payments",
            payments((age_days, CLOCK.now - timedelta(days=age_days))),
        )
    assert (
        len(
            FileSource(spark, tmp_path)
            .table("payments", since=CLOCK.hours_ago(48))
            .inputFiles()
        )
        == 3
    )
    append_data_file(tmp_path, "payments", payments((999,)).drop_columns("amount"))
    with pytest.raises(MissingColumnError, match="no column amount in .*0150"):
        FileSource(spark, tmp_path).table("payments")


def test_schema_is_validated_on_hadoop_only_filesystems(spark, tmp_path):
    append_data_file(tmp_path, "payments", payments((1, "2020-01-01")))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.payments.link./extract", tmp_path.as_uri()
    )
    source = FileSource(spark, "viewfs://payments/extract")
    assert source.table("payments").count() == 1
    append_data_file(tmp_path, "payments", payments((2,)).drop_columns("status"))
    with pytest.raises(MissingColumnError, match="no column status"):
        source.table("payments")


def test_reads_partition_columns_from_directory_names(spark, tmp_path):
    table = payments((1, CLOCK.now), (2, "2020-01-01"))
    for row_index in range(2):
        pq.write_to_dataset(
            table.slice(row_index, 1),
            tmp_path / "payments.parquet",
            partition_cols=["status"],
        )
    assert_rows_equal(
        FileSource(spark, tmp_path).table("payments", since=CLOCK.day_start),
        collect_rows(table)[:1],
    )


def test_timestamp_ntz_supports_predicate_pushdown_and_file_pruning(
    spark, tmp_path, capsys
):
    before_day_start = CLOCK.day_start - timedelta(microseconds=1)
    for row in [
        (1, before_day_start, None),
        (2, "2020-01-01", CLOCK.now),
        (3, CLOCK.day_start, None),
        (4, None, None),
    ]:
        append_data_file(tmp_path, "payments", strip_time_zones(payments(row)))
    recent_df = FileSource(spark, tmp_path).table("payments", since=CLOCK.day_start)
    assert len(recent_df.inputFiles()) == 2
    today_df = recent_df.filter(F.col("created_at") >= CLOCK.day_start).select(
        "payment_id", "created_at"
    )
    assert_rows_equal(today_df, [(3, CLOCK.day_start)])
    today_df.explain("formatted")
    assert (
        "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("name", "passes"), [('plain, or "quoted"', 2), ("many\nlines\n" * 5, 3)]
)
def test_split_csv_is_read_in_two_or_three_passes_without_copying(
    spark, tmp_path, name, passes
):
    rows = write_merchants(
        file := tmp_path / "merchants.csv", [name] * (12_000_000 // (len(name) + 12))
    )
    bytes_before = bytes_read(spark)
    df = open_source(spark, tmp_path, "csv").table("merchants")
    totals = df.groupBy("merchant").agg(
        F.count_distinct("merchant_id"), F.sum("balance")
    )
    assert_rows_equal(totals, [(name, len(rows), len(rows))])
    assert round((bytes_read(spark) - bytes_before) / file.stat().st_size) == passes
    assert df.inputFiles() == [file.as_uri()]


@pytest.mark.parametrize(
    ("options", "dialect"),
    [
        ({"encoding": "UTF-8"}, {"lineterminator": "\n"}),
        (
            {"encoding": "ISO-8859-1", "sep": ";"},
            {"encoding": "latin-1", "delimiter": ";"},
        ),
        (
            {"quote": "'", "escape": "'", "charToEscapeQuoteEscaping": "'"},
            {"quotechar": "'"},
        ),
        ({"delimiter": "|", "comment": "#"}, {"delimiter": "|"}),
        (
            {"escape": "\\"},
            {"escapechar": "\\", "doublequote": False, "quoting": csv.QUOTE_NONNUMERIC},
        ),
    ],
)
def test_csv_splitting_supports_custom_reader_options(
    spark, tmp_path, options, dialect
):
    rng = random.Random(0)
    names = [
        "x"
        + "".join(rng.choices(["é", " ", "\n", '"', "'", ",", ";", "|", "ab"], k=12))
        for _ in range(600)
    ]
    rows = write_merchants(tmp_path / "merchants.csv", names, **dialect)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        df = open_source(spark, tmp_path, "csv", **options).table("merchants")
    assert_rows_equal(df, rows)
    assert count_nonempty_partitions(df) > 8


def test_only_csv_with_irregular_quotes_falls_back_to_single_partition(
    spark, tmp_path, caplog
):
    table_dir = tmp_path / "merchants.csv"
    rows = write_merchants(table_dir / "sound.csv", ["two\nlines"] * 500)
    for filename, first_id, last_line in (
        ("stray.csv", 1000, '1999,5" pipe,1\r\n'),
        ("odd.csv", 2000, '2999,"a" ,1\r\n'),
    ):
        rows += write_merchants(table_dir / filename, ["two\nlines"] * 500, first_id)
        (table_dir / filename).write_bytes(
            (table_dir / filename).read_bytes() + last_line.encode()
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        df = open_source(spark, tmp_path, "csv").table("merchants")
    assert_rows_equal(df, [*rows, (1999, '5" pipe', 1), (2999, "a", 1)])
    assert [
        count_nonempty_partitions(df.filter(F.floor(F.col("merchant_id") / 1000) == n))
        > 1
        for n in range(3)
    ] == [1, 1, 0]
    assert "1 CSV files cannot be split" in caplog.text and "odd.csv" in caplog.text
