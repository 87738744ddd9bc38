from __future__ import annotations

import csv
import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_NAMES
from tests.golden import CLOCK
from tests.support import assert_rows_equal, measure_shuffle_bytes, stop_at_publication
from tillbook.folders import HadoopDirectory
from tillbook.functions.times import local_day
from tillbook.session import setting
from tillbook.sinks.lookup import KeySet
from tillbook.sinks.merge import upsert, upsert_latest
from tillbook.sinks.reports import write_snapshot
from tillbook.sinks.sheet import CsvSheet
from tillbook.sinks.table import (
    RETENTION,
    ROWS_PER_PAGE,
    UNDATED,
    StoredTable,
    find_expired_paths,
)
from tillbook.sources.schemas import SCHEMAS

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def readings(frame):
    """Return a factory that builds a bank_balances DataFrame from (id, account, day) tuples."""
    return lambda *rows: frame(
        "bank_balances", [(n, account, 0, day and str(day)) for n, account, day in rows]
    )


@pytest.fixture
def open_table(spark, tmp_path):
    def _open_table(by_day=True):
        day = local_day("observed_at", "UTC") if by_day else None
        return StoredTable(spark, tmp_path / "table", SCHEMAS["bank_balances"], day=day)

    return _open_table


def ids(table, days=None):
    return sorted(row.snapshot_id for row in table.read(days).collect())


def test_day_partitions_are_replaced_dropped_and_read_independently(
    open_table, readings
):
    table = open_table()
    assert ids(table) == [] and not table.exists()
    table.replace_days(
        readings(
            (1, "a", MONDAY), (2, "a", TUESDAY), (3, "a", WEDNESDAY), (4, "a", None)
        ),
        note="first",
    )
    monday_files = table.folders([MONDAY])

    open_table().replace_days(readings((5, "a", TUESDAY)), [WEDNESDAY])

    assert table.days() == [UNDATED, MONDAY, TUESDAY]
    assert ids(table) == [1, 4, 5] and ids(table, [TUESDAY, WEDNESDAY, UNDATED]) == [
        4,
        5,
    ]
    assert table.folders([MONDAY]) == monday_files and table.label("note") == "first"


@pytest.mark.parametrize("by_day", [True, False])
def test_failed_or_interrupted_write_leaves_table_unchanged(
    open_table, readings, by_day
):
    table = open_table(by_day)
    table.replace(readings((1, "a", MONDAY)))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            readings((2, "a", MONDAY)).withColumn(
                "account", F.raise_error("lost").cast("string")
            )
        )
    with stop_at_publication(1):
        table.replace(readings((3, "a", MONDAY)))
    assert ids(open_table(by_day)) == [1]


def test_retention_protects_slow_readers_and_writer_deletes_only_its_own_files(
    spark, open_table, readings, tmp_path, monkeypatch
):
    now = [0.0]
    monkeypatch.setattr(
        "tillbook.sinks.table.time", SimpleNamespace(time=lambda: now[0])
    )
    open_table().replace(readings((0, "a", MONDAY)))
    (previous_run_dir,) = open_table().folders()
    table = open_table()
    table.replace_days(readings((1, "a", MONDAY), (99, "a", TUESDAY)))
    old_version_df, (superseded_dir,) = table.read(), table.folders([MONDAY])
    for n in range(2, 14):
        table.replace_days(readings((n, "a", MONDAY)))
    assert (
        old_version_df.count() == 2
        and find_expired_paths(spark, tmp_path / "table") == []
    )

    now[0] += RETENTION.total_seconds()
    table.replace_days(readings((14, "a", MONDAY)))
    assert ids(table) == [14, 99]
    assert Path(previous_run_dir).exists() and not Path(superseded_dir).exists()
    assert len(list((tmp_path / "table/data").iterdir())) == 4
    expected_paths = [
        f"{tmp_path}/table/versions/0000/000/001.json",
        str(Path(previous_run_dir).parent),
    ]
    assert find_expired_paths(spark, tmp_path / "table") == expected_paths


def test_uncommitted_files_expire_only_after_retention_period(
    spark, open_table, readings, tmp_path
):
    with stop_at_publication(1):
        open_table().replace(readings((1, "a", MONDAY)))
    assert find_expired_paths(spark, tmp_path / "table") == []
    assert find_expired_paths(spark, tmp_path / "table", timedelta(0)) == list(
        map(str, tmp_path.glob("table/data/*"))
    )


def test_finds_current_version_without_listing_all_versions(
    open_table, tmp_path, monkeypatch
):
    for version in range(1, 3003):
        file = (
            tmp_path
            / f"table/versions/0000/{version // 1000:03d}/{version % 1000:03d}.json"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f'{{"number": {version}, "labels": {{"run": {version}}}}}')
    listed, names_in = [], HadoopDirectory.names_in
    monkeypatch.setattr(
        HadoopDirectory,
        "names_in",
        lambda *args: listed.extend(names := names_in(*args)) or names,
    )
    assert open_table().label("run") == 3002 and len(listed) < 10


def test_outlier_key_does_not_widen_filter_to_full_key_range(spark):
    lookup_keys = KeySet(
        spark.createDataFrame([(3,), (99_990,), (99_999,)], "id long"), "id"
    )
    assert spark.range(100_000).filter(lookup_keys.is_near()).count() == 3


@pytest.mark.parametrize("step", [1, 2**22])
def test_sparse_key_lookup_reads_only_matching_parquet_pages(spark, tmp_path, step):
    df = spark.range(0, 4_000_000 * step, step)
    table = StoredTable(spark, tmp_path, df.schema, sorted_by="id")
    table.replace(df.repartition(4))
    indices = [
        *random.Random(0).sample(range(3_000_000), 200),
        *range(3_999_700, 4_000_000),
    ]
    lookup_keys = KeySet(
        spark.createDataFrame(
            [(2**63 - 1,), *((i * step,) for i in indices)], "id long"
        ),
        "id",
    )
    filtered_df = table.read().filter(lookup_keys.is_near())
    assert {i * step for i in indices} <= {row.id for row in filtered_df.collect()}
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 202 * ROWS_PER_PAGE


def test_sheet_update_preserves_manually_edited_cells(spark, tmp_path):
    file = tmp_path / "board.csv"
    sheet = CsvSheet(spark, file)
    assert sheet.rows() == [] and sheet.update({(0, 1): "old"})
    file.write_text('"a, ""b""\nc",old\n\n ,é,,far right\n')
    assert sheet.update({(0, 1): "new"}) and not sheet.update({(0, 1): "new"})
    assert sheet.rows() == [
        ['a, "b"\nc', "new", "", ""],
        [""] * 4,
        [" ", "é", "", "far right"],
    ]
    assert list(tmp_path.iterdir()) == [file]


def test_write_fails_on_concurrent_commit(open_table, readings, monkeypatch):
    table = open_table()
    original_write = StoredTable._write

    def write_after_concurrent_commit(df):
        open_table().replace(readings((1, "a", MONDAY)))
        return original_write(table, df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.replace_days(readings((2, "a", TUESDAY)))
    assert ids(table) == [1]


@pytest.mark.parametrize("by_day", [True, False])
def test_upsert_latest_replaces_rows_only_with_newer_versions(
    open_table, readings, by_day
):
    table = open_table(by_day)
    first = readings(
        (5, "kept", MONDAY),
        (6, "absent", MONDAY),
        (1, "moved", TUESDAY),
        (9, None, MONDAY),
    )
    second = readings(
        (4, "kept", WEDNESDAY),
        (7, "moved", None),
        (2, "moved", MONDAY),
        (8, "new", WEDNESDAY),
    )
    for batch in (first, second, second, first):
        upsert_latest(table, batch, "account", ["snapshot_id"])
    assert ids(table) == [5, 6, 7, 8]


def test_upsert_rewrites_only_changed_partitions(open_table, readings):
    table = open_table()
    table.replace(readings((5, "a", MONDAY), (6, "b", TUESDAY)))
    monday_files = table.folders([MONDAY])
    upsert_latest(
        table,
        readings((1, "a", MONDAY), (7, "b", WEDNESDAY)),
        "account",
        ["snapshot_id"],
    )
    assert (
        table.days() == [MONDAY, WEDNESDAY] and table.folders([MONDAY]) == monday_files
    )


def test_upsert_rewrites_only_files_with_changed_rows(
    spark, open_table, readings, tmp_path
):
    table = StoredTable(
        spark,
        tmp_path / "table",
        open_table().schema,
        day=open_table().day,
        retention=timedelta(0),
    )
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "2"):
        table.replace(
            readings(*((n, name, MONDAY) for n, name in enumerate("abcdef"))).coalesce(
                1
            )
        )
    before = set(table.read().inputFiles())
    upsert_latest(table, readings((7, "a", MONDAY)), "account", ["snapshot_id"])
    after = set(table.read().inputFiles())
    assert ids(table) == [1, 2, 3, 4, 5, 7] and (
        len(before),
        len(after),
        len(before & after),
    ) == (3, 3, 2)
    assert {
        file.as_uri().replace("%3D", "=") for file in tmp_path.rglob("*.parquet")
    } == after

    upsert_latest(open_table(), readings((8, "f", TUESDAY)), "account", ["snapshot_id"])
    (replaced_file,) = after - set(table.read().inputFiles())
    expired_paths = find_expired_paths(spark, tmp_path / "table", timedelta(0))
    assert [f"file://{path}" for path in expired_paths if "/data/" in path] == [
        replaced_file
    ]
    assert ids(table, [MONDAY]) == [1, 2, 3, 4, 7]


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_small_late_upsert_avoids_shuffling_partitions(
    spark, open_table, readings, monkeypatch, fits_broadcast
):
    table = open_table()
    day = "timestamp_seconds(1704067200 + id % 2 * 86400) AS observed_at"
    table.replace(
        spark.range(200_000).selectExpr(
            "id AS snapshot_id", "string(id) AS account", "0.0 AS balance", day
        )
    )
    if not fits_broadcast:
        monkeypatch.setattr("tillbook.sinks.merge.MAX_BROADCAST_BYTES", 50)
    late_df = readings(
        (300_000, "2", MONDAY),
        (300_001, "3", WEDNESDAY),
        (0, "4", MONDAY),
        (300_002, "new", TUESDAY),
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: upsert_latest(table, late_df, "account", ["snapshot_id"])
    )
    assert shuffle_bytes < 50_000 or not fits_broadcast
    assert ids(table, [MONDAY]) == [0, *range(4, 200_000, 2), 300_000]
    assert ids(table, [TUESDAY]) == [1, *range(5, 200_000, 2), 300_002]
    assert ids(table, [WEDNESDAY]) == [300_001]


def test_compacts_small_files_within_partition(open_table, readings, monkeypatch):
    monkeypatch.setattr("tillbook.sinks.table._MAX_WRITES_PER_DAY", 3)
    table, file_counts = open_table(), []
    for n in range(5):
        upsert_latest(table, readings((n, str(n), MONDAY)), "account", ["snapshot_id"])
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 3, 1, 2] and ids(table) == list(range(5))


def test_upsert_matches_null_keys_and_deletes_rows_failing_keep_condition(
    open_table, readings
):
    table = open_table()
    table.replace(readings((1, None, MONDAY), (2, "a", MONDAY), (3, "b", TUESDAY)))
    changed_days = upsert(
        table,
        readings((4, None, MONDAY), (0, "b", TUESDAY)),
        ["account"],
        keep=F.col("snapshot_id") > 0,
    )
    assert (
        sorted(changed_days) == [MONDAY, TUESDAY]
        and table.days() == [MONDAY]
        and ids(table) == [2, 4]
    )


def test_upsert_writes_out_of_range_timestamp_to_undated_partition(reports, readings):
    table = reports.table(
        "readings", SCHEMAS["bank_balances"], day=local_day("observed_at", "-03:00")
    )
    assert (
        upsert(table, readings((1, "a", date.min)), ["account"]) == [UNDATED]
        and table.read().count() == 1
    )


def test_snapshot_writes_ordered_csv_and_skips_empty_report(reports, frame):
    def make_report(names):
        return frame(
            "merchants", [(n, name, 1) for n, name in enumerate(names)]
        ).orderBy("merchant_id")

    assert write_snapshot(
        reports.balances,
        make_report(["stale"] * 50),
        replace(CLOCK, now=CLOCK.hours_ago(1)),
    )
    assert write_snapshot(reports.balances, make_report(EDGE_CASE_NAMES), CLOCK)
    assert not write_snapshot(
        reports.balances,
        make_report([]),
        replace(CLOCK, now=CLOCK.now + timedelta(minutes=1)),
    )

    assert_rows_equal(
        reports.balances.read(),
        [(name, 1, n, "15/03/2024 12:00:00") for n, name in enumerate(EDGE_CASE_NAMES)],
    )
    names_in_files = []
    for file in sorted(Path(*reports.balances.folders()).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            names_in_files += [row["merchant"] for row in csv.DictReader(csv_file)]
    assert names_in_files == [name or "" for name in EDGE_CASE_NAMES]
