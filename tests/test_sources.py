from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_NAMES
from tests.golden import CLOCK
from tests.support import (
    append_data_file,
    make_arrow_table,
    assert_rows_equal,
    collect_rows,
    utc,
)
from tillbook import FileSource, JdbcSource, StoredSource, open_source
from tillbook.jobs.load import copy_source
from tillbook.plans.catalog import get_named_queries
from tillbook.session import setting
from tillbook.sources.export import validate_export
from tillbook.sources.formats import write_options
from tillbook.sources.readers import FILE_FORMATS
from tillbook.sources.schemas import (
    DATABASE_COLUMNS,
    SCHEMAS,
    MissingColumnError,
    conform_to_schema,
)

# Synthetic strings that are easily corrupted in a CSV round trip.
TEXTS = [
    *EDGE_CASE_NAMES,
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "\r",
    "x\n",
    "#x",
    "\ufeffx",
    "a,\0",
    "null",
    "\\N",
    "long " * 5000,
]

# Synthetic export lines, most of them deliberately invalid.
TIME = "2024-01-30 20:45:30.25-03:00"
LINE_VALIDATION_CASES = [
    (None, "skipped"),
    ("", "skipped"),
    ("id,merchant_id", "skipped"),
    (" ", "malformed"),
    ("1,2,a,b,c,4,", "malformed"),
    ("1,2,a,b,c,4,,,", "malformed"),
    ('1,2,"a,b,c,4,,', "malformed"),
    ('1,2,a"b,b,c,4,,', "malformed"),
    ('1,2,"a" ,b,c,4,,', "malformed"),
    (",2,,,,x,,", "bad_id"),
    ("-1,,,,,,,", "bad_id"),
    ("1, 2,,,,,,", "bad_id"),
    ("9223372036854775808,,,,,,,", "bad_id"),
    ("١,,,,,,,", "bad_id"),
    ("1,,,,,1.234,x,", "bad_amount"),
    ("1,,,,,+1,,", "bad_amount"),
    ("1,,,,,1.,,", "bad_amount"),
    ('1,,,,,"1\n",,', "bad_amount"),
    ("1,,,,,10000000000000000,,", "bad_amount"),
    ("1,,,,,,2023-02-29 10:00:00+00:00,", "bad_time"),
    ("1,,,,,,2024-01-30 24:00:00+00:00,", "bad_time"),
    ("1,,,,,,,2024-01-30 10:00:00", "bad_time"),
    ("1,,,,,,,2024-01-30 10:00:00+18:01", "bad_time"),
    ("1,,,,,,,2024-01-30 10:00:00.1234567+00:00", "bad_time"),
    (f"1,,,,,,,{TIME}\n", "bad_time"),
    ("2,,,,,,,", "superseded"),
    (
        "000000000000000000000002,,,,,-9999999999999999.99,2024-02-29 00:00:00-18:00,",
        "loaded",
    ),
    ("2,,,,,oops,,", "bad_amount"),
    ('3,,"' + 'ab""' * 50_000 + '",,,,,', "loaded"),
]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_values_round_trip_with_database_column_names(
    spark, frame, tmp_path, file_format
):
    rows = [
        (n, -(2**63), text, "-9999999999999999.99", "2024-01-30 23:45:30.000001")
        for n, text in enumerate(TEXTS)
    ]
    adjustments = frame("adjustments", [*rows, (2**63 - 1,)])
    renamed_df = adjustments.withColumnsRenamed(DATABASE_COLUMNS["adjustments"])
    renamed_df.write.save(
        f"{tmp_path}/adjustments.{file_format}",
        file_format,
        **write_options(file_format),
    )

    actual_df = open_source(spark, tmp_path, file_format).table("adjustments")
    assert actual_df.schema == SCHEMAS["adjustments"]
    assert_rows_equal(actual_df, collect_rows(adjustments))


def test_resolves_columns_by_name_and_parses_naive_timestamps_as_utc(spark, tmp_path):
    lines = [
        "date_time,note,BALANCE,account,id",
        "2024-01-30 10:00:00,x,1.5,a,1",
        "2024-01-30 10:00:00-03,,2.500,,2",
    ]
    (tmp_path / "bank_balances.csv").write_text("\r\n".join(lines))
    assert_rows_equal(
        open_source(spark, tmp_path, "csv").table("bank_balances"),
        [
            (1, "a", Decimal("1.5"), utc("2024-01-30 10:00")),
            (2, None, Decimal("2.5"), utc("2024-01-30 13:00")),
        ],
    )


def test_casts_columns_to_schema_types(spark):
    df = spark.sql(
        "SELECT 1 AS id, 'a' AS account, 0.1D AS balance, TIMESTAMP_NTZ '2023-10-01 02:30' AS date_time"
    )
    assert_rows_equal(
        conform_to_schema(df, "bank_balances"),
        [(1, "a", Decimal("0.1"), utc("2023-10-01 02:30"))],
    )


def test_missing_column_raises(frame):
    with pytest.raises(MissingColumnError, match="payments has no column amount"):
        conform_to_schema(frame("payments", []).drop("amount"), "payments")


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_batch_read_accepts_column_aliases_and_rejects_missing_columns(
    spark, frame, tmp_path, file_format
):
    def append_file(df):
        df.coalesce(1).write.save(
            f"{tmp_path}/payments.{file_format}",
            file_format,
            "append",
            **write_options(file_format),
        )

    fees = frame("payments", [(1, 1, "PAID", "FEE", "p", 10, CLOCK.now), (2,)])
    source = FileSource(spark, tmp_path, file_format)
    append_file(fees)
    append_file(fees.withColumnsRenamed(DATABASE_COLUMNS["payments"]))
    assert_rows_equal(source.table("payments"), collect_rows(fees) * 2)
    append_file(fees.drop("amount"))
    with pytest.raises(MissingColumnError, match="payments has no column amount"):
        source.table("payments")


@pytest.mark.parametrize("lacking", ["snapshot_id", "account", "observed_at"])
def test_stream_accepts_column_aliases_and_rejects_missing_columns(
    spark, tmp_path, lacking
):
    def append_and_process(arrow_table):
        append_data_file(tmp_path, "bank_balances", arrow_table)
        query.processAllAvailable()

    balances = make_arrow_table("bank_balances", [(1, "a", None, CLOCK.now)])
    output_rows = []
    append_data_file(tmp_path, "bank_balances", balances)
    stream_df = (
        FileSource(spark, tmp_path)
        .stream("bank_balances")
        .filter("account = 'a'")
        .select("balance")
    )
    query = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    ).start(checkpointLocation=f"{tmp_path}/live")
    try:
        append_and_process(balances.rename_columns(DATABASE_COLUMNS["bank_balances"]))
        assert output_rows == [(None,), (None,)]
        with pytest.raises(PySparkException, match=f"has no column {lacking}"):
            append_and_process(balances.drop_columns(lacking))
    finally:
        query.stop()


@pytest.mark.parametrize("split_bytes", [997, 20_000])
def test_csv_with_quoted_newlines_is_read_in_multiple_splits(
    spark, frame, tmp_path, split_bytes
):
    texts = [*TEXTS, '1,2,"3",4,\n' * 500, 'two\n"lines"'] * 3
    adjustments = frame(
        "adjustments", [(n, n, text, n, CLOCK.now) for n, text in enumerate(texts)]
    )
    adjustments.coalesce(1).write.options(**write_options("csv")).csv(
        f"{tmp_path}/adjustments.csv"
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        actual_df = open_source(spark, tmp_path, "csv").table("adjustments")
    assert actual_df.select(F.spark_partition_id()).distinct().count() > 3
    assert_rows_equal(actual_df, collect_rows(adjustments))


@pytest.mark.parametrize("name", ["plain", '5" pipe'])
def test_split_csv_preserves_rows_with_crlf_and_unescaped_quotes(spark, tmp_path, name):
    (tmp_path / "merchants.csv").write_text(
        "id,merchant,balance\r\n" + "".join(f"{n},{name},1\r\n" for n in range(300))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        assert_rows_equal(
            open_source(spark, tmp_path, "csv").table("merchants"),
            [(n, name, 1) for n in range(300)],
        )


@pytest.mark.parametrize(
    "line",
    [
        *("1.5,a,1,", "x,a,1,", "1,a,1.234,", "1,a,1e17,", '1,a,"",'),
        *(
            f"1,a,1,{time}"
            for time in (
                "30/01/2024",
                "12:30",
                "4711",
                "2024-01",
                "2024-01-30 10:00:00.1234567",
            )
        ),
    ],
)
def test_value_incompatible_with_column_type_raises(spark, tmp_path, line):
    (tmp_path / "bank_balances.csv").write_text(
        f"id,account,balance,date_time\n{line}\n"
    )
    with pytest.raises(PySparkException, match="does not fit"):
        open_source(spark, tmp_path, "csv").table("bank_balances").collect()


def test_unknown_source_type_raises(spark):
    with pytest.raises(ValueError, match="Unknown kind"):
        open_source(spark, "somewhere", "xlsx")


@pytest.mark.parametrize(
    ("ids", "ranges"), [([7, 90, 12], ("id", 7, 90, 4)), ([], (None,) * 4)]
)
def test_jdbc_read_is_partitioned_by_id_range(spark, frame, ids, ranges):
    """Use a dummy URL and a stub session that records the options passed to Spark's JDBC reader."""
    db_df = frame("merchants", [(n, "Alfa", 1) for n in ids]).withColumnsRenamed(
        DATABASE_COLUMNS["merchants"]
    )
    load_calls = []

    def load(**options):
        load_calls.append(options)
        statement = options.get("query") or f"SELECT * FROM {options['dbtable']}"
        return spark.sql(statement.replace("core_merchant", "{stored}"), stored=db_df)

    session = SimpleNamespace(read=SimpleNamespace(load=load))
    source = JdbcSource(
        session, "jdbc:postgresql://db.example/pay", {"user": "reader"}, connections=4
    )

    assert_rows_equal(source.table("merchants"), [(n, "Alfa", 1) for n in ids])
    assert (
        tuple(
            map(
                load_calls[-1].get,
                ("partitionColumn", "lowerBound", "upperBound", "numPartitions"),
            )
        )
        == ranges
    )
    assert all(
        call["format"] == "jdbc" and call["user"] == "reader" for call in load_calls
    )


def test_jdbc_bounds_span_requested_period_without_dropping_late_settled_payments(
    spark, frame
):
    """Use a stub session that records the options passed to Spark's JDBC reader."""
    timestamps_by_id = {
        1: ("2020-01-01", CLOCK.now),
        2: ("2020-01-01", None),
        900: (CLOCK.day_start, None),
        950: (CLOCK.now, None),
    }
    db_df = frame(
        "payments",
        [(n, *[None] * 5, *timestamps) for n, timestamps in timestamps_by_id.items()],
    ).withColumnsRenamed(DATABASE_COLUMNS["payments"])
    load_calls = []

    def load(**options):
        load_calls.append(options)
        return (
            spark.sql(
                options["query"].replace("core_payment", "{stored}"), stored=db_df
            )
            if "query" in options
            else db_df
        )

    source = JdbcSource(
        SimpleNamespace(read=SimpleNamespace(load=load)),
        "jdbc:postgresql://db.example/pay",
    )
    assert_rows_equal(
        source.table("payments", since=CLOCK.day_start).select("payment_id"),
        [(1,), (900,), (950,)],
    )
    assert (load_calls[-1]["lowerBound"], load_calls[-1]["upperBound"]) == (900, 950)


def test_time_bounded_queries_prune_day_partitions(spark, tmp_path):
    timestamps = [CLOCK.now - timedelta(days=age) for age in range(60)]
    tables = {
        "payments": [
            (n, 1, "PAID", "PIXOUT", "p", 1, ts, ts) for n, ts in enumerate(timestamps)
        ],
        "adjustments": [(n, 1, "x", 1, ts) for n, ts in enumerate(timestamps[:5])],
        "merchants": [(1, "Alfa", 0)],
        "bank_balances": [],
    }
    for name, rows in tables.items():
        append_data_file(tmp_path, name, rows)
    store = StoredSource(spark, f"{tmp_path}/store")
    input_files = set()
    copy_source(FileSource(spark, tmp_path), store)

    def table_spy(name, since=None):
        df = store.table(name, since)
        input_files.update(file for file in df.inputFiles() if "part=" in file)
        return df.filter(F.lit(False))

    queries_by_day_count = {
        1: "pix_per_minute daily_pix_count daily_fee_revenue conversion_rate failure_rate backoffice_adjustments",
        2: "recent_withdrawals",
        15: "monthly_fee_revenue",
        31: "hourly_withdrawals withdrawal_alerts seasonal_withdrawal_baselines clipped_withdrawal_baselines",
        44: "fee_month_comparison",
    }
    for day_count, names in queries_by_day_count.items():
        for name in names.split():
            input_files.clear()
            get_named_queries()[name](
                spark, SimpleNamespace(spark=spark, table=table_spy), clock=CLOCK
            )
            assert (name, len(input_files)) == (name, day_count)


def test_export_validation_assigns_first_matching_verdict(frame):
    validated_df = validate_export(
        frame(
            "payment_export",
            [(n, line) for n, (line, _) in enumerate(LINE_VALIDATION_CASES)],
        )
    )
    assert_rows_equal(
        validated_df.select("line_id", "verdict"),
        [(n, verdict) for n, (_, verdict) in enumerate(LINE_VALIDATION_CASES)],
    )


def test_export_fields_are_unquoted_but_not_trimmed(frame):
    validated_df = validate_export(
        frame("payment_export", [(1, f'"7","",PAID ,"""","a,""b""\n","45.5",{TIME},')])
    )
    payment = (
        7,
        None,
        "PAID ",
        '"',
        'a,"b"\n',
        Decimal("45.5"),
        utc("2024-01-30 23:45:30.25"),
        None,
    )
    assert_rows_equal(validated_df, [(1, "loaded", *payment, None)])
