from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.golden import CLOCK, TABLES
from tests.support import append_data_file
from tillbook import StoredSource, cli
from tillbook.jobs import refresh


@pytest.fixture
def run(spark, reports, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for table_name, rows in TABLES.items():
        append_data_file(tmp_path, table_name, rows)
    common_args = [
        "--source",
        str(tmp_path),
        "--output",
        reports.folder,
        "--as-of",
        "2024-03-15T12:00-03:00",
    ]
    return lambda *args: cli.main([*args, *common_args])


def test_list_describes_queries(capsys):
    cli.main(["list"])
    assert (
        "daily_fee_revenue               The fees that each merchant has paid today."
        in capsys.readouterr().out
    )


def test_refresh_publishes_all_reports(run, reports):
    run("refresh", "all", "--accounts", "bank_b")
    status = refresh.get_publication_status(reports, CLOCK, ["bank_b"])
    assert status.filter("is_current AND row_count > 0").count() == 5


def test_exported_sheets_use_workbook_headers(run, tmp_path):
    def read_sheet_lines(sheet):
        (file,) = (tmp_path / "reports/sheets" / sheet).glob("data/*/*.csv")
        return file.read_text().splitlines()

    run("refresh", "ledger", "--sheets")
    assert read_sheet_lines("balances")[:2] == [
        "Merchant,saldo_atual,Merchant_id",
        "Alfa,100.12,1",
    ]
    assert read_sheet_lines("payment_log")[:2] == [
        "data,merchant,provider,meth,quantidade,volume",
        "2024-03-15,Alfa,p,FEE,2,2.00",
    ]
    assert (
        read_sheet_lines("adjustment_log")[0]
        == "merchant,descricao,valor_total,data_criacao"
    )
    assert (
        ",std_1d_quantidade,current_1h_withdrawals,"
        in read_sheet_lines("indicators")[0]
    )

    run("refresh", "bank")
    board_lines = (tmp_path / "reports/sheets/bank_board.csv").read_text().splitlines()
    assert board_lines == [",2024-03-15 11:59:00,,,,", ",,,,,", ",,,,15.00,7.00"]


def test_bank_refresh_loop_stops_after_three_consecutive_failures(run, monkeypatch):
    outcomes = [True, False, False, True, False, False, False, True]

    def flaky_job(*_):
        if not outcomes.pop(0):
            raise ConnectionError

    monkeypatch.setattr(refresh, "_refresh_bank_board", flaky_job)
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        run("refresh", "bank", "--every", "1", "--retry-pause", "0")
    assert outcomes == [True]


@pytest.mark.parametrize("name", ["indicators", "ledger"])
def test_indicator_and_ledger_refresh_loops_recover_from_long_outage(
    run, monkeypatch, name
):
    outcomes = [False] * 10 + [True]

    def flaky_job(*_):
        if not outcomes.pop(0):
            raise ConnectionError

    def repeat_four_times(_, callback, *__):
        return SimpleNamespace(awaitTermination=lambda: [callback() for _ in range(4)])

    monkeypatch.setattr(refresh, f"refresh_{name}", flaky_job)
    monkeypatch.setattr(cli, "repeat", repeat_four_times)
    run("refresh", name, "--every", "1", "--retry-pause", "0")
    assert outcomes == []


def test_load_ingests_tables_changes_and_dump(spark, run, reports, tmp_path, capsys):
    append_data_file(
        tmp_path,
        "payment_changes",
        [{"payment_id": 50, "version": 1, "received_at": CLOCK.now}],
    )
    # Synthetic dump lines; the second is deliberately truncated.
    append_data_file(tmp_path, "payment_export", [(1, "7,,,,,,,"), (2, "8,,")])
    for load_type in ("tables", "changes", "dump"):
        run("load", load_type)
    assert (
        StoredSource(spark, reports.folder).table("payments").count()
        == len(TABLES["payments"]) + 1
    )
    assert "|malformed|    1|" in capsys.readouterr().out


def test_query_saves_full_result(run, tmp_path):
    run(
        "query",
        "daily_fee_revenue",
        "--save",
        f"{tmp_path}/fees",
        "--save-format",
        "csv",
    )
    (file,) = (tmp_path / "fees").glob("*.csv")
    assert (
        file.read_text()
        == "merchant_id,merchant,fee_revenue_day\n1,Alfa,1.50\n5,Alfa,0.50\n"
    )


def test_stream_drain_processes_available_data(run, tmp_path):
    run("stream", "stream_latest_bank_balances", "--drain")
    assert (tmp_path / "reports/bank_balances/versions/0000/000/001.json").exists()


def test_outdated_lists_old_versions_without_deleting_them(run, tmp_path, capsys):
    run("refresh", "bank")
    run("refresh", "bank")
    cli.main(["outdated", f"{tmp_path}/reports/bank_board", "--retention", "0"])
    version_file, data_dir = map(Path, capsys.readouterr().out.split())
    assert (
        version_file.name == "001.json"
        and version_file.exists()
        and data_dir.name in version_file.read_text()
    )


def test_capture_writes_payment_change_feed_idempotently(run, spark, reports):
    for _ in range(2):
        run("capture")
    assert spark.read.parquet(
        f"{reports.folder}/payment_changes.parquet"
    ).count() == len(TABLES["payments"])
