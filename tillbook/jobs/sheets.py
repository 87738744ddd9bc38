"""CSV exports of the published reports, formatted to match the tabs of the operations workbook."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Row
from pyspark.sql import functions as F

from tillbook.session import run_concurrently
from tillbook.sinks.reports import Reports
from tillbook.sinks.table import StoredTable

# Headers expected by the workbook's formulas, in each report's column order.
SHEET_HEADERS = {
    "indicators": """
        merchant_id merchant volume media_pix_minuto quantidade_pix_dia volume_mensal taxa_conversao taxa_falha
        mean_1h_volume std_1h_volume mean_1h_quantidade std_1h_quantidade
        mean_12h_volume std_12h_volume mean_12h_quantidade std_12h_quantidade
        mean_1d_volume std_1d_volume mean_1d_quantidade std_1d_quantidade
        current_1h_withdrawals sum_12h_withdrawals sum_24h_withdrawals
    """,
    "payment_log": "data merchant provider meth quantidade volume",
    "adjustment_log": "merchant descricao valor_total data_criacao",
    "balances": "Merchant saldo_atual Merchant_id",
}
# Zero-based (row, column) of the board's timestamp (B1) and first balance (E3). Other balances follow in the same row.
_TIME_CELL, _FIRST_BALANCE_CELL = (0, 1), (2, 4)


def build_board_cell_updates(
    balances: Mapping[str, Row], accounts: Sequence[str]
) -> dict[tuple[int, int], str]:
    """Return the board's cell updates: each available account balance, and the first account's observation minute."""
    row, first_column = _FIRST_BALANCE_CELL
    columns = enumerate(accounts, first_column)
    cells = {
        (row, column): str(balances[account].balance)
        for column, account in columns
        if account in balances
    }
    if accounts[0] in balances:
        cells[_TIME_CELL] = balances[accounts[0]].observed_minute
    return cells


def export_sheets(reports: Reports) -> dict[str, StoredTable]:
    """Export the current contents of each tabular report to ``sheets/<report>``, sorted for display.

    The board's sheet is stored alongside these but is maintained by the bank job.
    """
    tabs = {
        "indicators": reports.indicators.read().orderBy("merchant_id"),
        "payment_log": reports.payment_log.read().orderBy(
            "day", "merchant", "provider", "method"
        ),
        "adjustment_log": reports.adjustment_log.read()
        .orderBy("minute", "merchant", "description")
        .drop("day"),
        "balances": reports.balances.read().orderBy(
            F.asc_nulls_last("merchant"), "merchant_id"
        ),
    }
    tabs = {
        name: df.drop("refreshed_at").toDF(*SHEET_HEADERS[name].split())
        for name, df in tabs.items()
    }
    sheets = {
        name: reports.table(f"sheets/{name}", df.schema, file_format="csv")
        for name, df in tabs.items()
    }
    run_concurrently(
        reports.spark, [partial(sheets[name].replace, df) for name, df in tabs.items()]
    )
    return sheets
