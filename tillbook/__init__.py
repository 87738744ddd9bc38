"""Payment operations reporting on PySpark: merchant indicators, ledgers, bank balances and their audits."""

from tillbook.clock import Clock
from tillbook.functions.codes import Codes
from tillbook.session import build_session
from tillbook.sinks.reports import Reports
from tillbook.sources.readers import FileSource, JdbcSource, StoredSource, open_source

__all__ = [
    "Clock",
    "Codes",
    "FileSource",
    "JdbcSource",
    "Reports",
    "StoredSource",
    "build_session",
    "open_source",
]
