"""Catalog of the predefined queries and their SQL equivalents, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillbook.plans import (
    audit,
    bank,
    feeds,
    indicators,
    ledger,
    live,
    merchants,
    reliability,
    revenue,
    risk,
)

_QUERY_MODULES = (
    indicators,
    ledger,
    bank,
    merchants,
    risk,
    reliability,
    revenue,
    feeds,
    audit,
    live,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_statements() -> dict[str, str]:
    """Return DuckDB statements by query name. Each input table must be registered as a view of the same name."""
    sql_files = (
        path
        for path in files("tillbook.plans").joinpath("sql").iterdir()
        if path.name.endswith(".sql")
    )
    return dict(
        sorted(
            (path.name.removesuffix(".sql"), path.read_text("utf-8"))
            for path in sql_files
        )
    )
