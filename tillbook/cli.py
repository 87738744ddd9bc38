"""Command-line interface. See ``python -m tillbook --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillbook.clock import Clock
from tillbook.jobs import compaction, load, refresh
from tillbook.jobs.capture import capture_changes
from tillbook.jobs.sheets import export_sheets
from tillbook.operators.bank import MAIN_ACCOUNTS
from tillbook.plans.catalog import get_named_queries
from tillbook.session import build_session
from tillbook.sinks.reports import Reports
from tillbook.sinks.table import RETENTION, find_expired_paths
from tillbook.sources.formats import write_options
from tillbook.sources.readers import (
    FILE_FORMATS,
    SOURCE_KINDS,
    FileSource,
    Source,
    StoredSource,
    open_source,
)
from tillbook.sources.window import RefreshWindow
from tillbook.streaming.runner import AVAILABLE_NOW, Trigger, repeat


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    options.run(options)


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _handle_outdated(options: argparse.Namespace) -> None:
    for path in find_expired_paths(build_session(), options.table, options.retention):
        print(path)


def _handle_refresh(options: argparse.Namespace) -> None:
    source = _build_source(options)
    reports = Reports(source.spark, options.output, options.retention)
    retry_delay = options.retry_pause
    jobs = {
        "all": partial(
            refresh.refresh_all, accounts=options.accounts, retry_pause=retry_delay
        ),
        "bank": partial(
            refresh.refresh_bank_board,
            accounts=options.accounts,
            retry_pause=retry_delay,
        ),
        "indicators": refresh.with_retries(refresh.refresh_indicators, retry_delay),
        "ledger": refresh.with_retries(refresh.refresh_ledger, retry_delay),
    }

    def run_once() -> None:
        clock = _resolve_clock(options)
        jobs[options.job](
            RefreshWindow(source, clock, options.accounts), reports, clock
        )
        if options.sheets:
            export_sheets(reports)

    if options.every is None:
        run_once()
    else:
        on_trigger = (
            run_once
            if options.job == "bank"
            else refresh.log_and_suppress_errors(run_once)
        )
        repeat(
            options.job, on_trigger, reports, _processing_time_trigger(options.every)
        ).awaitTermination()


def _load(options: argparse.Namespace) -> None:
    source = _build_source(options)
    if options.what == "tables":
        load.copy_source(source, StoredSource(source.spark, options.output)).show(
            truncate=False
        )
    elif options.what == "changes":
        load.merge_payment_changes(source, StoredSource(source.spark, options.output))
    else:
        ingestion = load.ingest_export(
            source.table("payment_export"), Reports(source.spark, options.output)
        )
        ingestion.verdicts.groupBy("verdict").count().orderBy("verdict").show()


def _handle_capture(options: argparse.Namespace) -> None:
    source = _build_source(options)
    output = Reports(source.spark, options.output)

    def poll() -> None:
        capture_changes(source, output, _resolve_clock(options))

    if options.every is None:
        poll()
    else:
        repeat(
            "capture",
            refresh.log_and_suppress_errors(poll),
            output,
            _processing_time_trigger(options.every),
        ).awaitTermination()


def _handle_compact(options: argparse.Namespace) -> None:
    compaction.compact_feed(
        compaction.open_feed_table(build_session(), options.feed), options.horizon.now
    )


def _handle_stream(options: argparse.Namespace) -> None:
    source = FileSource(
        build_session(), options.source, options.kind, dict(options.option)
    )
    _run_query(
        options,
        source,
        trigger=(
            AVAILABLE_NOW if options.drain else _processing_time_trigger(options.every)
        ),
    )


def _handle_query(options: argparse.Namespace) -> None:
    result = _run_query(options, _build_source(options), accounts=options.accounts)
    if options.save is None:
        result.show(truncate=40)
    else:
        result.write.save(
            options.save, options.save_format, **write_options(options.save_format)
        )


def _run_query(
    options: argparse.Namespace, source: Source, **kwargs: object
) -> DataFrame:
    """Run a named query, passing only the keyword arguments it accepts."""
    query = get_named_queries()[options.name]
    kwargs |= {
        "clock": _resolve_clock(options),
        "read_clock": partial(_resolve_clock, options),
        "output": options.output,
    }
    return query(
        source.spark,
        source,
        **{
            name: value
            for name, value in kwargs.items()
            if _accepts_parameter(query, name)
        },
    )


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _build_source(options: argparse.Namespace) -> Source:
    return open_source(
        build_session(), options.source, options.kind, **dict(options.option)
    )


def _resolve_clock(options: argparse.Namespace) -> Clock:
    return options.as_of or Clock.current()


def _processing_time_trigger(seconds: int) -> Trigger:
    return {"processingTime": f"{seconds} seconds"}


def _build_parser() -> argparse.ArgumentParser:
    def parse_clock(text: str) -> Clock:
        return Clock(datetime.fromisoformat(text))

    def parse_hours(text: str) -> timedelta:
        return timedelta(hours=float(text))

    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser = argparse.ArgumentParser(
        prog="tillbook",
        description="Payment operations reporting on Spark.",
        epilog="@FILE stands for the arguments in that file, one per line; use it for passwords.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_handle_list
    )
    outdated_parser = commands.add_parser(
        "outdated", help="list what earlier runs left in a table and may be deleted"
    )
    outdated_parser.add_argument("table", help="folder of a stored table")
    outdated_parser.set_defaults(run=_handle_outdated)
    compact_parser = commands.add_parser(
        "compact",
        help="merge a stored payment feed's files and drop superseded versions",
    )
    compact_parser.add_argument("feed", help="folder of the stored feed")
    compact_parser.add_argument(
        "--horizon",
        type=parse_clock,
        required=True,
        help="replays from this time on stay the same",
    )
    compact_parser.set_defaults(run=_handle_compact)

    def add_command(
        name: str, handler: Callable, summary: str, kinds: Sequence[str] = SOURCE_KINDS
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--source", required=True, help="folder of tables, or a JDBC URL"
        )
        subparser.add_argument(
            "--kind", choices=kinds, default="parquet", help="what the source is"
        )
        subparser.add_argument(
            "--option",
            type=parse_key_value,
            action="append",
            default=[],
            help="KEY=VALUE for the reader",
        )
        subparser.add_argument(
            "--output",
            required=handler is not _handle_query,
            help="folder of the stored tables",
        )
        subparser.add_argument(
            "--as-of",
            type=parse_clock,
            help="the clock, like 2024-01-30T20:45-03:00 (default: now)",
        )
        return subparser

    refresh_parser = add_command(
        "refresh", _handle_refresh, "recompute and publish the daily reports"
    )
    refresh_parser.add_argument("job", choices=["all", "indicators", "ledger", "bank"])
    refresh_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep refreshing at this interval"
    )
    refresh_parser.add_argument(
        "--sheets",
        action="store_true",
        help="also export the reports as CSV for the workbook",
    )
    refresh_parser.add_argument(
        "--retry-pause",
        type=float,
        default=refresh.RETRY_DELAY_SECONDS,
        metavar="SECONDS",
    )

    load_parser = add_command(
        "load",
        _load,
        "store a copy of the tables, merge the change feed into it, or ingest a dump",
    )
    load_parser.add_argument("what", choices=["tables", "changes", "dump"])

    capture_parser = add_command(
        "capture",
        _handle_capture,
        "poll the payment table and add its differences to a change feed",
    )
    capture_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep polling at this interval"
    )

    stream_parser = add_command(
        "stream",
        _handle_stream,
        "keep a table current from a folder of feed files",
        FILE_FORMATS,
    )
    stream_names = [
        name
        for name, query in get_named_queries().items()
        if _accepts_parameter(query, "trigger")
    ]
    stream_parser.add_argument(
        "name", choices=stream_names, metavar="NAME", help=", ".join(stream_names)
    )
    stream_parser.add_argument(
        "--every",
        type=int,
        default=60,
        metavar="SECONDS",
        help="trigger interval (default: 60)",
    )
    stream_parser.add_argument(
        "--drain",
        action="store_true",
        help="stop once the files that are there are done",
    )

    query_parser = add_command(
        "query", _handle_query, "run a ready-made query and show or save its result"
    )
    query_parser.add_argument(
        "name",
        choices=list(get_named_queries()),
        metavar="NAME",
        help="see the list command",
    )
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    query_parser.add_argument("--save-format", choices=FILE_FORMATS, default="parquet")

    for subparser in (refresh_parser, query_parser):
        subparser.add_argument(
            "--accounts",
            nargs="+",
            default=MAIN_ACCOUNTS,
            help="the accounts on the bank board",
        )
    for subparser in (refresh_parser, outdated_parser):
        subparser.add_argument(
            "--retention",
            type=parse_hours,
            default=RETENTION,
            metavar="HOURS",
            help="old versions' life",
        )
    return parser
