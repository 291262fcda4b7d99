"""Command-line interface: one subcommand per job and stream, plus `query` for named queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, is_dataclass
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import closewatch
from closewatch.jobs import (
    compaction,
    daily,
    database,
    digests,
    indicators,
    prices,
    scoring,
    trades,
)
from closewatch.operators.digest import Digest
from closewatch.operators.fills import DEFAULT_KEY, KEY_WITH_ASSET
from closewatch.operators.periods import PERIODS
from closewatch.plans.catalog import QUERIES
from closewatch.session import build_session
from closewatch.settings import (
    DEFAULT_THRESHOLDS,
    DEFAULT_WINDOWS,
    Thresholds,
    Windows,
    get_default_run_date,
)
from closewatch.sources.database import Database
from closewatch.sources.feeds import (
    LAYOUTS,
    BrokerFeed,
    SnapshotFeed,
    StagedFeed,
    VendorFeed,
)
from closewatch.sources.warehouse import Warehouse, create_table
from closewatch.sources.watchlists import read_documents
from closewatch.streaming import loads, signals
from closewatch.streaming.runner import TriggerConfig

JOBS: dict[str, Callable] = {
    "daily-run": daily.daily_run,
    "clean-prices": prices.clean_prices,
    "stage-prices": prices.stage_prices,
    "load-prices": prices.load_prices,
    "backfill-prices": prices.backfill_prices,
    "restate-prices": prices.restate_prices,
    "repair-prices": prices.repair_prices,
    "take-snapshot": indicators.take_snapshot,
    "load-indicators": indicators.load_indicators,
    "backfill-indicators": indicators.backfill_indicators,
    "catch-up-indicators": indicators.catch_up_indicators,
    "switch-windows": indicators.switch_windows,
    "digest-snapshots": digests.digest_snapshots,
    "digest-watchlists": digests.digest_watchlists,
    "score-momentum": scoring.score_momentum,
    "clean-trades": trades.clean_trades,
    "load-trades": trades.load_trades,
    "compact-prices": compaction.compact_prices,
    "compact-indicators": compaction.compact_indicators,
    "compact-trades": compaction.compact_trades,
    "import-database-table": database.import_table,
    "migrate-database": database.migrate,
    "merge-database-prices": database.merge_prices,
    "merge-database-indicators": database.merge_indicators,
    "merge-database-trades": database.merge_trades,
    "scan-database-prices": database.scan_prices,
    "stage-database-trades": database.stage_trades,
    "stream-prices": loads.ingest_prices,
    "stream-trades": loads.import_trades,
    "stream-delivery-counts": loads.monitor_deliveries,
    "stream-signals": signals.track_signals,
    "stream-alerts": signals.raise_alerts,
}

_FEEDS = ("vendor", "staged", "snapshots", "broker")


def windows(text: str) -> Windows:
    return Windows(*map(int, text.split(",")))


def thresholds(text: str) -> Thresholds:
    return Thresholds(*map(float, text.split(",")))


def location(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


# The argparse settings for each scalar parameter type.
_PLAIN_OPTIONS = {
    str: {},
    str | None: {},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Windows: {"type": windows, "metavar": "RSI,SHORT,LONG"},
    Thresholds: {"type": thresholds, "metavar": "OVERSOLD,UNDERVALUED,OVERBOUGHT"},
}


def _add_scalar_option(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    options = {"choices": PERIODS} if name == "period" else dict(_PLAIN_OPTIONS[kind])
    if default in (None, inspect.Parameter.empty) and name in ("run_date", "as_of"):
        default = get_default_run_date()
    if default is inspect.Parameter.empty:
        options["required"] = True
    else:
        display_default = (
            ",".join(map(str, astuple(default))) if is_dataclass(default) else default
        )
        options |= {"default": default, "help": f"default: {display_default}"}
    parser.add_argument(f"--{name.replace('_', '-')}", **options)


def _add_parameter_options(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the options that `_build_argument` needs for one job parameter."""
    add = parser.add_argument
    add_scalar = partial(_add_scalar_option, parser)
    match parameter.name:
        case "spark":
            pass
        case "warehouse" | "data_dir" as name:
            add(
                "--warehouse",
                required=True,
                help="the folder of tables, reports and outbox",
            )
            if name == "warehouse":
                add(
                    "--trial",
                    action="store_true",
                    help="run on a copy and change nothing",
                )
            location_help = (
                "a table or folder kept elsewhere, such as outbox=/var/spool/digests"
            )
            add(
                "--at",
                type=location,
                action="append",
                metavar="NAME=PATH",
                help=location_help,
            )
        case name if name in _FEEDS:
            add("path", help=f"where the {name} feed lands")
            add(
                "--layout",
                choices=LAYOUTS,
                default="files",
                help="default: %(default)s",
            )
            add(
                "--pattern",
                help="read only the files whose names fit, such as 'staging_*.csv'",
            )
            if name == "snapshots":
                add_scalar("windows", Windows, DEFAULT_WINDOWS)
        case "documents":
            add("path", help="a folder of watchlist documents")
        case "digest":
            add_scalar("run_date", date, get_default_run_date())
            add_scalar("windows", Windows, DEFAULT_WINDOWS)
            add_scalar("thresholds", Thresholds, DEFAULT_THRESHOLDS)
        case "database":
            add(
                "--database",
                type=Path,
                required=True,
                help="JSON file: url and JDBC properties",
            )
        case "pace" | "interval" as name:
            add("--interval", help="keep running, with this time between micro-batches")
            if name == "pace":
                add("--max-files", type=int, help="the most files in one micro-batch")
        case "key":
            add(
                "--by-asset",
                action="store_true",
                help="tell equal fills in two assets apart",
            )
        case "fee_required":
            add(
                "--fee-optional",
                action="store_true",
                help="keep fills that have no fee",
            )
        case name:
            add_scalar(name, parameter.annotation, parameter.default)


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse, locations=dict(options.at or []))
    return warehouse.trial() if getattr(options, "trial", False) else warehouse


def _load_database_config(path: Path) -> Database:
    properties = json.loads(path.read_text())
    return Database(properties.pop("url"), properties)


def _build_argument(
    name: str, spark: SparkSession, options: argparse.Namespace
) -> object:
    def build_feed(kind: Callable, *feed_args: object) -> object:
        return kind(options.path, options.layout, *feed_args, pattern=options.pattern)

    builders = {
        "spark": lambda: spark,
        "warehouse": lambda: _build_warehouse(spark, options),
        "data_dir": lambda: _build_warehouse(spark, options),
        "vendor": lambda: build_feed(VendorFeed),
        "staged": lambda: build_feed(StagedFeed),
        "snapshots": lambda: build_feed(SnapshotFeed, options.windows),
        "broker": lambda: build_feed(BrokerFeed),
        "documents": lambda: read_documents(spark, options.path),
        "digest": lambda: Digest(options.run_date, options.windows, options.thresholds),
        "database": lambda: _load_database_config(options.database),
        "pace": lambda: TriggerConfig(options.interval, options.max_files),
        "key": lambda: KEY_WITH_ASSET if options.by_asset else DEFAULT_KEY,
        "fee_required": lambda: not options.fee_optional,
    }
    return builders[name]() if name in builders else getattr(options, name)


def _add_commands(
    parser: argparse.ArgumentParser, functions: dict[str, Callable]
) -> Callable:
    """Add a command per function, with options and help taken from its signature and docstring."""
    add_command = parser.add_subparsers(required=True, metavar="COMMAND").add_parser
    for name, function in functions.items():
        doc = inspect.getdoc(function)
        # Two parameters, such as a snapshot feed and a digest, may register the same option.
        command = add_command(
            name, help=doc.splitlines()[0], description=doc, conflict_handler="resolve"
        )
        command.set_defaults(function=function)
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            _add_parameter_options(command, parameter)
        if signature.return_annotation is DataFrame:
            command.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
    return add_command


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closewatch", description=closewatch.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    add_command = _add_commands(parser, JOBS)
    _add_commands(
        add_command("query", help="Run a named query. It changes nothing."), QUERIES
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closewatch").setLevel(logging.INFO)
    spark = build_session(options.master)

    parameters = inspect.signature(options.function).parameters
    result = options.function(
        **{name: _build_argument(name, spark, options) for name in parameters}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif options.output:
        create_table(result, options.output)
    else:
        result.show()
