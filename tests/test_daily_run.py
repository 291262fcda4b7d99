"""End-to-end tests of the daily job, including the CLI. The malformed input is synthetic."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from closewatch import Warehouse, cli
from closewatch.jobs import daily
from closewatch.plans.catalog import QUERIES
from closewatch.settings import RUN_DATE_ENV_VAR
from closewatch.sources.feeds import VendorFeed
from closewatch.sources.summaries import IncrementalSummary
from tests.builders import (
    day,
    write_vendor_delivery,
    make_df,
    make_price_rows,
    read_parts,
    store,
    values,
    write_lines,
)

EXPECTED_MESSAGE = """Subject: Assets to watch for January 11, 2024

Signals as of January 11, 2024

Oversold, consider buying (RSI below 30):
None

Overbought, consider selling (RSI above 70):
- UP: RSI 100.0
- STALE: RSI 100.0

Bullish (5-bar average above 10-bar average):
UP, STALE

Bearish (5-bar average below 10-bar average):
None""".splitlines()


@pytest.fixture
def installation(warehouse, tmp_path) -> tuple[Warehouse, VendorFeed]:
    store(
        warehouse.root,
        assets=[(1, "STALE", None), (2, "UP", None)],
        price_history=make_price_rows(1, range(1, 11), first=-50)
        + make_price_rows(2, range(1, 10)),
    )
    write_lines(tmp_path / "tickers.json", '{"tickers": ["UP", "STALE", "NEW", "UP"]}')
    landing_dir = tmp_path / "landing"
    write_vendor_delivery(landing_dir, "UP", 1, {8: 99, 9: 10, 10: "oops", 11: 0})
    write_vendor_delivery(landing_dir, "STALE", 2, {9: "1e12"})
    write_vendor_delivery(landing_dir, "NEW", 3, {9: 1})
    configured_warehouse = replace(
        warehouse, locations={"watchlist.json": str(tmp_path / "tickers.json")}
    )
    return configured_warehouse, VendorFeed(str(landing_dir))


def assert_ran_once(warehouse: Warehouse) -> None:
    assert warehouse.history("price_history").count() == 20
    assert values(warehouse.indicators(), "asset_id", "bar_date") == [
        (1, day(-41)),
        (2, day(9)),
    ]
    (message_dir,) = Path(warehouse.folder("outbox"), "daily").iterdir()
    assert read_parts(message_dir) == EXPECTED_MESSAGE
    assert len(read_parts(warehouse.folder("snapshot"))) == 3
    assert len(read_parts(Path(warehouse.folder("staging"), "ticker=UP"))) == 2
    assert values(warehouse.read_report("malformed_bars"), "close_price") == ["oops"]
    assert values(warehouse.read_report("refused_price_batches"), "batch_id") == [
        "STALE"
    ]
    assert values(warehouse.read_report("rejected_prices"), "yahoo_ticker") == ["NEW"]
    assert values(warehouse.read_report("tickers_without_prices"), "yahoo_ticker") == [
        "NEW"
    ]


def test_daily_run_reports_invalid_input_and_is_idempotent(installation):
    warehouse, vendor_feed = installation
    entries = values(daily.daily_run(warehouse, vendor_feed, day(10)))
    assert_ran_once(warehouse)
    assert values(daily.daily_run(warehouse, vendor_feed, day(10))) == entries
    assert_ran_once(warehouse)


def test_daily_run_recovers_from_interruption_at_each_stage(installation, monkeypatch):
    warehouse, vendor_feed = installation

    def interrupt(*_):
        raise InterruptedError

    stages = ("append_prices", "compute_snapshot", "record_snapshot")
    for target, stage in [
        (IncrementalSummary, "advance"),
        *((daily, stage) for stage in stages),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, stage, interrupt)
            daily.daily_run(warehouse, vendor_feed, day(10))
    daily.daily_run(warehouse, vendor_feed, day(10))
    assert_ran_once(warehouse)


def corrupt_preserving_metadata(file: Path) -> None:
    """Overwrite a file with invalid bytes, preserving its size, access time and modification time."""
    original_stat = file.stat()
    file.write_bytes(b"?" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_incremental_run_reads_only_new_files_and_matches_full_run(
    spark, installation, tmp_path
):
    warehouse, vendor_feed = installation
    landing_dir = Path(vendor_feed.path)
    table_dir = Path(warehouse.table("price_history"))
    assets = [(1, "STALE", None), (2, "UP", None), (3, "LATER", None)]
    store(tmp_path / "grown", assets=assets)
    write_vendor_delivery(landing_dir, "LATER", 4, {3: 7, 4: 8})
    daily.daily_run(warehouse, vendor_feed, day(10))

    processed_deliveries = list(landing_dir.rglob("*.csv"))
    late_bars = make_price_rows(3, range(9, 19), first=-9)
    warehouse.append("price_history", make_df(spark, "price_history", late_bars))
    write_vendor_delivery(landing_dir, "STALE", 5, {9: 0.5})
    write_lines(tmp_path / "tickers.json", '{"tickers": ["LATER", "UP", "STALE"]}')
    updated_locations = {
        **warehouse.locations,
        "assets": str(tmp_path / "grown" / "assets.parquet"),
    }
    warehouse = replace(warehouse, locations=updated_locations)
    trial_warehouse = warehouse.trial()
    expected_entries = values(daily.daily_run(trial_warehouse, vendor_feed, day(11)))
    expected_prices = values(trial_warehouse.history("price_history"))
    assert {entry[2:4] for entry in expected_entries} == {
        (1, day(9)),
        (2, day(11)),
        (3, day(4)),
    }

    for delivery in processed_deliveries:
        corrupt_preserving_metadata(delivery)
    assert values(daily.daily_run(warehouse, vendor_feed, day(11))) == expected_entries
    assert values(warehouse.history("price_history")) == expected_prices

    # The price table need not be read when every bar is already in the summary of recent closes.
    for file in table_dir.rglob("*.parquet"):
        corrupt_preserving_metadata(file)
    assert values(daily.daily_run(warehouse, vendor_feed, day(12))) == expected_entries


def test_summary_resets_on_earlier_date_or_changed_files(spark, warehouse):
    IncrementalSummary(warehouse, "any", {"a": "1", "b": "1"}, day(5)).advance(
        spark.range(1)
    )

    def get_new_files(as_of: date, **files: str) -> str:
        return "".join(IncrementalSummary(warehouse, "any", files, as_of).new_files)

    assert get_new_files(day(5), a="1", b="1", c="1") == "c"
    assert get_new_files(day(4), a="1", b="1", c="1") == "abc"
    assert get_new_files(day(6), a="1", c="1") == "ac"
    assert get_new_files(day(6), a="1", b="2") == "ab"


def test_queries_default_to_today_and_use_table_location_overrides(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    store(
        tmp_path / "moved",
        price_history=make_price_rows(1, [4321], (date.today() - day(0)).days),
    )
    location_override = f"price_history={tmp_path}/moved/price_history.parquet"
    cli.main(
        [
            "query",
            "filter_period",
            "--warehouse",
            str(tmp_path),
            "--at",
            location_override,
        ]
    )
    assert "4321" in capsys.readouterr().out


def test_daily_run_fails_on_malformed_watchlist(installation, tmp_path):
    write_lines(tmp_path / "tickers.json", '{"tickers": ["UP",')
    with pytest.raises(ValueError, match="tickers array"):
        daily.daily_run(*installation, day(10))


def test_cli_runs_jobs_and_queries(spark, installation, tmp_path, monkeypatch, capsys):
    warehouse, vendor_feed = installation
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    location_args = [
        "--warehouse",
        warehouse.root,
        "--at",
        f"watchlist.json={tmp_path}/tickers.json",
    ]

    cli.main(["take-snapshot", *location_args, "--trial", "--windows", "2,2,3"])
    assert "sma_3" in capsys.readouterr().out
    assert not Path(warehouse.folder("snapshot")).exists()

    cli.main(
        ["daily-run", vendor_feed.path, *location_args, "--run-date", "2024-01-11"]
    )
    assert_ran_once(warehouse)

    cli.main(
        [
            "query",
            "lookback_rows",
            *location_args[:2],
            "--output",
            str(tmp_path / "recent"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "recent")).count() == 20


def test_every_command_has_help():
    parser = cli.build_parser()
    for command in [[job] for job in cli.JOBS] + [["query", name] for name in QUERIES]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
