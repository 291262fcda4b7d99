"""Test snapshot files, the indicator table and digests. The malformed input is synthetic."""

import logging
from decimal import Decimal
from pathlib import Path

import pytest

from closewatch import Windows
from closewatch.jobs import digests, indicators
from closewatch.operators.digest import Digest
from closewatch.operators.watchlists import parse_documents
from closewatch.plans import signals
from closewatch.session import session_setting
from closewatch.sources.feeds import SnapshotFeed
from closewatch.sources.watchlists import read_documents
from tests.builders import (
    day,
    make_df,
    make_price_rows,
    read_parts,
    store,
    values,
    write_lines,
)

INDICATOR_CSV_HEADER = "date,sma_5,sma_10,rsi,yahoo_ticker"


@pytest.fixture
def priced(warehouse):
    store(
        warehouse.root,
        assets=[(1, "UP", None), (2, "YOUNG", None), (3, "UNWATCHED", None)],
        watchlist=[(1, "YOUNG"), (2, "GONE"), (3, "UP"), (4, "YOUNG")],
        price_history=make_price_rows(1, range(10, 20))
        + make_price_rows(2, [5] * 6)
        + make_price_rows(3, [1]),
    )
    return warehouse


def test_snapshot_follows_watchlist_order_and_overwrites_previous_output(priced):
    indicators.take_snapshot(priced, Windows(2, 2, 3))
    indicators.take_snapshot(priced.for_run("second"))
    assert read_parts(priced.folder("snapshot")) == [
        INDICATOR_CSV_HEADER,
        "2024-01-06,5.0,,,YOUNG",
        "2024-01-10,17.0,14.5,100.0,UP",
    ]
    missing_prices_df = priced.read_report("tickers_without_prices").filter(
        "run = 'second'"
    )
    assert values(missing_prices_df, "yahoo_ticker") == ["GONE"]


def test_snapshot_does_not_overwrite_unrelated_files(priced):
    notes_path = Path(priced.folder("snapshot"), "notes.txt")
    write_lines(notes_path, "keep me")
    with pytest.raises(FileExistsError):
        indicators.take_snapshot(priced)
    assert notes_path.exists()


def test_written_snapshot_is_readable_by_load_and_digest_jobs(priced):
    windows = Windows(3, 2, 4)
    indicators.take_snapshot(priced, windows)
    feed = SnapshotFeed(priced.folder("snapshot"), windows=windows)

    assert values(indicators.load_indicators(priced, feed), "sma_4") == [
        5,
        Decimal("17.5"),
    ]
    assert (priced.indicators(windows).count(), priced.indicators().count()) == (2, 0)
    messages_df = digests.digest_snapshots(priced, feed, Digest(day(4), windows))
    assert values(messages_df, "overbought", "bullish") == [("- UP: RSI 100.0", "UP")]


def test_load_indicators_rounds_validates_and_keeps_first_duplicate(priced, tmp_path):
    input_dir = tmp_path / "in"
    write_lines(
        input_dir / "1.csv",
        INDICATOR_CSV_HEADER,
        "2024-01-01,12.345,,NaN,UP",
        "2024-01-01,1,1,1,NEW",
    )
    write_lines(input_dir / "2.csv", INDICATOR_CSV_HEADER, "2024-01-01,9,9,9,UP")
    write_lines(input_dir / "3.csv", INDICATOR_CSV_HEADER, "2024-01-02,1,1,999.995,UP")
    write_lines(input_dir / "4.csv", INDICATOR_CSV_HEADER, "2024-01-03,1,1,high,UP")

    appended_df = indicators.load_indicators(priced, SnapshotFeed(str(input_dir)))

    assert values(appended_df) == [(day(0), Decimal("12.35"), None, None, 1)]
    reasons = values(priced.read_report("refused_snapshots"), "reason")
    assert reasons == ["line does not fit the declared fields", "rsi is too large"]
    assert values(priced.read_report("rejected_indicators"), "yahoo_ticker") == ["NEW"]
    assert indicators.load_indicators(priced, SnapshotFeed(str(input_dir))).isEmpty()


def test_indicator_backfill_skips_existing_rows(priced):
    store(priced.root, indicator_history=[(day(9), None, None, None, 1)])
    assert indicators.catch_up_indicators(priced).count() == 9 + 6
    assert indicators.catch_up_indicators(priced).isEmpty()


def test_digest_preserves_line_order_across_file_splits(spark, warehouse, tmp_path):
    tickers = [f"T{i * 7 % 300}" for i in range(300)]
    write_lines(
        tmp_path / "in" / "long.csv",
        INDICATOR_CSV_HEADER,
        *(f",2,1,35,{t}" for t in tickers),
    )
    write_lines(tmp_path / "in" / "quiet.csv", INDICATOR_CSV_HEADER, ",1,1,high,FLAT")

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 500):
        digests.digest_snapshots(
            warehouse, SnapshotFeed(str(tmp_path / "in")), Digest(day(4))
        )

    outbox_df = spark.read.parquet(f"{warehouse.folder('outbox')}/snapshots/*")
    assert values(outbox_df, "subject", "bullish") == [
        ("Assets to watch for January 05, 2024", "None"),
        ("Assets to watch for January 05, 2024", ", ".join(tickers)),
    ]
    assert values(warehouse.read_report("unreadable_snapshots"), "yahoo_ticker") == [
        "FLAT"
    ]


def test_bundle_digest_logs_malformed_lines(warehouse, tmp_path, caplog):
    lines = ("1,1,2024-01-01,2,1,35,UP", "1,2,2024-01-01,1,1,high,FLAT")
    write_lines(
        tmp_path / "in" / "bundle.csv",
        f"snapshot_id,line_no,{INDICATOR_CSV_HEADER}",
        *lines,
    )
    feed = SnapshotFeed(str(tmp_path / "in"), "bundles")

    with caplog.at_level(logging.INFO, "closewatch"):
        messages_df = digests.digest_snapshots(warehouse, feed, Digest(day(4)))

    assert values(messages_df, "bullish") == ["UP"]
    assert values(warehouse.read_report("unreadable_snapshots"), "yahoo_ticker") == [
        "FLAT"
    ]
    assert "1 rows need attention" in caplog.text


def test_digest_creates_one_message_per_valid_watchlist(spark, priced, tmp_path):
    write_lines(tmp_path / "lists" / "a.json", "{", '"tickers": ["UP", "UP"]', "}")
    write_lines(tmp_path / "lists" / "b.json", '{"tickers": []}')
    write_lines(tmp_path / "lists" / "c.json", '{"tickers": ["UP"')
    write_lines(tmp_path / "lists" / "d.json", '{"symbols": ["UP"]}')
    documents_df = read_documents(spark, str(tmp_path / "lists"))

    messages_df = digests.digest_watchlists(priced, documents_df, Digest(day(4)))

    assert values(messages_df, "bullish") == ["None", "UP"]
    reasons = values(priced.read_report("unreadable_watchlists"), "reason")
    assert reasons == ["no tickers array", "not a JSON object"]


def test_parse_documents_requires_single_json_object_and_preserves_number_literals(
    spark,
):
    expected_by_json = {
        '{"tickers":["A"]},{"end_of_input":true}] junk': None,
        '{"tickers": [01]}': None,
        '{"n": -1, "tickers": [1.50, 1.5, 1e3, "a\\"1,", [2.0], true, null]}': (
            ["1.50", "1.5", "1e3", 'a"1,', "[2.0]", "true", None]
        ),
        '{"tickers": [' + '"A", ' * 20_000 + "7]}": ["A"] * 20_000 + ["7"],
    }
    parsed_df = parse_documents(
        make_df(spark, "watchlist_files", list(enumerate(expected_by_json)))
    )
    actual = values(parsed_df, "list_id", "if(problem IS NULL, tickers, NULL)")
    assert actual == list(enumerate(expected_by_json.values()))


def test_reports_read_new_indicator_table_after_switching_windows(spark, priced):
    windows = Windows(3, 2, 4)
    for _ in range(2):
        signals_df = indicators.switch_windows(priced, windows)
        assert values(
            signals_df, "yahoo_ticker", "zone", "zone_since", "trend", "trend_since"
        ) == [
            ("UP", "overbought", day(2), "bullish", day(3)),
            ("YOUNG", None, None, None, None),
        ]
    assert (priced.indicators(windows).count(), priced.indicators().count()) == (17, 0)

    query_args = (spark, priced.root, windows)
    assert values(signals.screen_stored_indicators(*query_args), "signal") == [
        "bullish",
        "overbought",
    ]
    assert values(signals.strongest_signals(*query_args), "yahoo_ticker") == ["UP"]
    assert values(signals.zone_episodes(*query_args), "bars") == [8]
    assert values(signals.market_breadth(*query_args), "sum(bullish)") == [7]
    assert values(signals.indicator_drift(*query_args), "stale_days") == [0, 0, 0]
    assert signals.trend_shifts(*query_args).isEmpty()
