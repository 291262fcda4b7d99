"""Streaming tests for late data, restarts and mid-batch failures. Corrupt input is synthetic."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from closewatch import Warehouse
from closewatch.schemas import BROKER_FIELDS
from closewatch.sources.feeds import BrokerFeed, SnapshotFeed, VendorFeed
from closewatch.streaming import loads, signals
from closewatch.streaming.runner import TriggerConfig
from tests.builders import (
    day,
    write_vendor_delivery,
    write_broker_export,
    make_fill_line,
    make_df,
    make_price_rows,
    store,
    values,
    write_lines,
)


def run_and_count_batches(start_query: Callable, *query_args) -> int:
    """Run a stream until all available input is processed and return its micro-batch count."""
    query = start_query(*query_args)
    query.awaitTermination()
    return sum("addBatch" in progress.durationMs for progress in query.recentProgress)


def run_and_fail_before_commit(
    method_name: str, start_query: Callable, *query_args
) -> None:
    """Run a stream and inject a failure after the write but before the checkpoint commit."""
    original_write = getattr(Warehouse, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, method_name, write_then_fail)
        run_and_count_batches(start_query, *query_args)


def test_price_ingestion_accepts_late_bars_and_ignores_revisions(warehouse, tmp_path):
    store(warehouse.root, assets=[(1, "AAA", None)])
    landing_dir = tmp_path / "landing"
    vendor_feed = VendorFeed(str(landing_dir))
    write_vendor_delivery(landing_dir, "AAA", 1, {0: 1, 1: "1e12"})
    write_vendor_delivery(landing_dir, "AAA", 2, {0: 2, 1: "oops"})
    write_vendor_delivery(landing_dir, "NEW", 3, {0: 3})
    run_and_fail_before_commit("append", loads.ingest_prices, warehouse, vendor_feed)

    write_vendor_delivery(landing_dir, "AAA", 4, {0: 4, -3000: 5})
    assert run_and_count_batches(loads.ingest_prices, warehouse, vendor_feed) == 2
    assert run_and_count_batches(loads.ingest_prices, warehouse, vendor_feed) == 0

    stored_rows = values(warehouse.history("price_history"), "bar_date", "close_price")
    assert stored_rows == [(day(-3000), 5), (day(0), 2)]
    for report in ("malformed_bars", "refused_price_batches", "rejected_prices"):
        assert warehouse.read_report(report).count() == 1


def test_stream_started_on_empty_directory_ingests_new_files(warehouse, tmp_path):
    store(warehouse.root, assets=[(1, "AAA", None)])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = loads.ingest_prices(
        warehouse, VendorFeed(str(landing_dir)), interval="1 second"
    )
    try:
        write_vendor_delivery(tmp_path / "download", "AAA", 1, {0: 7})
        (tmp_path / "download" / "yahoo_ticker=AAA").rename(
            landing_dir / "yahoo_ticker=AAA"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.history("price_history"), "close_price") == [7]


def process_available_data(start_query: Callable, *query_args) -> None:
    query = start_query(*query_args)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_trades_are_written_exactly_once_across_restart(warehouse, tmp_path):
    store(warehouse.root, assets=[(1, "AAA", "XX0000000001")])
    broker_feed = BrokerFeed(str(tmp_path / "in"))
    write_broker_export(tmp_path / "in" / "1.csv", make_fill_line(), make_fill_line())
    run_and_fail_before_commit("append", loads.import_trades, warehouse, broker_feed)

    write_broker_export(
        tmp_path / "in" / "2.csv", make_fill_line(), make_fill_line(quantity="2")
    )
    write_broker_export(
        tmp_path / "in" / "3.csv",
        make_fill_line(quantity="2"),
        make_fill_line(quantity="3"),
    )
    run_and_count_batches(loads.import_trades, warehouse, broker_feed)

    assert values(warehouse.history("trade_history"), "quantity") == [2, 3, 10, 10]


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_lowest_delivery_id_takes_precedence_regardless_of_arrival_order(
    warehouse, tmp_path, interval
):
    store(warehouse.root, assets=[(1, "AAA", None)])
    write_vendor_delivery(tmp_path / "in", "AAA", 2, {0: 2})
    os.utime(next(tmp_path.rglob("bars.csv")), (1e9, 1e9))
    write_vendor_delivery(tmp_path / "in", "AAA", 1, {0: 1})
    process_available_data(
        loads.ingest_prices, warehouse, VendorFeed(str(tmp_path / "in")), interval
    )
    assert values(warehouse.history("price_history"), "close_price") == [1]


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_export_split_across_bundles_preserves_identical_fills(
    spark, warehouse, tmp_path, interval
):
    store(warehouse.root, assets=[(1, "AAA", "XX0000000001")])
    write_broker_export(tmp_path / "1.csv", make_fill_line(), make_fill_line())
    lines_df = BrokerFeed(str(tmp_path / "1.csv")).read(spark)
    broker_feed = BrokerFeed(str(tmp_path / "in"), "bundles")
    export_df = lines_df.selectExpr("1 AS file_id", "line_no", *BROKER_FIELDS)
    broker_feed.pack(export_df.repartitionByRange(2, "line_no"))
    assert len(list(Path(broker_feed.path).rglob("part-*.csv"))) == 2

    process_available_data(loads.import_trades, warehouse, broker_feed, interval)

    assert values(warehouse.history("trade_history"), "quantity") == [10, 10]


def test_trial_warehouse_tracks_signals_from_base_prices(warehouse):
    store(warehouse.root, price_history=make_price_rows(1, range(10, 20)))
    trial_warehouse = warehouse.trial()
    run_and_count_batches(
        signals.track_signals, trial_warehouse, TriggerConfig(max_files=1)
    )
    assert values(trial_warehouse.current(signals.CURRENT_SIGNALS), "zone") == [
        "overbought"
    ]


def test_delivery_monitor_does_not_double_count_after_restart(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    vendor_feed = VendorFeed(str(landing_dir))
    write_vendor_delivery(landing_dir, "AAA.QA", 1, {0: 1, 1: ""})
    run_and_fail_before_commit(
        "supersede", loads.monitor_deliveries, warehouse, vendor_feed
    )

    write_vendor_delivery(landing_dir, "BBB.QA", 2, {0: 1})
    run_and_count_batches(loads.monitor_deliveries, warehouse, vendor_feed)

    counts_df = warehouse.current(loads.DELIVERY_COUNTS).filter("market = 'QA'")
    assert values(counts_df, "sum(row_count)", "sum(incomplete_rows)") == [(3, 1)]


def test_late_bars_update_signals_without_rereading_processed_files(spark, warehouse):
    bars = make_price_rows(1, range(10, 22))
    late_bars = [bars.pop(8), bars.pop(0)]
    warehouse.append("price_history", make_df(spark, "price_history", bars))
    run_and_fail_before_commit("supersede", signals.track_signals, warehouse)
    run_and_count_batches(signals.track_signals, warehouse)
    assert values(warehouse.current(signals.CURRENT_SIGNALS), "sma_5") == [18.6]

    for processed_file in Path(warehouse.table("price_history")).rglob("part-*"):
        processed_file.write_text("no longer readable")
    warehouse.append("price_history", make_df(spark, "price_history", late_bars))
    run_and_count_batches(signals.track_signals, warehouse)

    current_df = warehouse.current(signals.CURRENT_SIGNALS).drop("recent_closes")
    assert values(current_df) == [(1, day(11), 19, 16.5, 100, "overbought", "bullish")]


def test_alerts_are_raised_exactly_once(warehouse, tmp_path):
    snapshot_feed = SnapshotFeed(str(tmp_path / "in"))
    write_lines(
        tmp_path / "in" / "1.csv",
        "header",
        "2024-01-01,,,20,AAA",
        "2024-01-01,,,21,AAA",
    )
    run_and_fail_before_commit("append", signals.raise_alerts, warehouse, snapshot_feed)

    write_lines(
        tmp_path / "in" / "2.csv",
        "header",
        "2024-01-01,,,22,AAA",
        "2024-01-01,,,80,AAA",
    )
    run_and_count_batches(signals.raise_alerts, warehouse, snapshot_feed)

    assert values(warehouse.history(signals.SIGNAL_ALERTS), "signal") == [
        "overbought",
        "oversold",
    ]
