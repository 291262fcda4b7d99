"""Streaming jobs that update signals and raise alerts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closewatch.functions.signals import TRADE_ZONES, zone
from closewatch.operators.increments import prune_to_batch_dates, filter_new_rows
from closewatch.operators.indicators import with_indicators
from closewatch.operators.screens import with_signals
from closewatch.operators.series import CUMULATIVE_WINDOW, recent_closes
from closewatch.schemas import BAR_KEY, TABLE_SCHEMAS, to_ddl
from closewatch.session import materialize
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows
from closewatch.sources import folders
from closewatch.sources.feeds import SnapshotFeed, create_stream_reader
from closewatch.sources.warehouse import Warehouse, read_parquet
from closewatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

CURRENT_SIGNALS = "current_signals"
SIGNAL_ALERTS = "signal_alerts"


def update_current_signals(
    current_df: DataFrame | None,
    prices_df: DataFrame,
    windows: Windows,
    thresholds: Thresholds,
) -> DataFrame:
    """Update each asset's latest signals with the new bars in `prices_df`.

    Each row stores the `recent_closes` in its indicators' lookback window. Older bars can no longer
    affect the result, and reprocessing the same bar is idempotent.
    """
    closes_df = prices_df.select(*BAR_KEY, "close_price")
    if current_df is not None:
        closes_df = closes_df.unionByName(
            current_df.selectExpr("asset_id", "inline(recent_closes)")
        )
    indicators_df = with_indicators(
        recent_closes(closes_df, windows.lookback_bars), windows
    )
    latest_df = indicators_df.selectExpr(
        "*",
        f"collect_list(struct(bar_date, close_price)) OVER {CUMULATIVE_WINDOW} AS recent_closes",
    ).filter("bars_back = 0")
    return with_signals(latest_df, windows, thresholds).select(
        *BAR_KEY, *windows.columns, "zone", "trend", "recent_closes"
    )


def current_signals(
    warehouse: Warehouse, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the latest output of `track_signals`, which is empty until a bar is processed."""
    current_df = warehouse.current(CURRENT_SIGNALS)
    if current_df is None:
        empty_prices_df = read_parquet(warehouse.spark, TABLE_SCHEMAS["price_history"])
        current_df = update_current_signals(
            None, empty_prices_df, windows, DEFAULT_THRESHOLDS
        )
    return current_df.drop("recent_closes")


def track_signals(
    warehouse: Warehouse,
    pace: TriggerConfig = AVAILABLE_NOW,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Stream new loads from the price table and keep `current_signals` up to date.

    Read the result with `current_signals`. Bars may arrive in any order.
    """

    def process_batch(batch_warehouse: Warehouse, prices_df: DataFrame) -> None:
        updated_df = update_current_signals(
            batch_warehouse.current(CURRENT_SIGNALS), prices_df, windows, thresholds
        )
        batch_warehouse.supersede(CURRENT_SIGNALS, updated_df)

    folders.make_dirs(warehouse.spark, warehouse.table("price_history"))
    price_streams = (
        create_stream_reader(warehouse.spark, pace.max_files)
        .schema(to_ddl(TABLE_SCHEMAS["price_history"]))
        .parquet(path, recursiveFileLookup=True)
        for path in warehouse.stored_paths("price_history")
    )
    return start(
        warehouse,
        "track_signals",
        reduce(DataFrame.unionByName, price_streams),
        process_batch,
        pace,
    )


def raise_alerts(
    warehouse: Warehouse,
    snapshots: SnapshotFeed,
    pace: TriggerConfig = AVAILABLE_NOW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Append each buy or sell signal to `signal_alerts` when it first appears in a snapshot."""

    def append_new_alerts(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        alerts_df = materialize(
            batch_df.filter("yahoo_ticker IS NOT NULL AND bar_date IS NOT NULL")
            .select("yahoo_ticker", "bar_date", zone(thresholds).alias("signal"))
            .filter(f"signal IN {TRADE_ZONES}")
            .distinct()
        )
        existing_df = prune_to_batch_dates(
            alerts_df, batch_warehouse.history_by_year(SIGNAL_ALERTS)
        )
        batch_warehouse.append(
            SIGNAL_ALERTS,
            filter_new_rows(alerts_df, existing_df, ["yahoo_ticker", "signal"]),
        )

    stream_df = snapshots.stream(warehouse.spark, pace.max_files)
    return start(warehouse, "raise_alerts", stream_df, append_new_alerts, pace)
