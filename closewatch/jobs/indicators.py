"""Jobs that build the indicator snapshot and the indicator table from stored prices."""

from pyspark.sql import DataFrame

from closewatch.operators import batches, episodes, indicators
from closewatch.operators.increments import prune_to_batch_dates, filter_new_rows
from closewatch.operators.series import get_daily_closes, deduplicate_indicators
from closewatch.operators.watchlists import (
    find_missing_tickers,
    get_watched_assets,
    get_watched_asset_ids,
)
from closewatch.schemas import indicator_schema
from closewatch.session import materialize, run_concurrently
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows
from closewatch.sources.exports import write_snapshot
from closewatch.sources.feeds import SnapshotFeed
from closewatch.sources.warehouse import Warehouse, create_table


def _stored_by_year(warehouse: Warehouse, windows: Windows) -> DataFrame:
    return warehouse.history_by_year(windows.table, indicator_schema(windows))


def compute_snapshot(
    warehouse: Warehouse, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the unrounded indicators for each watched asset's latest stored bar."""
    prices_df = warehouse.history("price_history")
    assets_df = warehouse.read("assets")
    return materialize(
        indicators.snapshot(prices_df, assets_df, warehouse.watchlist(), windows)
    )


def publish_snapshot(
    warehouse: Warehouse, snapshot_df: DataFrame, windows: Windows
) -> None:
    """Overwrite the snapshot file, and report `tickers_without_prices`."""
    missing_tickers_df = find_missing_tickers(warehouse.watchlist(), snapshot_df)
    run_concurrently(
        warehouse.spark,
        lambda: write_snapshot(snapshot_df, warehouse.folder("snapshot"), windows),
        lambda: warehouse.report("tickers_without_prices", missing_tickers_df),
    )


def take_snapshot(
    warehouse: Warehouse, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute each watched asset's latest indicators and overwrite the snapshot file."""
    snapshot_df = compute_snapshot(warehouse, windows)
    publish_snapshot(warehouse, snapshot_df, windows)
    return snapshot_df


def record_snapshot(
    warehouse: Warehouse, snapshot_df: DataFrame, windows: Windows
) -> DataFrame:
    """Append the rows of a computed snapshot that are not yet in the indicator table."""
    existing_df = prune_to_batch_dates(snapshot_df, _stored_by_year(warehouse, windows))
    new_df = filter_new_rows(
        indicators.to_indicator_rows(snapshot_df, windows), existing_df
    )
    return warehouse.append(windows.table, new_df)


def load_indicators(warehouse: Warehouse, snapshots: SnapshotFeed) -> DataFrame:
    """Validate snapshot files and append new rows; on duplicates, the first file takes precedence.

    Reports `refused_snapshots` and `rejected_indicators`. Existing rows are never updated.
    """
    windows = snapshots.windows
    assets_df = warehouse.read("assets")
    existing_df = _stored_by_year(warehouse, windows)
    converted_df = batches.convert_snapshots(snapshots.read(warehouse.spark), windows)
    validated_batches = batches.vet_batches(converted_df, windows.columns)
    appended_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            windows.table, validated_batches.unseen_in(existing_df, assets_df)
        ),
        lambda: warehouse.report("refused_snapshots", validated_batches.refused),
        lambda: warehouse.report(
            "rejected_indicators", validated_batches.rejects(assets_df)
        ),
    )
    return appended_df


def backfill_indicators(
    warehouse: Warehouse, destination: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Write a new indicator table with a row for every stored bar of every asset."""
    indicators_df = indicators.with_indicators(
        get_daily_closes(warehouse.read("price_history")), windows
    )
    return create_table(
        indicators.to_indicator_rows(indicators_df, windows), destination
    )


def catch_up_indicators(
    warehouse: Warehouse, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Fill gaps in the watched assets' indicators left by missed runs or late-arriving bars."""
    prices_df = warehouse.history("price_history")
    assets_df = warehouse.read("assets")
    closes_df = get_daily_closes(
        prices_df, get_watched_asset_ids(assets_df, warehouse.watchlist())
    )
    indicators_df = indicators.to_indicator_rows(
        indicators.with_indicators(closes_df, windows), windows
    )
    return warehouse.append(
        windows.table, filter_new_rows(indicators_df, warehouse.indicators(windows))
    )


def switch_windows(
    warehouse: Warehouse, windows: Windows, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Backfill the full indicator history for the given windows and return watchlist signals.

    Each window configuration has its own table, to which missing rows are appended. The result has
    each watched asset's latest stored row, its zone and trend, and their start dates.
    """
    indicators_df = indicators.with_indicators(
        get_daily_closes(warehouse.history("price_history")), windows
    )
    new_df = filter_new_rows(
        indicators.to_indicator_rows(indicators_df, windows),
        warehouse.indicators(windows),
    )
    warehouse.append(windows.table, new_df)

    history_df = deduplicate_indicators(warehouse.indicators(windows), windows)
    watched_df = get_watched_assets(
        warehouse.read("assets"), warehouse.watchlist()
    ).drop("pos")
    return watched_df.join(
        episodes.current_signals(history_df, windows, thresholds), "asset_id"
    )
