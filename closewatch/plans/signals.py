"""Queries that screen for signals in the latest data and the stored indicator history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closewatch.jobs.digests import digest_watchlists
from closewatch.operators import episodes, quality, screens, sketches
from closewatch.operators.digest import Digest
from closewatch.operators.indicators import snapshot
from closewatch.operators.series import get_latest_indicators, recent_closes
from closewatch.operators.watchlists import get_watched_asset_ids
from closewatch.plans.inputs import (
    read_listed_assets,
    read_daily_closes,
    read_indicator_history,
    read_deduplicated_indicators,
    read_daily_rsi,
    tables,
    create_scratch_warehouse,
    watched,
)
from closewatch.session import materialize
from closewatch.settings import (
    DEFAULT_THRESHOLDS,
    DEFAULT_WINDOWS,
    Thresholds,
    Windows,
    get_default_run_date,
)
from closewatch.sources.warehouse import DataDir, read_table


def latest_signals(
    spark: SparkSession,
    data_dir: DataDir,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each watched asset's latest indicators with any buy, sell or trend signal."""
    latest_df = snapshot(
        *tables(spark, data_dir, "price_history", "assets", "watchlist"), windows
    )
    indicators_df = latest_df.select(
        "asset_id", "yahoo_ticker", "bar_date", *windows.columns
    )
    return screens.with_signals(indicators_df, windows, thresholds)


def signal_changes(
    spark: SparkSession,
    data_dir: DataDir,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find watched assets whose zone or trend changed on their latest bar."""
    prices_df, assets_df, watchlist_df = tables(
        spark, data_dir, "price_history", "assets", "watchlist"
    )
    changes_df = screens.detect_signal_changes(
        prices_df, get_watched_asset_ids(assets_df, watchlist_df), windows, thresholds
    )
    return watched(spark, data_dir).join(changes_df, "asset_id").drop("pos")


def doubtful_signals(
    spark: SparkSession, data_dir: DataDir, as_of: date | None = None, max_days: int = 7
) -> DataFrame:
    """Find watchlist signals that need review because of price jumps, date gaps or stale bars."""
    prices_df, assets_df, watchlist_df = tables(
        spark, data_dir, "price_history", "assets", "watchlist"
    )
    recent_df = recent_closes(
        prices_df,
        DEFAULT_WINDOWS.lookback_bars,
        get_watched_asset_ids(assets_df, watchlist_df),
    )
    unreliable_df = quality.find_unreliable_signals(
        recent_df, as_of or get_default_run_date(), max_days
    )
    return assets_df.select("asset_id", "yahoo_ticker").join(unreliable_df, "asset_id")


def screen_signals(
    spark: SparkSession, data_dir: DataDir, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return every signal triggered by each row of the snapshot files."""
    signals_df = screens.screen(
        read_table(spark, data_dir, "snapshot_files"), thresholds=thresholds
    )
    return signals_df.select(
        "snapshot_id", "line_no", "signal", "yahoo_ticker", "bar_date", "rsi"
    )


def signal_lists(
    spark: SparkSession, data_dir: DataDir, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build each snapshot's five ordered signal lists, including undervalued, which digests omit."""
    snapshots_df = read_table(spark, data_dir, "snapshot_files")
    return screens.build_signal_lists(snapshots_df, thresholds=thresholds)


def digest_text(
    spark: SparkSession, data_dir: DataDir, as_of: date | None = None
) -> DataFrame:
    """Render the watchlist digest as numbered lines of text, using the currently stored prices."""
    digest = Digest(as_of or get_default_run_date())
    latest_df = materialize(
        snapshot(*tables(spark, data_dir, "price_history", "assets", "watchlist"))
    )
    return digest.lines(digest.numbered_entries(latest_df))


def watchlist_digests(
    spark: SparkSession, data_dir: DataDir, as_of: date | None = None
) -> DataFrame:
    """Build the four digest sections for every parseable watchlist document."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    messages_df = digest_watchlists(
        warehouse,
        warehouse.read("watchlist_files"),
        Digest(as_of or get_default_run_date()),
    )
    return messages_df.drop("subject", "body")


def screen_stored_indicators(
    spark: SparkSession,
    data_dir: DataDir,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Screen the watchlist using each asset's latest stored indicator row."""
    latest_df = get_latest_indicators(
        read_indicator_history(spark, data_dir, windows), windows
    )
    signals_df = screens.screen(
        latest_df.join(watched(spark, data_dir), "asset_id"), windows, thresholds
    )
    return signals_df.select(
        "asset_id", "signal", "pos", "yahoo_ticker", "bar_date", "rsi"
    )


def strongest_signals(
    spark: SparkSession,
    data_dir: DataDir,
    windows: Windows = DEFAULT_WINDOWS,
    places: int = 10,
) -> DataFrame:
    """Rank the strongest buy and sell signals in each market."""
    latest_df = get_latest_indicators(
        read_indicator_history(spark, data_dir, windows), windows
    )
    with_markets_df = latest_df.join(read_listed_assets(spark, data_dir), "asset_id")
    return screens.rank_strongest_signals(with_markets_df, places)


def trend_shifts(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Find every crossover of each asset's short and long moving averages."""
    return episodes.find_trend_reversals(
        read_deduplicated_indicators(spark, data_dir, windows), windows
    )


def zone_episodes(
    spark: SparkSession,
    data_dir: DataDir,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report how long each asset stayed overbought, oversold or undervalued."""
    return episodes.zone_episodes(read_daily_rsi(spark, data_dir, windows), thresholds)


def market_breadth(
    spark: SparkSession,
    data_dir: DataDir,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute asset counts by signal and the mean RSI for each market and day."""
    indicators_df = read_deduplicated_indicators(spark, data_dir, windows)
    return episodes.market_breadth(
        indicators_df, read_listed_assets(spark, data_dir), windows, thresholds
    )


def indicator_drift(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compare stored and recomputed indicators to show which assets need a backfill."""
    indicators_df = read_deduplicated_indicators(spark, data_dir, windows)
    return episodes.indicator_drift(
        indicators_df, read_daily_closes(spark, data_dir), windows
    )


def approx_rsi_quantiles(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Estimate daily RSI quantiles across assets to show how extreme the thresholds are."""
    return sketches.estimate_rsi_quantiles(read_daily_rsi(spark, data_dir, windows))
