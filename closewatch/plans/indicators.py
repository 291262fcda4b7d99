"""Queries that compute moving averages and the RSI from stored prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closewatch.jobs import indicators as jobs
from closewatch.operators import indicators, smoothing
from closewatch.operators.periods import date_condition_sql
from closewatch.operators.series import get_weekly_closes
from closewatch.plans.inputs import read_daily_closes, tables, create_scratch_warehouse
from closewatch.plans.loads import new_prices
from closewatch.settings import DEFAULT_WINDOWS, Windows
from closewatch.sources.warehouse import DataDir, read_table

SLOW_WINDOWS = Windows(rsi=14, short=20, long=50)


def indicator_snapshot(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each watched asset's latest indicators, as written to the snapshot file."""
    return jobs.take_snapshot(create_scratch_warehouse(spark, data_dir), windows)


def snapshot_as_of(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = date(2024, 9, 30),
    windows: Windows = SLOW_WINDOWS,
) -> DataFrame:
    """Recompute the snapshot as of a past date with the given windows."""
    prices, assets, watchlist = tables(
        spark, data_dir, "price_history", "assets", "watchlist"
    )
    prices_as_of = prices.filter(date_condition_sql("max", as_of))
    snapshot = indicators.snapshot(prices_as_of, assets, watchlist, windows)
    return snapshot.select("asset_id", "yahoo_ticker", "bar_date", *windows.columns)


def indicator_backfill(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Backfill the full indicator history, with one row per stored bar."""
    scratch_warehouse = create_scratch_warehouse(spark, data_dir)
    return jobs.backfill_indicators(
        scratch_warehouse, scratch_warehouse.table("backfilled_indicators"), windows
    )


def indicator_catch_up(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the rows that a catch-up run adds to the watched assets' indicator history."""
    return jobs.catch_up_indicators(create_scratch_warehouse(spark, data_dir))


def switch_indicator_windows(
    spark: SparkSession, data_dir: DataDir, windows: Windows = SLOW_WINDOWS
) -> DataFrame:
    """Rebuild the history for new windows and return the watchlist's signals and start dates."""
    return jobs.switch_windows(create_scratch_warehouse(spark, data_dir), windows)


def late_bar_restatement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the historical indicator values that loading the staged prices would invalidate."""
    prices = read_table(spark, data_dir, "price_history")
    return indicators.find_restated_indicators(prices, new_prices(spark, data_dir))


def rolling_gain_loss(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the RSI inputs for each bar: gain, loss and their rolling means."""
    return indicators.gains_and_losses(read_daily_closes(spark, data_dir))


def daily_indicators(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each daily close with its unrounded indicators, for charting."""
    return indicators.with_indicators(read_daily_closes(spark, data_dir), windows)


def weekly_indicators(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute indicators on weekly closes, for long-term investing."""
    weekly_closes = get_weekly_closes(read_table(spark, data_dir, "price_history"))
    return indicators.with_indicators(weekly_closes, windows).withColumnRenamed(
        "bar_date", "week_start"
    )


def smoothed_indicators(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI for each bar."""
    return smoothing.compute_smoothed_indicators(
        read_daily_closes(spark, data_dir), windows
    )
