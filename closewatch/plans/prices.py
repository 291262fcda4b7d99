"""Lookups and data quality checks on the stored price table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewatch.jobs import prices as jobs
from closewatch.operators import periods, quality, series
from closewatch.operators.assets import with_tickers
from closewatch.plans.inputs import (
    read_listed_assets,
    read_daily_closes,
    tables,
    create_scratch_warehouse,
    watched,
)
from closewatch.settings import DEFAULT_WINDOWS, Windows, get_default_run_date
from closewatch.sources.warehouse import DataDir, read_table


def close_range_lookup(
    spark: SparkSession,
    data_dir: DataDir,
    first: date = date(2024, 7, 1),
    last: date = date(2024, 9, 30),
    ticker: str | None = None,
) -> DataFrame:
    """Return stored closes in an inclusive date range for `ticker` (default: all watched tickers)."""
    prices_df, assets_df = tables(spark, data_dir, "price_history", "assets")
    if ticker is None:
        selected_assets_df = watched(spark, data_dir)
    else:
        selected_assets_df = assets_df.filter(F.col("yahoo_ticker") == ticker)
    ticker_prices_df = with_tickers(
        prices_df.filter(F.col("bar_date").between(first, last)), selected_assets_df
    )
    return ticker_prices_df.select(
        "yahoo_ticker", "asset_id", "bar_date", "close_price"
    )


def filter_period(
    spark: SparkSession,
    data_dir: DataDir,
    period: str = "1y",
    as_of: date | None = None,
) -> DataFrame:
    """Return each asset's closes within the given period."""
    prices_df = read_table(spark, data_dir, "price_history")
    as_of = as_of or get_default_run_date()
    closes_df = series.get_daily_closes(
        prices_df.filter(periods.date_condition_sql(period, as_of))
    )
    return periods.filter_period(closes_df, period, as_of)


def period_coverage(
    spark: SparkSession, data_dir: DataDir, as_of: date | None = None
) -> DataFrame:
    """Summarize each asset's price coverage for each of the ten periods."""
    return periods.period_coverage(
        read_daily_closes(spark, data_dir), as_of or get_default_run_date()
    )


def lookback_calendar(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each asset's closes in the longest window (in calendar days) up to its latest date."""
    return series.filter_recent_days(
        read_table(spark, data_dir, "price_history"), windows.lookback_days
    )


def lookback_rows(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the recent bars needed to compute each asset's latest indicators."""
    return series.recent_closes(
        read_table(spark, data_dir, "price_history"), windows.lookback_bars
    )


def latest_price_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each asset's latest stored date and how many days it lags its market."""
    prices_df = read_table(spark, data_dir, "price_history")
    return quality.staleness(prices_df, read_listed_assets(spark, data_dir))


def missing_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the trading-day gaps that missed runs left in each asset's history."""
    prices_df = read_table(spark, data_dir, "price_history")
    return quality.missing_sessions(prices_df, read_listed_assets(spark, data_dir))


def refetch_plan(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date | None = None,
    grace_days: int = 4,
) -> DataFrame:
    """Return the shortest vendor period that would backfill each watched ticker's gaps."""
    prices_df = read_table(spark, data_dir, "price_history")
    listings_df = read_listed_assets(spark, data_dir)
    watched_df = watched(spark, data_dir)
    return quality.build_refetch_plan(
        prices_df, listings_df, watched_df, as_of or get_default_run_date(), grace_days
    )


def price_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count rows with nulls, duplicate dates and invalid bars per stored asset."""
    return quality.audit_prices(*tables(spark, data_dir, "price_history", "assets"))


def price_jumps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find jumps in stored closes, such as unadjusted splits, that would trigger false signals."""
    return quality.price_jumps(read_daily_closes(spark, data_dir))


def repair_price_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the price table deduplicated to one bar per known asset and date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return jobs.repair_prices(warehouse, warehouse.table("repaired_prices"))
