"""Queries on broker exports, asset matching and stored trades."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closewatch.jobs.trades import load_trades
from closewatch.operators import assets, fills, matching, portfolio, sketches, valuation
from closewatch.plans.inputs import (
    read_listed_assets,
    read_daily_rsi,
    tables,
    create_scratch_warehouse,
)
from closewatch.settings import DEFAULT_WINDOWS, Windows, get_default_run_date
from closewatch.sources.feeds import BrokerFeed
from closewatch.sources.warehouse import DataDir, read_table


def new_trades(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the fills that importing the broker's exports would append."""
    existing_df = read_table(spark, data_dir, "trade_history")
    validated_exports = fills.vet_exports(BrokerFeed.stored_in(data_dir).read(spark))
    return validated_exports.unseen_in(
        existing_df, read_table(spark, data_dir, "assets")
    )


def load_trades_by_asset(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the fills appended when the deduplication key includes the asset and fees are optional."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    broker_feed = BrokerFeed.stored_in(data_dir)
    return load_trades(
        warehouse, broker_feed, key=fills.KEY_WITH_ASSET, fee_required=False
    )


def broker_file_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how an import would handle the rows of each broker export."""
    validated_df = fills.judge_lines(BrokerFeed.stored_in(data_dir).read(spark))
    return fills.file_report(validated_df, read_table(spark, data_dir, "assets"))


def unmatched_isins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find traded ISINs that are missing from the asset table and need manual matching."""
    return assets.unmatched_isins(*tables(spark, data_dir, "broker_exports", "assets"))


def suggest_isin_matches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Suggest an asset for each unmatched ISIN based on fill prices or string similarity."""
    table_names = ("broker_exports", "assets", "price_history")
    return matching.suggest_assets(*tables(spark, data_dir, *table_names))


def approx_most_traded(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the most frequent ISINs in the exports so they can be matched first."""
    return sketches.find_frequent_isins(read_table(spark, data_dir, "broker_exports"))


def asset_identity_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group asset rows linked by shared tickers or ISINs, which cause join fan-out during loads."""
    return assets.identity_groups(read_table(spark, data_dir, "assets"))


def position_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each asset's running position and cash flow by day."""
    return portfolio.position_history(read_table(spark, data_dir, "trade_history"))


def holdings_signals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return holdings valued at the latest close, with their current zone and trend."""
    return portfolio.holdings(
        *tables(spark, data_dir, "trade_history", "price_history")
    )


def monthly_holdings(
    spark: SparkSession, data_dir: DataDir, as_of: date | None = None
) -> DataFrame:
    """Return holdings and their market value at each month end."""
    trades_df, prices_df = tables(spark, data_dir, "trade_history", "price_history")
    return portfolio.monthly_holdings(
        trades_df, prices_df, as_of or get_default_run_date()
    )


def portfolio_value(
    spark: SparkSession, data_dir: DataDir, as_of: date | None = None
) -> DataFrame:
    """Compute daily portfolio value and cash using the exchange rates implied by the fills."""
    trades_df, prices_df = tables(spark, data_dir, "trade_history", "price_history")
    listings_df = read_listed_assets(spark, data_dir)
    return valuation.compute_portfolio_value(
        trades_df, prices_df, listings_df, as_of or get_default_run_date()
    )


def trade_signal_context(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Check whether each trade followed the latest signal available before its trade date."""
    trades_df = read_table(spark, data_dir, "trade_history")
    return portfolio.with_prior_signal(
        trades_df, read_daily_rsi(spark, data_dir, windows)
    )


def monthly_trade_costs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate turnover and broker fees per asset and month."""
    return portfolio.monthly_costs(read_table(spark, data_dir, "trade_history"))


def trade_price_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check fill prices against the day's stored price range to detect incorrectly matched ISINs."""
    return portfolio.check_fill_prices(
        *tables(spark, data_dir, "trade_history", "price_history")
    )


def realized_gains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute FIFO realized gains per asset and month."""
    return portfolio.realized_gains(read_table(spark, data_dir, "trade_history"))


def unrealized_gains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each open position's FIFO cost basis and unrealized gain at the latest close."""
    return portfolio.unrealized_gains(
        *tables(spark, data_dir, "trade_history", "price_history")
    )
