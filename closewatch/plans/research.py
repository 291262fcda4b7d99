"""Queries that backtest the screening rules and fit alternative models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closewatch.jobs.scoring import score_momentum
from closewatch.models import clusters, regression
from closewatch.operators import backtests
from closewatch.plans.inputs import (
    read_listed_assets,
    read_daily_closes,
    create_scratch_warehouse,
    read_watched_closes,
)
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows
from closewatch.sources.warehouse import DataDir

SWEPT_WINDOWS = (
    Windows(7, 5, 10),
    Windows(14, 5, 10),
    Windows(14, 20, 50),
    Windows(21, 50, 200),
)


def signal_forward_returns(
    spark: SparkSession,
    data_dir: DataDir,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare forward returns after each signal with the baseline across all bars."""
    closes_df = read_daily_closes(spark, data_dir)
    return backtests.forward_returns(closes_df, windows=windows, thresholds=thresholds)


def threshold_sweep(
    spark: SparkSession, data_dir: DataDir, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute hit rates over a range of RSI thresholds to evaluate alternatives to 30 and 70."""
    return backtests.threshold_sweep(
        read_daily_closes(spark, data_dir), windows=windows
    )


def window_sweep(
    spark: SparkSession, data_dir: DataDir, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count signals per asset for each of four indicator window configurations."""
    return backtests.window_sweep(
        read_daily_closes(spark, data_dir), SWEPT_WINDOWS, thresholds
    )


def rsi_round_trips(
    spark: SparkSession,
    data_dir: DataDir,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backtest buying when oversold and selling when overbought."""
    return backtests.rsi_round_trips(
        read_daily_closes(spark, data_dir), windows, thresholds
    )


def momentum_ranking(
    spark: SparkSession, data_dir: DataDir, lookback: int = 20
) -> DataFrame:
    """Rank watched assets by recent momentum for each month."""
    return backtests.momentum_ranking(read_watched_closes(spark, data_dir), lookback)


def momentum_score_model(
    spark: SparkSession, data_dir: DataDir, split: date = date(2024, 9, 1)
) -> DataFrame:
    """Score momentum from `split` onward using a saved model trained only on earlier outcomes."""
    return score_momentum(create_scratch_warehouse(spark, data_dir), since=split)


def return_regression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Regress five-bar forward returns on RSI and trend, and return the coefficients per market."""
    samples_df = regression.build_regression_samples(read_daily_closes(spark, data_dir))
    return regression.fit_per_market(samples_df, read_listed_assets(spark, data_dir))


def asset_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group assets into four clusters by the size and frequency of their price gains and losses."""
    return clusters.cluster_assets(
        clusters.compute_price_features(read_daily_closes(spark, data_dir))
    )
