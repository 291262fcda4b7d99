"""Shared helpers for reading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closewatch.operators.assets import listings
from closewatch.operators.batches import convert_staged
from closewatch.operators.series import (
    get_daily_closes,
    deduplicate_indicators,
    get_daily_rsi,
)
from closewatch.operators.watchlists import get_watched_assets, get_watched_asset_ids
from closewatch.schemas import indicator_schema
from closewatch.settings import Windows
from closewatch.sources.feeds import StagedFeed
from closewatch.sources.warehouse import (
    DataDir,
    Warehouse,
    read_parquet,
    read_table,
    table_path,
)


def create_scratch_warehouse(spark: SparkSession, data_dir: DataDir) -> Warehouse:
    """Create a scratch copy of the data directory that jobs can write to."""
    return Warehouse.at(spark, data_dir).trial()


def tables(spark: SparkSession, data_dir: DataDir, *names: str) -> list[DataFrame]:
    """Read the named tables. As in the jobs, the watchlist can be a table or a JSON document."""
    warehouse = Warehouse.at(spark, data_dir)
    return [
        (
            warehouse.watchlist()
            if name == "watchlist"
            else read_table(spark, data_dir, name)
        )
        for name in names
    ]


def read_daily_closes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read closing prices, deduplicated by asset and date."""
    return get_daily_closes(read_table(spark, data_dir, "price_history"))


def read_indicator_history(
    spark: SparkSession, data_dir: DataDir, windows: Windows
) -> DataFrame:
    """Read the indicator table for the given windows."""
    return read_parquet(
        spark, indicator_schema(windows), table_path(data_dir, windows.table)
    )


def read_deduplicated_indicators(
    spark: SparkSession, data_dir: DataDir, windows: Windows
) -> DataFrame:
    """Read the stored indicators, deduplicated by asset and date."""
    return deduplicate_indicators(
        read_indicator_history(spark, data_dir, windows), windows
    )


def read_daily_rsi(
    spark: SparkSession, data_dir: DataDir, windows: Windows
) -> DataFrame:
    """Read the stored RSI, deduplicated by asset and date."""
    return get_daily_rsi(read_indicator_history(spark, data_dir, windows))


def read_listed_assets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the assets that have a ticker, with their market."""
    return listings(read_table(spark, data_dir, "assets"))


def watched(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the watched assets with their watchlist positions."""
    return get_watched_assets(*tables(spark, data_dir, "assets", "watchlist"))


def read_watched_closes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the daily closes of the assets on the watchlist."""
    prices, assets, watchlist = tables(
        spark, data_dir, "price_history", "assets", "watchlist"
    )
    return get_daily_closes(prices, get_watched_asset_ids(assets, watchlist))


def read_staged_batches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the staged price lines, cast to the price table's types, with any validation errors."""
    return convert_staged(StagedFeed.stored_in(data_dir).read(spark))
