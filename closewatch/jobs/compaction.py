"""Compaction of append-only tables that repeated loads have fragmented into small files."""

from pyspark.sql import DataFrame

from closewatch.operators.blocks import with_block
from closewatch.schemas import IMPORTED_TRADES_SCHEMA
from closewatch.settings import DEFAULT_WINDOWS, Windows
from closewatch.sources.warehouse import Warehouse, create_table


def _rewrite(df: DataFrame, destination: str, date_col: str = "bar_date") -> DataFrame:
    """Write a table clustered by date, keeping each asset's two-week block in one file.

    This lets loads skip most files by date range, and series be packed before the shuffle.
    """
    # Sort by input partition ID last, so that range partitioning can split even identical rows.
    keyed_df = with_block(df, date=date_col).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    sorted_df = keyed_df.orderBy("first_day", "asset_id", date_col, "task")
    return create_table(sorted_df.select(*df.columns), destination)


def compact_prices(warehouse: Warehouse, destination: str) -> DataFrame:
    """Compact all stored prices, unchanged, into a new table for faster reads."""
    return _rewrite(warehouse.history("price_history"), destination)


def compact_indicators(
    warehouse: Warehouse, destination: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compact all stored indicators, unchanged, into a new table for faster reads."""
    return _rewrite(warehouse.indicators(windows), destination)


def compact_trades(warehouse: Warehouse, destination: str) -> DataFrame:
    """Compact all stored trades into a new table, preserving their source file and line."""
    return _rewrite(
        warehouse.history("trade_history", IMPORTED_TRADES_SCHEMA),
        destination,
        "trade_date",
    )
