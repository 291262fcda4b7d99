"""Deduplicate stored tables, which do not enforce unique keys, to one row per asset and date.

Every window in this library that is partitioned by asset runs over these rows. Duplicates are
removed before repartitioning by asset, so each partition is bounded by the number of trading days
(about 260 rows a year), regardless of how many stored rows the asset has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.operators.blocks import WEEK, pack, explode_days
from closewatch.operators.joins import KeyFilter
from closewatch.schemas import BAR_KEY
from closewatch.settings import DEFAULT_WINDOWS, Windows

# Window specifications partitioned by asset.
DATE_ASC_WINDOW = "(PARTITION BY asset_id ORDER BY bar_date)"
DATE_DESC_WINDOW = "(PARTITION BY asset_id ORDER BY bar_date DESC)"
CUMULATIVE_WINDOW = "(PARTITION BY asset_id ORDER BY bar_date ROWS UNBOUNDED PRECEDING)"

HAS_KEY = "asset_id IS NOT NULL AND bar_date IS NOT NULL"
HAS_CLOSE = f"{HAS_KEY} AND close_price IS NOT NULL"


def _pack_close_blocks(
    prices: DataFrame, selected_assets: DataFrame | None
) -> DataFrame:
    blocks = pack(
        prices.filter(HAS_CLOSE), ["asset_id"], close_price="max(close_price)"
    )
    if selected_assets is None:
        return blocks
    # Spark pushes this join down to the scan for a small asset set; otherwise it joins whole blocks.
    return blocks.join(selected_assets.select("asset_id"), "asset_id", "left_semi")


def _unpack_series(blocks: DataFrame, *value_columns: str) -> DataFrame:
    """Repartition blocks by asset before exploding them, so downstream windows need no shuffle."""
    return explode_days(blocks.repartition("asset_id"), *value_columns).select(
        *BAR_KEY, *value_columns
    )


def get_daily_closes(
    prices: DataFrame, selected_assets: DataFrame | None = None
) -> DataFrame:
    """Return one close per asset and date, keeping the highest among duplicates.

    If `selected_assets` is given, the result is filtered to its `asset_id` values.
    """
    return _unpack_series(_pack_close_blocks(prices, selected_assets), "close_price")


def recent_closes(
    prices: DataFrame, num_bars: int, selected_assets: DataFrame | None = None
) -> DataFrame:
    """Return each asset's last `num_bars` rows of `get_daily_closes`; `bars_back` 0 is the latest.

    Each scan task keeps only the latest dates per asset in its own partition. Spark applies that
    limit before the shuffle, so older history is never shuffled and heavily duplicated rows stay
    spread across their input partitions. The rest is shuffled as one row per asset and task.
    """
    asset_filter = (
        None
        if selected_assets is None
        else KeyFilter(selected_assets.select("asset_id"))
    )
    closes = prices.filter(HAS_CLOSE).select(*BAR_KEY, "close_price")
    task_window = "(PARTITION BY asset_id, task ORDER BY bar_date DESC)"
    recent_per_task = (
        (asset_filter.early(closes) if asset_filter else closes)
        .selectExpr("*", "spark_partition_id() AS task")
        .selectExpr("*", f"dense_rank() OVER {task_window} AS recency")
        .filter(f"recency <= {num_bars}")
        .groupBy("asset_id", "task", "bar_date")
        .agg(F.expr("max(close_price) AS close_price"))
        .groupBy("asset_id", "task")
        .agg(F.expr("collect_list(struct(bar_date, close_price)) AS bars"))
    )
    return (
        (asset_filter.late(recent_per_task) if asset_filter else recent_per_task)
        .repartition("asset_id")
        .selectExpr("asset_id", "inline_outer(bars)")
        .groupBy(*BAR_KEY)
        .agg(F.expr("max(close_price) AS close_price"))
        .selectExpr("*", f"row_number() OVER {DATE_DESC_WINDOW} - 1 AS bars_back")
        .filter(f"bars_back < {num_bars}")
    )


def filter_recent_days(prices: DataFrame, days: int) -> DataFrame:
    """Return the bars within `days` calendar days of each asset's latest date, inclusive."""
    start_date = f"date_sub(latest_date, {days}) AS start_date"
    return (
        recent_closes(prices, days + 1)
        .selectExpr("*", "max(bar_date) OVER (PARTITION BY asset_id) AS latest_date")
        .selectExpr(*BAR_KEY, "close_price", start_date, "latest_date")
        .filter("bar_date >= start_date")
    )


def get_weekly_closes(prices: DataFrame) -> DataFrame:
    """Return the last available close per asset and week, dated to that week's Monday."""
    weekly_blocks = pack(
        prices.filter(HAS_CLOSE), ["asset_id"], WEEK, closes="max(close_price)"
    )
    closes_latest_first = ", ".join(f"closes[{day}]" for day in reversed(range(WEEK)))
    return weekly_blocks.selectExpr(
        "asset_id",
        "first_day AS bar_date",
        f"coalesce({closes_latest_first}) AS close_price",
    )


def get_distinct_dates(prices: DataFrame) -> DataFrame:
    """Return the distinct dates per asset, including those with null prices."""
    return _unpack_series(pack(prices.filter(HAS_KEY), ["asset_id"]))


def pack_range_blocks(prices: DataFrame) -> DataFrame:
    """Pack each asset's daily `low` and `high` into blocks, using rows where both are non-null."""
    prices_with_range = prices.filter(
        "low_price IS NOT NULL AND high_price IS NOT NULL"
    )
    return pack(
        prices_with_range, ["asset_id"], low="min(low_price)", high="max(high_price)"
    )


def get_latest_dates(prices: DataFrame) -> DataFrame:
    """Return the latest stored date per asset, even if its prices are null."""
    return (
        prices.filter(HAS_KEY)
        .groupBy("asset_id")
        .agg(F.expr("max(bar_date) AS latest_date"))
    )


def get_latest_closes(prices: DataFrame) -> DataFrame:
    """Return each asset's latest close and its date, using a single aggregation."""
    return (
        prices.filter(HAS_CLOSE)
        .groupBy("asset_id")
        .agg(F.expr("max(struct(bar_date, close_price)) AS last_bar"))
        .select("asset_id", "last_bar.*")
    )


def _dedup_order_columns(windows: Windows) -> str:
    return f"rsi, {windows.short_column}, {windows.long_column}"


def deduplicate_indicators(
    indicators: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Keep one indicator row per asset and date: the highest by RSI, then by moving averages."""
    return (
        indicators.filter(HAS_KEY)
        .groupBy(*BAR_KEY)
        .agg(F.expr(f"max(struct({_dedup_order_columns(windows)})) AS kept"))
        .select(*BAR_KEY, "kept.*")
    )


def get_daily_rsi(indicators: DataFrame) -> DataFrame:
    """Return the same RSI as `deduplicate_indicators` without reading the moving averages."""
    return _unpack_series(
        pack(indicators.filter(HAS_KEY), ["asset_id"], rsi="max(rsi)"), "rsi"
    )


def get_latest_indicators(
    indicators: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each asset's latest row of `deduplicate_indicators`, using a single aggregation."""
    return (
        indicators.filter(HAS_KEY)
        .groupBy("asset_id")
        .agg(F.expr(f"max(struct(bar_date, {_dedup_order_columns(windows)})) AS kept"))
        .select("asset_id", "kept.*")
    )
