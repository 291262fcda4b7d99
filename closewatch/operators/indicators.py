"""Simple moving averages and the Relative Strength Index, for all assets at once.

Sums use integer cents, and each indicator is a single division of two exact integers. The result
is the double nearest the true value, so an RSI of exactly 70 is 70.0 and equal averages compare
equal. A rolling sum is the difference of two running totals, so its cost is independent of the
window size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewatch.functions.rounding import round_two_decimals
from closewatch.operators.joins import broadcast_if_small, lookup
from closewatch.operators.series import (
    DATE_ASC_WINDOW,
    CUMULATIVE_WINDOW,
    get_daily_closes,
    get_latest_dates,
    recent_closes,
)
from closewatch.operators.watchlists import get_watched_assets, get_watched_asset_ids
from closewatch.schemas import BAR_KEY, indicator_schema
from closewatch.session import materialize
from closewatch.settings import DEFAULT_WINDOWS, Windows


def with_running_totals(closes: DataFrame) -> DataFrame:
    """Add the running totals needed by `sma` and `rsi`, and a 1-based `bar_no` per series."""
    return (
        closes.selectExpr("*", "bigint(close_price * 100) AS _cents")
        .selectExpr(
            "*",
            f"row_number() OVER {DATE_ASC_WINDOW} AS bar_no",
            f"coalesce(_cents - lag(_cents) OVER {DATE_ASC_WINDOW}, 0) AS _move",
        )
        .selectExpr(
            "*",
            f"sum(_cents) OVER {CUMULATIVE_WINDOW} AS _closes",
            f"sum(greatest(_move, 0)) OVER {CUMULATIVE_WINDOW} AS _gains",
            f"sum(greatest(-_move, 0)) OVER {CUMULATIVE_WINDOW} AS _losses",
        )
    )


def _rolling_sum_sql(total: str, window_size: int) -> str:
    return f"CASE WHEN bar_no >= {window_size} THEN {total} - lag({total}, {window_size}, 0) OVER {DATE_ASC_WINDOW} END"


def sma(window_size: int) -> Column:
    """Return the mean of the last `window_size` closes; null until the window is full."""
    return F.expr(f"{_rolling_sum_sql('_closes', window_size)} / {100 * window_size}")


def rsi(window_size: int) -> Column:
    """Return the RSI: gains as a percentage of gains plus losses over the last `window_size` bars.

    A series' first bar counts as zero change. The RSI is null until the window is full, or if the
    price is flat throughout it.
    """
    gains = _rolling_sum_sql("_gains", window_size)
    losses = _rolling_sum_sql("_losses", window_size)
    return F.expr(f"try_divide(100 * {gains}, {gains} + {losses})")


def with_indicators(closes: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Add both moving averages and the RSI, unrounded, to every bar from `get_daily_closes`."""
    return with_running_totals(closes).select(
        *closes.columns,
        sma(windows.short).alias(windows.short_column),
        sma(windows.long).alias(windows.long_column),
        rsi(windows.rsi).alias("rsi"),
    )


def _last_bar_indicators(recent: DataFrame, windows: Windows) -> DataFrame:
    return with_indicators(recent, windows).filter("bars_back = 0").drop("bars_back")


def latest_indicators(
    prices: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Return the latest bar and its indicators for every asset, or only for those in `chosen`.

    Only the bars within the lookback window are used in the computation.
    """
    return _last_bar_indicators(
        recent_closes(prices, windows.lookback_bars, chosen), windows
    )


def snapshot_from_recent_closes(
    recent: DataFrame, watched_assets: DataFrame, windows: Windows
) -> DataFrame:
    """Build a `snapshot` from `get_watched_assets` and `recent_closes` covering the lookback."""
    latest = _last_bar_indicators(recent, windows).join(watched_assets, "asset_id")
    return latest.select(
        "asset_id", "pos", "bar_date", *windows.columns, "yahoo_ticker"
    )


def snapshot(
    prices: DataFrame,
    assets: DataFrame,
    watchlist: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Return the indicators for each watched asset's latest bar, regardless of its age."""
    recent = recent_closes(
        prices, windows.lookback_bars, get_watched_asset_ids(assets, watchlist)
    )
    return snapshot_from_recent_closes(
        recent, get_watched_assets(assets, watchlist), windows
    )


def to_indicator_rows(
    indicators: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Convert to the indicator table schema, rounding to two decimals, half away from zero."""
    schema = indicator_schema(windows)
    rounded = {name: round_two_decimals(name, schema[name]) for name in windows.columns}
    return indicators.withColumns(rounded).select(*schema)


def gains_and_losses(
    closes: DataFrame, window_size: int = DEFAULT_WINDOWS.rsi
) -> DataFrame:
    """Return the RSI inputs: each bar's delta, gain and loss, and rolling mean gain and loss."""
    return with_running_totals(closes).selectExpr(
        *BAR_KEY,
        "CAST(CASE WHEN bar_no > 1 THEN _move * 0.01 END AS decimal(11,2)) AS delta",
        "CAST(greatest(_move, 0) * 0.01 AS decimal(11,2)) AS gain",
        "CAST(greatest(-_move, 0) * 0.01 AS decimal(11,2)) AS loss",
        f"{_rolling_sum_sql('_gains', window_size)} / {100 * window_size} AS mean_gain",
        f"{_rolling_sum_sql('_losses', window_size)} / {100 * window_size} AS mean_loss",
    )


def _late_arriving_closes(prices: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the new closes that are not after their asset's latest stored bar.

    Indicators use trailing windows, so no other close can affect a stored bar.
    """
    closes = new_bars.filter("close_price IS NOT NULL").select(*BAR_KEY, "close_price")
    joined = lookup(closes, get_latest_dates(prices), "asset_id")
    return joined.filter("(bar_date > latest_date) IS NOT TRUE").drop("latest_date")


def find_restated_indicators(
    prices: DataFrame, new_bars: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Find stored bars whose rounded indicators change when `new_bars`, not yet stored, are added.

    A load mostly appends to the end of a series, which changes nothing, so only assets with a
    late-arriving bar are recomputed. Both versions share one sort: indicators are computed first
    with the late bars, then again after dropping them.
    """
    schema = indicator_schema(windows)

    def with_prefixed_indicators(closes: DataFrame, prefix: str) -> DataFrame:
        rounded = {
            f"{prefix}_{name}": round_two_decimals(name, schema[name])
            for name in windows.columns
        }
        return (
            with_indicators(closes, windows).withColumns(rounded).drop(*windows.columns)
        )

    late_closes = materialize(_late_arriving_closes(prices, new_bars))
    affected_assets = materialize(late_closes.select("asset_id").distinct())
    merged = (
        get_daily_closes(prices, broadcast_if_small(affected_assets))
        .selectExpr("*", "true AS stored")
        .unionByName(late_closes.selectExpr("*", "false AS stored"))
    )
    comparison = with_prefixed_indicators(
        with_prefixed_indicators(merged, "new").filter("stored"), "old"
    )
    changed_sql = " OR ".join(
        f"old_{name} IS DISTINCT FROM new_{name}" for name in windows.columns
    )
    value_columns = [
        f"{version}_{name}" for name in windows.columns for version in ("old", "new")
    ]
    return comparison.filter(changed_sql).select(*BAR_KEY, *value_columns)
