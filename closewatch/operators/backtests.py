"""Backtests of signals and their returns over the full history from `get_daily_closes`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.functions.signals import TRADE_ZONES, zone
from closewatch.operators.indicators import (
    rsi,
    sma,
    with_indicators,
    with_running_totals,
)
from closewatch.operators.ordering import number_rows
from closewatch.operators.screens import with_signals
from closewatch.operators.series import DATE_ASC_WINDOW
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows


def lead_close_sql(offset: int) -> str:
    """Return SQL for the close `offset` bars ahead; null near the end of a series."""
    return f"lead(close_price, {offset}) OVER {DATE_ASC_WINDOW}"


def relative_change_sql(start: str, end: str) -> str:
    """Return SQL for `end / start - 1` as a double; null unless `start` is positive."""
    return f"CASE WHEN {start} > 0 THEN double({end}) / double({start}) - 1 END"


def forward_returns(
    closes: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarize forward returns per signal and horizon (in bars), with an `all` baseline."""
    returns = (
        with_signals(with_indicators(closes, windows), windows, thresholds)
        .selectExpr("*", *(f"{lead_close_sql(h)} AS close_{h}" for h in horizons))
        .selectExpr(
            "zone",
            "trend",
            *(
                f"{relative_change_sql('close_price', f'close_{h}')} AS return_{h}"
                for h in horizons
            ),
        )
    )
    # Pre-aggregate by zone and trend, so that at most twelve rows are exploded into signals.
    stats_sql = ", ".join(
        f"struct({h} AS horizon, count(return_{h}) AS cases, "
        f"count_if(return_{h} > 0) AS rises, sum(return_{h}) AS total)"
        for h in horizons
    )
    return (
        returns.groupBy("zone", "trend")
        .agg(F.expr(f"array({stats_sql}) AS outcomes"))
        .selectExpr("explode(array(zone, trend, 'all')) AS signal", "outcomes")
        .selectExpr("signal", "inline(outcomes)")
        .filter("signal IS NOT NULL AND cases > 0")
        .groupBy("signal", "horizon")
        .agg(
            F.expr("sum(cases) AS cases"),
            F.expr("sum(rises) AS rises"),
            F.expr("sum(total) / sum(cases) AS mean_return"),
        )
    )


def threshold_sweep(
    closes: DataFrame,
    buy_below: Sequence[int] = range(10, 50, 5),
    sell_above: Sequence[int] = range(55, 95, 5),
    horizon: int = 5,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute the signal count and directional hit rate for each RSI threshold."""
    rules = [
        ("buy", level, f"rsi < {level}", "later > close_price") for level in buy_below
    ]
    rules += [
        ("sell", level, f"rsi > {level}", "later < close_price") for level in sell_above
    ]
    counts_sql = ", ".join(
        f"struct('{side}' AS side, {level} AS threshold, "
        f"count_if({signal_sql}) AS cases, count_if({signal_sql} AND {hit_sql}) AS hits)"
        for side, level, signal_sql, hit_sql in rules
    )
    return (
        with_indicators(closes, windows)
        .selectExpr("rsi", "close_price", f"{lead_close_sql(horizon)} AS later")
        .filter("rsi IS NOT NULL AND later IS NOT NULL")
        .selectExpr(f"array({counts_sql}) AS tallies")
        .selectExpr("inline(tallies)")
        .selectExpr("*", "try_divide(hits, cases) AS hit_rate")
    )


def window_sweep(
    closes: DataFrame,
    settings: Sequence[Windows],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the bars with each signal, per asset and window setting, in a single pass."""
    indicators = {f"rsi_{s.rsi}": rsi(s.rsi) for s in settings}
    indicators |= {
        f"sma_{size}": sma(size) for s in settings for size in (s.short, s.long)
    }
    counts_sql = ", ".join(
        f"""struct(
          {s.rsi} AS rsi_window, {s.short} AS short_window, {s.long} AS long_window,
          count(*) AS bars,
          count_if(rsi_{s.rsi} < {thresholds.oversold}) AS oversold_bars,
          count_if(rsi_{s.rsi} > {thresholds.overbought}) AS overbought_bars,
          count_if({s.short_column} > {s.long_column}) AS bullish_bars,
          count_if({s.short_column} < {s.long_column}) AS bearish_bars)"""
        for s in settings
    )
    return (
        with_running_totals(closes)
        .withColumns(indicators)
        .groupBy("asset_id")
        .agg(F.expr(f"array({counts_sql}) AS tallies"))
        .selectExpr("asset_id", "inline(tallies)")
    )


def rsi_round_trips(
    closes: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backtest "buy when oversold, sell when overbought", returning one row per buy.

    A position is open exactly while the asset's latest signal is oversold. A signal therefore
    triggers a trade only if it differs from the previous one, so no stateful iteration is needed.
    """
    trades = (
        with_running_totals(closes)
        .withColumn("rsi", rsi(windows.rsi))
        .withColumn("zone", zone(thresholds))
        .filter(f"zone IN {TRADE_ZONES}")
        .selectExpr(
            "*", f"lag(zone, 1, 'overbought') OVER {DATE_ASC_WINDOW} AS previous_zone"
        )
        .filter("zone <> previous_zone")
    )
    return (
        trades.selectExpr(
            "asset_id",
            "zone",
            "bar_date AS buy_date",
            "close_price AS buy_close",
            f"lead(bar_date) OVER {DATE_ASC_WINDOW} AS sell_date",
            f"{lead_close_sql(1)} AS sell_close",
            f"bigint(lead(bar_no) OVER {DATE_ASC_WINDOW} - bar_no) AS bars_held",
        )
        .filter("zone = 'oversold'")
        .selectExpr("* EXCEPT (zone)", "sell_close - buy_close AS gain")
    )


def momentum_ranking(closes: DataFrame, lookback: int = 20) -> DataFrame:
    """Rank assets each month by their `lookback`-bar return as of their last bar of the month."""
    month_ends = (
        closes.selectExpr(
            "*",
            "trunc(bar_date, 'month') AS month_start",
            f"lag(close_price, {lookback}) OVER {DATE_ASC_WINDOW} AS earlier",
            f"lead(bar_date) OVER {DATE_ASC_WINDOW} AS next_date",
        )
        .filter("earlier > 0 AND (next_date IS NULL OR next_date > last_day(bar_date))")
        .selectExpr(
            "month_start",
            "asset_id",
            "bar_date",
            f"{relative_change_sql('earlier', 'close_price')} AS momentum",
            # Unlike a double, 23 decimal places distinguish any two ratios of stored prices.
            "CAST(close_price AS decimal(20,12)) / earlier AS ratio",
        )
    )
    ranked = number_rows(
        month_ends, ["month_start"], [F.desc("ratio"), "asset_id"], "place"
    )
    return ranked.drop("ratio")
