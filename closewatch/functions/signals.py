"""The five screening signals: three RSI zones and two trends.

Spark orders NaN above every number, so each expression excludes it first. Nulls produce no signal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows

ZONES = ("overbought", "oversold", "undervalued")
TRENDS = ("bullish", "bearish")
SIGNALS = (*ZONES, *TRENDS)

# The zones that signal a trade: buy and sell, respectively.
TRADE_ZONES = ("oversold", "overbought")


def zone(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Classify `rsi` as overbought (sell), oversold (buy), undervalued, or null."""
    return F.expr(f"""CASE
          WHEN isnan(rsi) THEN NULL
          WHEN rsi > {thresholds.overbought} THEN 'overbought'
          WHEN rsi < {thresholds.oversold} THEN 'oversold'
          WHEN rsi < {thresholds.undervalued} THEN 'undervalued'
        END""")


def trend(windows: Windows = DEFAULT_WINDOWS) -> Column:
    """Return bullish if the short average is above the long one, bearish if below, else null."""
    short_col = windows.short_column
    long_col = windows.long_column
    return F.expr(f"""CASE
          WHEN isnan({short_col}) OR isnan({long_col}) THEN NULL
          WHEN {short_col} > {long_col} THEN 'bullish'
          WHEN {short_col} < {long_col} THEN 'bearish'
        END""")
