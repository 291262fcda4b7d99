"""Positions, costs and gains from stored trades. Identical rows count as separate fills."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.functions.signals import zone
from closewatch.operators.blocks import select_day_values, with_block
from closewatch.operators.indicators import latest_indicators
from closewatch.operators.joins import lookup, salted_join
from closewatch.operators.ordering import running_total_by_range
from closewatch.operators.screens import with_signals
from closewatch.operators.series import HAS_CLOSE, get_latest_closes, pack_range_blocks
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows

_ASSET_DATE_KEY = ["asset_id", "trade_date"]
_ASSET_RANGE_KEY = ["asset_id", "range_no"]
_MONTH_START_SQL = "trunc(trade_date, 'month') AS month_start"
_MARKET_VALUE_SQL = "CAST(units_held * close_price AS decimal(32,2)) AS market_value"


def position_history(trades: DataFrame) -> DataFrame:
    """Return daily fill totals and the cumulative position and cash flow for each asset."""
    cumulative_window = (
        "(PARTITION BY asset_id ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
    )
    daily_totals = trades.groupBy(*_ASSET_DATE_KEY).agg(
        F.expr("count(*) AS fills"),
        F.expr("sum(quantity) AS net_quantity"),
        F.expr("sum(trade_value - coalesce(fee, 0)) AS cash"),
    )
    return daily_totals.selectExpr(
        "* EXCEPT (cash)",
        f"sum(net_quantity) OVER {cumulative_window} AS units_held",
        f"CAST(sum(cash) OVER {cumulative_window} AS decimal(24,2)) AS cash_to_date",
    )


def holdings(
    trades: DataFrame,
    prices: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return open positions valued at the latest close, with zone and trend where available."""
    positions = trades.groupBy("asset_id").agg(F.expr("sum(quantity) AS units_held"))
    positions = positions.filter("units_held <> 0")
    latest_signals = with_signals(
        latest_indicators(prices, windows, positions), windows, thresholds
    )
    return positions.join(latest_signals, "asset_id", "left").selectExpr(
        "asset_id",
        "units_held",
        "bar_date",
        "close_price",
        _MARKET_VALUE_SQL,
        "zone",
        "trend",
    )


def monthly_holdings(trades: DataFrame, prices: DataFrame, as_of: date) -> DataFrame:
    """Return open positions at each month end, with the final month ending at `as_of`.

    Positions are valued at the last close, forward-filled without limit. `bar_date` is its date.
    """
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    monthly_units = (
        trades.filter(f"trade_date <= {as_of_sql}")
        .groupBy("asset_id", F.expr(_MONTH_START_SQL))
        .agg(F.expr("sum(quantity) AS units"))
    )
    month_end_closes = (
        prices.filter(f"{HAS_CLOSE} AND bar_date <= {as_of_sql}")
        .groupBy("asset_id", F.expr("trunc(bar_date, 'month') AS month_start"))
        .agg(F.expr("max(struct(bar_date, close_price)) AS last_bar"))
    )
    month_window = "PARTITION BY asset_id ORDER BY month_start"
    cumulative_window = f"({month_window} ROWS UNBOUNDED PRECEDING)"
    gap_fill_sql = (
        "explode(sequence(month_start, until, INTERVAL 1 MONTH)) AS month_start"
    )
    return (
        monthly_units.join(month_end_closes, ["asset_id", "month_start"], "full")
        .selectExpr(
            "asset_id",
            "month_start",
            f"coalesce(lead(month_start) OVER ({month_window}) - 1, {as_of_sql}) AS until",
            f"sum(units) OVER {cumulative_window} AS units_held",
            f"last(last_bar) IGNORE NULLS OVER {cumulative_window} AS known",
        )
        .filter("units_held <> 0")
        .selectExpr("asset_id", gap_fill_sql, "units_held", "known.*")
        .selectExpr("*", _MARKET_VALUE_SQL)
    )


def monthly_costs(trades: DataFrame) -> DataFrame:
    """Return turnover and fees per asset and month."""
    amounts = {
        "bought": "if(quantity > 0, abs(trade_value), 0)",
        "sold": "if(quantity < 0, abs(trade_value), 0)",
        "fees": "coalesce(fee, 0)",
    }
    monthly_totals = trades.groupBy("asset_id", F.expr(_MONTH_START_SQL)).agg(
        F.expr("count(*) AS fills"),
        *(
            F.expr(f"CAST(sum({expr}) AS decimal(24,2)) AS {name}")
            for name, expr in amounts.items()
        ),
        F.expr("count_if(fee IS NULL) AS fills_without_fee"),
    )
    return monthly_totals.selectExpr(
        "*", "try_divide(double(fees), double(bought + sold)) AS fee_rate"
    )


def check_fill_prices(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Count each asset's fills that are within, below or above the daily range, or have no bar."""
    fills = trades.groupBy(*_ASSET_DATE_KEY, "price").agg(F.expr("count(*) AS fills"))
    fills = with_block(fills, date="trade_date")
    with_ranges = lookup(
        fills, pack_range_blocks(prices), ["asset_id", "first_day"], "left"
    )
    conditions = {
        "fills": "true",
        "no_bar": "low IS NULL",
        "below_low": "price < low",
        "above_high": "price >= low AND price > high",
        "in_range": "price >= low AND price <= high",
    }
    return (
        select_day_values(with_ranges, "low", "high")
        .groupBy("asset_id")
        .agg(
            *(
                F.expr(f"sum(if({cond}, fills, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
    )


def with_prior_signal(
    trades: DataFrame,
    rsi_history: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each trade with the last RSI before its date and whether it followed that signal.

    This as-of join unions only distinct trade dates with the RSI history, so a heavily traded
    asset adds at most one row per day to its window. The result is then joined back to `trades`,
    which must be read directly from files (see `salted_join`).
    """
    readings = rsi_history.selectExpr(
        "asset_id",
        "bar_date AS trade_date",
        "struct(bar_date AS signal_date, rsi) AS reading",
    )
    trade_dates = trades.select(*_ASSET_DATE_KEY).distinct()
    # Avoid look-ahead bias: trades sort before the same day's RSI, known only after the close.
    date_window = "PARTITION BY asset_id ORDER BY trade_date, reading IS NOT NULL"
    cumulative_window = f"({date_window} ROWS UNBOUNDED PRECEDING)"
    prior_signals = (
        readings.unionByName(trade_dates, allowMissingColumns=True)
        .selectExpr(
            "*", f"last(reading) IGNORE NULLS OVER {cumulative_window} AS known"
        )
        .filter("reading IS NULL")
        .selectExpr(*_ASSET_DATE_KEY, "known.*")
        .withColumn("zone", zone(thresholds))
    )
    direction_sql = "CASE zone WHEN 'oversold' THEN 1 WHEN 'overbought' THEN -1 END"
    verdict_sql = f"""CASE
      WHEN rsi IS NULL THEN 'unknown'
      WHEN sign(quantity) = {direction_sql} THEN 'followed'
      WHEN sign(quantity) = -{direction_sql} THEN 'against'
      ELSE 'no_signal'
    END AS verdict"""
    return salted_join(trades, prior_signals, _ASSET_DATE_KEY, "left").selectExpr(
        *_ASSET_DATE_KEY,
        "trade_time",
        "quantity",
        "price",
        "signal_date",
        "rsi",
        verdict_sql,
    )


def _build_lots(trades: DataFrame) -> DataFrame:
    """Aggregate fills into lots by asset, side, timestamp and price, with cumulative unit counts.

    Buys and sells accumulate separately; a lot covers the units in (`before`, `through`].
    A heavily traded asset's lots span several `range_no` values, so rows joined to them are
    replicated once per value.
    """
    lots = (
        trades.filter("quantity <> 0")
        .groupBy(
            *_ASSET_DATE_KEY, "trade_time", "price", F.expr("quantity > 0 AS buys")
        )
        .agg(F.expr("abs(sum(quantity)) AS units"))
    )
    order_by = ["trade_date", "trade_time", "price"]
    with_totals = running_total_by_range(
        lots, ["asset_id", "buys"], order_by, "units", "through"
    )
    return with_totals.selectExpr("*", "through - units AS before")


def realized_gains(trades: DataFrame) -> DataFrame:
    """Return realized gains per asset and month using FIFO matching.

    The matched quantity at month end is the lesser of cumulative buys and sells. Each month
    therefore covers one interval of units, and a lot contributes to the months whose intervals it
    overlaps. This avoids joining buys to sells.
    """
    lots = _build_lots(trades)
    month_window = "PARTITION BY asset_id ORDER BY month_start"
    cumulative_window = f"({month_window} ROWS UNBOUNDED PRECEDING)"
    interval_sql = "struct(month_start, above, upto)"
    monthly_intervals = (
        lots.groupBy("asset_id", F.expr(_MONTH_START_SQL))
        .agg(
            F.expr("sum(if(buys, units, 0)) AS bought"),
            F.expr("sum(if(buys, 0, units)) AS sold"),
            F.expr("min(range_no) AS first_range"),
            F.expr("max(range_no) AS last_range"),
        )
        .selectExpr(
            "*",
            f"least(sum(bought) OVER {cumulative_window}, sum(sold) OVER {cumulative_window}) AS upto",
        )
        .selectExpr("*", f"lag(upto, 1, 0) OVER ({month_window}) AS above")
        .groupBy("asset_id")
        .agg(
            F.expr(
                f"collect_list({interval_sql}) FILTER (WHERE upto > above) AS months"
            ),
            F.expr("explode(sequence(min(first_range), max(last_range))) AS range_no"),
        )
    )
    overlap_sql = (
        "inline(filter(months, month -> month.above < through AND month.upto > before))"
    )
    return (
        lots.join(monthly_intervals, _ASSET_RANGE_KEY)
        .selectExpr("asset_id", "buys", "price", "before", "through", overlap_sql)
        .selectExpr("*", "least(through, upto) - greatest(before, above) AS matched")
        .groupBy("asset_id", "month_start")
        .agg(
            F.expr("sum(if(buys, matched, 0)) AS matched_units"),
            F.expr(
                "CAST(sum(matched * if(buys, -price, price)) AS decimal(32,2)) AS gain"
            ),
        )
    )


def unrealized_gains(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the cost basis and unrealized gain of units left unmatched by `realized_gains`.

    Units and cost are negative for short positions.
    """
    lots = _build_lots(trades)
    matched_units = lots.groupBy("asset_id").agg(
        F.expr("least(sum(if(buys, units, 0)), sum(if(buys, 0, units))) AS matched"),
        F.expr("explode(sequence(min(range_no), max(range_no))) AS range_no"),
    )
    open_positions = (
        lots.join(matched_units, _ASSET_RANGE_KEY)
        .filter("through > matched")
        .selectExpr(
            "*", "if(buys, 1, -1) * (through - greatest(before, matched)) AS remaining"
        )
        .groupBy("asset_id")
        .agg(
            F.expr("sum(remaining) AS open_units"),
            F.expr("min(trade_date) AS open_since"),
            F.expr("CAST(sum(remaining * price) AS decimal(32,2)) AS cost"),
        )
    )
    return open_positions.join(
        get_latest_closes(prices), "asset_id", "left"
    ).selectExpr("*", "CAST(open_units * close_price - cost AS decimal(32,2)) AS gain")
