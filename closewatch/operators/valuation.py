"""Daily portfolio valuation in the account currency.

A dense asset-by-day table is never materialized. Each asset emits deltas only on its own bar and
trade dates. These are summed per market in exact decimals before currency conversion.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.operators.joins import lookup
from closewatch.operators.ordering import running_total
from closewatch.operators.series import (
    DATE_ASC_WINDOW,
    HAS_CLOSE,
    CUMULATIVE_WINDOW,
    get_daily_closes,
)

# An asset's contribution to its market's totals, given its `units` and its last `close`.
_CONTRIBUTION_EXPRS = {
    "positions": "int(units <> 0)",
    "priced": "int(units <> 0 AND close IS NOT NULL)",
    "worth": "coalesce(units * close, 0)",
}


def compute_implied_rates(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the exact median exchange `rate` implied by the fills per market and `trade_date`.

    The median is located with a running count to avoid collecting a busy day's fills in one task.
    """
    fill_counts = (
        trades.filter("quantity <> 0 AND price <> 0")
        .selectExpr("*", "abs(double(trade_value) / double(quantity * price)) AS rate")
        .groupBy("asset_id", "trade_date", "rate")
        .agg(F.expr("count(*) AS fills"))
    )
    group_keys = ["market", "trade_date"]
    counts_with_market = lookup(
        fill_counts, listings.select("asset_id", "market"), "asset_id"
    )
    running_counts = running_total(
        counts_with_market, group_keys, ["rate", "asset_id"], "fills", "through"
    )
    totals = running_counts.groupBy(*group_keys).agg(F.expr("max(through) AS total"))
    return (
        lookup(running_counts, totals, group_keys)
        .filter("2 * through >= total AND 2 * (through - fills) <= total")
        .groupBy(*group_keys)
        .agg(F.expr("avg(rate) AS rate"))
    )


def _compute_daily_deltas(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each traded asset's `cash` flow and contribution deltas per bar or trade date."""
    daily_trades = trades.groupBy("asset_id", F.expr("trade_date AS bar_date")).agg(
        F.expr("sum(quantity) AS bought"),
        F.expr("sum(trade_value - coalesce(fee, 0)) AS cash"),
    )
    closes = get_daily_closes(prices, trades.select("asset_id").distinct())
    delta_exprs = (
        f"{expr} - coalesce(lag({expr}) OVER {DATE_ASC_WINDOW}, 0) AS {name}"
        for name, expr in _CONTRIBUTION_EXPRS.items()
    )
    return (
        daily_trades.join(closes, ["asset_id", "bar_date"], "full")
        .selectExpr(
            "*",
            f"coalesce(sum(bought) OVER {CUMULATIVE_WINDOW}, 0) AS units",
            f"last(close_price) IGNORE NULLS OVER {CUMULATIVE_WINDOW} AS close",
        )
        .selectExpr("asset_id", "bar_date", "cash", *delta_exprs)
    )


def compute_portfolio_value(
    trades: DataFrame, prices: DataFrame, listings: DataFrame, as_of: date
) -> DataFrame:
    """Compute open `positions`, their `holdings_value` and `cash_to_date` per `value_date`.

    Covers every date with a bar or trade, from the first trade through `as_of`. A position is
    valued at its last close and its market's last implied rate, or `unvalued` if either is missing.
    """
    as_of_literal = f"DATE '{as_of.isoformat()}'"
    trades = trades.filter(f"trade_date <= {as_of_literal}")
    prices = prices.filter(f"{HAS_CLOSE} AND bar_date <= {as_of_literal}")
    rates = compute_implied_rates(trades, listings).withColumnRenamed(
        "trade_date", "bar_date"
    )
    sum_columns = [*_CONTRIBUTION_EXPRS, "cash"]
    market_window = "PARTITION BY market ORDER BY bar_date"
    market_totals = (
        _compute_daily_deltas(trades, prices)
        .join(listings, "asset_id", "left")
        .unionByName(rates, allowMissingColumns=True)
        .groupBy("market", "bar_date")
        .agg(
            F.expr("max(rate) AS rate"),
            *(F.expr(f"sum({name}) AS {name}") for name in sum_columns),
        )
        .selectExpr(
            "bar_date",
            f"coalesce(lead(bar_date) OVER ({market_window}) - 1, {as_of_literal}) AS until",
            f"last(rate) IGNORE NULLS OVER ({market_window}) AS rate",
            *(f"sum({name}) OVER ({market_window}) AS {name}" for name in sum_columns),
        )
        .filter("cash IS NOT NULL")
    )
    active_days = (
        prices.select("bar_date").union(trades.select("trade_date")).distinct()
    )
    return (
        market_totals.selectExpr(
            "*", "explode(sequence(unix_date(bar_date), unix_date(until))) AS day"
        )
        .groupBy(F.expr("date_from_unix_date(day) AS value_date"))
        .agg(
            F.expr("sum(positions) AS positions"),
            F.expr("sum(positions - if(rate IS NULL, 0, priced)) AS unvalued"),
            F.expr("coalesce(sum(worth * rate), 0D) AS holdings_value"),
            F.expr("CAST(sum(cash) AS decimal(24,2)) AS cash_to_date"),
        )
        .join(active_days.toDF("value_date"), "value_date", "left_semi")
    )
