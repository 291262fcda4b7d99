"""Small test cases with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from closewatch import Windows
from closewatch.operators import backtests, episodes, portfolio, quality
from closewatch.operators.indicators import find_restated_indicators
from closewatch.operators.series import get_daily_closes, recent_closes
from closewatch.operators.valuation import compute_portfolio_value
from closewatch.plans import trades as trade_queries
from tests.builders import day, make_df, make_price_rows, values

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
SHORT_WINDOWS = Windows(rsi=2, short=1, long=2)


def create_trades(spark, *fills: tuple):
    """Build trades from `(asset, day, quantity, price[, FX rate])`; the rate defaults to 1."""
    rows = [
        (
            day(n),
            "09:00:00",
            quantity,
            price,
            -quantity * price * (fx_rate or [1])[0],
            1,
            asset_id,
        )
        for asset_id, n, quantity, price, *fx_rate in fills
    ]
    return make_df(spark, "trade_history", rows)


def record(spark, *rows: tuple):
    """Build one asset's indicator history from `(day, short SMA, long SMA, RSI)` tuples."""
    return make_df(
        spark,
        "indicator_history",
        [(day(n), *indicators, 1) for n, *indicators in rows],
    )


def prices(spark, *series: list[tuple]):
    return make_df(spark, "price_history", [row for rows in series for row in rows])


def test_gains_use_fifo_matching(spark):
    long_fills = [(1, 0, 10, 10), (1, 1, 10, 20), (1, 2, -5, 30), (1, 40, -10, 25)]
    short_fills = [(2, 0, -4, 50), (2, 70, 3, 45)]
    trades_df = create_trades(spark, *long_fills, *short_fills)

    assert values(portfolio.realized_gains(trades_df)) == [
        (1, JANUARY, 5, 5 * 20),
        (1, FEBRUARY, 10, 5 * 15 + 5 * 5),
        (2, MARCH, 3, 3 * 5),
    ]
    assert values(
        portfolio.unrealized_gains(
            trades_df, prices(spark, make_price_rows(1, [1, 26], 50))
        )
    ) == [
        (1, 5, day(1), 100, day(51), 26, 30),
        (2, -1, day(0), -50, None, None, None),
    ]


def test_positions_carry_forward_through_months_without_bars_or_trades(spark):
    trades_df = create_trades(
        spark, (1, 0, 10, 5), (2, 0, 1, 5), (2, 65, -1, 5), (1, 99, 7, 5)
    )
    prices_df = prices(spark, make_price_rows(1, [6], 5), make_price_rows(1, [9], 98))
    assert values(portfolio.monthly_holdings(trades_df, prices_df, day(95))) == [
        *((1, month, 10, day(5), 6, 60) for month in (JANUARY, FEBRUARY, MARCH, APRIL)),
        (2, JANUARY, 1, None, None, None),
        (2, FEBRUARY, 1, None, None, None),
    ]


def test_last_month_holdings_match_open_positions(spark, sample_dir):
    last_month_df = trade_queries.monthly_holdings(spark, sample_dir).filter(
        "month_start = '2024-11-01'"
    )
    open_positions_df = trade_queries.holdings_signals(spark, sample_dir)
    columns = ("asset_id", "units_held", "market_value")
    assert values(last_month_df, *columns) == values(open_positions_df, *columns)


def test_trades_join_to_latest_signal_before_trade_date(spark):
    indicators_df = record(
        spark, (1, 1, 1, 20), (3, 1, 1, 80), (5, 1, 1, 35), (7, 1, 1, None)
    )
    trades_df = create_trades(
        spark, (1, 5, -1, 1), *((1, n, 1, 1) for n in (1, 3, 4, 6, 8))
    )
    result_df = portfolio.with_prior_signal(trades_df, indicators_df)
    assert values(result_df, "trade_date", "signal_date", "verdict") == [
        (day(1), None, "unknown"),
        (day(3), day(1), "followed"),
        (day(4), day(3), "against"),
        (day(5), day(3), "followed"),
        (day(6), day(5), "no_signal"),
        (day(8), day(7), "unknown"),
    ]


def test_episode_spans_date_gaps_but_ends_on_zone_change(spark):
    rsi_by_day = {0: 75, 4: 71, 5: 70, 6: 72, 7: 30, 8: 29, 9: 10}
    result_df = episodes.zone_episodes(
        record(spark, *((n, 1, 1, rsi) for n, rsi in rsi_by_day.items()))
    )
    assert values(result_df) == [
        (1, "overbought", day(0), day(4), 2, 71, 75, False),
        (1, "overbought", day(6), day(6), 1, 72, 72, False),
        (1, "oversold", day(8), day(9), 2, 10, 29, True),
        (1, "undervalued", day(7), day(7), 1, 30, 30, False),
    ]


def test_trend_reversals_ignore_equal_or_null_averages(spark):
    short_smas = [6, 5, 6, 4, None, 4, 6]
    result_df = episodes.find_trend_reversals(
        record(spark, *((n, sma, 5, 50) for n, sma in enumerate(short_smas)))
    )
    assert values(result_df) == [
        (1, day(3), "bearish", day(0)),
        (1, day(6), "bullish", day(3)),
    ]


def test_round_trips_buy_once_and_may_stay_open(spark):
    # The RSI over two bars is null, 100, 25, 0, 50, 100, 50, 0.
    closes_df = get_daily_closes(
        prices(spark, make_price_rows(1, [10, 11, 8, 7, 8, 12, 8, 6]))
    )
    assert values(backtests.rsi_round_trips(closes_df, SHORT_WINDOWS)) == [
        (1, day(2), 8, day(5), 12, 3, 4),
        (1, day(7), 6, None, None, None, None),
    ]


def test_late_bar_restates_only_windows_that_include_it(spark):
    stored_df = prices(
        spark, make_price_rows(1, [10]), make_price_rows(1, [12, 13, 14], 2)
    )
    restated_df = find_restated_indicators(
        stored_df, prices(spark, make_price_rows(1, [16], 1)), SHORT_WINDOWS
    )
    assert values(
        restated_df, "bar_date", "old_sma_2", "new_sma_2", "old_rsi", "new_rsi"
    ) == [
        (day(2), 11, 14, 100, 60),
        (day(3), Decimal("12.5"), Decimal("12.5"), 100, 20),
    ]


def test_restatement_handles_nulls_duplicates_and_empty_tables(spark):
    def make_null_date_rows(asset_id: int, close: int) -> list[tuple]:
        return [(None, *row[1:]) for row in make_price_rows(asset_id, [close])]

    stored_df = prices(
        spark,
        make_price_rows(1, [10, None], 1) * 2
        + make_price_rows(1, [12], 1)
        + make_null_date_rows(1, 99),
        make_price_rows(2, [10]) + make_price_rows(2, [None], 2),
        make_price_rows(3, [10], 1),
        make_price_rows(4, [10]),
        make_null_date_rows(5, 10),
        make_price_rows(None, [10], 1),
    )
    added_df = prices(
        spark,
        make_price_rows(1, [20]) * 2 + make_price_rows(1, [30], 3),
        make_price_rows(2, [20], 1),
        make_price_rows(3, [None]),
        make_null_date_rows(4, 20),
        *(make_price_rows(asset_id, [20]) for asset_id in (5, 6, None)),
    )

    restated_rows = values(
        find_restated_indicators(stored_df, added_df, SHORT_WINDOWS),
        "asset_id",
        "bar_date",
        "new_sma_2",
    )

    assert restated_rows == [(1, day(1), 16), (4, day(0), 15)]
    assert find_restated_indicators(stored_df, prices(spark), SHORT_WINDOWS).isEmpty()
    assert find_restated_indicators(prices(spark), added_df, SHORT_WINDOWS).isEmpty()


def test_price_jump_date_gap_or_stale_data_marks_signal_unreliable(spark):
    series = [
        make_price_rows(1, [10, 11], 19),
        make_price_rows(2, [10, 15], 19),
        make_price_rows(3, [10, 11]),
    ]
    stored_df = prices(
        spark, *series, make_price_rows(4, [10]), make_price_rows(4, [11], 20)
    )
    result_df = quality.find_unreliable_signals(
        recent_closes(stored_df, 3), day(21), windows=SHORT_WINDOWS
    )
    assert values(result_df, "asset_id", "jumps", "longest_gap", "age") == [
        (2, 1, 1, 1),
        (3, 0, 1, 20),
        (4, 0, 20, 1),
    ]


def test_price_audit_counts_each_data_quality_issue(spark):
    rows_with_duplicates = make_price_rows(1, [5, 6, None, 0]) + make_price_rows(
        1, [5, 7]
    )
    stored_df = prices(spark, rows_with_duplicates, make_price_rows(9, [1]))
    assert values(
        quality.audit_prices(stored_df, make_df(spark, "assets", [(1, "A", None)]))
    ) == [
        (1, True, 6, 1, 2, 1, 1),
        (9, False, 1, 0, 0, 0, 0),
    ]
