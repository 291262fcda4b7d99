"""Test indicator calculations against worked examples and pandas."""

from datetime import date
from decimal import Decimal
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pytest

from closewatch import Windows
from closewatch.operators.indicators import (
    to_indicator_rows,
    latest_indicators,
    with_indicators,
)
from closewatch.operators.periods import filter_period
from closewatch.operators.screens import with_signals
from closewatch.operators.series import get_daily_closes
from closewatch.operators.smoothing import compute_smoothed_indicators
from tests.builders import make_df, make_price_rows, values

WINDOW_CONFIGS = [Windows(), Windows(14, 2, 3), Windows(1, 1, 2), Windows(2, 50, 200)]


def create_daily_closes(spark, *histories):
    rows = [
        row
        for asset_id, closes in enumerate(histories)
        for row in make_price_rows(asset_id, closes)
    ]
    return get_daily_closes(make_df(spark, "price_history", rows))


def generate_random_walk(num_steps: int, seed: int = 0) -> list[Decimal]:
    steps = Random(seed).choices(range(-50, 51), k=num_steps)
    return [Decimal(cents) / 100 for cents in accumulate(steps, initial=20_000)]


def to_array_by_date(df, *columns) -> np.ndarray:
    return np.array([row[1:] for row in values(df, "bar_date", *columns)], dtype=float)


def test_indicators_match_worked_example(spark):
    closes_df = create_daily_closes(
        spark, [100, 102, 101, 104, 103, 105, 108, 107, 109, 112, 110, 111]
    )
    sma_5, sma_10, rsi = to_array_by_date(
        to_indicator_rows(with_indicators(closes_df)), *Windows().columns
    ).T
    expected_sma_5 = [102, 103, 104.2, 105.4, 106.4, 108.2, 109.2, 109.8]
    np.testing.assert_equal(sma_5, [np.nan] * 4 + expected_sma_5)
    np.testing.assert_equal(sma_10, [np.nan] * 9 + [105.1, 106.1, 107])
    np.testing.assert_equal(
        rsi, [np.nan] * 6 + [83.33, 76.92, 76.92, 86.67, 71.43, 78.57]
    )


def test_indicators_are_exact_at_signal_thresholds(spark):
    cases = [
        (range(10, 20), (100, "overbought", "bullish")),
        (range(19, 9, -1), (0, "oversold", "bearish")),
        (["0.07"] * 10, (None, None, None)),
        (["0.20"] * 8 + ["0.27", "0.24"], (70, None, "bullish")),
        (["0.20"] * 8 + ["0.24", "0.18"], (40, None, "bullish")),
        (["0.20"] * 8 + ["0.23", "0.16"], (30, "undervalued", "bearish")),
        (range(10, 16), (None, None, None)),
        ([*range(10), *[9] * 10], (None, None, None)),
    ]
    latest_df = with_signals(
        latest_indicators(create_daily_closes(spark, *(closes for closes, _ in cases)))
    )
    actual = values(latest_df, "asset_id", "rsi", "zone", "trend")
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


@pytest.mark.parametrize("windows", WINDOW_CONFIGS)
def test_rolling_indicators_match_pandas(spark, windows):
    prices = generate_random_walk(300)
    close = pd.Series(prices, dtype=float)
    delta = close.diff().fillna(0).round(2)
    gains, abs_changes = (
        series.rolling(windows.rsi).sum()
        for series in (delta.clip(lower=0), delta.abs())
    )
    expected = [close.rolling(windows.short).mean(), close.rolling(windows.long).mean()]
    actual = to_array_by_date(
        with_indicators(create_daily_closes(spark, prices), windows), *windows.columns
    )
    np.testing.assert_allclose(
        actual.T, [*expected, 100 * gains / abs_changes], atol=1e-8
    )


@pytest.mark.parametrize("windows", WINDOW_CONFIGS)
def test_latest_indicators_match_last_row_of_full_history(spark, windows):
    closes_df = create_daily_closes(
        spark, *(generate_random_walk(n, n) for n in (0, 6, 7, 13, 14, 15, 250))
    )
    latest_df = latest_indicators(closes_df, windows)
    assert latest_df.count() == 7
    assert latest_df.exceptAll(with_indicators(closes_df, windows)).isEmpty()


@pytest.mark.parametrize(
    "windows", [Windows(), Windows(2, 1, 2), Windows(600, 200, 2000)]
)
def test_smoothing_matches_recursive_formula_on_long_series(spark, windows):
    prices = generate_random_walk(3000)
    close = pd.Series(prices, dtype=float)

    def wilder_smooth(series: pd.Series) -> pd.Series:
        seeded = series.where(series.index > windows.rsi)
        seeded[windows.rsi] = series[1 : windows.rsi + 1].mean()
        return seeded.ewm(alpha=1 / windows.rsi, adjust=False).mean()

    expected = [
        close.ewm(span=n, adjust=False).mean() for n in (windows.short, windows.long)
    ]
    expected.append(
        100
        * wilder_smooth(close.diff().clip(lower=0))
        / wilder_smooth(close.diff().abs())
    )
    smoothed_df = compute_smoothed_indicators(
        create_daily_closes(spark, prices), windows
    )
    np.testing.assert_allclose(
        to_array_by_date(smoothed_df, *smoothed_df.columns[2:]).T, expected, rtol=1e-9
    )


def test_smoothed_rsi_is_stable_over_long_run_of_constant_prices(spark):
    closes = [5] * 9 + [6, 5] + [5] * 6000
    rsi = to_array_by_date(
        compute_smoothed_indicators(create_daily_closes(spark, closes)), "smoothed_rsi"
    )[:, 0]
    np.testing.assert_allclose(rsi, [np.nan] * 9 + [100] + [600 / 13] * 6001)


@pytest.mark.parametrize(
    ("period", "first"),
    [
        ("1d", date(2024, 5, 31)),
        ("5d", date(2024, 5, 27)),
        ("3mo", date(2024, 3, 1)),
        ("6mo", date(2023, 12, 1)),
        ("1y", date(2023, 6, 1)),
        ("2y", date(2022, 6, 1)),
        ("5y", date(2019, 6, 1)),
        ("10y", date(2014, 6, 1)),
        ("ytd", date(2024, 1, 1)),
        ("max", date(2013, 1, 18)),
    ],
)
def test_filter_period_returns_expected_date_range(spark, period, first):
    bars_df = make_df(
        spark, "price_history", make_price_rows(1, [1] * 4400, first=-4000)
    )
    filtered_df = filter_period(bars_df, period, as_of=date(2024, 5, 31))
    assert values(filtered_df, "min(bar_date)", "max(bar_date)") == [
        (first, date(2024, 5, 31))
    ]


def test_filter_period_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="1mo"):
        filter_period(create_daily_closes(spark, [1]), "1mo", date(2024, 5, 31))
