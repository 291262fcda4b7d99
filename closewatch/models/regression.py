"""Per-market least-squares regression of the forward return on the RSI and the trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.operators.backtests import lead_close_sql, relative_change_sql
from closewatch.operators.indicators import with_indicators
from closewatch.settings import DEFAULT_WINDOWS, Windows

# Features are treated as collinear when 1 - correlation^2 is within rounding error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def build_regression_samples(
    closes: DataFrame,
    horizon: int = 5,
    clip: float = 0.2,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Build samples of `strength` (RSI / 100), `trend` (1, 0, -1) and `target` (clipped return)."""
    return_sql = relative_change_sql("close_price", "later")
    return (
        with_indicators(closes, windows)
        .selectExpr("*", f"{lead_close_sql(horizon)} AS later")
        .filter("close_price > 0 AND later IS NOT NULL")
        .filter(f"rsi IS NOT NULL AND {windows.long_column} IS NOT NULL")
        .selectExpr(
            "asset_id",
            "rsi / 100 AS strength",
            f"sign({windows.short_column} - {windows.long_column}) AS trend",
            f"greatest(-{clip}D, least({clip}D, {return_sql})) AS target",
        )
    )


def fit_per_market(samples: DataFrame, listings: DataFrame) -> DataFrame:
    """Fit `target ~ strength + trend` per market. Weights are null without a unique solution.

    All markets are fitted in one aggregation: the normal equations need only means and
    covariances, and with two features they have a closed-form solution.
    """
    moments = (
        samples.join(listings, "asset_id")
        .groupBy("market")
        .agg(
            F.expr("count(*) AS cases"),
            *(
                F.expr(f"avg({name}) AS mean_{name}")
                for name in ("strength", "trend", "target")
            ),
            F.expr("var_pop(strength) AS var_strength"),
            F.expr("var_pop(trend) AS var_trend"),
            F.expr("covar_pop(strength, trend) AS overlap"),
            F.expr("covar_pop(strength, target) AS with_strength"),
            F.expr("covar_pop(trend, target) AS with_trend"),
            F.expr(
                "min(strength) < max(strength) AND min(trend) < max(trend) AS both_vary"
            ),
        )
    )
    determinant = "var_strength * var_trend - overlap * overlap"
    solvable = f"both_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * var_strength * var_trend"
    return (
        moments.selectExpr("*", f"if({solvable}, {determinant}, NULL) AS determinant")
        .selectExpr(
            "*",
            "(with_strength * var_trend - with_trend * overlap) / determinant AS rsi_weight",
            "(with_trend * var_strength - with_strength * overlap) / determinant AS trend_weight",
        )
        .selectExpr(
            "market",
            "cases",
            "mean_target - rsi_weight * mean_strength - trend_weight * mean_trend AS intercept",
            "rsi_weight",
            "trend_weight",
        )
    )
