"""Filter price history to one of the ten supported lookback periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewatch.operators.series import DATE_DESC_WINDOW

# Periods measured in bars, regardless of their age, and periods measured in calendar months.
_PERIOD_BARS = {"1d": 1, "5d": 5}
_PERIOD_MONTHS = {"3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}
PERIODS = (*_PERIOD_BARS, *_PERIOD_MONTHS, "ytd", "max")


def date_condition_sql(period: str, as_of: date) -> str:
    """Return the SQL predicate on `bar_date` for `period`, excluding dates after `as_of`."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    condition = f"bar_date <= {as_of_sql}"
    if period in _PERIOD_MONTHS:
        return f"{condition} AND bar_date > add_months({as_of_sql}, -{_PERIOD_MONTHS[period]})"
    if period == "ytd":
        return f"{condition} AND bar_date >= trunc({as_of_sql}, 'year')"
    return condition


def shortest_period(as_of: date) -> Column:
    """Return the shortest fixed-length period guaranteed to cover `bar_date`, or else `max`."""
    days_back = f"datediff(DATE '{as_of.isoformat()}', bar_date)"
    conditions = {
        period: f"{days_back} < {num_bars}" for period, num_bars in _PERIOD_BARS.items()
    }
    conditions |= {
        period: date_condition_sql(period, as_of) for period in _PERIOD_MONTHS
    }
    cases = " ".join(
        f"WHEN {cond} THEN '{period}'" for period, cond in conditions.items()
    )
    return F.expr(f"CASE {cases} ELSE 'max' END")


def _future_date_sql(as_of: date) -> str:
    """Return SQL for `bar_date` if it is after `as_of`, otherwise null.

    Used as a window partition key so that future bars are ranked separately and always kept.
    """
    return f"if(bar_date > DATE '{as_of.isoformat()}', bar_date, NULL)"


def _date_filter_sql(period: str, as_of: date, keep_later: bool) -> str:
    condition = date_condition_sql(period, as_of)
    return (
        f"({condition} OR {_future_date_sql(as_of)} IS NOT NULL)"
        if keep_later
        else f"({condition})"
    )


def trim_to_period(
    bars: DataFrame,
    period: str,
    as_of: date,
    key_cols: Sequence[str],
    keep_later: bool = False,
) -> DataFrame:
    """Cheaply pre-filter rows that `filter_period` would drop, keeping duplicates and null dates.

    For periods measured in bars, each partition keeps its own latest dates per series. Spark
    applies this limit before the shuffle, so older rows are never shuffled.
    """
    filtered = bars.filter(
        f"{_date_filter_sql(period, as_of, keep_later)} IS NOT FALSE"
    )
    if period not in _PERIOD_BARS:
        return filtered
    partition_by = ", ".join(
        [*key_cols, "bar_date IS NULL", _future_date_sql(as_of), "_task"]
    )
    rank_sql = f"dense_rank() OVER (PARTITION BY {partition_by} ORDER BY bar_date DESC) AS _recency"
    return (
        filtered.selectExpr("*", "spark_partition_id() AS _task")
        .selectExpr("*", rank_sql)
        .filter(f"_recency <= {_PERIOD_BARS[period]}")
        .drop("_task", "_recency")
    )


def filter_period(
    bars: DataFrame,
    period: str,
    as_of: date,
    key_col: str = "asset_id",
    keep_later: bool = False,
) -> DataFrame:
    """Filter each series to `period`. `bars` must have one row per `key_col` and `bar_date`.

    With `keep_later`, bars after `as_of` are also kept, so the result covers any later as-of date.
    """
    filtered = bars.filter(_date_filter_sql(period, as_of, keep_later))
    if period not in _PERIOD_BARS:
        return filtered
    partition_by = f"{key_col}, {_future_date_sql(as_of)}" if keep_later else key_col
    rank_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY bar_date DESC) AS _recency"
    return (
        filtered.selectExpr("*", rank_sql)
        .filter(f"_recency <= {_PERIOD_BARS[period]}")
        .drop("_recency")
    )


def period_coverage(closes: DataFrame, as_of: date) -> DataFrame:
    """Return the bar count and the first and last date and close per asset and period.

    Bars are pre-aggregated by period membership to avoid exploding every bar once per period.
    """
    conditions = {
        f"in_{period}": (
            f"recency <= {_PERIOD_BARS[period]}"
            if period in _PERIOD_BARS
            else date_condition_sql(period, as_of)
        )
        for period in PERIODS
    }
    partial_aggs = (
        closes.filter(date_condition_sql("max", as_of))
        .selectExpr("*", f"row_number() OVER {DATE_DESC_WINDOW} AS recency")
        .selectExpr("*", *(f"{cond} AS {flag}" for flag, cond in conditions.items()))
        .groupBy("asset_id", *conditions)
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("min(bar_date) AS first_date"),
            F.expr("max(bar_date) AS last_date"),
            F.expr("min_by(close_price, bar_date) AS first_close"),
            F.expr("max_by(close_price, bar_date) AS last_close"),
        )
    )
    periods_sql = ", ".join(f"if(in_{period}, '{period}', NULL)" for period in PERIODS)
    return (
        partial_aggs.selectExpr("*", f"explode(array({periods_sql})) AS period")
        .filter("period IS NOT NULL")
        .groupBy("asset_id", "period")
        .agg(
            F.expr("sum(bars) AS bars"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("min_by(first_close, first_date) AS first_close"),
            F.expr("max_by(last_close, last_date) AS last_close"),
        )
    )
