"""Signal changes over time, based on the indicator history from `deduplicate_indicators`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.functions.signals import TRENDS, ZONES, trend, zone
from closewatch.operators.indicators import to_indicator_rows, with_indicators
from closewatch.operators.screens import with_signals
from closewatch.operators.series import DATE_ASC_WINDOW, CUMULATIVE_WINDOW
from closewatch.schemas import BAR_KEY
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows


def find_trend_reversals(
    history: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each trend reversal with the start date of the previous trend.

    Days with a null trend are skipped, and an asset's first trend is not a reversal.
    """
    return (
        history.withColumn("trend", trend(windows))
        .filter("trend IS NOT NULL")
        .selectExpr(
            *BAR_KEY, "trend", f"lag(trend) OVER {DATE_ASC_WINDOW} AS previous_trend"
        )
        .filter("trend IS DISTINCT FROM previous_trend")
        .selectExpr(
            *BAR_KEY, "trend", f"lag(bar_date) OVER {DATE_ASC_WINDOW} AS previous_since"
        )
        .filter("previous_since IS NOT NULL")
    )


def zone_episodes(
    history: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group consecutive rows in the same zone into episodes. Date gaps do not end an episode."""
    flagged = history.withColumn("zone", zone(thresholds)).selectExpr(
        *BAR_KEY,
        "rsi",
        "zone",
        f"zone IS DISTINCT FROM lag(zone) OVER {DATE_ASC_WINDOW} AS begins",
        f"lead(bar_date) OVER {DATE_ASC_WINDOW} IS NULL AS is_last",
    )
    return (
        flagged.selectExpr("*", f"sum(int(begins)) OVER {CUMULATIVE_WINDOW} AS episode")
        .filter("zone IS NOT NULL")
        .groupBy("asset_id", "episode", "zone")
        .agg(
            F.expr("min(bar_date) AS first_date"),
            F.expr("max(bar_date) AS last_date"),
            F.expr("count(*) AS bars"),
            F.expr("min(rsi) AS min_rsi"),
            F.expr("max(rsi) AS max_rsi"),
            F.expr("bool_or(is_last) AS ongoing"),
        )
        .drop("episode")
    )


def current_signals(
    history: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each asset's latest row, with its zone and trend and their start dates.

    As in `zone_episodes` and `find_trend_reversals`, a null zone ends the current zone, but a null
    trend is skipped.
    """
    flagged = with_signals(history, windows, thresholds).selectExpr(
        "*",
        f"zone IS DISTINCT FROM lag(zone) OVER {DATE_ASC_WINDOW} AS zone_begins",
        f"trend <> coalesce(lag(trend) IGNORE NULLS OVER {DATE_ASC_WINDOW}, '') AS trend_begins",
        f"lead(bar_date) OVER {DATE_ASC_WINDOW} IS NULL AS is_last",
    )

    def build_signal_exprs(signal: str) -> list[str]:
        start = f"max(if({signal}_begins, bar_date, NULL)) OVER {CUMULATIVE_WINDOW}"
        return [signal, f"if({signal} IS NULL, NULL, {start}) AS {signal}_since"]

    columns = [
        *BAR_KEY,
        *windows.columns,
        *build_signal_exprs("zone"),
        *build_signal_exprs("trend"),
    ]
    return flagged.selectExpr(*columns, "is_last").filter("is_last").drop("is_last")


def market_breadth(
    history: DataFrame,
    listings: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the asset count for each signal and the mean RSI, per market and date."""
    return (
        with_signals(history.join(listings, "asset_id"), windows, thresholds)
        .groupBy("market", "bar_date")
        .agg(
            F.expr("count(*) AS asset_count"),
            *(F.expr(f"count_if(zone = '{name}') AS {name}") for name in ZONES),
            *(F.expr(f"count_if(trend = '{name}') AS {name}") for name in TRENDS),
            F.expr("try_divide(double(sum(rsi)), count(rsi)) AS mean_rsi"),
        )
    )


def indicator_drift(
    history: DataFrame, closes: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compare each asset's stored indicators with those recomputed from its stored prices.

    Indicator rows are never updated, so late-arriving bars and corrections make them stale.
    `stale_days` counts the days whose values differ, and `changed_signals` those whose zone or
    trend also differs.
    """
    columns_sql = ", ".join(windows.columns)
    struct_sql = (
        f"struct(struct({columns_sql}) AS levels, struct(zone, trend) AS signals)"
    )
    recomputed = to_indicator_rows(with_indicators(closes, windows), windows)
    stored = with_signals(history, windows).selectExpr(
        *BAR_KEY, f"{struct_sql} AS recorded"
    )
    current = with_signals(recomputed, windows).selectExpr(
        *BAR_KEY, f"{struct_sql} AS today"
    )
    return (
        stored.join(current, list(BAR_KEY), "left")
        .groupBy("asset_id")
        .agg(
            F.expr("count(*) AS recorded_days"),
            F.expr("count_if(today IS NULL) AS days_without_bar"),
            F.expr("count_if(recorded.levels <> today.levels) AS stale_days"),
            F.expr("count_if(recorded.signals <> today.signals) AS changed_signals"),
            F.expr(
                "max(abs(recorded.levels.rsi - today.levels.rsi)) AS largest_rsi_gap"
            ),
        )
    )
