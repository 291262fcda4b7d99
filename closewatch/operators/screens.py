"""Screens that derive buy, sell and trend signals from indicator values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.functions.signals import SIGNALS, TRADE_ZONES, ZONES, trend, zone
from closewatch.operators.indicators import with_indicators
from closewatch.operators.ordering import collect_ordered_sql, chunk_index
from closewatch.operators.series import DATE_ASC_WINDOW, recent_closes
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows


def with_signals(
    df: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the `zone` and `trend` columns, which are computed independently."""
    return df.withColumns({"zone": zone(thresholds), "trend": trend(windows)})


def screen(
    df: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run all five screens in one pass, returning one row per triggered `signal`.

    `rsi` is populated only for zone signals.
    """
    return (
        with_signals(df, windows, thresholds)
        .selectExpr(*df.columns, "explode(array(zone, trend)) AS signal")
        .filter("signal IS NOT NULL")
        .withColumn("rsi", F.expr(f"if(signal IN {ZONES}, rsi, NULL)"))
    )


def build_signal_lists(
    snapshot_lines: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build each snapshot's five signal lists in line order. Untriggered signals get empty lists.

    Long lists are sorted in parallel, but each is a single output value and must fit in one task.
    """

    def build_signal_struct_sql(signal: str) -> str:
        condition = f"'{signal}' IN (zone, trend) AND yahoo_ticker IS NOT NULL"
        entries = collect_ordered_sql("entry", ["line_no"], condition)
        rsi_values = f"{entries}.rsi" if signal in ZONES else "array()"
        return f"struct('{signal}' AS signal, {entries}.yahoo_ticker AS tickers, {rsi_values} AS levels)"

    chunks = (
        with_signals(snapshot_lines, windows, thresholds)
        .withColumn("entry", F.struct("yahoo_ticker", "rsi"))
        .groupBy("snapshot_id", chunk_index("line_no"))
        .agg(
            F.expr(
                f"array({', '.join(map(build_signal_struct_sql, SIGNALS))}) AS lists"
            )
        )
        .selectExpr("snapshot_id", "piece", "inline_outer(lists)")
    )
    return (
        chunks.groupBy("snapshot_id", "signal")
        .agg(
            F.expr(f"flatten({collect_ordered_sql('tickers', ['piece'])}) AS tickers"),
            F.expr(
                f"flatten({collect_ordered_sql('levels', ['piece'])}) AS rsi_values"
            ),
        )
        .selectExpr(
            "snapshot_id", "signal", "size(tickers) AS members", "tickers", "rsi_values"
        )
    )


def detect_signal_changes(
    prices: DataFrame,
    assets: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the `assets` whose zone or trend changed between their last two bars."""
    recent = with_indicators(
        recent_closes(prices, windows.lookback_bars + 1, assets), windows
    )
    return (
        with_signals(recent.filter("bars_back <= 1"), windows, thresholds)
        .selectExpr(
            "asset_id",
            "bar_date",
            f"lag(zone) OVER {DATE_ASC_WINDOW} AS previous_zone",
            "zone",
            f"lag(trend) OVER {DATE_ASC_WINDOW} AS previous_trend",
            "trend",
            f"lag(bar_date) OVER {DATE_ASC_WINDOW} AS previous_date",
        )
        .filter("previous_date IS NOT NULL")
        .filter(
            "zone IS DISTINCT FROM previous_zone OR trend IS DISTINCT FROM previous_trend"
        )
        .drop("previous_date")
    )


def rank_strongest_signals(
    latest: DataFrame, top_n: int = 10, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank the `top_n` most oversold and overbought assets per `market`; ties go to the lower id.

    Spark applies the limit per partition before the shuffle, so large markets do not cause skew.
    """
    order_by = "if(signal = 'oversold', rsi, -rsi), asset_id"
    rank_sql = (
        f"row_number() OVER (PARTITION BY market, signal ORDER BY {order_by}) AS place"
    )
    return (
        latest.withColumn("signal", zone(thresholds))
        .filter(f"signal IN {TRADE_ZONES}")
        .selectExpr(
            "market", "signal", rank_sql, "asset_id", "yahoo_ticker", "bar_date", "rsi"
        )
        .filter(f"place <= {top_n}")
    )
