"""Data quality checks and repairs for the stored price table."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.functions.checks import first_violation
from closewatch.operators.batches import merged_values
from closewatch.operators.blocks import (
    FILLED_MASK_SQL,
    per_day_aggregates_sql,
    with_block,
)
from closewatch.operators.increments import prune_to_batch_dates
from closewatch.operators.indicators import with_indicators
from closewatch.operators.joins import KeyFilter, broadcast_or_salted_join, lookup
from closewatch.operators.periods import shortest_period
from closewatch.operators.screens import with_signals
from closewatch.operators.series import (
    DATE_ASC_WINDOW,
    HAS_CLOSE,
    CUMULATIVE_WINDOW,
    get_latest_dates,
    get_distinct_dates,
)
from closewatch.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from closewatch.session import materialize
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows

JUMP_FACTOR = Decimal("1.5")

_STORED_COLUMNS = ("bar_date", *BAR_VALUE_COLUMNS, "asset_id")


def audit_prices(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Count rows with nulls, duplicate dates and invalid bars per stored asset id."""
    has_null = " OR ".join(
        f"{name} IS NULL" for name in ("bar_date", *BAR_VALUE_COLUMNS)
    )
    min_price, max_price = (
        f"{func}({', '.join(PRICE_COLUMNS)})" for func in ("least", "greatest")
    )
    is_invalid = f"{min_price} <= 0 OR volume < 0 OR high_price < {max_price} OR low_price > {min_price}"
    close_bounds = zip(
        per_day_aggregates_sql("min(close_price)"),
        per_day_aggregates_sql("max(close_price)"),
        strict=True,
    )
    metrics = {
        "row_count": "count(*)",
        "null_rows": f"count_if({has_null})",
        "surplus_rows": f"count(bar_date) - coalesce(bit_count({FILLED_MASK_SQL}), 0)",
        "conflicting_dates": " + ".join(
            f"if({low} < {high}, 1, 0)" for low, high in close_bounds
        ),
        "impossible_rows": f"count_if({is_invalid})",
    }
    return (
        with_block(prices)
        .groupBy("asset_id", "first_day")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()))
        .groupBy("asset_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in metrics))
        .join(assets.selectExpr("asset_id", "true AS known"), "asset_id", "left")
        .selectExpr("asset_id", "known IS NOT NULL AS known", *metrics)
    )


def _with_previous_bar(closes: DataFrame) -> DataFrame:
    return closes.selectExpr(
        "*",
        f"lag(bar_date) OVER {DATE_ASC_WINDOW} AS previous_date",
        f"lag(close_price) OVER {DATE_ASC_WINDOW} AS previous_close",
    )


def _is_jump_sql(factor: Decimal) -> str:
    close_cols = "close_price, previous_close"
    return f"close_price <> previous_close AND greatest({close_cols}) >= {factor}BD * least({close_cols})"


def price_jumps(closes: DataFrame, factor: Decimal = JUMP_FACTOR) -> DataFrame:
    """Return bars whose close rose or fell from the previous one by a ratio of at least `factor`."""
    return _with_previous_bar(closes).filter(_is_jump_sql(factor))


def find_unreliable_signals(
    closes: DataFrame,
    as_of: date,
    max_days: int = 7,
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the latest signals that may be caused by bad data in their `recent_closes` lookback.

    A signal is flagged if those bars have `jumps`, or a `longest_gap` or `age` above `max_days`.
    """
    with_checks = _with_previous_bar(closes).selectExpr(
        *closes.columns,
        f"count_if({_is_jump_sql(JUMP_FACTOR)}) OVER {CUMULATIVE_WINDOW} AS jumps",
        f"max(datediff(bar_date, previous_date)) OVER {CUMULATIVE_WINDOW} AS longest_gap",
        f"datediff(DATE '{as_of.isoformat()}', bar_date) AS age",
    )
    latest = with_indicators(with_checks, windows).filter("bars_back = 0")
    return (
        with_signals(latest, windows, thresholds)
        .filter("coalesce(zone, trend) IS NOT NULL")
        .filter(f"jumps > 0 OR greatest(longest_gap, age) > {max_days}")
        .select(*BAR_KEY, "zone", "trend", "jumps", "longest_gap", "age")
    )


def staleness(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each asset's latest stored date and its lag in days behind its market's latest."""
    asset_dates = get_latest_dates(prices).join(listings, "asset_id")
    market_dates = asset_dates.groupBy("market").agg(
        F.expr("max(latest_date) AS market_date")
    )
    return lookup(asset_dates, market_dates, "market").selectExpr(
        "asset_id",
        "yahoo_ticker",
        "market",
        "latest_date",
        "datediff(market_date, latest_date) AS days_behind",
    )


def missing_sessions(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each run of missing trading sessions between an asset's first and last date.

    A market's calendar is the set of dates stored for any of its assets. Sessions are numbered,
    and a gap is detected where consecutive bars have session numbers more than one apart. This
    avoids generating a row for every missing date.
    """
    stored_dates = get_distinct_dates(prices).join(listings, "asset_id")
    market_window = "(PARTITION BY market ORDER BY bar_date)"
    calendar = (
        stored_dates.select("market", "bar_date")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER {market_window} AS session_no",
            f"lag(bar_date) OVER {market_window} AS session_before",
            f"lead(bar_date) OVER {market_window} AS session_after",
        )
    )
    candidate_gaps = stored_dates.selectExpr(
        *BAR_KEY, "market", f"lead(bar_date) OVER {DATE_ASC_WINDOW} AS next_date"
    ).filter("datediff(next_date, bar_date) > 1")
    starts = calendar.selectExpr(
        "market", "bar_date", "session_no AS from_no", "session_after AS first_missing"
    )
    ends = calendar.selectExpr(
        "market",
        "bar_date AS next_date",
        "session_no AS to_no",
        "session_before AS last_missing",
    )
    return (
        lookup(
            lookup(candidate_gaps, starts, ["market", "bar_date"]),
            ends,
            ["market", "next_date"],
        )
        .selectExpr("*", "bigint(to_no - from_no - 1) AS sessions")
        .filter("sessions > 0")
        .select("asset_id", "market", "first_missing", "last_missing", "sessions")
    )


def build_refetch_plan(
    prices: DataFrame,
    listings: DataFrame,
    watchlist: DataFrame,
    as_of: date,
    grace_days: int = 4,
) -> DataFrame:
    """Return the period to backfill from the vendor for each watchlist ticker with missing data.

    `needed_since` is the first missing session, or the day after the last bar of an asset that
    lags its market or is more than `grace_days` behind `as_of`; the default covers a long
    weekend. If an asset has no stored bars, `needed_since` is null and the period is `max`.
    """
    gaps = missing_sessions(prices, listings).selectExpr(
        "asset_id", "first_missing AS since"
    )
    age_sql = f"datediff(DATE '{as_of.isoformat()}', latest_date)"
    stale_assets = (
        watchlist.select("asset_id")
        .join(staleness(prices, listings), "asset_id", "left")
        .filter(f"days_behind IS DISTINCT FROM 0 OR {age_sql} > {grace_days}")
        .selectExpr("asset_id", "date_add(latest_date, 1) AS since")
    )
    return (
        gaps.unionByName(stale_assets)
        .join(watchlist, "asset_id")
        .groupBy("yahoo_ticker")
        .agg(F.expr("if(bool_or(since IS NULL), NULL, min(since)) AS bar_date"))
        .withColumn("period", shortest_period(as_of))
        .withColumnRenamed("bar_date", "needed_since")
    )


def repaired_prices(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Deduplicate prices per known asset and date, keeping the row with the highest close.

    `copies` is the number of rows it was selected from.
    """
    best_row_sql = (
        "max(struct(close_price, volume, open_price, high_price, low_price)) AS best"
    )
    return (
        prices.filter(HAS_CLOSE)
        .groupBy(*BAR_KEY)
        .agg(F.expr(best_row_sql), F.expr("count(*) AS copies"))
        .join(assets, "asset_id", "left_semi")
        .selectExpr(
            "bar_date",
            *(f"best.{name}" for name in BAR_VALUE_COLUMNS),
            "asset_id",
            "copies",
        )
    )


def find_rejected_prices(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the rows that `repaired_prices` drops as invalid, with the rejection reason.

    Orphan asset ids are found first. They usually fit a broadcast, which avoids shuffling prices.
    """
    stored_ids = prices.select("asset_id").distinct()
    orphan_ids = stored_ids.join(assets, "asset_id", "left_anti").selectExpr(
        "*", "true AS stray"
    )
    reason = first_violation(
        {
            "no date": "bar_date IS NULL",
            "no close": "close_price IS NULL",
            "no asset": "asset_id IS NULL OR stray",
        }
    )
    return (
        broadcast_or_salted_join(prices, materialize(orphan_ids), ["asset_id"], "left")
        .select(*_STORED_COLUMNS, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def upsert(prices: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert materialized `corrections` into `prices`, replacing all rows with a matching key.

    Returns the merged table and the corrections that change it, labelled `inserted` or `updated`.
    """
    keys = corrections.select(*BAR_KEY)
    merged = broadcast_or_salted_join(
        prices, keys, keys.columns, "left_anti"
    ).unionByName(corrections)

    values_sql = f"struct({', '.join(BAR_VALUE_COLUMNS)})"
    existing = (
        KeyFilter(keys)
        .early(prune_to_batch_dates(corrections, prices))
        .groupBy(*BAR_KEY)
        .agg(*merged_values(BAR_VALUE_COLUMNS))
        .selectExpr(*BAR_KEY, "conflicting", f"{values_sql} AS stored")
    )
    action = first_violation(
        {
            "inserted": "stored IS NULL",
            "updated": f"conflicting OR stored <> {values_sql}",
        }
    )
    changes = (
        corrections.join(existing, keys.columns, "left")
        .select(*_STORED_COLUMNS, action.alias("action"))
        .filter("action IS NOT NULL")
    )
    return merged.selectExpr(*_STORED_COLUMNS), changes
