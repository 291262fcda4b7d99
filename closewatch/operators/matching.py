"""Suggest matching assets for broker ISINs that are missing from the asset table.

Blocking avoids a cross join of fills and assets. Candidates come from an equi-join on the market
and the narrow price buckets of two consecutive trading days, and only those are verified per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.functions import parsing
from closewatch.functions.tickers import market, tidy_identifier
from closewatch.operators.blocks import explode_days
from closewatch.operators.increments import prune_to_batch_dates
from closewatch.operators.joins import KeyFilter, broadcast_or_salted_join, lookup
from closewatch.operators.series import pack_range_blocks
from closewatch.schemas import PRICE_TYPE
from closewatch.session import materialize

# Ratio between consecutive price buckets, roughly the high-low range of a volatile day.
_PRICE_BUCKET_RATIO = 1.03

# Wildcard bucket for a day on which an asset has no bar.
_NO_BAR = -1_000_000


def _price_bucket_sql(price: str) -> str:
    return f"floor(log({_PRICE_BUCKET_RATIO}D, greatest(double({price}), 0.01D)))"


def _with_market(assets: DataFrame) -> DataFrame:
    normalized = assets.withColumn("tidy", tidy_identifier("yahoo_ticker"))
    return normalized.select("asset_id", "isin", market("tidy").alias("market"))


def _exchange_market_shares(isin_exchanges: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the markets seen per exchange code, each with its `share` of the matched ISINs."""
    listings = _with_market(assets.filter("yahoo_ticker IS NOT NULL")).select(
        "isin", "market"
    )
    return (
        lookup(
            isin_exchanges.filter(~parsing.any_missing("exchange_code")),
            listings.distinct(),
            "isin",
        )
        .groupBy("exchange_code", "market")
        .count()
        .selectExpr(
            "*", "count / sum(count) OVER (PARTITION BY exchange_code) AS share"
        )
        .select("exchange_code", "market", "share")
    )


def _trading_days(export_lines: DataFrame, isins: DataFrame) -> DataFrame:
    """Return the exchange and median fill price for each of `isins` per traded `bar_date`."""
    isin_filter = KeyFilter(isins)
    daily_fills = (
        isin_filter.early(export_lines)
        .withColumn("price", parsing.parse_amount("price", PRICE_TYPE))
        .groupBy("isin", parsing.parse_day_first_date("trade_date").alias("bar_date"))
        .agg(
            F.expr("max(exchange_code) AS exchange_code"),
            F.expr("percentile_approx(price, 0.5, 100) AS price"),
        )
    )
    return isin_filter.late(daily_fills).filter("bar_date IS NOT NULL AND price > 0")


def _daily_ranges(prices: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate asset's market, `low` and `high` per `bar_date`."""
    blocks = pack_range_blocks(KeyFilter(candidates.select("asset_id")).early(prices))
    bars = explode_days(blocks.join(candidates, "asset_id"), "low", "high").filter(
        "low <= high"
    )
    return bars.select("asset_id", "market", "bar_date", "low", "high")


def _find_candidate_pairs(
    daily_fills: DataFrame, ranges: DataFrame, market_shares: DataFrame
) -> DataFrame:
    """Return the (ISIN, asset) pairs whose prices may match on two consecutive shared days.

    Each bar is exploded into every bucket its range overlaps. It is first joined to the distinct
    next trading dates of its blocking key, so the calendar bounds the fan-out, and only then to
    ISINs on both days' buckets. Fills on an unknown exchange are compared with all markets.
    """
    date_window = "(PARTITION BY isin ORDER BY bar_date)"
    day_pairs = daily_fills.selectExpr(
        "*", f"{_price_bucket_sql('price')} AS band"
    ).selectExpr(
        "*",
        f"lead(bar_date) OVER {date_window} AS next_date",
        f"lead(band) OVER {date_window} AS next_band",
    )
    day_pairs = lookup(
        day_pairs.filter("next_date IS NOT NULL"),
        market_shares,
        "exchange_code",
        "left",
    )
    # Market names never contain a dot, so it is safe to use as a wildcard.
    day_pairs = materialize(day_pairs.fillna({"market": ".", "share": 0.0}))

    blocking_key = ["market", "bar_date", "band"]
    buckets_sql = f"sequence({_price_bucket_sql('low')}, {_price_bucket_sql('high')})"
    bars = ranges.selectExpr(
        "asset_id", "market", "bar_date", f"explode({buckets_sql}) AS band"
    )
    bars = bars.withColumn("market", F.expr("explode(array(market, '.'))"))
    next_dates = materialize(day_pairs.select(*blocking_key, "next_date").distinct())
    next_bars = ranges.selectExpr(
        "asset_id", "bar_date AS next_date", f"{buckets_sql} AS next_bands"
    )
    asset_buckets = (
        broadcast_or_salted_join(
            bars, next_dates, blocking_key, "inner", row_id="asset_id"
        )
        .join(next_bars, ["asset_id", "next_date"], "left")
        .selectExpr(
            "*", f"explode(coalesce(next_bands, array({_NO_BAR}))) AS next_band"
        )
    )
    join_key = [*blocking_key, "next_date", "next_band"]
    asset_buckets = materialize(asset_buckets.select("asset_id", *join_key))
    isin_buckets = day_pairs.withColumn(
        "next_band", F.expr(f"explode(array(next_band, {_NO_BAR}))")
    )
    pairs = broadcast_or_salted_join(
        asset_buckets,
        isin_buckets.select("isin", "share", *join_key),
        join_key,
        "inner",
        "asset_id",
    )
    return pairs.groupBy("isin", "asset_id").agg(F.expr("max(share) AS share"))


def _compute_match_stats(
    candidates: DataFrame, daily_fills: DataFrame, ranges: DataFrame
) -> DataFrame:
    return (
        lookup(candidates, daily_fills, "isin")
        .join(ranges, ["asset_id", "bar_date"], "left")
        .groupBy("isin", "asset_id", "share")
        .agg(
            F.expr("count(*) AS trading_days"),
            F.expr("count(low) AS compared_days"),
            F.expr("count_if(price BETWEEN low AND high) AS agreeing_days"),
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return the best asset per ISIN by `agreeing_days`, then `share`. A tie yields no match."""
    rank_window = (
        "(PARTITION BY isin ORDER BY agreeing_days DESC, share DESC, asset_id)"
    )
    return (
        matches.selectExpr("*", f"row_number() OVER {rank_window} AS place")
        .filter("place <= 2")
        .selectExpr(
            "*",
            f"lead(agreeing_days, 1, 0) OVER {rank_window} AS runner_up_days",
            f"lead(share) OVER {rank_window} AS runner_up_share",
        )
        .filter(
            "place = 1 AND (agreeing_days > runner_up_days OR share > runner_up_share)"
        )
    )


def _match_normalized_isins(isins: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the lowest matching asset id per ISIN, ignoring case and surrounding spaces."""
    normalized_isin = tidy_identifier("isin").alias("tidy")
    isin_lookup = (
        assets.groupBy(normalized_isin)
        .agg(F.expr("min(asset_id) AS asset_id"))
        .filter("tidy <> ''")
    )
    return isins.select("isin", normalized_isin).join(isin_lookup, "tidy").drop("tidy")


def suggest_assets(
    export_lines: DataFrame,
    assets: DataFrame,
    prices: DataFrame,
    min_days: int = 2,
    min_share: float = 0.75,
) -> DataFrame:
    """Suggest at most one asset per unmatched ISIN, with the match type in `evidence`.

    `spelling`: an asset has the same ISIN, ignoring case and surrounding spaces.

    `prices`: the ISIN has fills on `trading_days`. The asset has a bar on `compared_days` of
    them, and its range contains the median fill price on `agreeing_days`, which must be at least
    `min_days` and at least `min_share` of the compared days. The next best qualifying asset must
    match on fewer days (`runner_up_days`), or on as many in a market with a lower share of the
    exchange. Only assets not already matched by an exported ISIN are considered, from the markets
    that the fill's exchange is known to serve, or from all markets if none is known.
    """
    # Candidate generation needs a match on two consecutive shared days; these bounds guarantee one.
    if min_days < 2 or min_share <= 2 / 3:
        raise ValueError(
            "a proposal needs two days, and over two thirds of those compared"
        )
    with_isin = export_lines.filter(~parsing.any_missing("isin"))
    isin_exchanges = materialize(with_isin.select("isin", "exchange_code").distinct())
    exported_isins = isin_exchanges.select("isin").distinct()
    known_isins = assets.select("isin").distinct()
    unmatched_isins = materialize(exported_isins.join(known_isins, "isin", "left_anti"))
    unmatched_assets = materialize(
        _with_market(lookup(assets, exported_isins, "isin", "left_anti"))
    )

    daily_fills = materialize(_trading_days(export_lines, unmatched_isins))
    ranges = materialize(
        _daily_ranges(prune_to_batch_dates(daily_fills, prices), unmatched_assets)
    )

    isin_matches = _match_normalized_isins(unmatched_isins, assets)
    candidates = _find_candidate_pairs(
        daily_fills, ranges, _exchange_market_shares(isin_exchanges, assets)
    )
    qualifying = _compute_match_stats(candidates, daily_fills, ranges).filter(
        f"agreeing_days >= {min_days} AND agreeing_days >= {min_share} * compared_days"
    )
    price_matches = _select_best_matches(qualifying).join(
        isin_matches, "isin", "left_anti"
    )
    suggestions = isin_matches.selectExpr("*", "'spelling' AS evidence").unionByName(
        price_matches.selectExpr("*", "'prices' AS evidence"), allowMissingColumns=True
    )
    count_cols = ("trading_days", "compared_days", "agreeing_days", "runner_up_days")
    with_ticker = suggestions.join(
        assets.select("asset_id", "yahoo_ticker"), "asset_id"
    )
    return with_ticker.selectExpr(
        "isin", "asset_id", "yahoo_ticker", "evidence", *count_cols
    )
