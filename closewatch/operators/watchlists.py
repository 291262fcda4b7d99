"""Watchlists: ordered lists of tickers, joined to assets by exact match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DOCUMENTS_SCHEMA = "array<struct<tickers: array<string>, end_of_input: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the JSON text before the next unquoted number (group 1) and that number (group 2).
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def deduplicate_tickers(watchlist: DataFrame) -> DataFrame:
    """Deduplicate non-null tickers, keeping the first position of each."""
    non_null_entries = watchlist.filter("yahoo_ticker IS NOT NULL")
    return non_null_entries.groupBy("yahoo_ticker").agg(F.expr("min(pos) AS pos"))


def get_watched_assets(assets: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return `asset_id`, `yahoo_ticker` and `pos` for each asset on the watchlist."""
    watched_assets = assets.join(deduplicate_tickers(watchlist), "yahoo_ticker")
    return watched_assets.select("asset_id", "yahoo_ticker", "pos")


def get_watched_asset_ids(assets: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return watched asset IDs via a semi join, so Spark's size estimate is bounded by `assets`."""
    return assets.join(
        deduplicate_tickers(watchlist), "yahoo_ticker", "left_semi"
    ).select("asset_id")


def find_missing_tickers(watchlist: DataFrame, df: DataFrame) -> DataFrame:
    """Return the watchlist tickers that are missing from `df`."""
    existing_tickers = df.select("yahoo_ticker").distinct()
    return deduplicate_tickers(watchlist).join(
        existing_tickers, "yahoo_ticker", "left_anti"
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse the `tickers` array from each JSON `body`, setting `problem` if that fails."""
    # Spark would reformat numbers, so they are quoted and prefixed with a sentinel. It also ignores
    # anything after the first JSON value, so the body is wrapped in an array with a second, sentinel
    # item to detect trailing content. The sentinel is the body's hash, which the body cannot contain.
    sentinel = F.col("_mark")
    quoted = F.regexp_replace(
        "body", F.lit(_NEXT_NUMBER_PATTERN), F.format_string('$1"%s$2"', sentinel)
    )
    wrapped = F.concat(
        F.lit("["), quoted, F.format_string(',{"end_of_input": "%s"}]', sentinel)
    )
    parsed = documents.withColumn("_mark", F.sha2("body", 256)).withColumn(
        "_items", F.from_json(wrapped, _DOCUMENTS_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    strip_sentinel_expr = (
        """regexp_replace(entry, concat('"?', _mark, '([^"]*)"?'), '$1')"""
    )
    restore_lambda = (
        f"entry -> if(contains(entry, _mark), {strip_sentinel_expr}, entry)"
    )
    return parsed.selectExpr(
        *documents.columns,
        f"transform(get(_items, 0).tickers, {restore_lambda}) AS tickers",
        """CASE
          WHEN (size(_items) = 2 AND get(_items, 1).end_of_input = _mark) IS NOT TRUE
            THEN 'not a JSON object'
          WHEN get(_items, 0).tickers IS NULL THEN 'no tickers array'
        END AS problem""",
    )


def find_malformed_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem IS NOT NULL").selectExpr(
        "list_id", "body", "problem AS reason"
    )


def explode_watchlist_entries(parsed: DataFrame) -> DataFrame:
    """Return each valid list's distinct tickers, with their first index and occurrence count."""
    return (
        parsed.filter("problem IS NULL")
        .selectExpr("list_id", "posexplode(tickers) AS (pos, yahoo_ticker)")
        .filter("yahoo_ticker IS NOT NULL")
        .groupBy("list_id", "yahoo_ticker")
        .agg(F.expr("min(pos) AS pos"), F.expr("int(count(*)) AS entries"))
    )
