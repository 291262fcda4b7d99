"""DuckDB SQL equivalents of the queries in `loads`."""

from string import ascii_lowercase, ascii_uppercase

from closewatch.plans import common_sql as sql

_LATEST_BARS = (
    "(FROM newest QUALIFY bar_date = max(bar_date) OVER (PARTITION BY yahoo_ticker))"
)

DAILY_RUN = f"""WITH {sql.LATEST_VENDOR_BARS_CTE},
{sql.build_accepted_batches_cte(sql.build_vendor_lines_query(_LATEST_BARS, "yahoo_ticker"))},
loaded AS (FROM price_history UNION ALL BY NAME ({sql.build_new_bars_query("price_history")})),
{sql.build_closes_cte("loaded")}, {sql.BARS_CTE}, {sql.WATCHED_CTE},
met AS (
  SELECT *, unnest([zone, trend]) AS signal
  FROM (FROM bars {sql.QUALIFY_LATEST}) JOIN watched USING (asset_id))
SELECT signal AS section,
  row_number() OVER (PARTITION BY signal ORDER BY pos, asset_id) AS entry_no,
  asset_id, bar_date, {sql.DIGEST_ENTRY_EXPR} AS entry
FROM met WHERE signal <> 'undervalued'"""

STAGE_PRICES = f"""WITH {sql.LATEST_VENDOR_BARS_CTE}
SELECT bar_date, {sql.PRICES_AS_DOUBLES}, volume, yahoo_ticker FROM newest
WHERE bar_date > DATE '2024-08-05'"""

BACKFILL_PRICES = f"""WITH {sql.LATEST_VENDOR_BARS_CTE},
{sql.build_accepted_batches_cte(sql.build_vendor_lines_query("newest", "yahoo_ticker"))}
{sql.build_new_bars_query(None)}"""

_VALUES_DIFFER = " OR ".join(
    f"p.{name} IS DISTINCT FROM w.{name}" for name in sql.BAR_COLUMNS.split(", ")
)
_MATCHING_STORED_ROWS = (
    "FROM price_history p WHERE p.asset_id = w.asset_id AND p.bar_date = w.bar_date"
)

RESTATE_PRICES = f"""WITH {sql.build_accepted_batches_cte(sql.STAGED_LINES_QUERY)},
winners AS (
  FROM accepted
  QUALIFY row_number() OVER (PARTITION BY asset_id, bar_date ORDER BY batch_id DESC) = 1)
FROM (
  SELECT bar_date, {sql.BAR_COLUMNS}, asset_id,
    CASE WHEN NOT EXISTS ({_MATCHING_STORED_ROWS}) THEN 'inserted'
         WHEN EXISTS ({_MATCHING_STORED_ROWS} AND ({_VALUES_DIFFER})) THEN 'updated' END AS action
  FROM winners w)
WHERE action IS NOT NULL"""

STAGED_BATCH_REPORT = f"""WITH {sql.build_accepted_batches_cte(sql.STAGED_LINES_QUERY)}
SELECT *, bad_rows + conflicting_keys = 0 AS accepted FROM (
  SELECT batch_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
    (SELECT count(*) FROM conflicts c WHERE c.batch_id = l.batch_id) AS conflicting_keys,
    count(*) FILTER (NOT bad AND (bar_date IS NULL OR known IS NOT TRUE)) AS reject_rows
  FROM (SELECT *, yahoo_ticker IN (SELECT yahoo_ticker FROM assets) AS known FROM lines) l
  GROUP BY batch_id)"""

NEW_PRICES = f"WITH {sql.build_accepted_batches_cte(sql.STAGED_LINES_QUERY)} {sql.build_new_bars_query('price_history')}"

_ROUNDED_INDICATORS = {
    name: f"TRY_CAST(s.{name}::VARCHAR AS DECIMAL({precision},2))"
    for name, precision in {"sma_5": 10, "sma_10": 10, "rsi": 5}.items()
}
_HAS_OVERFLOW = " OR ".join(
    f"(NOT isnan(s.{name}) AND {expr} IS NULL)"
    for name, expr in _ROUNDED_INDICATORS.items()
)
_SNAPSHOT_LINES = f"""SELECT snapshot_id AS batch_id, yahoo_ticker, bar_date,
  {", ".join(f"{expr} AS {name}" for name, expr in _ROUNDED_INDICATORS.items())},
  coalesce({_HAS_OVERFLOW} OR length(yahoo_ticker) > 50, false) AS bad FROM snapshot_files s"""

NEW_INDICATORS = f"""WITH {sql.build_accepted_batches_cte(_SNAPSHOT_LINES)}
{sql.build_new_bars_query("indicator_history", "sma_5, sma_10, rsi")}"""

_INVALID_PRICE_CASES = " ".join(
    f"WHEN NOT {sql.is_finite(name)} THEN '{name} is not a number'"
    for name in sql.PRICE_COLUMNS
)

MALFORMED_BARS = f"""SELECT delivery_id, yahoo_ticker, bar_time, volume, {", ".join(sql.PRICE_COLUMNS)},
  CASE WHEN {sql.parse_iso_date("bar_time[:10]")} IS NULL THEN 'bar_time does not start with a date'
       {_INVALID_PRICE_CASES}
       WHEN {sql.whole("volume")} IS NULL THEN 'volume is not a whole number' END AS reason
FROM raw_bars WHERE reason IS NOT NULL AND NOT {sql.any_missing("bar_time", *sql.PRICE_COLUMNS, "volume")}"""

REVISED_BARS = f"""WITH {sql.VALID_BARS_CTE},
delivered AS (
  SELECT yahoo_ticker, bar_date, delivery_id, max({sql.amount("close_price")}) AS highest
  FROM usable GROUP BY ALL HAVING highest IS NOT NULL)
SELECT yahoo_ticker, bar_date, count(*) AS deliveries, count(DISTINCT highest) AS versions,
  arg_min(highest, delivery_id) AS first_close, arg_max(highest, delivery_id) AS last_close
FROM delivered GROUP BY ALL HAVING versions > 1"""

READ_WATCHLISTS = f"WITH {sql.WATCHLISTS_CTE} SELECT * FROM entries"

SKIPPED_TICKERS = f"""WITH {sql.CLOSES_CTE}
FROM (
  SELECT yahoo_ticker, min(pos) AS pos,
    NOT EXISTS (FROM raw_bars r WHERE r.yahoo_ticker = w.yahoo_ticker) AS no_bars,
    NOT EXISTS (FROM assets a WHERE a.yahoo_ticker = w.yahoo_ticker) AS no_asset,
    NOT EXISTS (FROM assets a JOIN closes USING (asset_id) WHERE a.yahoo_ticker = w.yahoo_ticker)
      AS no_prices
  FROM watchlist w WHERE yahoo_ticker IS NOT NULL GROUP BY yahoo_ticker)
WHERE no_bars OR no_asset OR no_prices"""


def _normalize_ticker(ticker: str) -> str:
    return f"translate(trim({ticker}, ' ' || chr(160)), '{ascii_lowercase}', '{ascii_uppercase}')"


UNKNOWN_TICKERS = f"""WITH incoming AS (
  SELECT 'raw_bars' AS source, yahoo_ticker FROM raw_bars
  UNION ALL SELECT 'staged_prices', nullif(yahoo_ticker, 'NULL') FROM staged_prices
  UNION ALL SELECT 'snapshot_files', yahoo_ticker FROM snapshot_files)
SELECT source, yahoo_ticker, count(*) AS row_count,
  (SELECT min(asset_id) FROM assets a WHERE {_normalize_ticker("a.yahoo_ticker")} = {_normalize_ticker("i.yahoo_ticker")})
    AS near_asset_id
FROM incoming i ANTI JOIN assets USING (yahoo_ticker) WHERE yahoo_ticker IS NOT NULL
GROUP BY source, yahoo_ticker"""
