"""DuckDB SQL equivalents of the queries in `signals`."""

from closewatch.plans import common_sql as sql

_ZONE_RSI = "CASE WHEN signal NOT IN ('bullish', 'bearish') THEN rsi END"

LATEST_SIGNALS = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}, {sql.WATCHED_CTE}
SELECT asset_id, yahoo_ticker, bar_date, sma_5, sma_10, rsi, zone, trend
FROM bars JOIN watched USING (asset_id) {sql.QUALIFY_LATEST}"""

SIGNAL_CHANGES = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}, {sql.WATCHED_CTE}
SELECT b.asset_id, yahoo_ticker, b.bar_date, p.zone AS previous_zone, b.zone,
  p.trend AS previous_trend, b.trend
FROM (FROM bars {sql.QUALIFY_LATEST}) b JOIN watched USING (asset_id)
JOIN bars p ON p.asset_id = b.asset_id AND p.bar_no = b.bar_no - 1
WHERE p.zone IS DISTINCT FROM b.zone OR p.trend IS DISTINCT FROM b.trend"""

SCREEN_SIGNALS = f"""WITH {sql.SNAPSHOT_SIGNALS_CTE}
SELECT snapshot_id, line_no, signal, yahoo_ticker, bar_date, {_ZONE_RSI} AS rsi FROM met"""

SIGNAL_LISTS = f"""WITH {sql.SNAPSHOT_SIGNALS_CTE},
wanted AS (
  SELECT DISTINCT snapshot_id,
    unnest(['overbought', 'oversold', 'undervalued', 'bullish', 'bearish']) AS signal
  FROM snapshot_files)
SELECT snapshot_id, signal, count(yahoo_ticker)::INT AS members,
  coalesce(list(yahoo_ticker ORDER BY line_no) FILTER (yahoo_ticker IS NOT NULL), []) AS tickers,
  coalesce(list(rsi ORDER BY line_no)
    FILTER (yahoo_ticker IS NOT NULL AND {_ZONE_RSI} IS NOT NULL), []) AS rsi_values
FROM wanted LEFT JOIN met USING (snapshot_id, signal) GROUP BY ALL"""

WATCHLIST_DIGESTS = f"""WITH {sql.WATCHLISTS_CTE}, {sql.CLOSES_CTE}, {sql.BARS_CTE},
met AS (
  SELECT *, unnest([zone, trend]) AS signal
  FROM (FROM bars {sql.QUALIFY_LATEST}) JOIN assets USING (asset_id) JOIN entries USING (yahoo_ticker))
SELECT list_id, {sql.aggregate_digest_sections("pos, asset_id")}
FROM lists LEFT JOIN met USING (list_id) GROUP BY list_id"""

SCREEN_STORED_INDICATORS = f"""WITH {sql.INDICATORS_CTE}, {sql.WATCHED_CTE}
SELECT asset_id, signal, pos, yahoo_ticker, bar_date, {_ZONE_RSI} AS rsi
FROM (SELECT *, unnest([zone, trend]) AS signal FROM (FROM record {sql.QUALIFY_LATEST}))
JOIN watched USING (asset_id) WHERE signal IS NOT NULL"""

STRONGEST_SIGNALS = f"""WITH {sql.INDICATORS_CTE}, {sql.LISTINGS_CTE}
SELECT market, zone AS signal,
  row_number() OVER (PARTITION BY market, zone ORDER BY abs(rsi - 50) DESC, asset_id)::INT AS place,
  asset_id, yahoo_ticker, bar_date, rsi
FROM (FROM record {sql.QUALIFY_LATEST}) JOIN listings USING (asset_id)
WHERE zone <> 'undervalued' QUALIFY place <= 10"""

TREND_SHIFTS = f"""WITH {sql.INDICATORS_CTE},
starts AS (
  FROM record WHERE trend IS NOT NULL {sql.DATE_WINDOW_CLAUSE} QUALIFY trend <> lag(trend, 1, '') OVER w)
SELECT asset_id, bar_date, trend, lag(bar_date) OVER w AS previous_since
FROM starts {sql.DATE_WINDOW_CLAUSE} QUALIFY previous_since IS NOT NULL"""

ZONE_EPISODES = f"""WITH {sql.INDICATORS_CTE},
runs AS (
  SELECT *, max(bar_date) OVER (PARTITION BY asset_id) AS newest,
    row_number() OVER w - row_number() OVER (PARTITION BY asset_id, zone ORDER BY bar_date) AS run
  FROM record {sql.DATE_WINDOW_CLAUSE})
SELECT asset_id, zone, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS bars,
  min(rsi) AS min_rsi, max(rsi) AS max_rsi, max(bar_date) = max(newest) AS ongoing
FROM runs WHERE zone IS NOT NULL GROUP BY asset_id, zone, run"""

MARKET_BREADTH = f"""WITH {sql.INDICATORS_CTE}, {sql.LISTINGS_CTE}
SELECT market, bar_date, count(*) AS asset_count, count(*) FILTER (rsi > 70) AS overbought,
  count(*) FILTER (rsi < 30) AS oversold, count(*) FILTER (rsi >= 30 AND rsi < 40) AS undervalued,
  count(*) FILTER (sma_5 > sma_10) AS bullish, count(*) FILTER (sma_5 < sma_10) AS bearish,
  avg(rsi)::DOUBLE AS mean_rsi
FROM record JOIN listings USING (asset_id) GROUP BY ALL"""

INDICATOR_DRIFT = f"""WITH {sql.INDICATORS_CTE}, {sql.CLOSES_CTE}, {sql.BARS_CTE},
today AS (SELECT *, {sql.ZONE_EXPR} AS zone, {sql.TREND_EXPR} AS trend FROM ({sql.ROUNDED_BARS_QUERY}))
SELECT asset_id, count(*) AS recorded_days, count(*) - count(t.bar_date) AS days_without_bar,
  count(t.bar_date) FILTER (r.sma_5 IS DISTINCT FROM t.sma_5 OR r.sma_10 IS DISTINCT FROM t.sma_10
    OR r.rsi IS DISTINCT FROM t.rsi) AS stale_days,
  count(t.bar_date) FILTER (r.zone IS DISTINCT FROM t.zone OR r.trend IS DISTINCT FROM t.trend)
    AS changed_signals,
  max(abs(r.rsi - t.rsi)) AS largest_rsi_gap
FROM record r LEFT JOIN today t USING (asset_id, bar_date) GROUP BY asset_id"""

DOUBTFUL_SIGNALS = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}, {sql.WATCHED_CTE},
steps AS (
  SELECT *, bar_date - lag(bar_date) OVER w AS days,
    delta <> 0 AND 2 * greatest(cents, cents - delta) >= 3 * least(cents, cents - delta) AS jumped
  FROM bars {sql.DATE_WINDOW_CLAUSE}),
latest AS (
  SELECT *, count(nullif(jumped, false)) OVER (w ROWS 8 PRECEDING) AS jumps,
    (max(days) OVER (w ROWS 8 PRECEDING))::INT AS longest_gap,
    (DATE '2024-11-05' - bar_date)::INT AS age
  FROM steps {sql.DATE_WINDOW_CLAUSE} {sql.QUALIFY_LATEST})
SELECT asset_id, yahoo_ticker, bar_date, zone, trend, jumps, longest_gap, age
FROM latest JOIN watched USING (asset_id)
WHERE (zone IS NOT NULL OR trend IS NOT NULL) AND (jumps > 0 OR longest_gap > 7 OR age > 7)"""
