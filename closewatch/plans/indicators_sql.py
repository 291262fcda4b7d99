"""DuckDB SQL reference implementations of the queries in `indicators`."""

from closewatch.plans import common_sql as sql

INDICATOR_SNAPSHOT = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}, {sql.WATCHED_CTE}
SELECT asset_id, pos, bar_date, sma_5, sma_10, rsi, yahoo_ticker
FROM bars JOIN watched USING (asset_id) {sql.QUALIFY_LATEST}"""

SNAPSHOT_AS_OF = f"""WITH {sql.CLOSES_CTE}, {sql.MOVES_CTE}, {sql.WATCHED_CTE}
SELECT asset_id, yahoo_ticker, bar_date, {sql.rolling_sum("cents", 20)} / 2000 AS sma_20,
  {sql.rolling_sum("cents", 50)} / 5000 AS sma_50,
  100 * {sql.rolling_sum("gain", 14)} / nullif({sql.rolling_sum("gain + loss", 14)}, 0) AS rsi
FROM moves JOIN watched USING (asset_id) WHERE bar_date <= DATE '2024-09-30'
{sql.DATE_WINDOW_CLAUSE} {sql.QUALIFY_LATEST}"""

INDICATOR_BACKFILL = f"WITH {sql.CLOSES_CTE}, {sql.BARS_CTE} {sql.ROUNDED_BARS_QUERY}"

INDICATOR_CATCH_UP = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}, {sql.WATCHED_CTE} {sql.ROUNDED_BARS_QUERY}
SEMI JOIN watched USING (asset_id) ANTI JOIN indicator_history USING (asset_id, bar_date)"""

_BACKFILL_AFTER_LOAD = f"""WITH {sql.build_accepted_batches_cte(sql.STAGED_LINES_QUERY)},
loaded AS (FROM price_history UNION ALL BY NAME ({sql.build_new_bars_query("price_history")})),
{sql.build_closes_cte("loaded")}, {sql.BARS_CTE} {sql.ROUNDED_BARS_QUERY}"""

LATE_BAR_RESTATEMENT = f"""SELECT asset_id, bar_date, o.sma_5 AS old_sma_5, n.sma_5 AS new_sma_5,
  o.sma_10 AS old_sma_10, n.sma_10 AS new_sma_10, o.rsi AS old_rsi, n.rsi AS new_rsi
FROM ({INDICATOR_BACKFILL}) o JOIN ({_BACKFILL_AFTER_LOAD}) n USING (asset_id, bar_date)
WHERE o.sma_5 IS DISTINCT FROM n.sma_5 OR o.sma_10 IS DISTINCT FROM n.sma_10
  OR o.rsi IS DISTINCT FROM n.rsi"""

ROLLING_GAIN_LOSS = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}
SELECT asset_id, bar_date, (delta * 0.01)::DECIMAL(11,2) AS delta,
  (gain * 0.01)::DECIMAL(11,2) AS gain, (loss * 0.01)::DECIMAL(11,2) AS loss,
  g / 700 AS mean_gain, l / 700 AS mean_loss
FROM bars"""

DAILY_INDICATORS = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}
SELECT asset_id, bar_date, close_price, sma_5, sma_10, rsi FROM bars"""

WEEKLY_INDICATORS = f"""WITH days AS (WITH {sql.CLOSES_CTE} FROM closes),
closes AS (
  SELECT asset_id, date_trunc('week', days.bar_date)::DATE AS bar_date,
    arg_max(close_price, days.bar_date) AS close_price
  FROM days GROUP BY 1, 2),
{sql.BARS_CTE}
SELECT asset_id, bar_date AS week_start, close_price, sma_5, sma_10, rsi FROM bars"""


def _ema_expr(values: str, alpha: str) -> str:
    return f"list_reduce({values}, lambda mean, x: mean + {alpha} * (x - mean))"


def _wilder_average_expr(values: str) -> str:
    return _ema_expr(f"list_prepend(list_avg({values}[2:8]), {values}[9:])", "1 / 7")


SMOOTHED_INDICATORS = f"""WITH {sql.CLOSES_CTE}, {sql.MOVES_CTE},
histories AS (
  SELECT asset_id, bar_date, bar_no, list(close_price::DOUBLE) OVER w AS prices,
    list(gain::DOUBLE) OVER w AS gains, list((gain + loss)::DOUBLE) OVER w AS movements
  FROM moves {sql.DATE_WINDOW_CLAUSE})
SELECT asset_id, bar_date, {_ema_expr("prices", "2 / 6")} AS ema_5,
  {_ema_expr("prices", "2 / 11")} AS ema_10,
  CASE WHEN bar_no >= 8 THEN 100 * {_wilder_average_expr("gains")} / nullif({_wilder_average_expr("movements")}, 0) END
    AS smoothed_rsi
FROM histories"""

SWITCH_INDICATOR_WINDOWS = f"""WITH {sql.CLOSES_CTE}, {sql.MOVES_CTE}, {sql.WATCHED_CTE},
sums AS (
  SELECT *, {sql.rolling_sum("cents", 20)} AS s20, {sql.rolling_sum("cents", 50)} AS s50,
    {sql.rolling_sum("gain", 14)} AS g, {sql.rolling_sum("loss", 14)} AS l
  FROM moves {sql.DATE_WINDOW_CLAUSE}),
slow AS (
  SELECT *, {sql.ZONE_EXPR} AS zone,
    CASE WHEN sma_20 > sma_50 THEN 'bullish' WHEN sma_20 < sma_50 THEN 'bearish' END AS trend
  FROM (SELECT asset_id, bar_date, {sql.round_to_two_places("s20", "20", 10)} AS sma_20,
          {sql.round_to_two_places("s50", "50", 10)} AS sma_50,
          {sql.round_to_two_places("10000 * g", "nullif(g + l, 0)", 5)} AS rsi FROM sums)),
latest AS (FROM slow {sql.QUALIFY_LATEST}),
breaks AS (
  SELECT asset_id, max(s.bar_date) FILTER (s.zone IS DISTINCT FROM n.zone) AS zone_break,
    max(s.bar_date) FILTER (s.trend <> n.trend) AS trend_break
  FROM slow s JOIN latest n USING (asset_id) GROUP BY asset_id)
SELECT asset_id, yahoo_ticker, n.bar_date, n.sma_20, n.sma_50, n.rsi, n.zone,
  min(s.bar_date) FILTER (s.zone = n.zone AND coalesce(s.bar_date > zone_break, true))
    AS zone_since,
  n.trend,
  min(s.bar_date) FILTER (s.trend = n.trend AND coalesce(s.bar_date > trend_break, true))
    AS trend_since
FROM latest n JOIN watched USING (asset_id) JOIN breaks USING (asset_id)
JOIN slow s USING (asset_id) GROUP BY ALL"""
