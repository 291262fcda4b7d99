"""DuckDB SQL equivalents of the queries in `research` that have an exact result."""

from closewatch.plans import common_sql as sql

SIGNAL_FORWARD_RETURNS = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE},
cases AS (
  SELECT unnest([b.zone, b.trend, 'all']) AS signal, horizon, later.cents / b.cents - 1 AS change
  FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM bars WHERE cents > 0) b
  JOIN moves later ON later.asset_id = b.asset_id AND later.bar_no = b.bar_no + horizon)
SELECT signal, horizon, count(*) AS cases, count(*) FILTER (change > 0) AS rises,
  avg(change) AS mean_return
FROM cases WHERE signal IS NOT NULL GROUP BY ALL"""

THRESHOLD_SWEEP = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE},
outcomes AS (
  SELECT g, l, sign(lead(cents, 5) OVER w - cents) AS direction FROM bars {sql.DATE_WINDOW_CLAUSE}
  QUALIFY direction IS NOT NULL),
rules AS (
  SELECT 'buy' AS side, 1 AS hoped, unnest(range(10, 50, 5))::INT AS threshold
  UNION ALL SELECT 'sell', -1, unnest(range(55, 95, 5))::INT)
SELECT side, threshold, count(direction) AS cases, count(*) FILTER (direction = hoped) AS hits,
  hits / nullif(cases, 0) AS hit_rate
FROM rules LEFT JOIN outcomes ON hoped * (threshold * (g + l) - 100 * g) > 0
GROUP BY side, threshold"""


def _build_sweep_query(rsi_window: int, short_window: int, long_window: int) -> str:
    return f"""SELECT asset_id, {rsi_window} AS rsi_window, {short_window} AS short_window, {long_window} AS long_window,
  count(*) AS bars, count(*) FILTER (7 * g < 3 * l) AS oversold_bars,
  count(*) FILTER (3 * g > 7 * l) AS overbought_bars,
  count(*) FILTER (spread > 0) AS bullish_bars, count(*) FILTER (spread < 0) AS bearish_bars
FROM (SELECT asset_id, {sql.rolling_sum("gain", rsi_window)} AS g, {sql.rolling_sum("loss", rsi_window)} AS l,
        {long_window} * {sql.rolling_sum("cents", short_window)} - {short_window} * {sql.rolling_sum("cents", long_window)}
          AS spread
      FROM moves {sql.DATE_WINDOW_CLAUSE})
GROUP BY asset_id"""


WINDOW_SWEEP = f"""WITH {sql.CLOSES_CTE}, {sql.MOVES_CTE}
{_build_sweep_query(7, 5, 10)} UNION ALL {_build_sweep_query(14, 5, 10)}
UNION ALL {_build_sweep_query(14, 20, 50)} UNION ALL {_build_sweep_query(21, 50, 200)}"""

RSI_ROUND_TRIPS = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}
SELECT b.asset_id, b.bar_date AS buy_date, b.close_price AS buy_close, s.bar_date AS sell_date,
  s.close_price AS sell_close, s.bar_no - b.bar_no AS bars_held,
  (s.close_price - b.close_price)::DECIMAL(11,2) AS gain
FROM (FROM bars WHERE zone = 'oversold') b
ASOF LEFT JOIN (FROM bars WHERE zone = 'overbought') s
  ON b.asset_id = s.asset_id AND b.bar_no < s.bar_no
QUALIFY b.bar_no = min(b.bar_no) OVER (PARTITION BY b.asset_id, s.bar_no)"""

MOMENTUM_RANKING = f"""WITH {sql.CLOSES_CTE}, {sql.MOVES_CTE}, {sql.WATCHED_CTE},
month_ends AS (
  SELECT date_trunc('month', bar_date)::DATE AS month_start, asset_id, bar_date, cents,
    lag(cents, 20) OVER w AS earlier
  FROM moves SEMI JOIN watched USING (asset_id) {sql.DATE_WINDOW_CLAUSE}
  QUALIFY earlier > 0 AND bar_date = max(bar_date) OVER (PARTITION BY asset_id, month_start))
SELECT month_start, asset_id, bar_date, cents / earlier - 1 AS momentum,
  row_number() OVER (PARTITION BY month_start
    ORDER BY cents::HUGEINT * {10**22} // earlier DESC, asset_id) AS place
FROM month_ends"""

# Fit the RSI coefficient on the residuals of RSI and the target after regressing out the trend.
RETURN_REGRESSION = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}, {sql.LISTINGS_CTE},
cases AS (
  SELECT market, rsi / 100 AS x, sign(2 * s5 - s10) AS t,
    least(greatest(later / cents - 1, -0.2), 0.2) AS y
  FROM (SELECT *, lead(cents, 5) OVER w AS later FROM bars {sql.DATE_WINDOW_CLAUSE})
  JOIN listings USING (asset_id)
  WHERE cents > 0 AND later IS NOT NULL AND rsi IS NOT NULL AND s10 IS NOT NULL),
residuals AS (
  SELECT *, CASE WHEN min(t) OVER m < max(t) OVER m THEN x - t * regr_slope(x, t) OVER m END AS rest
  FROM cases WINDOW m AS (PARTITION BY market))
SELECT market, cases, mean_y - rsi_weight * mean_x - trend_weight * mean_t AS intercept,
  rsi_weight, trend_weight
FROM (
  SELECT market, count(*) AS cases, avg(x) AS mean_x, avg(t) AS mean_t, avg(y) AS mean_y,
    CASE WHEN var_pop(rest) > 1e-20 THEN regr_slope(y, rest) END AS rsi_weight,
    regr_slope(y, t) - rsi_weight * regr_slope(x, t) AS trend_weight
  FROM residuals GROUP BY market)"""
