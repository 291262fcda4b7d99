"""DuckDB SQL equivalents of the `trades` queries that have exact results."""

from closewatch.plans import common_sql as sql

NEW_TRADES = f"WITH {sql.build_valid_fills_cte()} {sql.build_new_fills_query()}"

LOAD_TRADES_BY_ASSET = f"""WITH {sql.build_valid_fills_cte(kept="NOT incomplete")}
{sql.build_new_fills_query(key=f"{sql.FILL_COLUMNS}, asset_id")}"""

BROKER_FILE_REPORT = f"""WITH {sql.BROKER_LINES_CTE}
SELECT file_id, count(*) AS line_count, count(*) FILTER (class = 1) AS incomplete_lines,
  count(*) FILTER (class = 2) AS blank_fee_lines, count(*) FILTER (class = 3) AS invalid_lines,
  count(*) FILTER (class = 5) AS unknown_isin_lines, count(*) FILTER (class = 4) AS loadable_lines,
  invalid_lines = 0 AS accepted
FROM (SELECT file_id, CASE WHEN incomplete THEN 1 WHEN no_fee THEN 2 WHEN bad THEN 3
        WHEN isin IN (SELECT isin FROM assets) THEN 4 ELSE 5 END AS class FROM broker_lines)
GROUP BY file_id"""

UNMATCHED_ISINS = f"""SELECT isin, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
  first(product ORDER BY uses DESC, product) AS product
FROM (SELECT *, count(product) OVER (PARTITION BY isin, product) AS uses FROM broker_exports)
ANTI JOIN assets USING (isin) WHERE NOT {sql.any_missing("isin")} GROUP BY isin"""

ASSET_IDENTITY_GROUPS = """WITH RECURSIVE links AS (
  SELECT a.asset_id AS here, b.asset_id AS there FROM assets a JOIN assets b USING (yahoo_ticker)
  WHERE yahoo_ticker <> ''
  UNION SELECT a.asset_id, b.asset_id FROM assets a JOIN assets b USING (isin) WHERE isin <> ''),
reach(asset_id, other) AS (
  SELECT asset_id, asset_id FROM assets
  UNION SELECT asset_id, there FROM reach JOIN links ON here = other)
SELECT asset_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY asset_id"""

POSITION_HISTORY = """SELECT DISTINCT asset_id, trade_date, count(*) OVER same_day AS fills,
  sum(quantity) OVER same_day::BIGINT AS net_quantity,
  sum(quantity) OVER so_far::BIGINT AS units_held,
  sum(trade_value - coalesce(fee, 0)) OVER so_far::DECIMAL(24,2) AS cash_to_date
FROM trade_history
WINDOW same_day AS (PARTITION BY asset_id, trade_date),
  so_far AS (PARTITION BY asset_id ORDER BY trade_date)"""

HOLDINGS_SIGNALS = f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE},
held AS (SELECT asset_id, sum(quantity)::BIGINT AS units_held FROM trade_history GROUP BY ALL)
SELECT asset_id, units_held, bar_date, close_price,
  (units_held * close_price)::DECIMAL(32,2) AS market_value, zone, trend
FROM held LEFT JOIN (FROM bars {sql.QUALIFY_LATEST}) USING (asset_id) WHERE units_held <> 0"""

TRADE_SIGNAL_CONTEXT = f"""WITH {sql.INDICATORS_CTE}
SELECT t.asset_id, trade_date, trade_time, quantity, price, bar_date AS signal_date, rsi,
  CASE WHEN rsi IS NULL THEN 'unknown'
       WHEN (quantity > 0 AND rsi < 30) OR (quantity < 0 AND rsi > 70) THEN 'followed'
       WHEN (quantity > 0 AND rsi > 70) OR (quantity < 0 AND rsi < 30) THEN 'against'
       ELSE 'no_signal' END AS verdict
FROM trade_history t ASOF LEFT JOIN record r ON t.asset_id = r.asset_id AND trade_date > bar_date"""

MONTHLY_TRADE_COSTS = """SELECT asset_id, date_trunc('month', trade_date)::DATE AS month_start,
  count(*) AS fills,
  coalesce(sum(abs(trade_value)) FILTER (quantity > 0), 0)::DECIMAL(24,2) AS bought,
  coalesce(sum(abs(trade_value)) FILTER (quantity < 0), 0)::DECIMAL(24,2) AS sold,
  coalesce(sum(fee), 0)::DECIMAL(24,2) AS fees, count(*) - count(fee) AS fills_without_fee,
  fees::DOUBLE / nullif(bought + sold, 0)::DOUBLE AS fee_rate
FROM trade_history GROUP BY 1, 2"""

TRADE_PRICE_CHECK = """WITH ranges AS (
  SELECT asset_id, bar_date AS trade_date, min(low_price) AS low, max(high_price) AS high
  FROM price_history WHERE low_price + high_price IS NOT NULL GROUP BY ALL)
SELECT asset_id, count(*) AS fills, count(*) FILTER (class = 1) AS no_bar,
  count(*) FILTER (class = 2) AS below_low, count(*) FILTER (class = 3) AS above_high,
  count(*) FILTER (class = 4) AS in_range
FROM (SELECT asset_id,
        CASE WHEN low IS NULL THEN 1 WHEN price < low THEN 2 WHEN price > high THEN 3 ELSE 4 END
          AS class
      FROM trade_history LEFT JOIN ranges USING (asset_id, trade_date))
GROUP BY asset_id"""

_LOTS_CTE = """lots AS (
  SELECT *, through - abs(quantity::BIGINT) AS before FROM (
    SELECT *, sum(abs(quantity::BIGINT)) OVER (PARTITION BY asset_id, sign(quantity)
      ORDER BY trade_date, trade_time, price ROWS UNBOUNDED PRECEDING)::BIGINT AS through
    FROM trade_history))"""

REALIZED_GAINS = f"""WITH {_LOTS_CTE},
matches AS (
  SELECT asset_id, date_trunc('month', greatest(b.trade_date, s.trade_date))::DATE AS month_start,
    least(b.through, s.through) - greatest(b.before, s.before) AS units, s.price - b.price AS margin
  FROM lots b JOIN lots s USING (asset_id) WHERE b.quantity > 0 AND s.quantity < 0 AND units > 0)
SELECT asset_id, month_start, sum(units)::BIGINT AS matched_units,
  sum(units * margin)::DECIMAL(32,2) AS gain
FROM matches GROUP BY ALL"""

UNREALIZED_GAINS = f"""WITH {sql.CLOSES_CTE},
newest_first AS (
  SELECT *, sum(quantity) OVER (PARTITION BY asset_id) AS held,
    sum(quantity) OVER (PARTITION BY asset_id, sign(quantity)
      ORDER BY trade_date DESC, trade_time DESC, price DESC ROWS UNBOUNDED PRECEDING) - quantity
      AS later_units
  FROM trade_history),
still_open AS (
  SELECT asset_id, held::BIGINT AS open_units, min(trade_date) AS open_since,
    sum((sign(held) * least(abs(quantity::BIGINT), abs(held - later_units)))::DECIMAL(20,0)
      * price)::DECIMAL(32,2) AS cost
  FROM newest_first WHERE sign(quantity) = sign(held) AND abs(later_units) < abs(held) GROUP BY ALL)
SELECT *, (open_units * close_price - cost)::DECIMAL(32,2) AS gain
FROM still_open LEFT JOIN (FROM closes {sql.QUALIFY_LATEST}) USING (asset_id)"""

MONTHLY_HOLDINGS = f"""WITH {sql.CLOSES_CTE},
months AS (
  SELECT least(last_day(unnest(generate_series(
      date_trunc('month', min(trade_date)), DATE '2024-11-05', INTERVAL 1 MONTH))),
    DATE '2024-11-05') AS month_end
  FROM trade_history),
held AS (
  SELECT asset_id, month_end, sum(quantity)::BIGINT AS units_held
  FROM months JOIN trade_history ON trade_date <= month_end GROUP BY ALL)
SELECT held.asset_id, date_trunc('month', month_end)::DATE AS month_start, units_held, bar_date,
  close_price, (units_held * close_price)::DECIMAL(32,2) AS market_value
FROM held ASOF LEFT JOIN closes ON held.asset_id = closes.asset_id AND month_end >= bar_date
WHERE units_held <> 0"""

PORTFOLIO_VALUE = f"""WITH {sql.CLOSES_CTE}, {sql.LISTINGS_CTE},
days AS (SELECT bar_date AS value_date FROM closes UNION SELECT trade_date FROM trade_history),
rates AS (
  SELECT market, trade_date,
    median(abs(trade_value::DOUBLE / (quantity * price::DOUBLE))) AS rate
  FROM trade_history JOIN listings USING (asset_id)
  WHERE quantity <> 0 AND price <> 0 GROUP BY ALL),
held AS (
  SELECT value_date, asset_id, market, sum(quantity) AS units,
    sum(trade_value - coalesce(fee, 0)) AS cash
  FROM days JOIN trade_history ON trade_date <= value_date LEFT JOIN listings USING (asset_id)
  WHERE value_date <= '2024-11-05' GROUP BY ALL)
SELECT value_date, count(*) FILTER (units <> 0) AS positions,
  count(*) FILTER (units <> 0 AND close_price * rate IS NULL) AS unvalued,
  coalesce(sum(units * close_price::DOUBLE * rate), 0) AS holdings_value,
  sum(cash)::DECIMAL(24,2) AS cash_to_date
FROM held ASOF LEFT JOIN closes ON held.asset_id = closes.asset_id AND value_date >= bar_date
ASOF LEFT JOIN rates ON held.market = rates.market AND value_date >= trade_date
GROUP BY value_date"""
