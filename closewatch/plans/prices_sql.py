"""DuckDB SQL equivalents of the queries in `prices`."""

from closewatch.plans.common_sql import (
    BAR_COLUMNS,
    DATE_WINDOW_CLAUSE,
    CLOSES_CTE,
    LISTINGS_CTE,
    WATCHED_CTE,
)

CLOSE_RANGE_LOOKUP = f"""WITH {WATCHED_CTE}
SELECT yahoo_ticker, asset_id, bar_date, close_price
FROM price_history JOIN watched USING (asset_id)
WHERE bar_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'"""

FILTER_PERIOD = f"""WITH {CLOSES_CTE}
SELECT * FROM closes WHERE bar_date > DATE '2023-11-05' AND bar_date <= DATE '2024-11-05'"""

PERIOD_COVERAGE = f"""WITH {CLOSES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY bar_date DESC) AS recency
  FROM closes WHERE bar_date <= DATE '2024-11-05'),
periods(period, last_bars, after_date) AS (VALUES
  ('1d', 1, NULL), ('5d', 5, NULL), ('3mo', NULL, DATE '2024-08-05'), ('6mo', NULL, '2024-05-05'),
  ('1y', NULL, '2023-11-05'), ('2y', NULL, '2022-11-05'), ('5y', NULL, '2019-11-05'),
  ('10y', NULL, '2014-11-05'), ('ytd', NULL, '2023-12-31'), ('max', NULL, NULL))
SELECT asset_id, period, count(*) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
  first(close_price ORDER BY bar_date) AS first_close,
  last(close_price ORDER BY bar_date) AS last_close
FROM ranked JOIN periods ON recency <= last_bars OR bar_date > after_date OR period = 'max'
GROUP BY ALL"""

LOOKBACK_CALENDAR = f"""WITH {CLOSES_CTE},
latest AS (SELECT asset_id, max(bar_date) AS latest_date FROM closes GROUP BY ALL)
SELECT asset_id, bar_date, close_price, latest_date - 9 AS start_date, latest_date
FROM closes JOIN latest USING (asset_id) WHERE bar_date >= latest_date - 9"""

LOOKBACK_ROWS = f"""WITH {CLOSES_CTE}
SELECT *, (row_number() OVER (PARTITION BY asset_id ORDER BY bar_date DESC) - 1)::INT AS bars_back
FROM closes QUALIFY bars_back < 10"""

LATEST_PRICE_DATES = f"""WITH {LISTINGS_CTE}
SELECT *, (max(latest_date) OVER (PARTITION BY market) - latest_date)::INT AS days_behind
FROM (SELECT asset_id, yahoo_ticker, market, max(bar_date) AS latest_date
      FROM listings JOIN price_history USING (asset_id) WHERE bar_date IS NOT NULL GROUP BY ALL)"""

MISSING_SESSIONS = f"""WITH {LISTINGS_CTE},
present AS (
  SELECT DISTINCT asset_id, market, bar_date FROM listings JOIN price_history USING (asset_id)
  WHERE bar_date IS NOT NULL),
calendar AS (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY bar_date) AS session_no
  FROM (SELECT DISTINCT market, bar_date FROM present)),
spans AS (
  SELECT asset_id, market, min(bar_date) AS opens, max(bar_date) AS ends FROM present GROUP BY ALL),
lacking AS (
  SELECT asset_id, market, bar_date, session_no - row_number() OVER w AS gap
  FROM (FROM spans JOIN calendar USING (market)) ANTI JOIN present USING (asset_id, bar_date)
  WHERE bar_date BETWEEN opens AND ends {DATE_WINDOW_CLAUSE})
SELECT asset_id, market, min(bar_date) AS first_missing, max(bar_date) AS last_missing,
  count(*) AS sessions
FROM lacking GROUP BY asset_id, market, gap"""

REFETCH_PLAN = f"""WITH {WATCHED_CTE},
latest AS ({LATEST_PRICE_DATES}),
needs AS (
  SELECT asset_id, first_missing AS since FROM ({MISSING_SESSIONS})
  UNION ALL SELECT asset_id, latest_date + 1 FROM latest
    WHERE days_behind > 0 OR latest_date < '2024-11-01'
  UNION ALL SELECT asset_id, NULL FROM watched ANTI JOIN latest USING (asset_id))
SELECT yahoo_ticker, first(since ORDER BY since NULLS FIRST) AS needed_since,
  CASE WHEN needed_since > '2024-11-04' THEN '1d' WHEN needed_since > '2024-10-31' THEN '5d'
       WHEN needed_since > '2024-08-05' THEN '3mo' WHEN needed_since > '2024-05-05' THEN '6mo'
       WHEN needed_since > '2023-11-05' THEN '1y' WHEN needed_since > '2022-11-05' THEN '2y'
       WHEN needed_since > '2019-11-05' THEN '5y' WHEN needed_since > '2014-11-05' THEN '10y'
       ELSE 'max' END AS period
FROM needs JOIN watched USING (asset_id) GROUP BY yahoo_ticker"""

PRICE_AUDIT = """WITH conflicts AS (
  SELECT asset_id FROM price_history WHERE bar_date IS NOT NULL
  GROUP BY asset_id, bar_date HAVING count(DISTINCT close_price) > 1)
SELECT asset_id, coalesce(asset_id IN (SELECT asset_id FROM assets), false) AS known,
  count(*) AS row_count,
  count(*) FILTER (bar_date IS NULL OR volume IS NULL
    OR close_price + open_price + high_price + low_price IS NULL) AS null_rows,
  count(bar_date) - count(DISTINCT bar_date) AS surplus_rows,
  (SELECT count(*) FROM conflicts c WHERE c.asset_id IS NOT DISTINCT FROM p.asset_id)
    AS conflicting_dates,
  count(*) FILTER (close_price <= 0 OR open_price <= 0 OR high_price <= 0 OR low_price <= 0
    OR volume < 0 OR high_price < close_price OR high_price < open_price OR high_price < low_price
    OR low_price > close_price OR low_price > open_price) AS impossible_rows
FROM price_history p GROUP BY asset_id"""

PRICE_JUMPS = f"""WITH {CLOSES_CTE}
SELECT *, lag(bar_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close
FROM closes {DATE_WINDOW_CLAUSE}
QUALIFY (close_price > previous_close AND 2 * close_price >= 3 * previous_close)
  OR (close_price < previous_close AND 2 * previous_close >= 3 * close_price)"""

REPAIR_PRICE_HISTORY = f"""SELECT bar_date, {BAR_COLUMNS}, asset_id,
  count(*) OVER (PARTITION BY asset_id, bar_date) AS copies
FROM price_history SEMI JOIN assets USING (asset_id)
WHERE bar_date IS NOT NULL AND close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, bar_date ORDER BY close_price DESC,
  volume DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
  low_price DESC NULLS LAST) = 1"""
