"""Shared DuckDB SQL fragments. Each `*_CTE` constant holds one or more CTE definitions."""

PRICE_COLUMNS = ("close_price", "open_price", "high_price", "low_price")
BAR_COLUMNS = "close_price, open_price, high_price, low_price, volume"
FILL_COLUMNS = "trade_date, trade_time, quantity, price, trade_value, fee"
MARKET_EXPR = r"regexp_extract(yahoo_ticker, '\.([^.]*)$', 1)"
DATE_WINDOW_CLAUSE = "WINDOW w AS (PARTITION BY asset_id ORDER BY bar_date)"
QUALIFY_LATEST = "QUALIFY bar_date = max(bar_date) OVER (PARTITION BY asset_id)"

ZONE_EXPR = """CASE WHEN isnan(rsi::DOUBLE) THEN NULL WHEN rsi > 70 THEN 'overbought'
  WHEN rsi < 30 THEN 'oversold' WHEN rsi >= 30 AND rsi < 40 THEN 'undervalued' END"""
TREND_EXPR = """CASE WHEN isnan(sma_5::DOUBLE) OR isnan(sma_10::DOUBLE) THEN NULL
  WHEN sma_5 > sma_10 THEN 'bullish' WHEN sma_5 < sma_10 THEN 'bearish' END"""
DIGEST_ENTRY_EXPR = """CASE WHEN signal IN ('bullish', 'bearish') THEN yahoo_ticker
  ELSE '- ' || yahoo_ticker || ': RSI ' || printf('%.1f', rsi) END"""


def any_missing(*exprs: str) -> str:
    return (
        "("
        + " OR ".join(f"coalesce({expr}, '') IN ('', 'NaN', 'NULL')" for expr in exprs)
        + ")"
    )


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def is_finite(expr: str) -> str:
    return (
        f"({is_number(expr)} AND coalesce(isfinite(TRY_CAST({expr} AS DOUBLE)), false))"
    )


def amount(expr: str, precision: int = 10) -> str:
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST({expr} AS DECIMAL({precision},2)) END"


def whole(expr: str, integer_type: str = "BIGINT") -> str:
    as_decimal = f"TRY_CAST({expr} AS DECIMAL(38,18))"
    as_integer = f"TRY_CAST({as_decimal} AS {integer_type})"
    return f"CASE WHEN {is_number(expr)} AND {as_decimal} = floor({as_decimal}) THEN {as_integer} END"


def parse_iso_date(expr: str) -> str:
    is_iso_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_iso_format} THEN TRY_CAST({expr} AS DATE) END"


def rolling_sum(column: str, period: int) -> str:
    """Build a sum over the last `period` rows of window `w`, which is null if there are fewer."""
    frame = f"(w ROWS {period - 1} PRECEDING)"
    return f"CASE WHEN count(*) OVER {frame} = {period} THEN sum({column}) OVER {frame} END"


def round_to_two_places(hundredths: str, divisor: str, precision: int) -> str:
    """Build SQL that rounds `hundredths / divisor` in integer arithmetic, then scales it by 0.01."""
    rounded = (
        f"sign({hundredths}) * ((2 * abs({hundredths}) + {divisor}) // (2 * {divisor}))"
    )
    return f"CAST(({rounded})::BIGINT * 0.01 AS DECIMAL({precision},2))"


def aggregate_digest_sections(order_by: str) -> str:
    """Build aggregate expressions for the four digest sections over rows that have a `signal`."""
    separators = {
        "oversold": "\n",
        "overbought": "\n",
        "bullish": ", ",
        "bearish": ", ",
    }
    return ", ".join(
        f"""coalesce(string_agg({DIGEST_ENTRY_EXPR}, '{separator}' ORDER BY {order_by})
              FILTER (signal = '{name}'), 'None') AS {name}"""
        for name, separator in separators.items()
    )


def build_closes_cte(prices_table: str) -> str:
    """Build the `closes` CTE, which keeps the highest close per asset and date."""
    return f"""closes AS (
  SELECT asset_id, bar_date, max(close_price) AS close_price FROM {prices_table}
  WHERE asset_id IS NOT NULL AND bar_date IS NOT NULL AND close_price IS NOT NULL GROUP BY ALL)"""


CLOSES_CTE = build_closes_cte("price_history")

MOVES_CTE = f"""moves AS (
  SELECT *, greatest(coalesce(delta, 0), 0) AS gain, greatest(-coalesce(delta, 0), 0) AS loss
  FROM (SELECT *, row_number() OVER w AS bar_no, cents - lag(cents) OVER w AS delta
        FROM (SELECT *, (close_price * 100)::BIGINT AS cents FROM closes) {DATE_WINDOW_CLAUSE}))"""

# Zones and trends are classified from the exact integer sums, never from floating-point values.
BARS_CTE = f"""{MOVES_CTE},
bars AS (
  SELECT *, s5 / 500 AS sma_5, s10 / 1000 AS sma_10, 100 * g / nullif(g + l, 0) AS rsi,
    CASE WHEN 3 * g > 7 * l THEN 'overbought' WHEN 7 * g < 3 * l THEN 'oversold'
         WHEN 3 * g < 2 * l THEN 'undervalued' END AS zone,
    CASE WHEN 2 * s5 > s10 THEN 'bullish' WHEN 2 * s5 < s10 THEN 'bearish' END AS trend
  FROM (SELECT *, {rolling_sum("cents", 5)} AS s5, {rolling_sum("cents", 10)} AS s10,
          {rolling_sum("gain", 7)} AS g, {rolling_sum("loss", 7)} AS l
        FROM moves {DATE_WINDOW_CLAUSE}))"""

ROUNDED_BARS_QUERY = f"""SELECT bar_date, {round_to_two_places("s5", "5", 10)} AS sma_5,
  {round_to_two_places("s10", "10", 10)} AS sma_10, {round_to_two_places("10000 * g", "nullif(g + l, 0)", 5)} AS rsi,
  asset_id FROM bars"""

INDICATORS_CTE = f"""record AS (
  SELECT *, {ZONE_EXPR} AS zone, {TREND_EXPR} AS trend FROM indicator_history
  WHERE asset_id IS NOT NULL AND bar_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset_id, bar_date
    ORDER BY rsi DESC NULLS LAST, sma_5 DESC NULLS LAST, sma_10 DESC NULLS LAST) = 1)"""

WATCHED_CTE = """watched AS (
  SELECT asset_id, yahoo_ticker, min(pos) AS pos
  FROM assets JOIN watchlist USING (yahoo_ticker) GROUP BY ALL)"""

LISTINGS_CTE = f"""listings AS (
  SELECT asset_id, yahoo_ticker, {MARKET_EXPR} AS market FROM assets WHERE yahoo_ticker IS NOT NULL)"""

SNAPSHOT_SIGNALS_CTE = f"""met AS (
  SELECT * FROM (SELECT *, unnest([{ZONE_EXPR}, {TREND_EXPR}]) AS signal FROM snapshot_files)
  WHERE signal IS NOT NULL)"""

WATCHLISTS_CTE = """lists AS (
  SELECT list_id, json_extract_string(doc, '$.tickers[*]') AS tickers
  FROM (SELECT list_id, CASE WHEN json_valid(body) THEN body END AS doc FROM watchlist_files)
  WHERE json_type(doc, '$.tickers') = 'ARRAY'),
entries AS (
  SELECT list_id, yahoo_ticker, (min(place) - 1)::INT AS pos, count(*)::INT AS entries
  FROM (SELECT list_id, unnest(tickers) AS yahoo_ticker, generate_subscripts(tickers, 1) AS place
        FROM lists)
  WHERE yahoo_ticker IS NOT NULL GROUP BY ALL)"""

_ALL_PRICES_FINITE = " AND ".join(is_finite(p) for p in PRICE_COLUMNS)
PRICES_AS_DECIMALS = ", ".join(f"{amount(p)} AS {p}" for p in PRICE_COLUMNS)
PRICES_AS_DOUBLES = ", ".join(f"{p}::DOUBLE AS {p}" for p in PRICE_COLUMNS)

VALID_BARS_CTE = f"""usable AS MATERIALIZED (
  SELECT * FROM (
    SELECT delivery_id, {parse_iso_date("bar_time[:10]")} AS bar_date, {", ".join(PRICE_COLUMNS)},
      {whole("volume")} AS volume, yahoo_ticker
    FROM raw_bars WHERE {_ALL_PRICES_FINITE})
  WHERE bar_date IS NOT NULL AND volume IS NOT NULL)"""

LATEST_VENDOR_BARS_CTE = f"""{VALID_BARS_CTE},
newest AS (
  SELECT * FROM usable
  WHERE yahoo_ticker IN (SELECT yahoo_ticker FROM watchlist) AND bar_date <= DATE '2024-11-05'
  QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY yahoo_ticker, bar_date))"""

_STAGED_VALUES = {
    "bar_date": parse_iso_date("s.bar_date"),
    **{p: amount(f"s.{p}") for p in PRICE_COLUMNS},
    "volume": whole("s.volume"),
}
_STAGED_IS_INVALID = " OR ".join(
    f"(s.{n} <> 'NULL' AND {v} IS NULL)" for n, v in _STAGED_VALUES.items()
)
STAGED_LINES_QUERY = f"""SELECT batch_id, nullif(s.yahoo_ticker, 'NULL') AS yahoo_ticker,
  {", ".join(f"{value} AS {name}" for name, value in _STAGED_VALUES.items())},
  coalesce({_STAGED_IS_INVALID} OR length(s.yahoo_ticker) > 50, false) AS bad FROM staged_prices s"""


def build_vendor_lines_query(source: str, batch_id_expr: str) -> str:
    """Build the input for `build_accepted_batches_cte`: valid vendor bars, rounded to cents."""
    has_overflow = " OR ".join(f"{p} IS NULL" for p in PRICE_COLUMNS)
    return f"""SELECT *, {has_overflow} OR length(yahoo_ticker) > 50 AS bad
  FROM (SELECT {batch_id_expr} AS batch_id, yahoo_ticker, bar_date, {PRICES_AS_DECIMALS}, volume FROM {source})"""


def build_accepted_batches_cte(lines_query: str) -> str:
    """Build the `lines`, `conflicts` and `accepted` CTEs; `accepted` adds each line's `asset_id`."""
    return f"""lines AS MATERIALIZED ({lines_query}),
conflicts AS (
  SELECT batch_id FROM (SELECT DISTINCT * FROM lines)
  WHERE NOT bad AND yahoo_ticker IS NOT NULL AND bar_date IS NOT NULL
  GROUP BY batch_id, yahoo_ticker, bar_date HAVING count(*) > 1),
accepted AS (
  SELECT lines.*, asset_id FROM lines JOIN assets USING (yahoo_ticker)
  WHERE bar_date IS NOT NULL AND batch_id NOT IN (FROM conflicts)
    AND batch_id NOT IN (SELECT batch_id FROM lines WHERE bad))"""


def build_new_bars_query(
    target_table: str | None, value_columns: str = BAR_COLUMNS
) -> str:
    """Build a query for `accepted` bars not in `target_table`, each from its lowest `batch_id`."""
    anti_join = (
        f"ANTI JOIN {target_table} USING (asset_id, bar_date)" if target_table else ""
    )
    return f"""SELECT bar_date, {value_columns}, asset_id FROM accepted {anti_join}
  QUALIFY row_number() OVER (PARTITION BY asset_id, bar_date ORDER BY batch_id) = 1"""


BROKER_LINES_CTE = rf"""broker_lines AS MATERIALIZED (
  SELECT *, trade_date IS NULL OR trade_time IS NULL OR quantity IS NULL OR price IS NULL
    OR trade_value IS NULL OR (fee IS NULL AND NOT no_fee) OR length(isin) > 12 AS bad
  FROM (SELECT file_id, line_no,
    CASE WHEN regexp_full_match(b.trade_date, '\d\d?-\d\d?-\d{{4}}')
      AND b.trade_date NOT LIKE '%0000'
      THEN try_strptime(b.trade_date, '%d-%m-%Y')::DATE END AS trade_date,
    CASE WHEN regexp_full_match(b.trade_time, '([01]?\d|2[0-3]):\d\d(:\d\d)?')
      THEN strftime(try_strptime(b.trade_time, ['%H:%M', '%H:%M:%S']), '%H:%M:%S')
      END AS trade_time,
    isin, {whole("b.quantity", "INT")} AS quantity, {amount("b.price")} AS price,
    {amount("b.trade_value", 12)} AS trade_value, abs({amount("b.fee", 6)}) AS fee,
    {any_missing("b.trade_date", "b.trade_time", "isin", "b.quantity", "b.price", "b.trade_value")}
      AS incomplete,
    {any_missing("b.fee")} AS no_fee
    FROM broker_exports b))"""


def build_valid_fills_cte(kept: str = "NOT incomplete AND NOT no_fee") -> str:
    """Build the `fills` CTE: lines matching `kept`, from files where all such lines are valid."""
    return f"""{BROKER_LINES_CTE},
fills AS (
  SELECT * EXCLUDE (incomplete, no_fee, bad) FROM broker_lines WHERE {kept}
  QUALIFY NOT bool_or(bad) OVER (PARTITION BY file_id))"""


def build_new_fills_query(key: str = FILL_COLUMNS) -> str:
    """Build a query for `fills`, per asset, whose `key` is neither stored nor in an earlier file."""
    join_condition = " AND ".join(
        f"t.{name} IS NOT DISTINCT FROM f.{name}" for name in key.split(", ")
    )
    return f"""SELECT file_id, line_no, {FILL_COLUMNS}, asset_id
  FROM (FROM fills JOIN assets USING (isin)) f
  WHERE NOT EXISTS (FROM trade_history t WHERE {join_condition})
  QUALIFY file_id = min(file_id) OVER (PARTITION BY {key})"""
