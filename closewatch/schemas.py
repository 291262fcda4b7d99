"""Explicit schemas for every table and feed. Schemas are never inferred from the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from closewatch.settings import DEFAULT_WINDOWS, Windows

Schema = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""

PRICE_TYPE = "decimal(10,2)"
TRADE_VALUE_TYPE = "decimal(12,2)"
FEE_TYPE = "decimal(6,2)"
RSI_TYPE = "decimal(5,2)"

MAX_TICKER_LENGTH = 50
MAX_ISIN_LENGTH = 12

# Partition column for the files written by a load.
YEAR_COLUMN = "year"

BAR_KEY = ("asset_id", "bar_date")
PRICE_COLUMNS = ("close_price", "open_price", "high_price", "low_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
STAGED_COLUMNS = ("bar_date", *BAR_VALUE_COLUMNS, "yahoo_ticker")
FILL_COLUMNS = ("trade_date", "trade_time", "quantity", "price", "trade_value", "fee")


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {schema[name]}) AS {name}" for name in schema)
    )


def _string_schema(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


def indicator_schema(windows: Windows = DEFAULT_WINDOWS) -> Schema:
    """Return the indicator table schema, with moving average columns named by window size."""
    indicator_types = dict(zip(windows.columns, (PRICE_TYPE, PRICE_TYPE, RSI_TYPE)))
    return {"bar_date": "date", **indicator_types, "asset_id": "bigint"}


def snapshot_fields(windows: Windows = DEFAULT_WINDOWS) -> Schema:
    """Return the schema of an indicator snapshot file."""
    indicator_types = dict.fromkeys(windows.columns, "double")
    return {"bar_date": "date", **indicator_types, "yahoo_ticker": "string"}


# Each feed record has data fields, in file order, and metadata fields identifying its source file.
VENDOR_METADATA_FIELDS = {
    "delivery_id": "bigint",
    "fetched_at": "timestamp",
    "yahoo_ticker": "string",
}
VENDOR_FIELDS = _string_schema(
    "bar_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "dividends",
    "stock_splits",
)
STAGED_METADATA_FIELDS = {"batch_id": "bigint"}
STAGED_FIELDS = _string_schema(*STAGED_COLUMNS)
SNAPSHOT_METADATA_FIELDS = {"snapshot_id": "bigint", "line_no": "int"}
BROKER_METADATA_FIELDS = {"file_id": "bigint", "line_no": "int"}
BROKER_FIELDS = _string_schema(
    "trade_date",
    "trade_time",
    "product",
    "isin",
    "exchange_code",
    "venue",
    "quantity",
    "price",
    "price_currency",
    "local_value",
    "local_currency",
    "trade_value",
    "value_currency",
    "fx_rate",
    "fee",
    "fee_currency",
    "total_value",
    "total_currency",
    "order_ref",
)

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "assets": {"asset_id": "bigint", "yahoo_ticker": "string", "isin": "string"},
    "watchlist": {"pos": "bigint", "yahoo_ticker": "string"},
    "watchlist_files": {"list_id": "bigint", "body": "string"},
    "raw_bars": {**VENDOR_METADATA_FIELDS, **VENDOR_FIELDS},
    "staged_prices": {**STAGED_METADATA_FIELDS, **STAGED_FIELDS},
    "snapshot_files": {**SNAPSHOT_METADATA_FIELDS, **snapshot_fields()},
    "broker_exports": {**BROKER_METADATA_FIELDS, **BROKER_FIELDS},
    "price_history": {
        "bar_date": "date",
        **dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE),
        "volume": "bigint",
        "asset_id": "bigint",
    },
    "indicator_history": indicator_schema(),
    "trade_history": {
        "trade_date": "date",
        "trade_time": "string",
        "quantity": "int",
        "price": PRICE_TYPE,
        "trade_value": TRADE_VALUE_TYPE,
        "fee": FEE_TYPE,
        "asset_id": "bigint",
    },
    "signal_alerts": {"yahoo_ticker": "string", "bar_date": "date", "signal": "string"},
}

IMPORTED_TRADES_SCHEMA = {
    "file_id": "string",
    "line_no": "int",
    **TABLE_SCHEMAS["trade_history"],
}
