"""Validation and cleaning of the vendor's daily bars.

Prices stay strings for as long as possible, so that they are rounded to cents from the vendor's
exact digits and not from a floating-point approximation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewatch.functions import parsing
from closewatch.functions.checks import first_violation
from closewatch.functions.tickers import market
from closewatch.operators.periods import filter_period, trim_to_period
from closewatch.schemas import (
    BAR_VALUE_COLUMNS,
    PRICE_TYPE,
    PRICE_COLUMNS,
    STAGED_COLUMNS,
)

INCOMPLETE = "incomplete"
_TICKER_DATE_KEY = ("yahoo_ticker", "bar_date")


def is_incomplete() -> Column:
    """Check whether a raw bar lacks its time, a price or its volume, ignoring trailing columns."""
    return parsing.any_missing("bar_time", *BAR_VALUE_COLUMNS)


def validate_bars(raw: DataFrame) -> DataFrame:
    """Parse raw bars and add a `problem` column: `incomplete`, or the reason a bar is malformed.

    The close is the first price column. Only invalid bars keep their raw time and volume strings,
    in `delivered`.
    """
    parsed = raw.withColumns(
        {
            "bar_date": parsing.session_date("bar_time"),
            "units": parsing.parse_integer("volume", "bigint"),
        }
    )
    violation = first_violation(
        {
            "line does not fit its header": (
                "misshapen" if "misshapen" in raw.columns else "false"
            ),
            INCOMPLETE: is_incomplete(),
            "bar_time does not start with a date": "bar_date IS NULL",
            **{
                f"{name} is not a number": ~parsing.is_number(name)
                for name in PRICE_COLUMNS
            },
            "volume is not a whole number": "units IS NULL",
        }
    )
    # The explode blocks predicate pushdown, which would inline the expression in each filter on it.
    return parsed.withColumn("problem", F.explode(F.array(violation))).selectExpr(
        "delivery_id",
        "bar_date",
        *PRICE_COLUMNS,
        "units AS volume",
        "yahoo_ticker",
        "problem",
        "if(problem IS NULL, NULL, struct(bar_time, volume)) AS delivered",
    )


def prefilter_to_period(
    validated: DataFrame, period: str, as_of: date, keep_later: bool = False
) -> DataFrame:
    """Keep the complete bars that may fall in their ticker's period, including malformed ones."""
    # Rank malformed bars in per-date partitions, so they are kept without displacing valid bars.
    partition_by = ["yahoo_ticker", "if(problem IS NULL, NULL, bar_date)"]
    return trim_to_period(
        filter_complete_bars(validated), period, as_of, partition_by, keep_later
    )


def filter_complete_bars(validated: DataFrame) -> DataFrame:
    return validated.filter(f"problem IS DISTINCT FROM '{INCOMPLETE}'")


def filter_valid_bars(validated: DataFrame) -> DataFrame:
    """Return the bars that passed validation, with their prices still as strings."""
    return validated.filter("problem IS NULL").selectExpr(
        "delivery_id", *STAGED_COLUMNS
    )


def malformed_bars(validated: DataFrame) -> DataFrame:
    """Return the complete bars that failed validation, with their raw values and the reason."""
    return validated.filter(f"problem <> '{INCOMPLETE}'").selectExpr(
        "delivery_id",
        "yahoo_ticker",
        "delivered.*",
        *PRICE_COLUMNS,
        "problem AS reason",
    )


def with_numeric_prices(bars: DataFrame) -> DataFrame:
    """Cast the date, volume and prices of validated bars. Prices become unrounded doubles."""
    types = {
        "bar_date": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
    }
    return bars.withColumns(
        {name: F.expr(f"{type_}({name})") for name, type_ in types.items()}
    )


def get_latest_deliveries(
    bars: DataFrame, period: str, as_of: date, keep_later: bool = False
) -> DataFrame:
    """Return the latest delivery ID for each ticker and date in the period."""
    latest = bars.groupBy(*_TICKER_DATE_KEY).agg(
        F.expr("max(delivery_id) AS delivery_id")
    )
    return filter_period(latest, period, as_of, "yahoo_ticker", keep_later)


def find_revised_closes(bars: DataFrame) -> DataFrame:
    """Find the bars whose close, rounded to cents, differs between deliveries.

    Duplicate bars within a delivery are deduplicated by taking the highest close.
    """
    per_delivery = (
        bars.withColumn("close_price", parsing.round_amount("close_price", PRICE_TYPE))
        .groupBy(*_TICKER_DATE_KEY, "delivery_id")
        .agg(F.expr("max(close_price) AS close_price"))
        .filter("close_price IS NOT NULL")
    )
    per_version = per_delivery.groupBy(*_TICKER_DATE_KEY, "close_price").agg(
        F.expr("count(*) AS deliveries"),
        F.expr("min(delivery_id) AS first_delivery"),
        F.expr("max(delivery_id) AS last_delivery"),
    )
    return (
        per_version.groupBy(*_TICKER_DATE_KEY)
        .agg(
            F.expr("sum(deliveries) AS deliveries"),
            F.expr("count(*) AS versions"),
            F.expr("min_by(close_price, first_delivery) AS first_close"),
            F.expr("max_by(close_price, last_delivery) AS last_close"),
        )
        .filter("versions > 1")
    )


def delivery_counts(raw: DataFrame, backfill_days: int = 7) -> DataFrame:
    """Count total, incomplete and backfill rows per UTC fetch date and market.

    Backfill rows were older than `backfill_days` when fetched. Supports batch and streaming input.
    """
    utc_date = "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"
    labelled = raw.select(
        F.expr(f"{utc_date} AS fetch_date"),
        market().alias("market"),
        is_incomplete().alias("incomplete"),
        parsing.session_date("bar_time").alias("bar_date"),
    )
    return labelled.groupBy("fetch_date", "market").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(incomplete) AS incomplete_rows"),
        F.expr(
            f"count_if(datediff(fetch_date, bar_date) > {backfill_days}) AS backfill_rows"
        ),
    )
