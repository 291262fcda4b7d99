"""Ticker parsing and normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = " \N{NO-BREAK SPACE}"


def market(ticker: str = "yahoo_ticker") -> Column:
    """Return the market suffix after the ticker's last dot, or an empty string if it has none."""
    return F.expr(
        f"if(contains({ticker}, '.'), substring_index({ticker}, '.', -1), '')"
    )


def tidy_identifier(text: str) -> Column:
    """Normalize a ticker or ISIN by trimming spaces and uppercasing ASCII letters."""
    trimmed = f"trim(BOTH '{_SPACES}' FROM {text})"
    return F.expr(f"translate({trimmed}, '{ascii_lowercase}', '{ascii_uppercase}')")
