"""Strict parsing of string columns.

Spark's casts are lenient: they trim spaces and accept `Infinity`, `1d` or a date without a day.
These functions validate the format first and return null for invalid input. They never raise, so
the caller decides how to handle a row or batch that contains an invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "NULL"

# Strings that represent missing values in vendor and broker files.
MISSING_TOKENS = ("", "NaN", NULL_TOKEN)

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_FINITE_DECIMAL_PATTERN = r"[+-]?\d{1,300}+(?:\.\d*+)?"
_PLAIN_INTEGER_PATTERN = r"[+-]?\d++(?:\.0*+)?"
_ZERO_PATTERN = r"(?![^eE]*[1-9])" + _NUMBER_PATTERN
_MAX_20_DIGITS_PATTERN = r"(?![^1-9]*+[1-9][\d.]{19,}[1-9])" + _NUMBER_PATTERN
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DAY_FIRST_DATE_PATTERN = r"(\d\d?)-(\d\d?)-(?!0000)(\d{4})"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _to_double_sql(text: str) -> str:
    return f"try_cast({text} AS double)"


def _is_number_sql(text: str) -> str:
    is_finite = f"abs({_to_double_sql(text)}) < double('inf')"
    return f"({_full_match_sql(text, _FINITE_DECIMAL_PATTERN)} OR ({_full_match_sql(text, _NUMBER_PATTERN)} AND {is_finite}))"


def _to_decimal_sql(text: str, decimal_type: str) -> str:
    # Rescaling a value such as 1e-999999999 would build a number with a billion digits.
    underflows = f"(contains({text}, 'e') OR contains({text}, 'E')) AND {_to_double_sql(text)} = 0"
    return f"try_cast(if({underflows}, '0', {text}) AS {decimal_type})"


def any_missing(*columns: str) -> Column:
    """Check whether any of the columns is null or one of `MISSING_TOKENS`."""
    return F.expr(
        " OR ".join(f"{col} IS NULL OR {col} IN {MISSING_TOKENS}" for col in columns)
    )


def replace_null_token(text: str) -> Column:
    """Replace the literal string `NULL` with null."""
    return F.expr(f"nullif({text}, '{NULL_TOKEN}')")


def is_number(text: str) -> Column:
    """Check for a finite ASCII decimal with optional sign, fraction and exponent."""
    return F.expr(_is_number_sql(text))


def round_amount(text: str, decimal_type: str) -> Column:
    """Round a validated numeric string to a decimal, half away from zero; null on overflow."""
    return F.expr(_to_decimal_sql(text, decimal_type))


def parse_amount(text: str, decimal_type: str) -> Column:
    """Convert an unvalidated string like `round_amount`, also returning null if not numeric."""
    return F.expr(
        f"CASE WHEN {_is_number_sql(text)} THEN {_to_decimal_sql(text, decimal_type)} END"
    )


def parse_integer(text: str, integer_type: str) -> Column:
    """Parse a whole number that fits `integer_type`. `12.0` and `1.2e1` count as whole."""
    # This decimal holds 20 significant digits exactly for magnitudes >= 1, so no fraction is lost.
    exact_value = f"try_cast({text} AS decimal(38,19))"
    fits_decimal = f"{_full_match_sql(text, _MAX_20_DIGITS_PATTERN)} AND abs({_to_double_sql(text)}) BETWEEN 1 AND 1e19"
    return F.expr(f"""CASE
          WHEN {_full_match_sql(text, _PLAIN_INTEGER_PATTERN)}
            THEN try_cast(substring_index({text}, '.', 1) AS {integer_type})
          WHEN {_full_match_sql(text, _ZERO_PATTERN)} THEN 0
          WHEN {fits_decimal} AND {exact_value} % 1 = 0 THEN try_cast({exact_value} AS {integer_type})
        END""")


def parse_iso_date(text: str) -> Column:
    """Parse a valid `yyyy-MM-dd` date."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _ISO_DATE_PATTERN)} THEN try_cast({text} AS date) END"
    )


def session_date(timestamp_text: str) -> Column:
    """Extract the trading date from an exchange-local timestamp.

    Uses the date substring, because a cast would shift midnight at +01:00 to the previous day.
    """
    return parse_iso_date(f"left({timestamp_text}, 10)")


def parse_day_first_date(text: str) -> Column:
    """Parse a valid `d-M-yyyy` date."""
    reordered = f"regexp_replace({text}, r'{_DAY_FIRST_DATE_PATTERN}', '$3-$2-$1')"
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _DAY_FIRST_DATE_PATTERN)} THEN try_cast({reordered} AS date) END"
    )


def parse_time_of_day(text: str) -> Column:
    """Normalize `H:mm` or `H:mm:ss` to `HH:mm:ss`, so that equal times match as strings."""
    two_digit_hour = f"if({text} LIKE '_:%', concat('0', {text}), {text})"
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _TIME_PATTERN)} THEN rpad({two_digit_hour}, 8, ':00') END"
    )
