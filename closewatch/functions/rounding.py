"""Rounding computed values for storage."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_two_decimals(column: str, decimal_type: str) -> Column:
    """Round a finite double that fits `decimal_type` to two places, half away from zero.

    The double nearest to a midpoint counts as a tie, so 2.675 rounds to 2.68. A cast gives the
    same result, but is several times slower because it converts each value to a string first.
    """
    cents = f"floor(abs({column}) * 100)"
    rounded = f"({cents} + int(abs({column}) >= (2 * {cents} + 1) / 200))"
    return F.expr(
        f"CAST(if({column} < 0, -{rounded}, {rounded}) * 0.01 AS {decimal_type})"
    )
