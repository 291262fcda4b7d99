"""Packing of daily rows into two-week blocks to reduce the shuffle cost of long histories.

A shuffle costs far more per row than per value. Packing is a regular aggregation with one slot
per day, so partial aggregation also merges any number of duplicates of a day before the shuffle.

A block starts on the Monday `first_day`, and `day_no` is the zero-based day offset within it.
`filled` is a bitmask in which bit `day_no` is set if any row has that date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7
FORTNIGHT = 14
EIGHT_WEEKS = 56

FILLED_MASK_SQL = "bit_or(shiftleft(1L, day_no))"
IS_FILLED_SQL = "getbit(filled, day_no) = 1"

_EPOCH_MONDAY = "DATE '1970-01-05'"


def with_block(
    df: DataFrame, block_days: int = FORTNIGHT, date: str = "bar_date"
) -> DataFrame:
    """Add the block start `first_day` and the offset `day_no` for each row's date."""
    day_no = f"pmod(datediff({date}, {_EPOCH_MONDAY}), {block_days})"
    return df.selectExpr(
        "*", f"date_sub({date}, {day_no}) AS first_day", f"{day_no} AS day_no"
    )


def per_day_aggregates_sql(agg_sql: str, block_days: int = FORTNIGHT) -> list[str]:
    """Return one filtered SQL aggregate expression for each day of a block."""
    return [f"{agg_sql} FILTER (WHERE day_no = {day})" for day in range(block_days)]


def pack(
    df: DataFrame,
    key_columns: Sequence[str],
    block_days: int = FORTNIGHT,
    **aggregates: str,
) -> DataFrame:
    """Aggregate to one row per key and block, with `filled` and a per-day array for each aggregate.

    For example, `close="max(price)"` produces the array `close` of each day's highest price.
    """
    arrays = (
        f"array({', '.join(per_day_aggregates_sql(sql, block_days))}) AS {name}"
        for name, sql in aggregates.items()
    )
    blocks = with_block(df, block_days).groupBy(*key_columns, "first_day")
    return blocks.agg(F.expr(f"{FILLED_MASK_SQL} AS filled"), *map(F.expr, arrays))


def select_day_values(blocks: DataFrame, *array_columns: str) -> DataFrame:
    """Replace each array column with its element at the row's `day_no`."""
    return blocks.withColumns(
        {name: F.expr(f"{name}[day_no]") for name in array_columns}
    )


def explode_days(blocks: DataFrame, *array_columns: str) -> DataFrame:
    """Explode two-week blocks to one row per filled day, with `day_no`, `bar_date` and values."""
    days = blocks.selectExpr("*", f"explode(sequence(0, {FORTNIGHT - 1})) AS day_no")
    filled_days = days.filter(IS_FILLED_SQL).selectExpr(
        "*", "date_add(first_day, day_no) AS bar_date"
    )
    return select_day_values(filled_days, *array_columns)
