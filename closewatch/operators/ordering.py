"""Running totals, row numbers and ordered lists over groups of any size.

A plain window processes a whole group in one task. These helpers range-partition the rows instead,
compute a running total per partition, and add the group's offset from preceding partitions.
Lists are likewise sorted in chunks, so the final task only has to concatenate them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closewatch.session import materialize

_POSITIONS_PER_CHUNK = 2000
_ZERO_PAD_WIDTH = 20


def file_sort_key_sql(df: DataFrame, file_id: str) -> str:
    """Return a SQL sort key for file ids. Paths use natural sort order: 2.csv before 10.csv."""
    if dict(df.dtypes)[file_id] != "string":
        return file_id
    padded = f"regexp_replace({file_id}, '[0-9]+', '{'0' * _ZERO_PAD_WIDTH}$0')"
    return f"concat(regexp_replace({padded}, '0*([0-9]{{{_ZERO_PAD_WIDTH},}})', '$1'), chr(0), {file_id})"


def chunk_index(position: str) -> Column:
    """Return the chunk index of a list position as `piece`. Chunks preserve position order."""
    return F.expr(f"{position} DIV {_POSITIONS_PER_CHUNK} AS piece")


def collect_ordered_sql(
    value_col: str, order_by: Sequence[str], condition: str = "true"
) -> str:
    """Return SQL that collects `value_col` into an ordered array for rows matching `condition`."""
    collect_sql = f"collect_list(struct({', '.join(order_by)}, {value_col})) FILTER (WHERE {condition})"
    return f"sort_array({collect_sql}).{value_col}"


def running_total_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    amount: str,
    output_col: str,
) -> DataFrame:
    """Compute `running_total` and keep `range_no`, which can also reduce skew in later joins."""
    # Range boundaries are sampled. Materialize so that both branches below see the same ones.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_by, "range_no")
        .agg(F.expr(f"sum({amount}) AS _subtotal"))
        .select(
            *group_by,
            "range_no",
            F.sum("_subtotal").over(offset_window).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    cumulative_window = (
        Window.partitionBy(*group_by, "range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only a partition's first group can start earlier, so there is at most one offset per partition.
    return (
        partitioned.withColumn(
            "_within", F.expr(f"sum({amount})").over(cumulative_window)
        )
        .join(F.broadcast(offsets), [*group_by, "range_no"], "left")
        .selectExpr(
            *df.columns, "range_no", f"_within + coalesce(_carried, 0) AS {output_col}"
        )
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    amount: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `amount` per group, including the current row.

    `order_by` must be unique within a group, and the `group_by` columns must not be null.
    """
    return running_total_by_range(df, group_by, order_by, amount, output_col).drop(
        "range_no"
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group in the given order."""
    return running_total(df, group_by, order_by, "1", output_col)
