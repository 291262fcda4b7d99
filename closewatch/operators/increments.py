"""Incremental loading: find a batch's new rows with minimal scanning and shuffling of the table."""

import json
from collections.abc import Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.operators.blocks import EIGHT_WEEKS, IS_FILLED_SQL, pack, with_block
from closewatch.schemas import YEAR_COLUMN
from closewatch.session import materialize

type Days = Sequence[int]
"""Distinct dates, as days since the Unix epoch. Their count is bounded by the date range."""

# Every range predicate is evaluated on each scanned row, so only split at sufficiently wide gaps.
_MAX_DATE_SPANS = 16
_MIN_GAP_DAYS = 7


def materialize_with_days(df: DataFrame) -> tuple[DataFrame, Days]:
    """Materialize bars and collect their dates in the same pass, for `prune_to_batch_dates`."""
    # An `Observation` would leave the session unserializable, which breaks fitted MLlib models.
    observed = df.observe("days", F.expr("to_json(collect_set(unix_date(bar_date)))"))
    materialized = materialize(observed)
    days_json = (
        observed._jdf.queryExecution().observedMetrics().apply("days").getString(0)
    )
    return materialized, json.loads(days_json)


def _month_spans(df: DataFrame, date_column: str) -> list[tuple[int, int]]:
    """Return the minimum and maximum epoch day in `df` for each calendar month."""
    months = df.filter(f"{date_column} IS NOT NULL").groupBy(
        F.trunc(date_column, "month")
    )
    day = F.unix_date(date_column)
    bounds = months.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    return bounds.select("first", "last").collect()


def _date_spans(batch: DataFrame | Days, date_column: str) -> list[tuple[int, int]]:
    """Return a bounded number of ranges covering all dates in `batch`, split at the widest gaps."""
    if isinstance(batch, DataFrame):
        spans = sorted(_month_spans(batch, date_column))
    else:
        spans = sorted((day, day) for day in batch)
    if not spans:
        return []
    gaps = [
        (start, end)
        for (_, start), (end, _) in pairwise(spans)
        if end - start > _MIN_GAP_DAYS
    ]
    widest_gaps = sorted(
        nlargest(_MAX_DATE_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    (first, _), (_, last) = spans[0], spans[-1]
    return list(batched([first, *chain.from_iterable(widest_gaps), last], 2))


def prune_to_batch_dates(
    batch: DataFrame | Days, stored: DataFrame, date_column: str = "bar_date"
) -> DataFrame:
    """Filter `stored` to date ranges covering `batch`, which may include dates in between.

    `batch` is either a materialized DataFrame, which is scanned for its dates, or the dates alone.

    The ranges are pushed down to the scan as literals, so a daily load reads little of a long
    history, even if it contains a bar that is years late. With `Warehouse.history_by_year`,
    partition pruning limits the scan to the matching years.
    """
    spans = [
        [f"date_from_unix_date({day})" for day in span]
        for span in _date_spans(batch, date_column)
    ]
    if YEAR_COLUMN in stored.columns:
        year_filters = (
            f"{YEAR_COLUMN} BETWEEN year({first}) AND year({last})"
            for first, last in spans
        )
        stored = stored.filter(" OR ".join(year_filters) or "false").drop(YEAR_COLUMN)
    date_filters = (
        f"{date_column} BETWEEN {first} AND {last}" for first, last in spans
    )
    return stored.filter(" OR ".join(date_filters) or "false")


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, key_columns: Sequence[str] = ("asset_id",)
) -> DataFrame:
    """Anti-join `batch` with `stored` on `key_columns` and `bar_date`. Null keys never match.

    Stored dates are shuffled as bitmasks, so long histories and duplicates add little cost.
    """
    stored_blocks = pack(stored, key_columns, EIGHT_WEEKS)
    joined = with_block(batch, EIGHT_WEEKS).join(
        stored_blocks, [*key_columns, "first_day"], "left"
    )
    return joined.filter(f"({IS_FILLED_SQL}) IS NOT TRUE").selectExpr(*batch.columns)
