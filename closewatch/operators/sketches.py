"""Approximate aggregations using mergeable sketches, which need one scan and minimal shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.functions.parsing import any_missing
from closewatch.functions.tickers import market

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Pre-merge the per-task sketches in this many groups, so no single task has to merge them all.
_MERGE_GROUP = "spark_partition_id() % 256 AS merge_group"


def estimate_feed_coverage(raw_bars: DataFrame) -> DataFrame:
    """Return the exact vendor row count and approximate distinct tickers and bars per market."""
    hashed_keys = raw_bars.withColumn("market", market()).selectExpr(
        "market",
        _MERGE_GROUP,
        "xxhash64(yahoo_ticker) AS ticker",
        "if(bar_time IS NULL, NULL, xxhash64(yahoo_ticker, left(bar_time, 10))) AS bar",
    )
    partial_sketches = hashed_keys.groupBy("market", "merge_group").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"hll_sketch_agg(ticker, {_HLL_BITS}) AS tickers"),
        F.expr(f"hll_sketch_agg(bar, {_HLL_BITS}) AS bars"),
    )
    return partial_sketches.groupBy("market").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(tickers)) AS ticker_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(bars)) AS bar_count"),
    )


def find_frequent_isins(
    broker_lines: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find all ISINs on at least `min_support` of the broker lines, and none below half of that.

    A frequent-items sketch with c counters has an error of at most 3.5 / c of all lines. It is sized
    to keep the error below `min_support / 4`, and the threshold is midway between the two bounds.
    """
    num_counters = ceil(16 / min_support)
    top_k_expr = f"approx_top_k_estimate(sketch, {ceil(2 / min_support)})"
    return (
        broker_lines.filter(~any_missing("isin"))
        .selectExpr("isin", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(isin, {num_counters}) AS sketch"),
            F.expr("count(*) AS lines"),
        )
        # Group by a constant so empty input yields no rows; a global merge of zero sketches fails.
        .groupBy(F.expr("'all' AS scope"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(lines) AS total_lines"),
        )
        .selectExpr(f"inline({top_k_expr}) AS (isin, line_count)", "total_lines")
        .filter(f"line_count >= {0.75 * min_support}D * total_lines")
    )


def estimate_rsi_quantiles(
    daily_rsi: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate RSI percentiles across assets per date, with rank error at most `1 / accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        daily_rsi.filter("rsi IS NOT NULL")
        .groupBy("bar_date")
        .agg(
            F.expr("count(*) AS asset_count"),
            F.percentile_approx("rsi", fractions, accuracy).alias("estimates"),
        )
        .selectExpr(
            "bar_date",
            "asset_count",
            *(
                f"estimates[{i}] AS p{percentile:02d}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
