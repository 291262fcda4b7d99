"""Scalability tests for the operators: skew handling, filter pushdown and minimal shuffles."""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from closewatch.operators.bars import validate_bars, prefilter_to_period
from closewatch.operators.components import connected_components
from closewatch.operators.digest import Digest
from closewatch.operators.increments import prune_to_batch_dates
from closewatch.operators.indicators import (
    latest_indicators,
    find_restated_indicators,
    with_indicators,
)
from closewatch.operators.joins import (
    KeyFilter,
    broadcast_if_small,
    lookup,
    salted_join,
)
from closewatch.operators.ordering import running_total
from closewatch.operators.portfolio import realized_gains
from closewatch.operators.screens import build_signal_lists
from closewatch.operators.series import get_daily_closes, recent_closes
from closewatch.plans.trades_sql import REALIZED_GAINS
from closewatch.schemas import BAR_VALUE_COLUMNS, TABLE_SCHEMAS, conform_to_schema
from closewatch.session import materialize, session_setting
from closewatch.sources.feeds import StagedFeed
from closewatch.sources.warehouse import create_table, read_table, table_path
from tests.builders import (
    SAMPLE_RUN_DATE,
    day,
    make_df,
    make_price_rows,
    values,
    write_lines,
)
from tests.comparison import assert_matches_sql, get_physical_plan, sum_shuffle_metric

# These settings make Spark plan a few thousand rows as it would plan terabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def skewed(spark) -> Iterator:
    """Apply the large-data settings and yield a DataFrame with a third of its rows on one key."""
    with ExitStack() as stack:
        for key, value in LARGE_DATA_SETTINGS.items():
            stack.enter_context(session_setting(spark, key, value))
        yield spark.range(30_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id % 1000) AS key",
            "xxhash64(id) AS noise",
            "id % 7 AS amount",
        )


def join_measured(facts, summary, on):
    return facts.join(broadcast_if_small(materialize(summary)), on)


@pytest.mark.parametrize("join", [lookup, join_measured])
def test_join_to_own_aggregate_splits_skewed_partition(skewed, join):
    joined_df = join(skewed, skewed.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(
    spark, skewed, how
):
    facts = skewed.selectExpr("nullif(key, 1) AS key")
    lookup_df = spark.range(0, 1000, 2).selectExpr("int(id) AS key", "-id AS label")
    with session_setting(spark, "spark.sql.adaptive.skewJoin.enabled", False):
        joined_df = salted_join(facts, lookup_df, ["key"], how)
        assert values(joined_df) == values(facts.join(lookup_df, "key", how))
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 7500
        )


def test_broadcast_decision_accounts_for_string_size(spark):
    def get_join_plan(width: int) -> str:
        counts_df = spark.range(100_000).groupBy(F.expr("id % 10 AS id")).count()
        padded_df = counts_df.selectExpr("id", f"repeat('x', {width}) AS text")
        return get_physical_plan(join_measured(spark.range(100_000), padded_df, "id"))

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "5k"):
        assert "Broadcast" in get_join_plan(width=10)
        assert "Broadcast" not in get_join_plan(width=1000)


def test_running_total_distributes_hot_key_and_matches_window_sum(skewed):
    totals_df = running_total(skewed, ["key"], [F.desc("noise")], "amount", "total")
    window_expr = "sum(amount) OVER (PARTITION BY key ORDER BY noise DESC)"
    assert values(totals_df) == values(skewed, "*", window_expr)
    rows = totals_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = Random(5).sample(range(-1000, 1000), 1200)
    chain, ordered_chain, star, cycle = (nodes[start::4] for start in range(4))
    edges = [
        *pairwise(chain),
        *pairwise(sorted(ordered_chain)),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [(max(star), node) for node in star]

    components_df = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )

    groups = (chain, ordered_chain, star, cycle)
    assert values(components_df) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def test_indicators_read_three_columns_and_shuffle_only_blocks(spark, sample_dir):
    prices_df = read_table(spark, sample_dir, "price_history")
    for result_df in (
        with_indicators(get_daily_closes(prices_df)),
        latest_indicators(prices_df),
    ):
        plan = get_physical_plan(result_df)
        after_explode, _, before_explode = plan.partition("Generate")
        assert (before_explode.count("Exchange"), after_explode.count("Exchange")) == (
            2,
            0,
        )
        assert "struct<bar_date:date,close_price:decimal(10,2),asset_id:bigint>" in plan


def test_small_asset_filter_is_applied_before_any_shuffle(spark, sample_dir):
    prices_df = read_table(spark, sample_dir, "price_history")
    plan = get_physical_plan(
        latest_indicators(prices_df, chosen=spark.range(5).toDF("asset_id"))
    )
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_old_closes_are_dropped_before_first_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        recent_closes(read_table(spark, sample_dir, "price_history"), 10)
    )
    assert ", 10, Partial" in plan.rpartition("Exchange")[2]


def test_closes_are_deduplicated_before_shuffle_by_asset(skewed):
    prices_df = skewed.selectExpr(
        "0L AS asset_id",
        "DATE '2024-01-01' - int(key) AS bar_date",
        "key AS close_price",
    )
    recent_df = recent_closes(prices_df, 2)
    assert (
        "task" in get_physical_plan(recent_df).rpartition("Exchange")[2].splitlines()[0]
    )
    assert values(recent_df, "bars_back", "bar_date") == [(0, day(0)), (1, day(-1))]


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_series_without_late_bars_is_not_restated(spark, broadcast_limit):
    long_series = make_price_rows(1, range(2000))
    stored_df = make_df(
        spark, "price_history", long_series + make_price_rows(2, [5] * 4, first=1)
    )
    added_df = make_df(
        spark,
        "price_history",
        make_price_rows(1, [7], first=2000) + make_price_rows(2, [10]),
    )

    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        restated_df = find_restated_indicators(stored_df, added_df)

        assert 0 < sum_shuffle_metric(restated_df) < len(long_series) / 4
        assert values(restated_df, "asset_id", "bar_date", "new_sma_5") == [
            (2, day(4), 6)
        ]


def test_daily_extract_drops_old_bars_before_shuffle(spark, sample_dir):
    validated_df = validate_bars(read_table(spark, sample_dir, "raw_bars"))
    filtered_df = prefilter_to_period(validated_df, "1d", SAMPLE_RUN_DATE)
    assert ", 1, Partial" in get_physical_plan(filtered_df).partition("Exchange")[2]
    assert filtered_df.count() < validated_df.count() / 10


def test_key_filter_is_deferred_when_too_large_to_broadcast(spark, skewed):
    key_filter = KeyFilter(spark.range(10).toDF("key"))
    assert key_filter.early(skewed) is skewed
    assert values(key_filter.late(skewed.groupBy("key").count()), "key") == list(
        range(10)
    )


def test_realized_gains_match_sql_when_asset_spans_range_partitions(
    spark, skewed, tmp_path
):
    trades_df = skewed.selectExpr(
        "date_add(DATE '2024-01-01', int(pmod(noise, 200))) AS trade_date",
        "'09:00:00' AS trade_time",
        "amount - 3 AS quantity",
        "pmod(noise, 9973) / 100 AS price",
        "0 AS trade_value",
        "0 AS fee",
        "key AS asset_id",
    )
    data_dir = str(tmp_path)
    conformed_df = conform_to_schema(trades_df, TABLE_SCHEMAS["trade_history"])
    stored_df = create_table(conformed_df, table_path(data_dir, "trade_history"))
    assert_matches_sql(realized_gains(stored_df), REALIZED_GAINS, data_dir)


def test_batch_date_range_is_pushed_down_to_table_scan(spark, sample_dir):
    batch_df = make_df(spark, "price_history", make_price_rows(1, [1, 2]))
    pruned_df = prune_to_batch_dates(
        batch_df, read_table(spark, sample_dir, "price_history")
    )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = get_physical_plan(pruned_df)
    assert (
        "GreaterThanOrEqual(bar_date,2024-01-01), LessThanOrEqual(bar_date,2024-01-02)"
        in plan
    )


def test_date_pruning_skips_gaps_between_late_bars(spark):
    late_offsets = [-4000, *range(-2000, 1, 50)]
    batch_df = make_df(
        spark,
        "price_history",
        [row for n in late_offsets for row in make_price_rows(1, [1], n)],
    )
    stored_df = make_df(
        spark, "price_history", make_price_rows(1, [1] * 4001, first=-4000)
    )
    scanned_dates = set(values(prune_to_batch_dates(batch_df, stored_df), "bar_date"))
    assert set(map(day, late_offsets)) <= scanned_dates
    assert len(scanned_dates) < 2000


def test_chunked_ticker_lists_preserve_order(skewed):
    lines_df = skewed.selectExpr(
        "0L AS snapshot_id",
        "int(noise % 50000) AS line_no",
        "string(noise % 50000) AS yahoo_ticker",
        "2D AS sma_5",
        "1D AS sma_10",
        "if(abs(noise % 50000) > 49000, 80D, 50D) AS rsi",
    ).distinct()
    tickers = [str(line_no) for line_no in values(lines_df, "line_no")]
    digest = Digest(day(0))

    signal_lists = {row.signal: row for row in build_signal_lists(lines_df).collect()}
    (message,) = digest.messages(
        digest.label(lines_df), "snapshot_id", ["line_no"]
    ).collect()

    assert (signal_lists["bullish"].tickers, signal_lists["bearish"].tickers) == (
        tickers,
        [],
    )
    assert (message.bullish, message.bearish) == (", ".join(tickers), "None")
    expected_overbought = [
        f"- {ticker}: RSI 80.0" for ticker in tickers if abs(int(ticker)) > 49000
    ]
    assert message.overbought.split("\n") == expected_overbought


def test_small_staged_files_are_combined_into_few_partitions(spark, tmp_path):
    tickers = sorted(f"T{number}" for number in range(600))
    for ticker in tickers:
        part_file = tmp_path / f"ticker={ticker}" / "part-00000-a.csv"
        write_lines(part_file, "header", f"{day(0)},1,1,1,1,1,{ticker}")

    with session_setting(spark, "spark.sql.files.openCostInBytes", "4m"):
        staged_df = StagedFeed(str(tmp_path)).read(spark)

        assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"
        assert (
            1
            < staged_df.rdd.getNumPartitions()
            <= spark.sparkContext.defaultParallelism + 1
        )
        assert values(staged_df, "batch_id") == tickers
