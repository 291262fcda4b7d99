"""Test the block-packed series operators against plain Python reference implementations."""

from datetime import date
from random import Random

import pytest

from closewatch.operators.increments import filter_new_rows
from closewatch.operators.series import (
    get_daily_closes,
    recent_closes,
    get_distinct_dates,
)
from tests.builders import day, make_df, values

SCHEMA = {"asset_id": "bigint", "bar_date": "date", "close_price": "decimal(10,2)"}

# Dense enough to fill blocks, plus isolated edge cases: min/max dates and the Unix epoch boundary.
DATES = [
    *map(day, range(-60, 60)),
    date(1, 1, 1),
    date(1969, 12, 31),
    date(9999, 12, 31),
    None,
]


def generate_random_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    asset_ids = rng.choices([None, -1, 2, 3], weights=[1, 1, 10, 60], k=500)
    return [
        (asset_id, rng.choice(DATES), rng.choice([None, -1, 0, 5, 6]))
        for asset_id in asset_ids
    ]


def deduplicate_by_max_close(rows: list[tuple]) -> list[tuple]:
    non_null_rows = sorted(row for row in rows if None not in row)
    return list({row[:2]: row for row in non_null_rows}.values())


def test_daily_closes_keep_max_close_per_asset_and_date(spark):
    rows = generate_random_rows(seed=1)
    assert values(
        get_daily_closes(make_df(spark, SCHEMA, rows))
    ) == deduplicate_by_max_close(rows)


def test_distinct_dates_include_dates_with_null_close(spark):
    rows = generate_random_rows(seed=2)
    expected = {row[:2] for row in rows if None not in row[:2]}
    assert values(get_distinct_dates(make_df(spark, SCHEMA, rows))) == sorted(expected)


@pytest.mark.parametrize("count", [1, 14, 15, 1000])
def test_recent_closes_are_ranked_across_blocks(spark, count):
    rows = generate_random_rows(seed=3)
    closes = deduplicate_by_max_close(rows)
    ranked = [
        (*bar, sum(other[0] == bar[0] and other > bar for other in closes))
        for bar in closes
    ]
    result_df = recent_closes(make_df(spark, SCHEMA, rows), count)
    assert values(result_df) == [bar for bar in ranked if bar[-1] < count]


def test_filter_new_rows_matches_anti_join(spark):
    batch_df, stored_df = (
        make_df(spark, SCHEMA, generate_random_rows(seed)) for seed in (4, 5)
    )
    expected_df = batch_df.join(stored_df, ["asset_id", "bar_date"], "left_anti")
    assert values(filter_new_rows(batch_df, stored_df)) == values(expected_df)
