"""Tests for the warehouse, packed feeds and the embedded SQL database."""

import re
from pathlib import Path

import pytest
from closewatch.operators.increments import prune_to_batch_dates
from closewatch.session import new_scratch_path
from closewatch.sources import folders
from closewatch.sources.feeds import BrokerFeed, SnapshotFeed, VendorFeed
from closewatch.sources.warehouse import create_table, read_table
from tests.builders import make_df, make_price_rows, store, values
from tests.comparison import get_physical_plan


def assert_same_rows(left, right):
    assert left.dtypes == right.dtypes
    assert sorted(map(repr, left.collect())) == sorted(map(repr, right.collect()))


def test_only_append_only_tables_may_be_missing(warehouse):
    assert warehouse.history("price_history").isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read("assets")


def test_load_interrupted_before_publish_is_not_visible(spark, warehouse):
    prices_df = make_df(spark, "price_history", make_price_rows(1, [1, 2]))

    def write_then_fail(path):
        prices_df.write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        folders.publish_atomically(
            spark, f"{warehouse.table('price_history')}/load-1", write_then_fail
        )
    assert warehouse.history("price_history").isEmpty()
    warehouse.append("price_history", prices_df)
    assert warehouse.history("price_history").count() == 2


def test_load_prunes_year_partitions_outside_batch(spark, warehouse):
    store(warehouse.root, price_history=make_price_rows(2, [7, 8]))
    history = [row for n in (-800, -400, 0) for row in make_price_rows(1, [1], n)]
    warehouse.append(
        "price_history", make_df(spark, "price_history", [*history, (None,) * 7])
    )
    assert warehouse.history("price_history").count() == 6
    for part_file in Path(warehouse.table("price_history")).glob(
        "load=*/year=202[12]/part-*"
    ):
        part_file.write_text("no longer readable")

    batch_df = make_df(spark, "price_history", make_price_rows(1, [5]))
    pruned_df = prune_to_batch_dates(
        batch_df, warehouse.history_by_year("price_history")
    )

    assert values(pruned_df) == make_price_rows(1, [1]) + make_price_rows(2, [7])
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ >= 2024", get_physical_plan(pruned_df)
    )


def test_empty_load_creates_no_directory(spark, warehouse):
    assert warehouse.append(
        "price_history", make_df(spark, "price_history", [])
    ).isEmpty()
    assert not list(Path(warehouse.table("price_history")).iterdir())


def test_create_table_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_table(spark.range(1), str(tmp_path))


def test_trial_warehouse_reads_base_without_modifying_it(spark, warehouse):
    store(warehouse.root, price_history=make_price_rows(1, [1]))
    files_before = sorted(Path(warehouse.root).rglob("*"))
    trial_warehouse = warehouse.trial()
    trial_warehouse.append(
        "price_history", make_df(spark, "price_history", make_price_rows(2, [2]))
    )

    assert values(trial_warehouse.history("price_history"), "asset_id") == [1, 2]
    assert sorted(Path(warehouse.root).rglob("*")) == files_before


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("layout", ["bundles", "parquet"])
@pytest.mark.parametrize("kind", [VendorFeed, SnapshotFeed, BrokerFeed])
def test_packed_feed_round_trip_preserves_rows(
    spark, awkward_dir, tmp_path, kind, layout
):
    lines_df = kind.stored_in(awkward_dir).read(spark)
    feed = kind(str(tmp_path), layout)
    feed.pack(lines_df)
    assert_same_rows(feed.read(spark), lines_df)
