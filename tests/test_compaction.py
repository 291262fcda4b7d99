"""Test that compaction changes a table's file layout while preserving its rows."""

from itertools import pairwise

from pyspark.sql import functions as F

from closewatch import Warehouse
from closewatch.jobs import compaction
from closewatch.operators.blocks import FORTNIGHT
from closewatch.session import session_setting
from tests.builders import values


def test_preserves_edge_case_and_duplicate_rows(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir)
    prices = compaction.compact_prices(warehouse, str(tmp_path / "prices"))
    indicators = compaction.compact_indicators(warehouse, str(tmp_path / "indicators"))
    assert values(prices) == values(warehouse.history("price_history"))
    assert values(indicators) == values(warehouse.indicators())


def test_file_date_ranges_overlap_by_less_than_a_fortnight(spark, sample_dir, tmp_path):
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        compacted = compaction.compact_prices(
            Warehouse(spark, sample_dir), str(tmp_path / "prices")
        )
    by_file = compacted.groupBy(F.input_file_name())
    file_stats = by_file.agg(
        F.min("bar_date").alias("first"), F.max("bar_date").alias("last")
    )
    date_ranges = values(file_stats, "first", "last")
    assert len(date_ranges) > 1
    assert all(
        (prev_end - next_start).days < FORTNIGHT
        for (_, prev_end), (next_start, _) in pairwise(date_ranges)
    )
