"""Dry runs of the price jobs and reports on their pending input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closewatch.functions.parsing import replace_null_token
from closewatch.jobs import daily, digests, prices
from closewatch.operators import assets, bars, batches, sketches
from closewatch.plans.inputs import (
    read_staged_batches,
    tables,
    create_scratch_warehouse,
)
from closewatch.schemas import BAR_VALUE_COLUMNS
from closewatch.settings import DEFAULT_WINDOWS, get_default_run_date
from closewatch.sources.feeds import SnapshotFeed, StagedFeed, VendorFeed
from closewatch.sources.warehouse import DataDir, Warehouse, read_table


def daily_run(
    spark: SparkSession,
    data_dir: DataDir,
    period: str = "1d",
    as_of: date | None = None,
) -> DataFrame:
    """Dry-run the full weekday job and return its digest entries."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return daily.daily_run(
        warehouse,
        VendorFeed.stored_in(data_dir),
        as_of or get_default_run_date(),
        period,
    )


def stage_prices(
    spark: SparkSession,
    data_dir: DataDir,
    period: str = "3mo",
    as_of: date | None = None,
) -> DataFrame:
    """Return the watchlist's cleaned bars for a period, as staged in CSV files."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return prices.stage_prices(
        warehouse,
        VendorFeed.stored_in(data_dir),
        period,
        as_of or get_default_run_date(),
    )


def backfill_prices(
    spark: SparkSession, data_dir: DataDir, as_of: date | None = None
) -> DataFrame:
    """Return the price table that an initial load would build from the vendor's full history."""
    warehouse = Warehouse.at(spark, data_dir).trial(without=["price_history"])
    return prices.backfill_prices(
        warehouse, VendorFeed.stored_in(data_dir), as_of or get_default_run_date()
    )


def restate_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the bars that upserting the staged corrections would insert or update."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    staged_feed = StagedFeed.stored_in(data_dir)
    return prices.restate_prices(
        warehouse, staged_feed, warehouse.table("restated_prices")
    )


def staged_batch_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report which staged batches a load would reject, and why."""
    assets_df = read_table(spark, data_dir, "assets")
    return batches.batch_report(
        read_staged_batches(spark, data_dir), assets_df, BAR_VALUE_COLUMNS
    )


def new_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the bars that loading the staged batches would append."""
    existing_df = read_table(spark, data_dir, "price_history")
    validated_batches = batches.vet_batches(read_staged_batches(spark, data_dir))
    return validated_batches.unseen_in(
        existing_df, read_table(spark, data_dir, "assets")
    )


def new_indicators(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the daily indicator rows that loading the snapshot files would append."""
    existing_df = read_table(spark, data_dir, "indicator_history")
    converted_df = batches.convert_snapshots(
        SnapshotFeed.stored_in(data_dir).read(spark)
    )
    validated_batches = batches.vet_batches(converted_df, DEFAULT_WINDOWS.columns)
    return validated_batches.unseen_in(
        existing_df, read_table(spark, data_dir, "assets")
    )


def malformed_bars(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return complete but invalid rows with their rejection reasons, to report to the vendor."""
    return bars.malformed_bars(
        bars.validate_bars(read_table(spark, data_dir, "raw_bars"))
    )


def revised_bars(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find bars whose close the vendor revised between deliveries. Loads ignore these revisions."""
    validated_df = bars.validate_bars(read_table(spark, data_dir, "raw_bars"))
    return bars.find_revised_closes(bars.filter_valid_bars(validated_df))


def approx_feed_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct tickers and bars per market to show how much of the feed is redelivered."""
    return sketches.estimate_feed_coverage(read_table(spark, data_dir, "raw_bars"))


def read_watchlists(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the ordered, distinct tickers of every parseable watchlist document."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return digests.read_watchlists(warehouse, warehouse.read("watchlist_files"))


def skipped_tickers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find watched tickers a run would skip for lack of vendor bars, an asset or stored prices."""
    table_names = ("watchlist", "raw_bars", "assets", "price_history")
    return assets.skipped_tickers(*tables(spark, data_dir, *table_names))


def unknown_tickers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find incoming tickers not in the asset table, with any match ignoring case and spacing."""
    table_names = ("raw_bars", "staged_prices", "snapshot_files")
    sources = {name: read_table(spark, data_dir, name) for name in table_names}
    staged_ticker = replace_null_token("yahoo_ticker").alias("yahoo_ticker")
    sources["staged_prices"] = sources["staged_prices"].select(staged_ticker)
    return assets.unknown_tickers(sources, read_table(spark, data_dir, "assets"))
