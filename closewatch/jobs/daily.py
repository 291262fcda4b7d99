"""The weekday pipeline, from landed vendor bars to the signal digest.

Its cost scales with the day's new files. Two incremental summaries replace a full history scan:
the vendor bars that can still fall within a period, and each asset's recent closes. Neither has a
date cutoff, so stale tickers and late-arriving bars give the same results as a full scan.
"""

from datetime import date

from pyspark.sql import DataFrame

from closewatch.jobs.digests import digest_snapshot
from closewatch.jobs.indicators import publish_snapshot, record_snapshot
from closewatch.jobs.prices import append_prices
from closewatch.operators import bars
from closewatch.operators.batches import merge_deliveries, vet_tickers
from closewatch.operators.digest import Digest
from closewatch.operators.indicators import snapshot_from_recent_closes
from closewatch.operators.joins import broadcast_or_salted_join
from closewatch.operators.periods import date_condition_sql
from closewatch.operators.series import recent_closes
from closewatch.operators.watchlists import find_missing_tickers, get_watched_assets
from closewatch.schemas import BAR_KEY, TABLE_SCHEMAS
from closewatch.session import materialize, run_concurrently
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows
from closewatch.sources.exports import write_staged_prices
from closewatch.sources.feeds import VendorFeed
from closewatch.sources.folders import literal_path, list_file_fingerprints
from closewatch.sources.summaries import IncrementalSummary
from closewatch.sources.warehouse import Warehouse, read_parquet

# Staging must leave some cores free, or it blocks the chain of small jobs that builds the digest.
_STAGING_CORE_SHARE = 0.625


def ingest_deliveries(
    warehouse: Warehouse, vendor: VendorFeed, period: str, as_of: date
) -> DataFrame:
    """Return every ticker's valid bars for a period, each from the latest delivery containing it.

    Only unprocessed files are read, and their `malformed_bars` reported. Unwatched tickers and
    bars dated after `as_of` are also retained in the summary, since later runs may need them.
    """
    files = vendor.landed_files(warehouse.spark)
    summary = IncrementalSummary(warehouse, f"vendor_bars_{period}", files, as_of)
    validated_df = bars.validate_bars(vendor.read(warehouse.spark, summary.new_files))
    validated_df = materialize(
        bars.prefilter_to_period(validated_df, period, as_of, keep_later=True)
    )
    valid_df = summary.together_with(bars.filter_valid_bars(validated_df))
    latest_df, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            bars.get_latest_deliveries(valid_df, period, as_of, keep_later=True)
        ),
        lambda: warehouse.report("malformed_bars", bars.malformed_bars(validated_df)),
    )
    summary_df = summary.advance(
        broadcast_or_salted_join(valid_df, latest_df, latest_df.columns, "left_semi")
    )
    return summary_df.filter(date_condition_sql("max", as_of))


def _recent_closes_summary(
    warehouse: Warehouse, windows: Windows
) -> IncrementalSummary:
    files = list_file_fingerprints(
        warehouse.spark, warehouse.stored_paths("price_history")
    )
    return IncrementalSummary(warehouse, f"last_{windows.lookback_bars}_closes", files)


def compute_snapshot(
    warehouse: Warehouse, watchlist: DataFrame, windows: Windows
) -> DataFrame:
    """Merge the price table's new files into each asset's recent closes and build the snapshot."""
    summary = _recent_closes_summary(warehouse, windows)
    new_files = map(literal_path, summary.new_files)
    new_prices_df = read_parquet(
        warehouse.spark, TABLE_SCHEMAS["price_history"], *new_files
    )
    closes_df = summary.together_with(new_prices_df.select(*BAR_KEY, "close_price"))
    recent_closes_df = summary.advance(recent_closes(closes_df, windows.lookback_bars))
    watched_df = get_watched_assets(warehouse.read("assets"), watchlist)
    return materialize(
        snapshot_from_recent_closes(recent_closes_df, watched_df, windows)
    )


def daily_run(
    warehouse: Warehouse,
    vendor: VendorFeed,
    run_date: date,
    period: str = "1d",
    windows: Windows = DEFAULT_WINDOWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Stage and load the watchlist's bars, store their indicators and write the digest.

    Returns the digest's entries. Each ticker is loaded as a separate batch, so invalid data for
    one does not block the others. Every step either overwrites its output or appends only missing
    data, so rerunning after an interruption at any point completes the job without duplicates.
    """
    spark = warehouse.spark
    watchlist = warehouse.watchlist()
    bars_df = ingest_deliveries(warehouse, vendor, period, run_date)
    tickers_df = watchlist.select("yahoo_ticker")
    watched_bars_df = broadcast_or_salted_join(
        bars_df, tickers_df, tickers_df.columns, "left_semi"
    )

    def load_and_screen() -> DataFrame:
        validated_batches = vet_tickers(merge_deliveries(watched_bars_df))
        append_prices(
            warehouse,
            validated_batches,
            _recent_closes_summary(warehouse, windows).rows,
        )
        snapshot_df = compute_snapshot(warehouse, watchlist, windows)
        return run_concurrently(
            spark,
            lambda: digest_snapshot(
                warehouse, snapshot_df, Digest(run_date, windows, thresholds)
            ),
            lambda: publish_snapshot(warehouse, snapshot_df, windows),
            lambda: record_snapshot(warehouse, snapshot_df, windows),
        )[0]

    return run_concurrently(
        spark,
        load_and_screen,
        lambda: write_staged_prices(
            watched_bars_df, warehouse.folder("staging"), _STAGING_CORE_SHARE
        ),
        lambda: warehouse.report(
            "tickers_without_bars", find_missing_tickers(watchlist, bars_df)
        ),
    )[0]
