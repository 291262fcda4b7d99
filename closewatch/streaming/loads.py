"""Streaming jobs that ingest prices and trades and monitor the vendor feed.

Both ingestion streams always process all available files in one micro-batch. Spark would form
smaller batches by file modification time, which could split a delivery or export across batches,
or give a later one precedence.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closewatch.jobs.prices import append_prices, set_malformed_aside
from closewatch.jobs.trades import append_trades
from closewatch.operators.bars import delivery_counts, validate_bars
from closewatch.operators.batches import convert_deliveries, vet_batches
from closewatch.operators.fills import DEFAULT_KEY
from closewatch.session import session_setting
from closewatch.sources.feeds import BrokerFeed, VendorFeed
from closewatch.sources.warehouse import Warehouse
from closewatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

DELIVERY_COUNTS = "delivery_counts"

# State is one row per day and market, pre-aggregated before the shuffle, so few partitions suffice.
_MONITOR_STATE_PARTITIONS = 4


def ingest_prices(
    warehouse: Warehouse, vendor: VendorFeed, interval: str | None = None
) -> StreamingQuery:
    """Append new bars from each delivery, regardless of the watchlist. Revisions are ignored.

    Each delivery is one batch. Reports `malformed_bars`, `refused_price_batches` and
    `rejected_prices`.
    """

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        valid_df = set_malformed_aside(
            batch_warehouse, validate_bars(vendor.lines(batch_df))
        )
        append_prices(batch_warehouse, vet_batches(convert_deliveries(valid_df)))

    return start(
        warehouse,
        "ingest_prices",
        vendor.stream(warehouse.spark),
        process_batch,
        TriggerConfig(interval),
    )


def import_trades(
    warehouse: Warehouse,
    broker: BrokerFeed,
    interval: str | None = None,
    key: Sequence[str] = DEFAULT_KEY,
    fee_required: bool = True,
) -> StreamingQuery:
    """Append new fills from each incoming broker export. Reports `refused_exports`."""

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        append_trades(batch_warehouse, broker.lines(batch_df), key, fee_required)

    return start(
        warehouse,
        "import_trades",
        broker.stream(warehouse.spark),
        process_batch,
        TriggerConfig(interval),
    )


def monitor_deliveries(
    warehouse: Warehouse, vendor: VendorFeed, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep the `delivery_counts` table up to date; read it with `Warehouse.current`.

    Incrementing sums is not idempotent, so they are kept in Spark's state store, which rolls back
    with the stream. Each micro-batch publishes the complete totals.

    The session's shuffle partition count is lowered during startup. Do not start another stream
    concurrently, because a stream keeps the partition count it started with.
    """

    def publish_totals(batch_warehouse: Warehouse, totals_df: DataFrame) -> None:
        batch_warehouse.supersede(DELIVERY_COUNTS, totals_df)

    stream_df = replace(vendor, checks_width=False).stream(
        warehouse.spark, pace.max_files
    )
    counts_df = delivery_counts(stream_df)
    with session_setting(
        warehouse.spark, "spark.sql.shuffle.partitions", _MONITOR_STATE_PARTITIONS
    ):
        return start(
            warehouse, "monitor_deliveries", counts_df, publish_totals, pace, "complete"
        )
