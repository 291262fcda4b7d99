"""Jobs that write digests to the warehouse's outbox. Sending is left to an external mailer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.operators import watchlists
from closewatch.operators.digest import Digest
from closewatch.operators.indicators import latest_indicators
from closewatch.operators.joins import salted_join
from closewatch.session import materialize, run_concurrently, generate_unique_id
from closewatch.sources import folders
from closewatch.sources.feeds import SnapshotFeed
from closewatch.sources.warehouse import Warehouse, create_table

log = logging.getLogger(__name__)


def _write_to_outbox(
    warehouse: Warehouse, subdir: str, digest: Digest, messages_df: DataFrame
) -> DataFrame:
    name = f"{digest.run_date.isoformat()}-{generate_unique_id()}"
    return create_table(messages_df, f"{warehouse.folder('outbox')}/{subdir}/{name}")


def _parse_valid_watchlists(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    parsed_df = materialize(watchlists.parse_documents(documents))
    warehouse.report(
        "unreadable_watchlists", watchlists.find_malformed_documents(parsed_df)
    )
    return parsed_df.filter("problem IS NULL")


def read_watchlists(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Return the ordered, distinct tickers of JSON documents. Reports `unreadable_watchlists`."""
    return watchlists.explode_watchlist_entries(
        _parse_valid_watchlists(warehouse, documents)
    )


def digest_snapshots(
    warehouse: Warehouse, snapshots: SnapshotFeed, digest: Digest
) -> DataFrame:
    """Write one message per snapshot file to `outbox/snapshots`. Requires no warehouse tables.

    An unparseable value produces no signal; its line is reported in `unreadable_snapshots`.
    """
    lines_df = snapshots.read(warehouse.spark)
    messages_df = digest.messages(digest.label(lines_df), "snapshot_id", ["line_no"])
    written_df, _ = run_concurrently(
        warehouse.spark,
        lambda: _write_to_outbox(warehouse, "snapshots", digest, messages_df),
        # Materialize first: Spark disallows counting corrupt records directly from CSV files.
        lambda: warehouse.report(
            "unreadable_snapshots", materialize(lines_df.filter("misshapen"))
        ),
    )
    return written_df


def digest_watchlists(
    warehouse: Warehouse, documents: DataFrame, digest: Digest
) -> DataFrame:
    """Write one message per watchlist document to `outbox/watchlists`.

    Each asset is screened and formatted once, even if it appears in several watchlists. Reports
    `unreadable_watchlists`.
    """
    watchlists_df = _parse_valid_watchlists(warehouse, documents)
    latest_df = latest_indicators(warehouse.history("price_history"), digest.windows)
    labelled_df = digest.label(latest_df.join(warehouse.read("assets"), "asset_id"))
    entries_df = materialize(watchlists.explode_watchlist_entries(watchlists_df))
    matched_df = salted_join(
        entries_df, labelled_df, ["yahoo_ticker"], "inner", row_id="list_id"
    )
    with_empty_lists_df = matched_df.unionByName(
        watchlists_df.select("list_id"), allowMissingColumns=True
    )
    messages_df = digest.messages(with_empty_lists_df, "list_id", ["pos", "asset_id"])
    return _write_to_outbox(warehouse, "watchlists", digest, messages_df)


def digest_snapshot(
    warehouse: Warehouse, snapshot_df: DataFrame, digest: Digest
) -> DataFrame:
    """Write one computed snapshot's message as text under `outbox/daily`, and return its entries.

    Concatenated in name order, the part files give the subject header, a blank line and the body.
    The directory name includes a content hash, so a rerun does not publish a duplicate.
    """
    spark = warehouse.spark
    entries_df = materialize(digest.numbered_entries(snapshot_df))
    row_hash = F.xxhash64(F.lit(repr(digest)), "section", "entry_no", "entry")
    fingerprint = entries_df.select(F.hex(F.bit_xor(row_hash))).first()[0] or "empty"
    path = f"{warehouse.folder('outbox')}/daily/{digest.run_date.isoformat()}-{fingerprint}"
    if not folders.exists(spark, path):
        folders.publish_atomically(
            spark, path, digest.lines(entries_df).select("text").write.text
        )
        log.info("posted the digest as %s", path)
    return entries_df
