"""CSV exports passed between pipeline stages: staged prices and the indicator snapshot."""

import math
import os
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closewatch.functions.parsing import NULL_TOKEN
from closewatch.operators.joins import broadcast_if_small
from closewatch.schemas import STAGED_COLUMNS, snapshot_fields
from closewatch.session import materialize, generate_unique_id
from closewatch.settings import DEFAULT_WINDOWS, Windows
from closewatch.sources import folders
from closewatch.sources.feeds import CSV_OPTIONS, LINES_PER_FILE

# Hash tickers that are unsafe as directory names or could collide when case is ignored.
_TICKER_PARTITION_EXPR = (
    r"if(yahoo_ticker RLIKE r'\A[A-Z0-9][A-Z0-9.-]{0,49}\z', yahoo_ticker,"
    " coalesce(sha2(yahoo_ticker, 256), '__HIVE_DEFAULT_PARTITION__'))"
)

# Stop Hadoop from writing a hidden checksum file next to each ticker's file on local disks.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_STAGED_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_TOKEN}

# Over ten years of trading days. Above this, writing the rows costs more than creating the file.
_SMALL_FILE_MAX_LINES = 3000


def _write_small_files(
    df: DataFrame, local_root: str, num_partitions: int
) -> DataFrame:
    """Atomically create or replace one file per ticker under `local_root`.

    Returns the tickers that were skipped because their partition directory contains something
    other than a single part file and must be overwritten in full.
    """
    header = ",".join(STAGED_COLUMNS)
    new_part_name = f"part-00000-{generate_unique_id()}.csv"

    def write_partition(rows: Iterable[Row]) -> Iterator[tuple[str]]:
        with TemporaryDirectory(prefix="_pending-", dir=local_root) as temp_dir:
            temp_path = f"{temp_dir}/{new_part_name}"
            for ticker, lines in rows:
                partition_dir = f"{local_root}/ticker={ticker}"
                os.makedirs(partition_dir, exist_ok=True)
                part_name, *extra_entries = os.listdir(partition_dir) or [new_part_name]
                if extra_entries or not fnmatchcase(part_name, "part-?????-*.csv"):
                    yield (ticker,)
                    continue
                with open(temp_path, "wb") as file:
                    file.write(f"{header}\n{lines}\n".encode())
                os.replace(temp_path, f"{partition_dir}/{part_name}")

    csv_line = F.to_csv(F.struct(*STAGED_COLUMNS), _STAGED_CSV_OPTIONS).alias("line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("bar_date", "line")))
    file_contents_df = (
        df.select("ticker", "bar_date", csv_line)
        .repartition(num_partitions, "ticker")
        .groupBy("ticker")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("lines"))
    )
    return materialize(
        file_contents_df.rdd.mapPartitions(write_partition).toDF("ticker string")
    )


def _overwrite_partitions(df: DataFrame, path: str, num_partitions: int) -> None:
    """Overwrite the ticker partitions in `df`, using range partitioning to avoid ticker skew."""
    # The input partition ID is a tiebreaker, so even identical rows can be split across tasks.
    range_keys = ["ticker", "bar_date", F.spark_partition_id()]
    (
        df.repartitionByRange(num_partitions, *range_keys)
        .sortWithinPartitions("ticker", "bar_date")
        .write.partitionBy("ticker")
        .options(**_NO_CHECKSUM_OPTIONS, **_STAGED_CSV_OPTIONS)
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=LINES_PER_FILE)
        .csv(path, mode="overwrite")
    )


def write_staged_prices(bars_df: DataFrame, path: str, core_share: float = 1) -> None:
    """Write bars as CSV to `ticker=<ticker>` partitions, overwriting only the tickers present.

    A ticker's part files, read in name order, are sorted by ascending date. Large tickers are
    split across tasks. Set `core_share` below 1 to leave cores free for concurrent jobs.

    On a local or mounted disk, tasks write small files directly. Spark's writer would spawn a
    process per file and directory unless Hadoop's native library is installed, and then move the
    directories sequentially.
    """
    spark = bars_df.sparkSession
    local_root = folders.local_path(spark, path)
    names = (
        os.listdir(local_root)
        if local_root and os.path.isdir(local_root)
        else folders.children(spark, path)
    )
    if not all(name.startswith(("ticker=", "_", ".")) for name in names):
        raise FileExistsError(
            "the staging folder holds files that no staging run wrote"
        )
    staged_df = bars_df.selectExpr(
        *(f"string({name}) AS {name}" for name in STAGED_COLUMNS),
        f"{_TICKER_PARTITION_EXPR} AS ticker",
    )
    num_partitions = math.ceil(core_share * spark.sparkContext.defaultParallelism)
    if local_root:
        folders.make_dirs(spark, path)
        counts_df = staged_df.groupBy("ticker").count()
        large_tickers_df = materialize(
            counts_df.filter(f"count > {_SMALL_FILE_MAX_LINES}").select("ticker")
        )
        small_file_rows_df = staged_df.join(
            broadcast_if_small(large_tickers_df), "ticker", "left_anti"
        )
        remaining_tickers_df = large_tickers_df.union(
            _write_small_files(small_file_rows_df, local_root, num_partitions)
        )
        if not remaining_tickers_df.count():
            return
        staged_df = staged_df.join(
            broadcast_if_small(remaining_tickers_df), "ticker", "left_semi"
        )
    _overwrite_partitions(staged_df, path, num_partitions)


def write_snapshot(
    snapshot_df: DataFrame, path: str, windows: Windows = DEFAULT_WINDOWS
) -> None:
    """Overwrite the snapshot CSV. Part files, read in name order, preserve watchlist order.

    Raises `FileExistsError` if `path` contains anything other than a previous snapshot.
    """
    for name in folders.children(snapshot_df.sparkSession, path):
        if not (name.startswith("part-") and name.endswith(".csv")):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of a snapshot"
            )
    sorted_df = snapshot_df.orderBy("pos", "asset_id").select(*snapshot_fields(windows))
    writer = sorted_df.withColumnRenamed("bar_date", "date").write.options(
        **CSV_OPTIONS
    )
    writer.csv(path, mode="overwrite")
