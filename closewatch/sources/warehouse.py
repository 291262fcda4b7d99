"""Storage layout and access for a deployment's tables, reports and outbound files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from closewatch.schemas import (
    TABLE_SCHEMAS,
    YEAR_COLUMN,
    Schema,
    to_ddl,
    indicator_schema,
)
from closewatch.session import new_scratch_path, generate_unique_id
from closewatch.settings import DEFAULT_WINDOWS, Windows
from closewatch.sources import folders
from closewatch.sources.watchlists import read_watchlist_document

log = logging.getLogger(__name__)

type DataDir = str | Warehouse
"""A directory of tables, or a warehouse that can override individual table locations."""

_LOAD_PARTITION_PREFIX = "load="
_FILE_ID_COLUMNS = ("batch_id", "file_id", "list_id", "snapshot_id")


def table_path(data_dir: DataDir, name: str) -> str:
    if isinstance(data_dir, Warehouse):
        return data_dir.table(name)
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet files under `paths` recursively. With no paths, return an empty DataFrame."""
    if not paths:
        return spark.range(0).selectExpr(
            *(f"CAST(NULL AS {t}) AS {n}" for n, t in schema.items())
        )
    return (
        spark.read.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )


def _year_partition_expr(schema: Schema) -> str:
    (date_column,) = (name for name, sql_type in schema.items() if sql_type == "date")
    return f"year({date_column}) AS {YEAR_COLUMN}"


def _read_with_year(spark: SparkSession, schema: Schema, path: str) -> DataFrame:
    """Read a table with `year` taken from partition paths, or from the date if unpartitioned."""
    names = folders.children(spark, path)
    load_paths = [
        f"{path}/{name}" for name in names if name.startswith(_LOAD_PARTITION_PREFIX)
    ]
    other_paths = [
        f"{path}/{name}"
        for name in names
        if not name.startswith(_LOAD_PARTITION_PREFIX)
    ]
    unpartitioned_df = read_parquet(
        spark, schema, *(other_paths if load_paths else [path])
    )
    unpartitioned_df = unpartitioned_df.selectExpr("*", _year_partition_expr(schema))
    if not load_paths:
        return unpartitioned_df
    reader = spark.read.schema(to_ddl({**schema, "load": "string", YEAR_COLUMN: "int"}))
    return unpartitioned_df.unionByName(
        reader.option("basePath", path).parquet(*load_paths).drop("load")
    )


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet` with its declared schema."""
    return read_parquet(spark, TABLE_SCHEMAS[name], table_path(data_dir, name))


def _written(spark: SparkSession, schema: Schema, path: str) -> DataFrame:
    stored_df = read_parquet(spark, schema, path)
    if log.isEnabledFor(logging.INFO):
        log.info("wrote %d rows to %s", stored_df.count(), path)
    return stored_df


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write `df` as a new Parquet table and return the stored rows."""
    folders.publish_atomically(df.sparkSession, path, df.write.parquet)
    return _written(df.sparkSession, dict(df.dtypes), path)


@dataclass(frozen=True)
class Warehouse:
    """The directory that jobs read from and write to. Assumes one writer per table at a time.

    Attributes:
        root: holds `<table>.parquet`, `reports/`, `staging/`, `snapshot/`, `state/` and `outbox/`.
        base: a read-only base warehouse whose tables this one extends.
        locations: path overrides for tables and directories, keyed by name.
        run_id: identifies this run's report partitions; see `report`.
    """

    spark: SparkSession
    root: str
    base: Warehouse | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    run_id: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, data_dir: DataDir) -> Warehouse:
        return data_dir if isinstance(data_dir, Warehouse) else cls(spark, data_dir)

    def trial(self, without: Sequence[str] = ()) -> Warehouse:
        """Create a writable overlay in shared scratch storage, excluding the tables in `without`.

        No data is copied: reads combine the base and the overlay, and writes go to the overlay.
        """
        root = new_scratch_path(self.spark, "trial")
        return Warehouse(
            self.spark, root, self, {name: table_path(root, name) for name in without}
        )

    def for_run(self, run_id: str) -> Warehouse:
        return replace(self, run_id=run_id)

    def folder(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}")

    def table(self, name: str) -> str:
        return self.locations.get(name, table_path(self.root, name))

    def stored_paths(self, name: str) -> list[str]:
        own_paths = (
            [self.table(name)] if folders.exists(self.spark, self.table(name)) else []
        )
        if self.base is None or name in self.locations:
            return own_paths
        return own_paths + self.base.stored_paths(name)

    def read(self, name: str) -> DataFrame:
        """Read a table, raising `FileNotFoundError` if it does not exist."""
        paths = self.stored_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name} is not at {self.table(name)}")
        return read_parquet(self.spark, TABLE_SCHEMAS[name], *paths)

    def history(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read an append-only table, returning an empty DataFrame before its first load."""
        return read_parquet(
            self.spark, schema or TABLE_SCHEMAS[name], *self.stored_paths(name)
        )

    def history_by_year(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table like `history`, adding a `year` column for partition pruning."""
        schema = schema or TABLE_SCHEMAS[name]
        dfs = (
            _read_with_year(self.spark, schema, path)
            for path in self.stored_paths(name)
        )
        empty_df = read_parquet(self.spark, {**schema, YEAR_COLUMN: "int"})
        return reduce(DataFrame.unionByName, dfs, empty_df)

    def indicators(self, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
        """Read the indicator history for the given windows."""
        return self.history(windows.table, indicator_schema(windows))

    def watchlist(self) -> DataFrame:
        """The watched tickers, from the document `watchlist.json` if there is one, or the table."""
        json_path = self.folder("watchlist.json")
        if folders.exists(self.spark, json_path):
            return read_watchlist_document(self.spark, json_path)
        return self.base.watchlist() if self.base else self.read("watchlist")

    def append(
        self, name: str, df: DataFrame, date_column: str = "bar_date"
    ) -> DataFrame:
        """Atomically append `df` to a table as one load and return the stored rows.

        Loads are partitioned as `load=<id>/year=<year>` with files sorted by date, so later loads
        can prune partitions and skip Parquet pages outside their dates. An empty load is a no-op.
        """
        schema = dict(df.dtypes)
        load_path = f"{self.table(name)}/{_LOAD_PARTITION_PREFIX}{generate_unique_id()}"
        sorted_df = df.selectExpr(
            "*", _year_partition_expr(schema)
        ).sortWithinPartitions(YEAR_COLUMN, date_column)
        write = sorted_df.write.partitionBy(YEAR_COLUMN).parquet
        if not folders.publish_atomically(
            self.spark, load_path, write, unless_empty=True
        ):
            log.info("nothing to add to %s", self.table(name))
            return read_parquet(self.spark, schema)
        return _written(self.spark, schema, load_path)

    def current(self, name: str) -> DataFrame | None:
        """Return the latest table version written by `supersede`, or None if there is none."""
        versions = folders.children(self.spark, self.folder(name))
        return (
            self.spark.read.parquet(f"{self.folder(name)}/{versions[-1]}")
            if versions
            else None
        )

    def supersede(self, name: str, df: DataFrame) -> DataFrame:
        """Publish the next version of a table. Readers of earlier versions are unaffected."""
        versions = folders.children(self.spark, self.folder(name))
        next_version = int(versions[-1].removeprefix("version-")) + 1 if versions else 1
        return create_table(df, f"{self.folder(name)}/version-{next_version:010d}")

    def report(self, name: str, df: DataFrame) -> None:
        """Write rows that need manual review to `reports/<name>/run=<id>`.

        Reruns are idempotent. With a `run_id`, each report is written once per run. Without one,
        only rows not already in the report are appended.
        """
        report_dir = f"{self.folder('reports')}/{name}"
        path = f"{report_dir}/run={self.run_id or generate_unique_id()}"
        if folders.exists(self.spark, path):
            return
        if log.isEnabledFor(logging.INFO) and (count := df.count()):
            log.warning("%d rows need attention in %s", count, report_dir)
        # IDs are numbers or paths depending on the feed layout, and one report can contain both.
        id_columns = [column for column in _FILE_ID_COLUMNS if column in df.columns]
        df = df.withColumns(
            {column: df[column].cast("string") for column in id_columns}
        )
        if self.run_id is None and folders.children(self.spark, report_dir):
            df = df.exceptAll(read_parquet(self.spark, dict(df.dtypes), report_dir))
        folders.publish_atomically(self.spark, path, df.write.parquet)

    def read_report(self, name: str) -> DataFrame:
        """Read the report `name` across all runs, including the `run` partition column."""
        return self.spark.read.parquet(f"{self.folder('reports')}/{name}")
