"""The four CSV feeds: vendor bars, staged prices, indicator snapshots and broker exports.

Fields are mapped by position and header names are ignored. A feed lands in one of three layouts:

* `files`: the original source files, one per delivery, batch, snapshot or export.
* `bundles`: source files compacted into a few large CSVs, with source metadata columns prepended
  to each record. Listing and opening millions of small files costs more than reading them.
* `parquet`: the same records as a Parquet table.

Every layout returns the columns of the feed's table plus `misshapen`, which flags malformed
records that do not match the declared schema.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Self, get_args

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closewatch import schemas
from closewatch.functions.parsing import NULL_TOKEN
from closewatch.operators.joins import broadcast_or_salted_join
from closewatch.operators.ordering import number_rows
from closewatch.schemas import Schema, conform_to_schema, to_ddl
from closewatch.session import (
    materialize,
    pin_scan_partitions,
    session_setting,
    generate_unique_id,
)
from closewatch.settings import DEFAULT_WINDOWS, Windows
from closewatch.sources import folders
from closewatch.sources.warehouse import DataDir, read_parquet, table_path

Layout = Literal["files", "bundles", "parquet"]
LAYOUTS = get_args(Layout)
Reader = DataFrameReader | DataStreamReader
Paths = str | list[str]

CSV_GLOB = "*.{csv,CSV,csv.gz}"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size to keep each read task small.
LINES_PER_FILE = 1_000_000

# Spark's default open cost of 4 MB per file packs only a few small files into each task.
_SMALL_FILE_OPEN_COST = "32k"

# With a Unicode noncharacter as `nullValue`, an empty field is null but `""` stays an empty string.
_SENTINEL_CHAR = chr(0xFFFF)

# The source file path, or the parent directory for the part files of a single Spark output.
_SOURCE_FILE_EXPR = r"regexp_replace(_metadata.file_path, r'/part-\d{5,}-[^/]*\z', '')"


def create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a file stream reader. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _scan_csv(
    reader: Reader,
    path: Paths,
    fields: Schema,
    *extra_exprs: str,
    in_folders: Schema | None = None,
    **options,
) -> DataFrame:
    """Scan CSV files, selecting `fields`, `extra_exprs` and the `misshapen` flag.

    `in_folders` declares the Hive-style partition columns that `extra_exprs` may reference.
    """
    df = (
        reader.schema(to_ddl({**fields, "_unparsed": "string", **(in_folders or {})}))
        .options(**{**CSV_OPTIONS, **options})
        # Disable column pruning so the parser detects records with the wrong number of fields.
        .options(columnNameOfCorruptRecord="_unparsed", columnPruning=False)
        .csv(path, nullValue=_SENTINEL_CHAR, positiveInf="inf", negativeInf="-inf")
    )
    return df.selectExpr(*fields, *extra_exprs, "_unparsed IS NOT NULL AS misshapen")


def _get_timestamp_columns(schema: Schema) -> list[str]:
    """List timestamp columns, which bundles store as epoch microseconds to avoid costly parsing."""
    return [name for name, sql_type in schema.items() if sql_type == "timestamp"]


def _scan_bundles(reader: Reader, path: Paths, schema: Schema) -> DataFrame:
    storage_schema = {
        **schema,
        **dict.fromkeys(_get_timestamp_columns(schema), "bigint"),
    }
    df = _scan_csv(reader, path, storage_schema, multiLine=True)
    return df.withColumns(
        {name: F.timestamp_micros(name) for name in _get_timestamp_columns(schema)}
    )


def _create_bundle_writer(
    df: DataFrame, schema: Schema, null_value: str
) -> DataFrameWriter:
    encoded_df = df.withColumns(
        {name: F.unix_micros(name) for name in _get_timestamp_columns(schema)}
    )
    options = {
        **CSV_OPTIONS,
        "nullValue": null_value,
        "maxRecordsPerFile": LINES_PER_FILE,
    }
    return encoded_df.write.format("csv").options(**options)


def _scan_in_order(
    reader: Reader, path: Paths, fields: Schema, file_id: str, **options
) -> DataFrame:
    """Scan CSV files, tagging each record with its source file (`file_id`) and input `_split`."""
    split_expr = "struct(_metadata.file_name, _metadata.file_block_start) AS _split"
    file_id_expr = f"{_SOURCE_FILE_EXPR} AS {file_id}"
    return _scan_csv(
        reader,
        path,
        fields,
        file_id_expr,
        split_expr,
        recursiveFileLookup=True,
        **options,
    )


def _with_line_numbers(raw_df: DataFrame, file_id: str, first: int) -> DataFrame:
    """Add a per-file `line_no`. Relies on each task reading its split sequentially."""
    indexed_df = raw_df.selectExpr("*", "monotonically_increasing_id() AS _read_order")
    numbered_df = number_rows(indexed_df, [file_id], ["_split", "_read_order"], "_line")
    return numbered_df.selectExpr("*", f"int(_line - 1 + {first}) AS line_no")


@dataclass(frozen=True)
class Feed(ABC):
    """A landing location for one kind of file. In the `files` layout, `pattern` filters by name."""

    path: str
    layout: Layout = "files"
    pattern: str | None = field(default=None, kw_only=True)

    table: ClassVar[str]
    origin: ClassVar[Schema]
    null_text: ClassVar[str] = ""

    def __post_init__(self) -> None:
        if self.layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {self.layout!r}")

    @classmethod
    def stored_in(cls, data_dir: DataDir) -> Self:
        """Create a feed backed by its warehouse table."""
        return cls(table_path(data_dir, cls.table), "parquet")

    @property
    @abstractmethod
    def fields(self) -> Schema:
        """The data fields of a record, in file order."""

    @property
    def schema(self) -> Schema:
        return {**self.origin, **self.fields}

    @abstractmethod
    def _scan_files(self, reader: Reader, path: Paths) -> DataFrame:
        """Scan the `files` layout using only streaming-compatible operations."""

    def _complete_files(self, raw_df: DataFrame) -> DataFrame:
        """Apply batch-only transformations to a scan of the `files` layout."""
        return raw_df

    def _scan(self, reader: Reader, path: Paths) -> DataFrame:
        if self.layout == "files":
            return self._scan_files(
                reader.option("pathGlobFilter", self.pattern or CSV_GLOB), path
            )
        reader = reader.option("recursiveFileLookup", True)
        if self.layout == "bundles":
            return _scan_bundles(reader, path, self.schema)
        df = reader.load(path, "parquet", to_ddl(self.schema))
        return df.selectExpr("*", "false AS misshapen")

    def lines(self, raw_df: DataFrame) -> DataFrame:
        """Convert a micro-batch from `stream` to the records that `read` would return."""
        if self.layout == "files":
            raw_df = self._complete_files(raw_df)
        return raw_df.selectExpr(*self.schema, "misshapen")

    def landed_files(self, spark: SparkSession) -> dict[str, str]:
        """Map each landed file's URI to its fingerprint (see `list_file_fingerprints`)."""
        pattern = (self.pattern or CSV_GLOB) if self.layout == "files" else "*"
        return folders.list_file_fingerprints(spark, [self.path], pattern)

    def read(
        self, spark: SparkSession, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all landed records, or only those in the given subset of `landed_files`."""
        if files is not None and not files:
            return read_parquet(spark, {**self.schema, "misshapen": "boolean"})
        path = self.path if files is None else list(map(folders.literal_path, files))
        with folders.limit_listing_parallelism(spark):
            raw_df = self._scan(spark.read, path)
        return self.lines(raw_df)

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        """Stream files as they land, oldest first, with at most `max_files` per micro-batch."""
        return self._scan(create_stream_reader(spark, max_files), self.path)

    def pack(self, df: DataFrame) -> None:
        """Append records matching the feed's schema to a `bundles` or `parquet` landing location.

        The write is atomic, so a running stream never sees a partial batch.
        """
        if self.layout == "files":
            raise ValueError("lines can be packed only as bundles or parquet")
        typed_df = conform_to_schema(df, self.schema)
        if self.layout == "bundles":
            writer = _create_bundle_writer(typed_df, self.schema, self.null_text)
        else:
            writer = typed_df.write.format("parquet")
        folders.publish_atomically(
            df.sparkSession, f"{self.path}/pack-{generate_unique_id()}", writer.save
        )


@dataclass(frozen=True)
class VendorFeed(Feed):
    """Daily bars. A single delivery lands as `yahoo_ticker=<ticker>/delivery_id=<n>/<any>.csv`.

    The vendor's trailing columns vary. So in such a file only a line that is wider than the file's
    own header is `misshapen`: a stray comma has shifted its fields. For that, `stream` passes the
    headers on to `lines`. Without `checks_width`, it skips them and no line is misshapen.
    """

    checks_width: bool = field(default=True, kw_only=True)

    table = "raw_bars"
    origin = schemas.VENDOR_METADATA_FIELDS
    fields = schemas.VENDOR_FIELDS

    def _scan_files(self, reader: Reader, path: Paths) -> DataFrame:
        partition_schema = {"yahoo_ticker": "string", "delivery_id": "bigint"}
        delimiter_count_expr = (
            """regexp_count(regexp_replace(_unparsed, '"[^"]*("|$)', ''), ',')"""
        )
        extra_exprs = (
            "_metadata.file_modification_time AS fetched_at",
            "xxhash64(_metadata.file_path) AS _file",
            "_metadata.file_block_start = 0 AS _in_first_split",
            f"coalesce({delimiter_count_expr} + 1, {len(self.fields)}) AS _width",
        )
        if not isinstance(path, str):
            reader = reader.option("basePath", self.path)
        options = {"in_folders": partition_schema, "header": not self.checks_width}
        return _scan_csv(
            reader, path, self.fields, *partition_schema, *extra_exprs, **options
        )

    def _complete_files(self, raw_df: DataFrame) -> DataFrame:
        if not self.checks_width:
            return raw_df.withColumn("misshapen", F.lit(False))
        indexed_df = materialize(
            raw_df.selectExpr("*", "monotonically_increasing_id() AS _read_order")
        )
        headers_df = (
            indexed_df.filter("_in_first_split")
            .groupBy("_file")
            .agg(
                F.expr("min(_read_order) AS _header"),
                F.expr("min_by(_width, _read_order) AS _named"),
            )
        )
        # Fall back to the declared field count if the header has too few columns for a bar.
        max_fields_expr = (
            f"if(_named > {len(schemas.BAR_VALUE_COLUMNS)}, _named, {len(self.fields)})"
        )
        return (
            broadcast_or_salted_join(
                indexed_df,
                materialize(headers_df),
                ["_file"],
                "inner",
                row_id="_read_order",
            )
            .filter("_read_order <> _header")
            .withColumn("misshapen", F.expr(f"_width > {max_fields_expr}"))
        )


@dataclass(frozen=True)
class StagedFeed(Feed):
    """Cleaned bars staged for loading. Only the literal string `NULL` represents null.

    Each file is one batch, identified by its path. In a directory written by
    `write_staged_prices`, each ticker is one batch.
    """

    table = "staged_prices"
    origin = schemas.STAGED_METADATA_FIELDS
    fields = schemas.STAGED_FIELDS
    null_text = NULL_TOKEN

    def _scan_files(self, reader: Reader, path: Paths) -> DataFrame:
        source_expr = f"{_SOURCE_FILE_EXPR} AS source"
        options = {"recursiveFileLookup": True, "multiLine": True}
        df = _scan_csv(reader, path, self.fields, source_expr, **options)
        is_ticker_partition = r"source RLIKE r'/ticker=[^/]*\z'"
        return df.selectExpr(
            f"if({is_ticker_partition}, coalesce(yahoo_ticker, source), source) AS batch_id",
            *(f"coalesce({name}, '') AS {name}" for name in self.fields),
            "misshapen",
        )

    def _complete_files(self, raw_df: DataFrame) -> DataFrame:
        conf_key = "spark.sql.files.openCostInBytes"
        with session_setting(raw_df.sparkSession, conf_key, _SMALL_FILE_OPEN_COST):
            return pin_scan_partitions(raw_df)


@dataclass(frozen=True)
class SnapshotFeed(Feed):
    """Indicator snapshots, each identified by its path. Empty fields are read as null."""

    windows: Windows = DEFAULT_WINDOWS

    table = "snapshot_files"
    origin = schemas.SNAPSHOT_METADATA_FIELDS

    @property
    def fields(self) -> Schema:
        return schemas.snapshot_fields(self.windows)

    def _scan_files(self, reader: Reader, path: Paths) -> DataFrame:
        return _scan_in_order(reader, path, self.fields, "snapshot_id")

    def _complete_files(self, raw_df: DataFrame) -> DataFrame:
        return _with_line_numbers(raw_df, "snapshot_id", first=1)


@dataclass(frozen=True)
class BrokerFeed(Feed):
    """The broker's 19-column trade exports, each identified by its path."""

    table = "broker_exports"
    origin = schemas.BROKER_METADATA_FIELDS
    fields = schemas.BROKER_FIELDS

    def _scan_files(self, reader: Reader, path: Paths) -> DataFrame:
        options = {"header": False, "multiLine": True}
        return _scan_in_order(reader, path, self.fields, "file_id", **options)

    def _complete_files(self, raw_df: DataFrame) -> DataFrame:
        # The header is read as line 0: its names are ignored, but its field count is validated.
        return _with_line_numbers(raw_df, "file_id", first=0).filter(
            "line_no > 0 OR misshapen"
        )
