"""Helpers for applying vectorized Python functions to a DataFrame in size-bounded Arrow batches."""

import ctypes
import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from closewatch.llm.frames import named, passthrough_columns
from closewatch.session import new_scratch_path
from closewatch.sources.folders import write_bytes

SLICE_BYTES = 1 << 20

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-sources.zip"
_DISTRIBUTION_LOCK = Lock()

type Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]


def distribute_package(spark: SparkSession) -> None:
    """Add this package to the executors' import path, unless already shipped as an archive."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not _PACKAGE.is_dir() or any(
            path.endswith(_ARCHIVE) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so the first column holds about `limit` bytes or elements.

    Spark limits batches mainly by row count. Slicing caps the derived arrays at `limit` plus
    one row, and keeps them in the CPU cache.
    """
    for batch in batches:
        first_col = batch.column(0)
        length_func = (
            pc.list_value_length
            if pa.types.is_list(first_col.type)
            else pc.binary_length
        )
        sizes = length_func(first_col).fill_null(0).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for column, field in zip(columns, schema, strict=True):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        is_array = isinstance(column, pa.Array)
        arrays.append(
            column.cast(field.type) if is_array else pa.array(column, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_memory() -> None:
    """Return freed memory to the OS, so reused workers do not hold each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def map_partitions(
    df: DataFrame,
    schema: str | StructType,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's sliced batches. It may yield columns of any row count."""
    distribute_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for columns in func(slice_batches(batches, limit)):
            yield to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(
        process_partition, output_schema
    )


def map_rows(
    df: DataFrame,
    keep: Sequence[str],
    result_ddl: str,
    func: Callable[..., Columns],
    inputs: Sequence[str] = ("text",),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Return the `keep` columns plus the `result_ddl` ones `func` computes from `inputs` arrays."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = passthrough_columns(keep, result_schema.names)
    selected_cols = list(dict.fromkeys([*inputs, *passthrough_cols]))
    source_df = df.select(*map(named, selected_cols))
    passthrough_indices = [selected_cols.index(name) for name in passthrough_cols]
    fields = [
        StructField(selected_cols[i], source_df.schema[i].dataType)
        for i in passthrough_indices
    ]

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *map(batch.column, passthrough_indices),
                *func(*batch.columns[: len(inputs)]),
            ]

    return map_partitions(
        source_df, StructType([*fields, *result_schema]), append_results, limit
    )
