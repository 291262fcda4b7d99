"""Reshard a corpus to new capacities while minimizing the bytes moved.

A shard is a list of Parquet files, and a document's size is its text's UTF-8 byte length plus one.
A minimum-cost flow from old to new shards determines the size of each transfer. Files are assigned
to transfers whole, except that a file spanning several is split into blocks of rows. Only files
with rows that change shard are rewritten, each by the task that reads it, so no text is shuffled.
Planning needs one record per file, like Spark's own file listing. Blocks are assigned on executors.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closewatch.llm.batches import distribute_package
from closewatch.llm.frames import (
    broadcast_keys_if_small,
    named,
    passthrough_columns,
    materialize_to_parquet,
)
from closewatch.llm.transport import solve_min_cost_transport
from closewatch.sources.folders import literal_path

_BLOCKS_PER_SPLIT_FILE = 1024
_MAX_BROADCAST_ROUTE_BYTES = 64 << 20

# Integer cost per byte of moving data from one old shard to each of an array of new shards.
type Cost = Callable[[int, np.ndarray], np.ndarray]


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int
    size: int


def document_size_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def moved_bytes(old_shard: int, new_shards: np.ndarray) -> np.ndarray:
    """Return the default cost per byte: 0 for the same shard and 1 for any other."""
    return (new_shards != old_shard).astype(np.int8)


def _with_file_metadata(docs: DataFrame) -> DataFrame:
    """Select `path`, `row_index`, `size` and the full `row` struct from a direct file scan."""
    metadata = docs.metadataColumn("_metadata")
    return docs.select(
        metadata.file_path.alias("path"),
        metadata.row_index.alias("row_index"),
        document_size_bytes().alias("size"),
        F.struct(*map(named, docs.columns)).alias("row"),
    )


def _collect_file_stats(docs: DataFrame) -> list[tuple[str, int, int]]:
    """Collect the path, row count and size of each non-empty file, largest first."""
    files = (
        _with_file_metadata(docs)
        .groupBy("path")
        .agg(F.count("*"), F.sum("size"))
        .collect()
    )
    return sorted(map(tuple, files), key=lambda file: (-file[2], file[0]))


def _compute_shard_quotas(
    files: Sequence[ShardFile], capacities: Sequence[int], cost: Cost
) -> dict[str, dict[int, int]]:
    """Compute how many bytes of each file to assign to each target shard."""
    new_shards = np.arange(len(capacities))
    # Old shards with identical costs, such as all removed shards, share one supply node.
    suppliers: dict[bytes, list[ShardFile]] = {}
    for file in files:
        unit_costs = np.asarray(cost(file.shard, new_shards), np.int32)
        suppliers.setdefault(unit_costs.tobytes(), []).append(file)
    costs = np.frombuffer(b"".join(suppliers), np.int32).reshape(
        len(suppliers), len(capacities)
    )
    supply = [
        sum(file.size for file in source_files) for source_files in suppliers.values()
    ]
    flow = solve_min_cost_transport(supply, capacities, costs)

    quotas: dict[str, dict[int, int]] = {}
    for unit_costs, source_files, outflow in zip(costs, suppliers.values(), flow):
        amounts = {int(shard): int(outflow[shard]) for shard in np.flatnonzero(outflow)}
        target_shards = deque(sorted(amounts, key=unit_costs.item))
        for file in source_files:
            remaining = file.size
            quota = quotas.setdefault(file.path, {})
            while remaining:
                shard = target_shards[0]
                quota[shard] = min(remaining, amounts[shard])
                remaining, amounts[shard] = (
                    remaining - quota[shard],
                    amounts[shard] - quota[shard],
                )
                if not amounts[shard]:
                    target_shards.popleft()
    return quotas


def _assign_blocks_to_shards(blocks: pa.Table, file: pa.Table) -> pa.Table:
    """Greedily assign each block of a split `file` to a target shard (`to`) to fill its quotas."""
    remaining_quota = dict(zip(file["to"][0].as_py(), file["amounts"][0].as_py()))
    route = [max(remaining_quota, key=remaining_quota.get)] * _BLOCKS_PER_SPLIT_FILE
    # Assign the largest blocks first, leaving the small ones to balance the transfers.
    for block in blocks.sort_by(
        [("size", "descending"), ("block", "ascending")]
    ).to_pylist():
        route[block["block"]] = shard = max(remaining_quota, key=remaining_quota.get)
        remaining_quota[shard] -= block["size"]
    return pa.table({"path": file["path"], "to": [route]})


@dataclass(frozen=True)
class Shards:
    """The ordered `files` of each shard. `empty` is an empty DataFrame with their schema."""

    empty: DataFrame
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Shards":
        """Load a Parquet table with a `text` column as one shard per file, largest first.

        Partition columns are not inferred from directory names. Empty files are skipped.
        """
        docs = spark.read.option("recursiveFileLookup", True).parquet(path)
        return cls(
            docs.limit(0),
            [ShardFile(n, *file) for n, file in enumerate(_collect_file_stats(docs))],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Shards":
        """Load the shards that `reshard` wrote to `folder`."""
        files = spark.read.parquet(f"{folder}/manifest").select(
            *ShardFile._fields, "first_slot"
        )
        ordered = [
            ShardFile(*row[:-1])
            for row in files.orderBy("shard", "first_slot").collect()
        ]
        return cls(spark.read.parquet(f"{folder}/columns"), ordered)

    @property
    def size(self) -> int:
        return sum(file.size for file in self.files)

    def even_capacities(self, n_shards: int) -> list[int]:
        """Return capacities that sum to the total size and differ by at most one byte."""
        return [
            (self.size + n_shards - 1 - shard) // n_shards for shard in range(n_shards)
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.empty.sparkSession.read.schema(self.empty.schema)
        return _with_file_metadata(reader.parquet(*map(literal_path, paths)))

    def _manifest(self) -> DataFrame:
        next_slot: dict[int, int] = {}
        records = []
        for file in self.files:
            records.append(
                file._asdict() | {"first_slot": next_slot.get(file.shard, 0)}
            )
            next_slot[file.shard] = next_slot.get(file.shard, 0) + file.rows
        count_fields = dict.fromkeys(["rows", "size", "first_slot"], pa.int64())
        schema = pa.schema({"shard": pa.int32(), "path": pa.string(), **count_fields})
        return self.empty.sparkSession.createDataFrame(
            pa.Table.from_pylist(records, schema)
        )

    def documents(self) -> DataFrame:
        """Return all rows with their `shard` and `slot`, a contiguous 0-based index per shard."""
        columns = passthrough_columns(self.empty.columns, ["shard", "slot"])
        if not self.files:
            empty_docs = self.empty.select(*map(named, columns))
            return empty_docs.selectExpr("*", "0 AS shard", "0L AS slot")
        docs = self._read([file.path for file in self.files]).drop("size")
        return docs.join(broadcast_keys_if_small(self._manifest()), "path").select(
            *(F.col("row")[name].alias(name) for name in columns),
            "shard",
            F.expr("first_slot + row_index AS slot"),
        )

    def _routes(self, quotas: dict[str, dict[int, int]]) -> DataFrame:
        """Build the routing table: for each `path`, the target shard (`to`) of each block.

        Rows are assigned to blocks round-robin.
        """
        spark = self.empty.sparkSession
        targets = [list(quota) for quota in quotas.values()]
        amounts = [list(quota.values()) for quota in quotas.values()]
        plan = spark.createDataFrame(
            pa.table({"path": list(quotas), "to": targets, "amounts": amounts})
        )
        routes = plan.filter("size(to) = 1").drop("amounts")
        if split_paths := [path for path, quota in quotas.items() if len(quota) > 1]:
            distribute_package(spark)
            block = (F.col("row_index") % _BLOCKS_PER_SPLIT_FILE).alias("block")
            blocks = (
                self._read(split_paths)
                .groupBy("path", block)
                .agg(F.sum("size").alias("size"))
            )
            by_file = blocks.groupBy("path").cogroup(
                plan.filter("size(to) > 1").groupBy("path")
            )
            routes = routes.union(
                by_file.applyInArrow(
                    _assign_blocks_to_shards, "path string, to array<long>"
                )
            )
        return materialize_to_parquet(routes, "shard-routes")

    def _rewrite(
        self, paths: Sequence[str], routes: DataFrame, folder: str
    ) -> list[ShardFile]:
        spark, partition_col = self.empty.sparkSession, "shard"
        while partition_col in map(str.lower, self.empty.columns):
            partition_col = f"new_{partition_col}"
        route_bytes = routes.selectExpr(
            "sum(octet_length(path) + 8 * size(to))"
        ).first()[0]
        join_hint = (
            "broadcast" if route_bytes <= _MAX_BROADCAST_ROUTE_BYTES else "merge"
        )
        routed = self._read(paths).join(routes.hint(join_hint), "path")
        shard = F.expr("to[int(row_index % size(to))]").alias(partition_col)
        routed.select("row.*", shard).write.partitionBy(partition_col).parquet(folder)

        written = spark.read.schema(self.empty.schema).parquet(
            folder, recursiveFileLookup=True
        )
        return [
            ShardFile(
                int(path.split("/")[-2].removeprefix(f"{partition_col}=")),
                path,
                rows,
                size,
            )
            for path, rows, size in _collect_file_stats(written)
        ]

    def _transfer(
        self, quotas: dict[str, dict[int, int]], folder: str
    ) -> list[ShardFile]:
        """Rewrite files with reassigned rows to `folder`, and return the unchanged and new files."""
        routes = self._routes(quotas)
        single_target = routes.filter("array_min(to) = array_max(to)").selectExpr(
            "path", "to[0]"
        )
        destinations = dict(single_target.collect())
        unchanged = [
            file for file in self.files if destinations.get(file.path) == file.shard
        ]
        affected = [
            file.path
            for file in self.files
            if destinations.get(file.path) != file.shard
        ]
        return unchanged + (self._rewrite(affected, routes, folder) if affected else [])

    def reshard(
        self, capacities: Sequence[int], folder: str, cost: Cost = moved_bytes
    ) -> "Shards":
        """Redistribute documents into shards of the given `capacities` at minimum total `cost`.

        `cost` returns the non-negative cost per byte from an old shard to each new one. Rewritten
        files go to the new `folder`, and the manifest is written last. Existing files are never
        modified, and those with no reassigned rows remain part of their shard. Blocks are
        indivisible, so a shard can deviate from its capacity by less than one block per transfer.
        Rows are moved unchanged, including nulls and duplicates.
        """
        quotas = _compute_shard_quotas(self.files, capacities, cost)
        self.empty.write.parquet(f"{folder}/columns")
        files = self._transfer(quotas, f"{folder}/files") if quotas else []
        resharded = Shards(self.empty, files)
        resharded._manifest().write.parquet(f"{folder}/manifest")
        return resharded
