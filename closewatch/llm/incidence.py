"""Build a sparse text-by-shingle incidence matrix, pruned to entries that can produce a match.

Each row is a distinct set of word shingles, so duplicate texts share a row. Rows and columns are
identified by 64-bit and 57-bit hashes respectively. Entries are packed into arrays and shuffled
twice. The first shuffle groups by column and drops columns that occur in only one row, since they
cannot contribute to an overlap. The second groups by row and drops rows with too few remaining
entries to reach the similarity threshold with any other row.

A column id is its hash prefixed with a 6-bit frequency level, so ids sort from rare to common.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.llm.batches import Columns, map_partitions, map_rows
from closewatch.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    find_runs,
)
from closewatch.llm.words import NgramHasher, Words, mix64

_SLICE_BYTES = 4 << 20
_HASH_BITS = 57
_HOT_LEVEL = 32
_MAX_HOT_COLUMNS = 1 << 17
_UNREPORTED_REPEATS = 3
_PACKED_SCHEMA = (
    "block long, rows array<long>, lengths array<long>, columns array<long>"
)


@dataclass(frozen=True)
class ShingleSets:
    """The flattened shingle sets of a batch of texts, with each set's size and hash."""

    shingles: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = Words.of(texts)
        text_idx, starts, lengths = words.windows(width)
        hashes = mix64(NgramHasher(words).at(starts, lengths))
        for start, end in pairwise(
            np.searchsorted(text_idx, np.arange(len(texts) + 1))
        ):
            hashes[start:end].sort()
        is_first = run_start_mask(text_idx, hashes)
        hashes = hashes[is_first]
        sizes = np.bincount(text_idx[is_first], minlength=len(texts))
        rows = np.diff(
            np.cumulative_sum(hashes, include_initial=True)[lengths_to_offsets(sizes)]
        )
        return cls(
            (hashes >> 64 - _HASH_BITS).view(np.int64), sizes, rows.view(np.int64)
        )

    def without_copies(self) -> "ShingleSets":
        is_first = np.zeros(len(self.rows), bool)
        is_first[np.unique(self.rows, return_index=True)[1]] = True
        shingles = self.shingles[np.repeat(is_first, self.sizes)]
        return ShingleSets(shingles, self.sizes[is_first], self.rows[is_first])


def compute_shingle_stats(docs: DataFrame, width: int, keep: list[str]) -> DataFrame:
    """Compute each text's shingle set hash (`row`) and size (`n_shingles`).

    The first text in each batch also holds the batch's `recurring` shingles. A shingle is listed
    once per distinct set that contains it, excluding the first `_UNREPORTED_REPEATS` sets.
    """

    def compute_batch_stats(texts: pa.Array) -> Columns:
        sets = ShingleSets.of(texts, width)
        shingles = np.sort(sets.without_copies().shingles)
        recurring = shingles[_UNREPORTED_REPEATS:][
            shingles[_UNREPORTED_REPEATS:] == shingles[:-_UNREPORTED_REPEATS]
        ]
        lengths = len(recurring) * (np.arange(len(texts)) == 0)
        return [sets.rows, sets.sizes, to_list_array(recurring, lengths)]

    result_schema = "row long, n_shingles long, recurring array<long>"
    return map_rows(docs, keep, result_schema, compute_batch_stats, limit=_SLICE_BYTES)


def _frequency_level_bits(counts: np.ndarray, base_level: int = 0) -> np.ndarray:
    return (
        base_level + np.log2(counts).astype(np.int64).clip(max=_HOT_LEVEL - 1)
    ) << _HASH_BITS


def _find_hot_columns(
    stats_df: DataFrame, n_recurrences: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and corresponding ids of columns frequent enough to skew a block.

    A hot column must exceed a fixed fraction of all recurrences, which bounds the result size.
    """
    counts_df = (
        stats_df.select(F.explode("recurring").alias("hash")).groupBy("hash").count()
    )
    hot_columns = (
        counts_df.filter(F.col("count") > n_recurrences // _MAX_HOT_COLUMNS)
        .toArrow()
        .sort_by("hash")
    )
    hashes = hot_columns["hash"].to_numpy()
    return hashes, hashes | _frequency_level_bits(
        hot_columns["count"].to_numpy(), _HOT_LEVEL
    )


def _pack_entries(
    blocks: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> pa.Table:
    """Pack entries into one record per block. Input must be grouped by row to store each id once."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    blocks, rows = blocks[order], rows[order]
    row_starts, row_lengths = find_runs(blocks, rows)
    block_starts, block_lengths = find_runs(blocks)
    rows_per_block = find_runs(blocks[row_starts])[1]
    return pa.table(
        {
            "block": blocks[block_starts],
            "rows": to_list_array(rows[row_starts], rows_per_block),
            "lengths": to_list_array(row_lengths, rows_per_block),
            "columns": to_list_array(columns[order], block_lengths),
        }
    )


def _unpack_entries(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    def flatten_column(name: str) -> np.ndarray:
        return packed[name].combine_chunks().flatten().to_numpy()

    return np.repeat(flatten_column("rows"), flatten_column("lengths")), flatten_column(
        "columns"
    )


def _shared_entries(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entries whose column is hot or occurs in multiple rows, sorted by row."""

    def get_column_stats(sorted_columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = find_runs(sorted_columns)[1]
        return np.repeat(counts, counts), sorted_columns >> _HASH_BITS > 0

    order = np.argsort(columns)
    counts, is_hot = get_column_stats(columns[order])
    order = order[is_hot | (counts > 1)]
    order = order[np.lexsort((rows[order], columns[order]))]
    order = order[run_start_mask(columns[order], rows[order])]

    rows, columns = rows[order], columns[order]
    counts, is_hot = get_column_stats(columns)
    columns = np.where(is_hot, columns, columns | _frequency_level_bits(counts))
    order = np.flatnonzero(is_hot | (counts > 1))
    order = order[np.argsort(rows[order])]
    return rows[order], columns[order]


def _filter_candidate_rows(
    packed: pa.Table, sets: pa.Table, min_percent: int
) -> pa.Table:
    """Keep `sets` sharing at least `min_percent` of their shingles; add those as sorted `columns`."""
    rows, columns = _unpack_entries(packed)
    order = np.argsort(rows, kind="stable")
    starts, n_shared = find_runs(rows[order])
    sets = sets.drop_columns("block").sort_by("row")
    sets = sets.take(np.searchsorted(sets["row"].to_numpy(), rows[order[starts]]))
    is_candidate = 100 * n_shared >= min_percent * sets["n_shingles"].to_numpy()
    columns = columns[
        order[concat_ranges(starts[is_candidate], n_shared[is_candidate])]
    ]
    for start, end in pairwise(lengths_to_offsets(n_shared[is_candidate])):
        columns[start:end].sort()
    return sets.filter(is_candidate).append_column(
        "columns", to_list_array(columns, n_shared[is_candidate])
    )


def build_incidence_matrix(
    docs: DataFrame,
    stats_df: DataFrame,
    sets_df: DataFrame,
    width: int,
    min_percent: int,
    block_size: int,
) -> DataFrame:
    """Return the candidates in `sets_df` (`row`, `n_shingles`, `copies`) with their shared `columns`.

    `leading` supports prefix filtering: any two matching rows share a column in both prefixes. It
    omits the k - 1 most frequent columns, where k is the minimum overlap for a match. `anchor` is
    the first prefix column at the prefix's highest frequency level, and is usually the same for
    near-duplicates. Rows with the same `pattern` differ only in shingles unique to each row. Each
    block holds about `block_size` entries regardless of corpus size.
    """
    n_entries, n_recurrences = stats_df.agg(
        F.sum("n_shingles"), F.sum(F.size("recurring"))
    ).first()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(math.ceil((n_entries or 0) / block_size), n_partitions)
    hot_hashes, hot_ids = _find_hot_columns(stats_df, n_recurrences or 0)

    def partition_by_column(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hot_prefilter = np.zeros(1 << 22, bool)
        hot_prefilter[hot_hashes % len(hot_prefilter)] = True
        for batch in batches:
            unique_sets = ShingleSets.of(batch.column(0), width).without_copies()
            rows = np.repeat(unique_sets.rows, unique_sets.sizes)
            columns = unique_sets.shingles
            blocks = columns % n_blocks
            # Hot columns are already known to be shared, so partition them by row to avoid skew.
            entry_idx = np.flatnonzero(hot_prefilter[columns & len(hot_prefilter) - 1])
            hot_idx = np.searchsorted(hot_hashes, columns[entry_idx]).clip(
                max=len(hot_hashes) - 1
            )
            is_hot = hot_hashes[hot_idx] == columns[entry_idx]
            columns[entry_idx[is_hot]], blocks[entry_idx[is_hot]] = (
                hot_ids[hot_idx[is_hot]],
                rows[entry_idx[is_hot]] % n_blocks,
            )
            yield _pack_entries(blocks, rows, columns).columns

    def partition_by_row(block: pa.Table) -> pa.Table:
        rows, columns = _shared_entries(*_unpack_entries(block))
        return _pack_entries(rows % n_blocks, rows, columns)

    sizes_df = sets_df.select(
        F.pmod("row", n_blocks).alias("block"), "row", "n_shingles", "copies"
    )
    matrix_df = (
        map_partitions(
            docs.select("text"), _PACKED_SCHEMA, partition_by_column, _SLICE_BYTES
        )
        .repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(partition_by_row, _PACKED_SCHEMA)
        .groupBy("block")
        .cogroup(sizes_df.groupBy("block"))
        .applyInArrow(
            lambda packed, sets: _filter_candidate_rows(packed, sets, min_percent),
            "row long, n_shingles long, copies long, columns array<long>",
        )
    )
    min_overlap_expr = f"({min_percent} * n_shingles + 99) DIV 100"
    level_start_expr = (
        f"shiftleft(shiftright(element_at(leading, -1), {_HASH_BITS}), {_HASH_BITS})"
    )
    prefix_expr = (
        f"slice(columns, 1, int(size(columns) - {min_overlap_expr} + 1)) AS leading"
    )
    return matrix_df.selectExpr("*", prefix_expr).selectExpr(
        "*",
        f"filter(leading, id -> id >= {level_start_expr})[0] AS anchor",
        "size(columns) AS n_shared",
        "xxhash64(n_shingles, columns) AS pattern",
    )
