"""An exact Jaccard self-join of texts on word shingles, as a blocked sparse matrix product.

Given the text-by-shingle incidence matrix A (see `incidence`), A times its transpose holds all
intersection sizes. The rows of A are partitioned into blocks of bounded size, with near-duplicates
mostly co-located. A symbolic pass applies size bounds to find the candidate blocks for each row.
Each candidate tile (pair of blocks) is then multiplied by one task, which accumulates overlaps
panel by panel and keeps the pairs that meet the threshold. Every pair belongs to exactly one tile.

Exact duplicates collapse to one row, as do any number of instances of the same template. Any other
large family (cluster of near-duplicates) spans many tiles. Listing or counting its links requires
all of them, which is quadratic in its size. Finding its members is cheaper: tiles between rows
already known to be connected are skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from closewatch.llm import incidence
from closewatch.llm.frames import (
    DOC_ID,
    PassthroughColumns,
    broadcast_keys_if_small,
    materialize_to_parquet,
)
from closewatch.llm.ragged import parent_indices, find_runs
from closewatch.operators.components import connected_components
from closewatch.operators.joins import lookup, salted_join

_PANEL_CELLS = 1 << 22
_RESULT_COLUMNS = ("n_shingles", "component_id", "n_links", "is_first")
_COMPONENT_RESULT_COLUMNS = ("n_shingles", "component_id", "is_linked", "is_first")
_NO_FAMILY = 0


@dataclass(frozen=True)
class JaccardSettings:
    """Texts are linked if their `width`-word shingle sets have Jaccard similarity >= `percent`%.

    The other settings only affect performance. Three bound the work per task, and `crowded_blocks`
    is the family size, in blocks, at which pruning tiles pays off when computing components.
    """

    width: int = 5
    percent: int = 80
    shuffle_block_entries: int = 2_000_000
    block_entries: int = 500_000
    block_rows: int = 768
    crowded_blocks: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


def _count_blocks(rows: DataFrame, key: str, settings: JaccardSettings) -> DataFrame:
    """Count the blocks needed for the rows of each `key`, as the `pieces` column."""
    block_fraction = F.greatest(
        F.col("n_shingles") / settings.block_entries, F.lit(1 / settings.block_rows)
    )
    # Decimal sums are order-independent, so the result is deterministic across task retries.
    return rows.groupBy(key).agg(
        F.ceil(F.sum(block_fraction.cast("decimal(18,9)"))).alias("pieces")
    )


def _assign_blocks(rows: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Hash-partition the rows of each `anchor` into blocks of bounded size."""
    return lookup(rows, _count_blocks(rows, "anchor", settings), "anchor").selectExpr(
        "row",
        "n_shingles",
        "copies",
        "family",
        "xxhash64(anchor, pmod(row, pieces)) AS block",
    )


def _group_by_tile(matrix: DataFrame, assignments: DataFrame) -> GroupedData:
    """Group `matrix` rows by tile, replicating each per (`block`, `other`) in `assignments`."""
    return (
        assignments.join(matrix.select("row", "n_shingles", "columns"), "row")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("low", "high")
    )


def _build_candidate_tiles(
    matrix: DataFrame,
    blocked_rows: DataFrame,
    percent: int,
    within_families: bool = True,
) -> GroupedData:
    """Group the `blocked_rows` of `matrix` by each pair of blocks in which they may match."""
    prefixes = blocked_rows.join(matrix.select("row", "leading"), "row")
    prefixes = prefixes.withColumn("id", F.explode("leading"))
    inverted_index = prefixes.groupBy("id", F.col("block").alias("other")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.count("*").alias("members"),
        F.max("family").alias("other_family"),
    )
    if within_families:
        matches = lookup(prefixes, inverted_index, "id")
    else:
        # Including the family in the join key avoids scanning the blocks of a row's own family.
        probe_keys = inverted_index.selectExpr(
            "id", "other_family AS family"
        ).distinct()
        is_cross_family = f"family = {_NO_FAMILY} OR family <> other_family"
        matches = lookup(
            prefixes,
            lookup(inverted_index, probe_keys, "id").filter(is_cross_family),
            ["id", "family"],
        )
    candidates = matches.filter(
        f"(block <> other OR members > 1) AND 100 * largest >= {percent} * n_shingles"
        f" AND 100 * n_shingles >= {percent} * smallest"
    )
    return _group_by_tile(
        matrix, candidates.select("row", "copies", "block", "other").distinct()
    )


def _count_overlaps(
    columns: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count overlaps between `left` and `right` rows by summing products of dense column panels."""
    ids = columns.flatten().to_numpy()
    order = np.argsort(ids)
    doc_freqs = find_runs(ids[order])[1]
    row = parent_indices(columns.value_lengths().to_numpy())[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    column = parent_indices(doc_freqs[doc_freqs > 1])

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = np.count_nonzero(doc_freqs > 1)
    width = max(1, _PANEL_CELLS // len(columns))
    for start in range(0, n_columns, width):
        entries = slice(*np.searchsorted(column, [start, start + width]))
        panel = np.zeros((len(columns), min(width, n_columns - start)), np.float32)
        panel[row[entries], column[entries] - start] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps


def _find_similar_pairs(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each similar pair in a tile once, as two row indices and their overlap."""
    block = tile["block"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    overlaps = _count_overlaps(tile["columns"].combine_chunks(), left, right)
    is_similar = 100 * overlaps >= percent * (
        sizes[left, None] + sizes[right] - overlaps
    )
    i, j = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    return left[i], right[j], overlaps[i, j]


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Reduce a tile's links to each linked row's local `root` and count of linked documents."""
    left, right, _ = _find_similar_pairs(tile, percent)
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    roots = np.arange(len(tile))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    rows = tile["row"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(sources, copies[targets], len(tile)).astype(np.int64)
    return pa.table({"row": rows, "root": rows[roots], "links": link_counts}).filter(
        link_counts > 0
    )


class JaccardJoin:
    """A Jaccard similarity self-join of `docs` (`doc_id`, `text`).

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle width becomes a single shingle; a text without words has none and matches nothing.
    Duplicate rows count as separate documents and are linked to each other. Null ids sort last.
    """

    def __init__(
        self,
        docs: DataFrame,
        settings: JaccardSettings = JaccardSettings(),
        keep: Sequence[str] = DOC_ID,
    ) -> None:
        self._settings = settings
        self._carried = PassthroughColumns(
            keep, _RESULT_COLUMNS + _COMPONENT_RESULT_COLUMNS
        )
        sort_key = F.expr(
            "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text) AS place"
        )
        texts = docs.select("text", sort_key, *self._carried.columns())
        shingle_stats = incidence.compute_shingle_stats(
            texts, settings.width, ["place", *self._carried.aliases]
        )
        self._described = materialize_to_parquet(shingle_stats, "shingle-sets")
        distinct_sets = (
            self._described.filter("n_shingles > 0")
            .groupBy("row")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.count("*").alias("copies"),
                F.min("place").alias("first"),
            )
        )
        self._sets = materialize_to_parquet(distinct_sets, "distinct-sets")
        matrix = incidence.build_incidence_matrix(
            docs,
            self._described,
            self._sets,
            settings.width,
            settings.percent,
            settings.shuffle_block_entries,
        )
        self._matrix = materialize_to_parquet(matrix, "incidence").withColumn(
            "family", F.lit(_NO_FAMILY)
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets: `left_id`, `right_id`, `n_shared`, `n_union`.

        Each shingle set is represented by the smallest id among the documents that share it.
        """
        percent = self._settings.percent

        def list_links(tile: pa.Table) -> pa.Table:
            left, right, overlaps = _find_similar_pairs(tile, percent)
            rows = tile["row"].to_numpy()
            sizes = tile["n_shingles"].to_numpy()
            columns = [
                rows[left],
                rows[right],
                overlaps,
                sizes[left] + sizes[right] - overlaps,
            ]
            return pa.table(columns, ["a", "b", "n_shared", "n_union"])

        tiles = _build_candidate_tiles(
            self._matrix, _assign_blocks(self._matrix, self._settings), percent
        )
        links = tiles.applyInArrow(
            list_links, "a long, b long, n_shared long, n_union long"
        )
        for side in "ab":
            links = links.join(
                self._sets.selectExpr(f"row AS {side}", f"first AS {side}_first"), side
            )
        return links.selectExpr(
            "least(a_first, b_first).doc_id AS left_id",
            "greatest(a_first, b_first).doc_id AS right_id",
            "n_shared",
            "n_union",
        )

    @cached_property
    def _patterns(self) -> DataFrame:
        """One representative row per pattern; only these rows are multiplied."""
        patterns = self._matrix.groupBy(
            "pattern", "anchor", "n_shingles", "family"
        ).agg(F.min("row").alias("row"), F.sum("copies").alias("copies"))
        return materialize_to_parquet(patterns, "patterns")

    def _multiply(self, tiles: GroupedData) -> DataFrame:
        percent = self._settings.percent
        schema = "row long, root long, links long"
        return materialize_to_parquet(
            tiles.applyInArrow(
                lambda tile: _build_spanning_forest(tile, percent), schema
            ),
            "link-forest",
        )

    def _whole_forest(self, rows: DataFrame) -> DataFrame:
        """Apply `_build_spanning_forest` to every candidate tile of `rows`."""
        blocked_rows = _assign_blocks(rows, self._settings)
        return self._multiply(
            _build_candidate_tiles(self._matrix, blocked_rows, self._settings.percent)
        )

    def _spanning_forest(self, rows: DataFrame) -> DataFrame:
        """Compute the same connectivity as `_whole_forest` without necessarily counting all links.

        Each block is first multiplied with itself. The highest-degree rows of the resulting trees,
        at most half of all rows, are then joined recursively. A component larger than one block is
        a family. Only tiles within a family are skipped, as their links cannot merge components.
        """
        settings = self._settings
        is_oversized = F.col("pieces") >= settings.crowded_blocks
        if _count_blocks(rows, "anchor", settings).filter(is_oversized).isEmpty():
            return self._whole_forest(rows)

        diagonal = _assign_blocks(rows, settings).selectExpr(
            "row", "copies", "block", "block AS other"
        )
        trees = self._multiply(_group_by_tile(self._matrix, diagonal))
        hubs = trees.groupBy("root").agg(F.expr("max(struct(links, row)).row AS row"))
        known_edges = trees.union(
            self._spanning_forest(
                materialize_to_parquet(rows.join(hubs, "row", "semi"), "hubs")
            )
        )

        components = connected_components(known_edges.select("row", "root")).toDF(
            "row", "family"
        )
        members = rows.select("row", "n_shingles").join(components, "row")
        large_components = _count_blocks(members, "family", settings).filter(
            "pieces > 1"
        )
        regrouped = rows.drop("family").join(
            lookup(components, large_components, "family"), "row", "left"
        )
        regrouped = regrouped.selectExpr(
            "row",
            "n_shingles",
            "copies",
            "coalesce(family, anchor) AS anchor",
            f"coalesce(family, {_NO_FAMILY}) AS family",
        )
        blocked_rows = _assign_blocks(
            materialize_to_parquet(regrouped, "families"), settings
        )
        cross_family_tiles = _build_candidate_tiles(
            self._matrix, blocked_rows, settings.percent, within_families=False
        )
        return known_edges.union(self._multiply(cross_family_tiles))

    def _linked_sets(self, forest: DataFrame) -> DataFrame:
        """Return each `row` linked to other sets, with its `component` and linked document count.

        All rows of a pattern inherit the links of its representative in `forest`, and are linked to
        each other if their shared shingles meet the similarity threshold.
        """
        percent = self._settings.percent
        patterns = self._patterns
        linked_patterns = (
            patterns.join(
                forest.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
            )
            .join(
                connected_components(forest.select("row", "root")),
                F.expr("row = node"),
                "left",
            )
            .selectExpr(
                "pattern",
                "copies AS total",
                "links",
                "nvl(component, row) AS component",
            )
        )
        meets_threshold = f"100 * n_shared >= {percent} * (2 * n_shingles - n_shared)"
        link_count_expr = (
            f"zeroifnull(links) + if({meets_threshold}, total - copies, 0) AS links"
        )
        members = lookup(self._matrix, linked_patterns, "pattern")
        return members.selectExpr("row", "component", link_count_expr).filter(
            "links > 0"
        )

    def _documents(self, forest: DataFrame) -> DataFrame:
        linked_sets = (
            self._sets.join(self._linked_sets(forest), "row", "left")
            .filter("copies > 1 OR links > 0")
            .selectExpr(
                "row",
                "first",
                "coalesce(component, row) AS component",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        linked_sets = materialize_to_parquet(linked_sets, "linked-sets")
        representatives = linked_sets.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        with_representatives = lookup(linked_sets, representatives, "component").select(
            "row", "n_links", "leader"
        )
        return salted_join(
            self._described, with_representatives, ["row"], "left"
        ).selectExpr(
            *self._carried.aliases,
            "n_shingles",
            "coalesce(leader, place).doc_id AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "leader IS NOT NULL AS is_linked",
            "coalesce(leader, place) <=> place AS is_first",
        )

    def groups(self) -> DataFrame:
        """Return one row per document with its group, without materializing the group's pairs.

        `component_id` is the smallest id in the connected component, `n_links` counts the directly
        linked documents, and `is_first` marks the representative id and text of each group.
        """
        return self._carried.finish(
            self._documents(self._whole_forest(self._patterns)), _RESULT_COLUMNS
        )

    def components(self) -> DataFrame:
        """Like `groups`, but with `is_linked` instead of `n_links`.

        Not counting links allows most tiles of a large family to be skipped.
        """
        documents = self._documents(self._spanning_forest(self._patterns))
        return self._carried.finish(documents, _COMPONENT_RESULT_COLUMNS)


def remove_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id from each near-duplicate group."""
    hashed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    groups = JaccardJoin(
        hashed_docs, settings, keep=["doc_id", "text_hash"]
    ).components()
    key_counts = (
        groups.filter("is_linked").groupBy("doc_id", "text_hash", "is_first").count()
    )
    duplicate_keys = materialize_to_parquet(
        key_counts.filter("NOT is_first OR count > 1"), "near-duplicates"
    )

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        condition = docs.doc_id.eqNullSafe(keys.doc_id) & (
            F.xxhash64(docs.text) == keys.text_hash
        )
        return docs.join(broadcast_keys_if_small(keys), condition, how)

    unique_docs = join_on_keys(duplicate_keys, "left_anti")
    repeated_representatives = duplicate_keys.filter("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_keys(repeated_representatives, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
