"""Detect and remove benchmark contamination in training text.

The benchmark's normalised word n-grams are indexed by hash and broadcast. Each task probes the
index with its documents' n-grams and verifies every match word by word, so hash collisions cannot
cause false positives. The corpus is not shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.llm.batches import Columns, map_rows
from closewatch.llm.frames import (
    DOC_ID,
    PassthroughColumns,
    pack_row,
    replace_spans,
    materialize_to_parquet,
    unpack_row,
)
from closewatch.llm.ragged import (
    to_list_array,
    run_start_mask,
    distinct_pairs,
    parent_indices,
    concat_ranges,
    find_runs,
)
from closewatch.llm.words import NOT_SPACE_OR_PUNCTUATION, NgramHasher, Words
from closewatch.operators.ordering import running_total

_SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")


def _ngrams_equal(
    left: Words,
    left_starts: np.ndarray,
    right: Words,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of n-grams at `left_starts` and `right_starts` has the same words."""
    words_equal = pc.equal(
        left.strings(concat_ranges(left_starts, lengths)),
        right.strings(concat_ranges(right_starts, lengths)),
    )
    mismatches = parent_indices(lengths)[~words_equal.to_numpy(zero_copy_only=False)]
    return np.bincount(mismatches, minlength=len(lengths)) == 0


class NgramIndex:
    """An inverted index from distinct n-grams, sorted by hash, to their benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, width: int) -> None:
        self.item_ids = item_ids
        self.words = Words.of(texts, NOT_SPACE_OR_PUNCTUATION)
        item_idx, starts, lengths = self.words.windows(width)
        hashes = NgramHasher(self.words).at(starts, lengths)
        order = np.argsort(hashes)
        hashes = hashes[order]
        self.items, starts, lengths = (
            x[order].astype(np.int32) for x in (item_idx, starts, lengths)
        )

        is_first = run_start_mask(hashes, lengths)
        repeat_idx = np.flatnonzero(~is_first)
        is_first[repeat_idx] = ~_ngrams_equal(
            self.words,
            starts[repeat_idx],
            self.words,
            starts[repeat_idx - 1],
            lengths[repeat_idx],
        )
        self.hashes = hashes[is_first]
        self.firsts = starts[is_first]
        self.lengths = lengths[is_first]
        self.item_bounds = np.append(np.flatnonzero(is_first), len(is_first))
        self.widths = np.unique(lengths).tolist()

        # Prefilter on the leading hash bits to reject most probes before the binary search.
        prefix_bits = max(16, len(hashes).bit_length() + 4)
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(1 << prefix_bits, bool)
        self.occupied[hashes >> self.shift] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and n-gram index of every verified match in `words`."""
        hasher = NgramHasher(words)
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for width in self.widths:
            hashes = hasher.sliding(width)
            starts = np.flatnonzero(
                self.occupied[(hashes >> self.shift).view(np.int64)]
            )
            lower_bounds = np.searchsorted(self.hashes, hashes[starts])
            match_counts = (
                np.searchsorted(self.hashes, hashes[starts], "right") - lower_bounds
            )
            starts = np.repeat(starts, match_counts)
            ngram_idx = concat_ranges(lower_bounds, match_counts)
            within_text = starts + width <= words.bounds[words.text_of(starts) + 1]
            is_valid = within_text & (self.lengths[ngram_idx] == width)
            candidates.append((starts[is_valid], ngram_idx[is_valid]))
        starts, ngram_idx = map(np.concatenate, zip(*candidates))
        is_match = _ngrams_equal(
            words, starts, self.words, self.firsts[ngram_idx], self.lengths[ngram_idx]
        )
        return starts[is_match], ngram_idx[is_match]

    def items_by_text(
        self, text_idx: np.ndarray, ngram_idx: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_idx, ngram_idx = distinct_pairs(text_idx, ngram_idx)
        starts = self.item_bounds[ngram_idx]
        ends = self.item_bounds[ngram_idx + 1]
        text_idx, item_idx = distinct_pairs(
            np.repeat(text_idx, ends - starts),
            self.items[concat_ranges(starts, ends - starts)],
        )
        return to_list_array(
            self.item_ids.take(item_idx), np.bincount(text_idx, minlength=n_texts)
        )


def _hit_spans(words: Words, hit_idx: np.ndarray) -> pa.Array:
    """Merge the sorted word indices in `hit_idx` into contiguous spans for each text."""
    text_idx = words.text_of(hit_idx)
    run_starts, lengths = find_runs(hit_idx - np.arange(len(hit_idx)), text_idx)
    first_word_idx = hit_idx[run_starts]
    text_idx = text_idx[run_starts]
    continuation_bytes = np.flatnonzero(words.octets >> 6 == 0b10)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_starts = to_code_point_offsets(words.offsets[text_idx])
    fields = {
        "start": to_code_point_offsets(words.starts[first_word_idx]) - text_starts,
        "end": to_code_point_offsets(words.ends[first_word_idx + lengths - 1])
        - text_starts,
        "first_word": first_word_idx - words.bounds[text_idx],
        "n_words": lengths,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(spans, np.bincount(text_idx, minlength=len(words.counts)))


def _scan(
    annotated_df: DataFrame, items: DataFrame, width: int, keep: list[str]
) -> DataFrame:
    """Merge matches against `items` into the existing `spans` and `item_ids` of `annotated_df`."""
    table = items.toArrow()
    ngram_index = NgramIndex(
        table["item_id"].combine_chunks(), table["text"].combine_chunks(), width
    )
    index_bc = annotated_df.sparkSession.sparkContext.broadcast(ngram_index)

    def scan_batch(texts: pa.Array, previous_spans: pa.ListArray) -> Columns:
        index = index_bc.value
        words = Words.of(texts, NOT_SPACE_OR_PUNCTUATION)
        match_starts, matched_ngrams = index.occurrences(words)
        is_hit = np.zeros(len(words), bool)
        is_hit[concat_ranges(match_starts, index.lengths[matched_ngrams])] = True
        *_, span_starts, lengths = (
            field.to_numpy() for field in previous_spans.flatten().flatten()
        )
        text_starts = np.repeat(
            words.bounds[:-1], previous_spans.value_lengths().to_numpy()
        )
        is_hit[concat_ranges(text_starts + span_starts, lengths)] = True
        hit_idx = np.flatnonzero(is_hit)
        return [
            words.counts,
            np.diff(np.searchsorted(hit_idx, words.bounds)),
            _hit_spans(words, hit_idx),
            index.items_by_text(
                words.text_of(match_starts), matched_ngrams, len(texts)
            ),
        ]

    item_ids_type = annotated_df.schema["item_ids"].dataType.simpleString()
    result_schema = (
        f"n_words long, n_hit long, spans {_SPANS_TYPE}, found {item_ids_type}"
    )
    scanned_df = map_rows(
        annotated_df, [*keep, "item_ids"], result_schema, scan_batch, ["text", "spans"]
    )
    item_ids = F.sort_array(F.array_compact(F.array_union("item_ids", "found")))
    return scanned_df.withColumn("item_ids", item_ids).drop("found")


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Yield the benchmark in chunks that exceed `max_bytes` by at most one item."""
    items = benchmark.select("item_id", "text").filter("text <> ''")
    size_expr = "octet_length(text) + 8"
    total_bytes = items.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if total_bytes <= max_bytes:
        yield items
        return
    cumulative_df = running_total(
        items.distinct(), [], ["text", "item_id"], size_expr, "reached"
    )
    for start in range(0, total_bytes, max_bytes):
        yield cumulative_df.filter(
            F.col("reached").between(start + 1, start + max_bytes)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 32 << 20,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is `width` consecutive words of an item, or the whole item if it is shorter. The output has
    `n_words`, `n_hit`, the sorted matching `item_ids`, the `spans` of matched words (in code points
    and in words), and `contaminated`, which is true when at least one word and at least
    `min_percent` percent of the words match.

    A text with no words is never contaminated, and an empty benchmark flags nothing. Items with no
    words match nothing, items with a null id match but are omitted from `item_ids`, and duplicate
    ids are listed once. The benchmark's size is checked before broadcasting. If its text exceeds
    `max_broadcast_bytes` (the index is about 10x larger), it is processed in chunks, with the same
    result.
    """
    passthrough = PassthroughColumns(keep, _RESULT_COLUMNS)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    annotated_df = docs.select(
        "text",
        *passthrough.columns(),
        F.array().cast(_SPANS_TYPE).alias("spans"),
        F.array().cast(f"array<{id_type}>").alias("item_ids"),
    )
    *chunks, last_chunk = _split_benchmark(benchmark, max_broadcast_bytes)
    for chunk in chunks:
        annotated_df = materialize_to_parquet(
            _scan(annotated_df, chunk, width, ["text", *passthrough.aliases]),
            "contamination",
        )
    annotated_df = _scan(annotated_df, last_chunk, width, passthrough.aliases)
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return passthrough.finish(annotated_df.withColumn("contaminated", is_contaminated))


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, leaving other rows unchanged."""
    annotated_df = find_contamination(
        pack_row(docs), benchmark, keep=["text", "row"], **options
    )
    return unpack_row(annotated_df.filter("NOT contaminated"), F.col("text"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove every matched span from `text`, regardless of `min_percent`, keeping all rows."""
    annotated_df = find_contamination(
        pack_row(docs), benchmark, keep=["text", "row"], **options
    )
    return unpack_row(annotated_df, replace_spans(F.col("text"), F.col("spans"), ""))
