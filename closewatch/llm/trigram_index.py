"""An inverted index from byte trigrams to documents, built and searched with DataFrame functions.

Each posting list is split into bitmaps of 64 consecutive ids, one per row. This keeps common
trigrams from becoming hot keys, and turns intersection and union into bitwise operations.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewatch.llm.trigram_queries import AllOf, Query, trigrams_in


def block_and_bit(doc_id: Column, text: Column) -> tuple[Column, Column]:
    """Return a document's bitmap block and bit mask, using a hash of its text if the id is null.

    Colliding documents become candidates together; verification removes the false positives.
    """
    doc_key = F.coalesce(doc_id.cast("long"), F.xxhash64(text))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_key.bitwiseAND(63).cast("int")
    )
    return F.shiftright(doc_key, 6), bit


def build_index(docs: DataFrame, allowlist: Collection[str] | None = None) -> DataFrame:
    """Build the postings (`trigram`, `block`, `bitmap`) for the lower-cased texts.

    A full index can be stored and reused for any later rule. For a single scan, pass the trigrams
    its rules need as `allowlist` to get a much smaller index.
    """
    block, bit = block_and_bit(F.col("doc_id"), F.col("text"))
    trigrams = (
        docs.filter("octet_length(text) >= 3")
        .select(
            block.alias("block"),
            bit.alias("bit"),
            F.expr("binary(lower(text)) AS bytes"),
        )
        .selectExpr("*", "explode(sequence(1, length(bytes) - 2)) AS position")
        .selectExpr("substring(bytes, position, 3) AS trigram", "block", "bit")
    )
    if allowlist is not None:
        trigrams = trigrams.filter(
            F.col("trigram").cast("string").isin(sorted(allowlist))
        )
    return trigrams.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bitmap"))


def _evaluate_query(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at(postings, F.lit(query)), F.lit(0))
    bitmaps = [_evaluate_query(part, postings) for part in query.parts]
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return candidate document `bitmaps`, one per query, for each `block` with a candidate."""
    trigrams = sorted(
        trigram.encode() for query in queries for trigram in trigrams_in(query)
    )
    postings = F.expr(
        "map_from_entries(collect_list(struct(string(trigram), bitmap))) AS postings"
    )
    bitmaps = F.array(*(_evaluate_query(query, F.col("postings")) for query in queries))
    return (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings)
        .select("block", bitmaps.cast("array<long>").alias("bitmaps"))
        .filter("exists(bitmaps, bitmap -> bitmap <> 0)")
    )
