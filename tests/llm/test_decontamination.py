"""Test benchmark contamination detection against brute-force n-gram matching."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closewatch.llm.decontamination import (
    NgramIndex,
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from closewatch.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    get_shingles,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items: list[tuple]):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    rows = [dict(zip(schema.names, item)) for item in items]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngrams = get_shingles(words_of(item_text, WORD_PATTERN), 13)
        for width in set(map(len, ngrams)):
            for start in range(len(words)):
                if tuple(words[start : start + width]) in ngrams:
                    matched_positions.update(range(start, start + width))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        0 < len(words) <= 20 * len(matched_positions),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 150])
def test_matches_brute_force_in_single_and_multiple_passes(spark, max_broadcast_bytes):
    rng = Random(1)
    item_words = generate_text(rng, 20).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[3:16])),
        (2, "Two, three!"),
        (2, "ÉCOLE"),
    ]
    items += [(3, None), (4, "?!"), (None, "nul"), (5, "la la"), (5, "la la")]
    texts = [
        *EDGE_CASE_TEXTS,
        "; ".join(item_words).upper(),
        " ".join(item_words[:12]),
        " ".join(item_words[12:]),
        f"{generate_text(rng, 20_000)} {' '.join(item_words[7:])}",
        "la la la two",
        f"three {generate_text(rng, 37)} two three",
        f"{generate_text(rng, 39)} two three",
    ]
    result = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    rows = [row[1:] for row in sorted(result.drop("spans").collect())]
    assert rows == [brute_force_contamination(text, items) for text in texts]


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.ones(len(words), np.uint64))
    index = NgramIndex(pa.array([1, 2, 3]), pa.array(["a b", "c d", "a b"]), 13)
    words = Words.of(pa.array(["a d c d", "a b"]))
    positions, ngram_ids = index.occurrences(words)
    assert index.items_by_text(words.text_of(positions), ngram_ids, 2).to_pylist() == [
        [2],
        [1, 3],
    ]


def test_removes_contaminated_documents_or_spans(spark):
    texts = ["é😀 Red, fox! stays é red fox", "red fox", "clean", "clean", None]
    docs = documents(spark, texts, [0, 1, 2, 2, 3])
    items = benchmark(spark, [(1, "red fox")])

    assert column(remove_contaminated_spans(docs, items), "text") == [
        "é😀 ! stays é ",
        "",
        *texts[2:],
    ]
    assert (
        sorted(remove_contaminated_documents(docs, items).collect())
        == sorted(docs.collect())[2:]
    )
    assert remove_contaminated_documents(docs, benchmark(spark, [])).count() == len(
        texts
    )
