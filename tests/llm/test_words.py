"""Test the vectorised word functions against a regex-based reference."""

from itertools import chain

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closewatch.llm.batches import slice_batches
from closewatch.llm.words import NgramHasher, Words
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAé \n\0", max_size=90), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_iff_ngrams_are_equal(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = list(map(words_of, texts))
    flat_words = list(chain.from_iterable(expected))
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words

    for width in (1, 3):
        _, starts, lengths = words.windows(width)
        ngrams = [
            tuple(flat_words[start : start + length])
            for start, length in zip(starts, lengths)
        ]
        hashes = NgramHasher(words).at(starts, lengths).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slice_batches_preserves_rows_and_order():
    texts = ["a" * 40, None, "b" * 500, "", *["c" * 30] * 9]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in ([], texts)
    ]
    chunks = [batch.column(0).to_pylist() for batch in slice_batches(batches, 100)]
    assert list(chain.from_iterable(chunks)) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 100 for chunk in chunks)
