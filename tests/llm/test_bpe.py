"""Test the trie-based BPE encoder and the decoder against the tokenizers library."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closewatch.llm.bpe import Vocabulary, decode, encode
from closewatch.llm.word_trie import WordTrie
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text

FRAGMENTS = [
    " ",
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w> 's 'LL ΑΣ aa".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[Vocabulary, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Vocabulary(path), Tokenizer.from_file(str(path))


def reference_round_trip(reference: Tokenizer, texts: list) -> tuple[list, list]:
    ids = [reference.encode(text or "", add_special_tokens=False).ids for text in texts]
    return ids, [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]


def assert_same_as_library(
    tokenizers: tuple[Vocabulary, Tokenizer], texts: list
) -> None:
    vocabulary, reference = tokenizers
    ids = vocabulary.encode(pa.array(["cut off", *texts], pa.string())[1:])
    assert (
        ids.to_pylist(),
        vocabulary.decode(ids).to_pylist(),
    ) == reference_round_trip(reference, texts)


@given(st.lists(TEXTS, min_size=1))
@settings(deadline=None, database=None)
def test_matches_reference_on_arbitrary_text(tokenizers, texts):
    assert_same_as_library(tokenizers, texts)


def test_matches_reference_on_common_unicode_scripts(tokenizers):
    assert_same_as_library(
        tokenizers, [f"a{c}{c}1{c}!{c}'s" for c in map(chr, range(0x2100))]
    )


def test_matches_reference_on_competing_merges(tokenizers):
    rng = Random(1)
    runs = [letter * length for letter in "a!.é" for length in range(1, 70)]
    long_word = "".join(rng.choices("etaoin", k=50_000))
    assert_same_as_library(
        tokenizers, [*runs, long_word, generate_text(rng, 5000, "aehinrst")]
    )


def test_trie_shares_common_prefixes():
    trie = WordTrie.of(pa.array([b"card", b"cars", b"car", b"a"]))
    assert trie.octets.tobytes() == b"acarrds"
    assert trie.depths.tolist() == [1, 1, 2, 3, 3, 4, 4]


def test_dataframe_round_trip_matches_reference(spark, tokenizers):
    vocabulary, reference = tokenizers
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1]]
    docs = documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), len(EDGE_CASE_TEXTS) - 1]
    )

    encoded = encode(docs, vocabulary, keep=docs.columns)
    with_nulls = encoded.withColumn("ids", F.when(F.size("ids") > 0, F.col("ids")))

    actual = column(encoded, "ids"), column(decode(with_nulls, vocabulary), "decoded")
    assert actual == reference_round_trip(reference, texts)


def test_decode_rejects_unknown_token_id(tokenizers):
    with pytest.raises(IndexError):
        tokenizers[0].decode(pa.array([[1, 99_999]]))
