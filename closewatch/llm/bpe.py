"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary, matching `tokenizers` output.

Each task splits a batch of texts into words, encodes only the distinct words using a trie (see
`word_trie`), and assembles each text's token ids from the results. There is no shuffle. Only the
vocabulary is broadcast, and its size is independent of the corpus.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from closewatch.llm.batches import Columns, map_rows
from closewatch.llm.frames import DOC_ID
from closewatch.llm.word_trie import WORD_END, MergeTable

# Larger batches reuse more words and prefixes, but need about 30x their size in memory.
_SLICE_BYTES = 2 << 20

# Normalisation and pre-tokenization rules of tokenizers that lowercase text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Cyrillic and common punctuation are safe for the Arrow fast path: they are unchanged by
# NFC, lowercase to a single character, and have the same category in every Unicode version.
_STABLE_TEXT_PATTERN = (
    r"^[!-~\x{A1}-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}\x{2010}-\x{2027}]*$"
)


def _byte_values() -> dict[int, int]:
    """Map each code point of the byte-level BPE alphabet to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _expand_lists(
    lists: pa.ListArray, indices: pa.Array, expansions: pa.ListArray
) -> pa.ListArray:
    """Flat-map each list through `expansions`, using one of `indices` per flattened element."""
    expanded = expansions.take(indices)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(lists.offsets), expanded.values
    )


class PreTokenizer:
    """Applies a tokenizer's special token, normalisation and word splitting rules."""

    def __init__(self, config: dict) -> None:
        added_tokens = config["added_tokens"]
        match_options = ("normalized", "single_word", "lstrip", "rstrip")
        if any(token[option] for token in added_tokens for option in match_options):
            raise ValueError(
                "only added tokens that match the raw text as it is are supported"
            )
        # 0xFF never occurs in UTF-8, so this prefix distinguishes special tokens from words.
        self.special_ids = {
            b"\xff" + token["content"].encode(): token["id"] for token in added_tokens
        }
        self._specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        self._byte_values = _byte_values()

        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._rules_json = json.dumps(config | empty_model)
        steps = (config["normalizer"] or {}).get("normalizers", [])
        steps = steps + config["pre_tokenizer"].get("pretokenizers", [])
        self._folds = steps == _NORMALIZER_STEPS and not re.search(
            r"\s", "".join(self._specials)
        )

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._rules_json)

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks that can be pre-tokenized independently."""
        if self._folds:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, returned as bytes."""
        is_stable = pc.and_(
            pc.match_substring_regex(chunks, _STABLE_TEXT_PATTERN), self._folds
        )
        for special_token in self._specials:
            is_stable = pc.and_not(is_stable, pc.match_substring(chunks, special_token))
        is_stable = pc.and_(is_stable, pc.not_equal(chunks, "")).to_numpy(
            zero_copy_only=False
        )

        spaced = pc.replace_substring_regex(
            pc.utf8_lower(chunks.filter(is_stable)), _WORD_PATTERN, r" \0"
        )
        list_type = pa.list_(pa.binary())
        fast_words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced)).cast(
            list_type
        )
        fallback_words = pa.array(
            map(self._words_of, chunks.filter(~is_stable).to_pylist()), list_type
        )
        order = (
            np.where(
                is_stable, np.cumsum(is_stable), len(fast_words) + np.cumsum(~is_stable)
            )
            - 1
        )
        return pa.concat_arrays([fast_words, fallback_words]).take(order)

    def _words_of(self, chunk: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(b"\xff" + part.encode())
            elif part:
                normalizer = self._rules.normalizer
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                pieces = self._rules.pre_tokenizer.pre_tokenize_str(normalized)
                words += (
                    word.translate(self._byte_values).encode("latin-1")
                    for word, _ in pieces
                )
        return words


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = config["decoder"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(f"{path} is no plain byte-level BPE model")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"the {decoder['type']} decoder is not supported")

        byte_values = _byte_values()
        suffix = model["end_of_word_suffix"]

        def to_symbols(token: str) -> str:
            if not suffix or token == suffix or not token.endswith(suffix):
                return token.translate(byte_values)
            symbols = token.removesuffix(suffix).translate(byte_values)
            return symbols[:-1] + chr(ord(symbols[-1]) + WORD_END)

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._cutter = PreTokenizer(config)
        self._merges = MergeTable(
            {to_symbols(token): token_id for token, token_id in model["vocab"].items()},
            [(to_symbols(left), to_symbols(right)) for left, right in pairs],
        )

        # Without a decoder, `tokenizers` joins the raw vocabulary tokens with spaces.
        self._restores_bytes = bool(decoder)
        id_to_bytes = {
            token_id: (
                token.translate(byte_values).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in model["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        self._written = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def _encode_words(self, words: pa.ListArray) -> pa.ListArray:
        special_tokens = pa.array(self._cutter.special_ids, pa.binary())
        dict_array = pa.concat_arrays(
            [special_tokens, words.values]
        ).dictionary_encode()
        encoded = self._merges.encode(dict_array.dictionary[len(special_tokens) :])
        special_ids = pa.array(
            ([token_id] for token_id in self._cutter.special_ids.values()), encoded.type
        )
        encodings = pa.concat_arrays([special_ids, encoded])
        return _expand_lists(
            words, dict_array.indices[len(special_tokens) :], encodings
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = self._cutter.chunks(texts.cast(pa.string()).fill_null(""))
        dict_array = chunks.values.dictionary_encode()
        encodings = self._encode_words(self._cutter.words(dict_array.dictionary))
        return _expand_lists(chunks, dict_array.indices, encodings)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        ids = ids.fill_null([]) if ids.null_count else ids
        tokens = self._written.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        token_lists = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), tokens
        )
        if not self._restores_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array((text.decode(errors="replace") for text in joined), pa.string())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    decoded: bool = False,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Tokenize each text into an `ids` column. If `decoded` is set, also add the decoded text.

    No special tokens, truncation or padding are applied. A special token that appears in the text
    maps to its own id. Null or empty text produces an empty array.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(texts: pa.Array) -> Columns:
        ids = vocabulary_bc.value.encode(texts)
        return [ids, vocabulary_bc.value.decode(ids)] if decoded else [ids]

    result_schema = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return map_rows(docs, keep, result_schema, tokenize, limit=_SLICE_BYTES)


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Decode `ids` into `decoded`. A null array yields an empty string; unknown ids raise."""
    vocabulary_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def detokenize(ids: pa.ListArray) -> Columns:
        return [vocabulary_bc.value.decode(ids)]

    return map_rows(encoded_df, keep, "decoded string", detokenize, inputs=["ids"])
