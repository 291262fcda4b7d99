"""Batch byte-pair encoding (BPE) of words in a single depth-first traversal of their trie.

Removing the last token of an encoding gives the encoding of the remaining prefix, so a trie node
only needs the last token of its prefix and shares the rest with its ancestors. That token is the
only one that ends at the node and would not merge across its boundary with the preceding token.
See Berglund and van der Merwe, "Formalizing BPE Tokenization" (NCMA 2023).

A token string has one character per byte, whose code point is the byte value. If the vocabulary
marks word ends, the last byte of a word is offset by `WORD_END`.
"""

import math
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closewatch.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges

WORD_END = 256

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 150_000


@dataclass(frozen=True)
class WordTrie:
    """Trie nodes in depth-first order. The last byte of each word is a separate leaf."""

    depths: np.ndarray
    octets: np.ndarray
    is_leaf: np.ndarray
    leaf_of_word: np.ndarray

    @classmethod
    def of(cls, words: pa.BinaryArray) -> "WordTrie":
        """Build a trie of non-empty words, adding nodes after each shared prefix in sort order."""
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        lengths = pc.binary_length(sorted_words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        octets = np.frombuffer(sorted_words.buffers()[2], np.uint8, offsets[-1])

        previous_lengths = np.append(0, lengths[:-1])
        previous_indices = np.arange(len(octets)) - np.repeat(previous_lengths, lengths)
        mismatches = np.append(
            np.flatnonzero(octets != octets[previous_indices]), len(octets)
        )
        match_lengths = (
            mismatches[np.searchsorted(mismatches, offsets[:-1])] - offsets[:-1]
        )
        prefix_lengths = np.minimum(
            match_lengths, np.minimum(lengths, previous_lengths) - 1
        ).clip(0)

        n_new_nodes = lengths - prefix_lengths
        depths = concat_ranges(prefix_lengths + 1, n_new_nodes)
        nodes = octets[concat_ranges(offsets[:-1] + prefix_lengths, n_new_nodes)]
        return cls(
            depths, nodes, depths == np.repeat(lengths, n_new_nodes), np.argsort(order)
        )


class MergeTable:
    """Ranked BPE merges, indexed for looking up the last token of a prefix."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        self._usable = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        self._word_end = WORD_END * (len(self._usable) > WORD_END)
        if len(self._usable) != WORD_END + self._word_end:
            raise ValueError("the vocabulary needs a token for every byte")
        self._origin = dict.fromkeys(self._usable.values(), (-1, _NO_TOKEN, _NO_TOKEN))
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._add_merges(ids, merges)
        self._lengths = {
            token_id: len(token) for token, token_id in self._usable.items()
        }
        prefixes = (
            token[:end] for token in self._usable for end in range(1, len(token) + 1)
        )
        self._endings: dict[str, list[tuple[int, int]] | None] = dict.fromkeys(prefixes)
        self._verdicts: dict[int, bool] = {}

    def _add_merges(
        self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        """Register the reachable merges, skipping those pre-empted by an earlier merge."""
        defined_tokens = set(self._usable)
        for rank, (first, second) in enumerate(merges):
            if first not in defined_tokens or second not in defined_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            defined_tokens.add(first + second)
            left = self._usable.get(first)
            right = self._usable.get(second)
            if left is not None and right is not None and self._stay_apart(left, right):
                token_id = self._usable[first + second] = ids[first + second]
                self._origin[token_id] = rank, left, right
                self._merge_rank[left, right] = rank

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenation of two tokens encodes to the same two tokens.

        Their merges are undone in reverse rank order. The pair is compatible unless the subtokens
        at the boundary have a merge that would have been applied before the one just undone.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origin[left]
            right_rank, right_head, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _tokens_ending(self, text: str) -> list[tuple[int, int]]:
        """Cache and return (id, length) of each token that is a suffix of `text`, longest first."""
        suffixes = (text[start:] for start in range(len(text)))
        matches = [(self._usable[s], len(s)) for s in suffixes if s in self._usable]
        self._endings[text] = matches
        return matches

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. `words` must be distinct and non-empty."""
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        if len(self._verdicts) > _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        trie = WordTrie.of(words)
        reversed_ids, ends = self._walk(trie)
        ids_by_leaf = to_list_array(
            np.array(reversed_ids)[::-1], np.diff(ends, prepend=0)[::-1]
        )
        return ids_by_leaf.take(len(words) - 1 - trie.leaf_of_word)

    def _walk(self, trie: WordTrie) -> tuple[array, array]:
        """Return a flat array of each leaf's token ids in reverse, and each leaf's end offset.

        At each depth, track the last token and the longest suffix that is a prefix of some token.
        """
        codes = trie.octets + self._word_end * trie.is_leaf
        symbols = codes.astype("<u2").tobytes().decode("utf-16-le")
        height = int(trie.depths.max()) + 1
        last_ids = [_NO_TOKEN] * height
        suffixes = [""] * height
        suffix_tokens = self._endings
        cache = self._verdicts
        lengths = self._lengths
        reversed_ids, ends = array("i"), array("i")

        for depth, symbol, is_leaf in zip(trie.depths.data, symbols, trie.is_leaf.data):
            suffix = suffixes[depth - 1] + symbol
            while suffix not in suffix_tokens:
                suffix = suffix[1:]
            for token_id, length in suffix_tokens[suffix] or self._tokens_ending(
                suffix
            ):
                if length == depth:
                    break
                key = last_ids[depth - length] * 1_000_000_007 + token_id
                compatible = cache.get(key)
                if compatible is None:
                    compatible = cache[key] = self._stay_apart(
                        last_ids[depth - length], token_id
                    )
                if compatible:
                    break
            last_ids[depth], suffixes[depth] = token_id, suffix
            if is_leaf:
                while depth:
                    reversed_ids.append(last_ids[depth])
                    depth -= lengths[last_ids[depth]]
                ends.append(len(reversed_ids))
        return reversed_ids, ends
