"""Vectorised word tokenization and n-gram hashing over the UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from closewatch.llm.ragged import parent_indices, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_WORD_LENGTH = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def build_byte_class_table(byte_class: bytes) -> bytes:
    """Build a translation table mapping bytes in a regex character class to 1 and others to 0."""
    return bytes(bool(re.fullmatch(byte_class, bytes([byte]))) for byte in range(256))


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
NOT_SPACE_OR_PUNCTUATION = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text i begins at `data[offsets[i]]` and has the words from `bounds[i]` up to `bounds[i + 1]`.
    `edges` holds the interleaved start and end offsets of the words in `data`.
    """

    data: bytes
    offsets: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_table: bytes = NOT_SPACE, lower: bool = True
    ) -> "Words":
        """Split texts into maximal runs of bytes set in `byte_table`. `lower` affects only A-Z."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        _, offset_buffer, data_buffer = (
            pc.ascii_lower(padded) if lower else padded
        ).buffers()
        offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
        data = data_buffer[: offsets[-1]].to_pybytes() + b" " * 8
        is_word_byte = np.frombuffer(data.translate(byte_table), bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False)).astype(np.int32)
        return cls(data, offsets, edges, np.searchsorted(edges, offsets) // 2)

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def cut_to(self, n_bytes: int) -> "Words":
        """Truncate each word to at most `n_bytes` bytes."""
        edges = np.column_stack(
            [self.starts, np.minimum(self.ends, self.starts + n_bytes)]
        )
        return replace(self, edges=edges.ravel())

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` as strings, or all words by default."""
        if not len(self):
            return pa.array([], pa.string())
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.string(), len(self.edges) - 1, buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        starts = self.starts.astype(np.intp)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        hashes = mix64(
            hashes ^ uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_WORD_LENGTH, 8):
            rest = lengths[pending] - offset
            chunk = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                rest, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[rest > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[starts[i] : self.ends[i]])
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each `width`-word sliding window.

        Windows stay within a text. A non-empty text shorter than `width` produces one window.
        """
        counts = self.counts
        n_windows = np.maximum(counts - width + 1, counts > 0)
        lengths = np.repeat(np.minimum(counts, width), n_windows)
        return (
            parent_indices(n_windows),
            concat_ranges(self.bounds[:-1], n_windows),
            lengths,
        )


@dataclass(frozen=True)
class NgramHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word n-gram in constant time."""

    words: Words

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.words), base, np.uint64))

    @cached_property
    def _sums(self) -> np.ndarray:
        return np.cumulative_sum(
            self.words.hashes() * self._powers(_HASH_BASE), include_initial=True
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        return self._powers(pow(_HASH_BASE, -1, 1 << 64))

    def at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[
            starts
        ]

    def sliding(self, length: int) -> np.ndarray:
        """Hash every n-gram of `length` words, including those that cross text boundaries."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._shifts[: len(window_sums)]
