"""Score text quality with a k-nearest-neighbours classifier in a latent semantic space.

A text's terms are its hashed words and word shapes, weighted by inverse document frequency over the
whole corpus. The latent space comes from a truncated SVD of the training examples' term matrix. The
bounded set of example vectors is broadcast, and each task multiplies blocks of its documents with
all of them, so the neighbour search is exact and no text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.llm.batches import Columns, map_partitions, map_rows
from closewatch.llm.examples import TrainingExamples
from closewatch.llm.frames import DOC_ID
from closewatch.llm.ragged import run_start_mask, parent_indices
from closewatch.llm.words import Words

# A word's shape consists of the classes of its first and last bytes, its length bucket, and whether
# it repeats the previous word.
_BYTE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[\x80-\xff]",
    rb"[.]",
    rb"[,;:]",
    rb"[!?]",
    rb"(?s).",
)
_BYTE_TO_CLASS = np.array(
    [
        [bool(re.match(pattern, bytes([byte]))) for pattern in _BYTE_CLASSES].index(
            True
        )
        for byte in range(256)
    ]
)
_LENGTH_TO_BUCKET = np.array([0, 0, 1, 1, 2, 2, 2, 2, 3])
_WORD_SHAPE_DIMS = (len(_BYTE_CLASSES), len(_BYTE_CLASSES), 4, 2)
_N_WORD_TERMS = 1536
_N_TERMS = _N_WORD_TERMS + int(np.prod(_WORD_SHAPE_DIMS))

_BLOCK_ROWS = 256
_PRIOR_WEIGHT = 0.01


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)


def _term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the document-term count matrix in blocks of rows."""
    for start in range(0, len(texts), _BLOCK_ROWS):
        block = texts[start : start + _BLOCK_ROWS]
        words = Words.of(block, lower=False)
        hashes = words.hashes()
        row = parent_indices(words.counts)
        shape_features = (
            _BYTE_TO_CLASS[words.octets[words.starts]],
            _BYTE_TO_CLASS[words.octets[words.ends - 1]],
            _LENGTH_TO_BUCKET.take(words.ends - words.starts, mode="clip"),
            ~run_start_mask(row, hashes),
        )
        word_terms = (hashes % _N_WORD_TERMS).view(np.int64)
        shape_terms = _N_WORD_TERMS + np.ravel_multi_index(
            shape_features, _WORD_SHAPE_DIMS
        )
        flat_indices = np.concatenate(
            [row * _N_TERMS + word_terms, row * _N_TERMS + shape_terms]
        )
        yield np.bincount(flat_indices, minlength=len(block) * _N_TERMS).reshape(
            -1, _N_TERMS
        )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute sqrt(TF) * IDF, normalizing words and shapes separately to weight them equally."""
    weights = np.sqrt(counts, dtype=np.float32) * idf
    return np.hstack(
        [_l2_normalize(part) for part in np.hsplit(weights, [_N_WORD_TERMS])]
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all `docs`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(_N_TERMS + 1, np.int64)
        for batch in batches:
            for counts in _term_counts(batch.column(0)):
                doc_freqs += np.append(np.count_nonzero(counts, axis=0), len(counts))
        yield [np.arange(_N_TERMS + 1), doc_freqs]

    partial_counts = map_partitions(
        docs.select("text"), "term long, holders long", count_partition
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["term"].to_numpy(), totals["holders"].to_numpy(), _N_TERMS + 1
    )
    n_texts = doc_freqs[_N_TERMS]
    return (1 + np.log((1 + n_texts) / (1 + doc_freqs[:_N_TERMS]))).astype(np.float32)


def _top_singular_vectors(matrix: np.ndarray, rank: int) -> np.ndarray:
    """Return top right singular vectors as columns, by subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal((_N_TERMS, rank + 10), np.float32)
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    projected = matrix @ basis
    return basis @ np.linalg.eigh(projected.T @ projected).eigenvectors[:, -rank:]


@dataclass(frozen=True)
class NeighbourModel:
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, examples: TrainingExamples, rank: int = 48
    ) -> "NeighbourModel":
        """Compute IDF weights over all `docs` and embed `examples` in `rank` latent dimensions."""
        idf = _compute_idf(docs)
        matrix = np.empty((len(examples.labels), _N_TERMS), np.float32)
        for block_index, counts in enumerate(_term_counts(examples.texts)):
            matrix[block_index * _BLOCK_ROWS :][: len(counts)] = _tf_idf(counts, idf)
        directions = _top_singular_vectors(matrix, rank)
        return cls(
            idf,
            directions,
            _l2_normalize(matrix @ directions),
            examples.labels,
            examples.prior,
        )

    def embed(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield unit-length embeddings in row blocks. A text without words gets the zero vector."""
        for counts in _term_counts(texts):
            yield _l2_normalize(_tf_idf(counts, self.rarity) @ self.directions)

    def vote(self, embeddings: np.ndarray, neighbours: int) -> np.ndarray:
        """Average the labels of each vector's nearest neighbours, weighted by cosine similarity."""
        similarities = embeddings @ self.vectors.T
        min_similarity = np.finfo(np.float32).tiny
        if neighbours < len(self.labels):
            min_similarity = np.partition(similarities, -neighbours)[
                :, [-neighbours]
            ].clip(min_similarity)
        row, example = np.nonzero(similarities >= min_similarity)
        weights = similarities[row, example]
        positive_weight = np.bincount(
            row, weights * self.labels[example], len(embeddings)
        )
        total_weight = np.bincount(row, weights, len(embeddings))
        return (positive_weight + _PRIOR_WEIGHT * self.prior) / (
            total_weight + _PRIOR_WEIGHT
        )


def score_quality(
    docs: DataFrame,
    model: NeighbourModel,
    *,
    neighbours: int = 15,
    keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Add a `score` in [0, 1] based only on the text, and `predicted` (1 if `score` >= 0.5).

    All examples tied with the farthest of the nearest `neighbours` are included. A text with no
    similar examples, such as a null or empty one, gets the training prior as its score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> Columns:
        blocks = broadcast_model.value.embed(texts)
        scores = np.concatenate(
            [broadcast_model.value.vote(block, neighbours) for block in blocks]
        )
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_rows(docs, keep, "score double, predicted int", classify)
