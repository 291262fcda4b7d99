"""Compression-based toxicity classifier that compares two zstandard dictionaries.

One dictionary is trained on toxic text and one on non-toxic text. Every window of a document is
compressed with both. Byte savings that reach a calibrated threshold are aggregated into features,
which a logistic regression turns into a score. The corpus is scored in one pass without a shuffle.

Only the dictionaries are trained on a sample. The threshold and regression weights are calibrated
on all labelled texts, each compressed with out-of-fold dictionaries.

An insult is a few words among hundreds, so random differences between two plain-text dictionaries
would dominate the signal. Two steps remove that noise: each word and its stem are hashed to
eight-byte codes, so that only whole words and stems match, and the training text is filtered to the
codes that are discriminative for its class.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.llm.batches import Columns, map_rows
from closewatch.llm.examples import TrainingExamples
from closewatch.llm.frames import DOC_ID
from closewatch.llm.ragged import run_start_mask, find_runs
from closewatch.llm.words import NOT_SPACE_OR_PUNCTUATION, Words

_CODE_BYTES = 8
_STEM_BYTES = 6
_FOLDS = 3
_THRESHOLDS = range(1, 13)
_RIDGE_PENALTY = 0.05
_FEATURES = ("constant", "total", "mean", "peak")
_CELLS_PER_UNIT = 4

# Log-likelihood gain needed for significance at p = 0.05 with one degree of freedom.
_MIN_SIGNIFICANT_GAIN = 1.92

# A word is discriminative for a class if it is this many times as frequent in that class and its
# likelihood-ratio statistic is significant at about p = 0.001.
_MIN_RATIO = 5
_MIN_STATISTIC = 11

# zstandard stores a block uncompressed unless it saves several bytes, which would hide a single
# match, and it does not search the last bytes for matches. Each window is therefore padded with a
# compressible prefix and a fixed suffix.
_LEAD_IN = bytes(64)
_LEAD_OUT = bytes(range(1, 17))


def _encode_texts(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as an array with one (word hash, stem hash) row per word."""
    words = Words.of(texts, NOT_SPACE_OR_PUNCTUATION)
    codes = np.column_stack([words.hashes(), ~words.cut_to(_STEM_BYTES).hashes()])
    return [codes[start:end] for start, end in pairwise(words.bounds)]


def _folds(texts: list[np.ndarray]) -> np.ndarray:
    """Assign each encoded text to a fold by content, so that duplicates share a fold."""
    return np.array([text.sum() % _FOLDS for text in texts], np.int64)


def _rank_discriminative_codes(
    target: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the codes overrepresented in `target`, strongest first, and how many are significant.

    Both inputs must be sorted.
    """
    if not len(target) or not len(other):
        return target[:0], 0
    starts, target_freq = find_runs(target)
    codes = target[starts]
    other_freq = np.searchsorted(other, codes, "right") - np.searchsorted(other, codes)
    enriched = target_freq / len(target) > _MIN_RATIO * other_freq / len(other)
    codes = codes[enriched]
    target_freq = target_freq[enriched]
    other_freq = other_freq[enriched]
    pooled_rate = (target_freq + other_freq) / (len(target) + len(other))
    statistic = 2 * target_freq * np.log(target_freq / (pooled_rate * len(target)))
    statistic += (
        2 * other_freq * np.log(other_freq.clip(1) / (pooled_rate * len(other)))
    )
    return codes[np.argsort(-statistic, kind="stable")], int(
        (statistic >= _MIN_STATISTIC).sum()
    )


def _train_dictionary(texts: list[np.ndarray], vocab: np.ndarray, size: int) -> bytes:
    if not len(vocab):
        return b""
    vocab = np.sort(vocab)
    filtered = (
        text[vocab.take(vocab.searchsorted(text), mode="clip") == text]
        for text in texts
    )
    samples = [text.tobytes() for text in filtered if len(text)]
    # The trainer needs several samples and more data than fits in the dictionary.
    if sum(map(len, samples)) <= size or len(samples) < 8:
        return b"".join(samples)[:size]
    return zstandard.train_dictionary(
        size, samples, k=32, d=_CODE_BYTES, split_point=1
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor from raw dictionary content. The prefix stops entropy tables loading."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        search_log=2,
        min_match=6,
    )
    dict_data = zstandard.ZstdCompressionDict(_LEAD_IN + dictionary)
    return zstandard.ZstdCompressor(
        dict_data=dict_data, compression_params=params
    ).compress


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls, ordinary: list[np.ndarray], toxic: list[np.ndarray], size: int
    ) -> Self:
        """Train on each text's distinct codes, with the same vocabulary limit for both classes."""
        bags = [
            np.sort(np.concatenate([np.empty(0, np.uint64), *x]))
            for x in (ordinary, toxic)
        ]
        ranked, n_significant = zip(
            _rank_discriminative_codes(*bags), _rank_discriminative_codes(*bags[::-1])
        )
        vocab_size = min(max(n_significant), size // _CODE_BYTES)
        return cls(
            _train_dictionary(ordinary, ranked[0][:vocab_size], size),
            _train_dictionary(toxic, ranked[1][:vocab_size], size),
        )

    def savings(self, texts: list[np.ndarray], window_words: int) -> list[np.ndarray]:
        """Return the bytes saved by using the toxic dictionary, for each window of each text."""
        ordinary = _build_compressor(self.ordinary)
        toxic = _build_compressor(self.toxic)

        def compute_saving(window: np.ndarray) -> int:
            padded = _LEAD_IN + window.tobytes() + _LEAD_OUT
            return len(ordinary(padded)) - len(toxic(padded))

        def iter_windows(text: np.ndarray) -> Iterator[np.ndarray]:
            return (
                text[i : i + window_words] for i in range(0, len(text), window_words)
            )

        return [
            np.fromiter(map(compute_saving, iter_windows(text)), np.int64)
            for text in texts
        ]


def _extract_features(savings: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return each text's intercept and log1p total, mean and peak of savings >= `threshold`."""
    n_windows = np.array([len(text_savings) for text_savings in savings], np.int64)
    text_idx = np.repeat(np.arange(len(savings)), n_windows)
    saved = np.concatenate([[], *savings])
    thresholded = np.where(saved >= threshold, saved, 0)
    total = np.bincount(text_idx, thresholded, len(savings))
    peak = np.zeros(len(savings))
    np.maximum.at(peak, text_idx, thresholded)
    mean = total / n_windows.clip(1)
    return np.column_stack([np.ones(len(savings)), *np.log1p([total, mean, peak])])


def _calibration_cells(
    labelled: DataFrame,
    out_of_fold_dicts: Sequence[CompressionDictionaries],
    window_words: int,
) -> pa.Table:
    """Count distinct `texts` and average their features by `threshold`, `label` and grid cell.

    Features are log-scaled, so the number of cells is bounded regardless of the number of texts.
    """

    def featurize(texts: pa.Array) -> Columns:
        encoded = _encode_texts(texts)
        folds = _folds(encoded)
        features = np.empty((len(encoded), len(_THRESHOLDS), len(_FEATURES)))
        for fold, dictionaries in enumerate(out_of_fold_dicts):
            savings = dictionaries.savings(
                list(compress(encoded, folds == fold)), window_words
            )
            features[folds == fold] = np.stack(
                [_extract_features(savings, t) for t in _THRESHOLDS], axis=1
            )
        return [features.tolist()]

    hashed = labelled.select("text", "label", F.xxhash64("text").alias("text_hash"))
    # Decimal sums are order-independent, which keeps the model deterministic across runs.
    cols = {
        name: F.col("point")[i].cast("decimal(12,8)")
        for i, name in enumerate(_FEATURES)
    }
    cell = F.array(*(F.ceil(col * _CELLS_PER_UNIT) for col in cols.values())).alias(
        "cell"
    )
    means = (F.avg(col).cast("double").alias(name) for name, col in cols.items())
    cells = (
        map_rows(
            hashed, ["text_hash", "label"], "evidence array<array<double>>", featurize
        )
        .groupBy("text_hash", "evidence")
        .agg(F.max("label").alias("label"))
        .select("label", F.posexplode("evidence").alias("place", "point"))
        .groupBy(
            F.lit(list(_THRESHOLDS))[F.col("place")].alias("threshold"), "label", cell
        )
        .agg(F.count("*").alias("texts"), *means)
        .drop("cell")
    )
    return cells.toArrow().sort_by([(name, "ascending") for name in cells.columns])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a count-weighted ridge logistic regression by Newton's method; return (loss, weights).

    The score must be non-decreasing in every feature, so one with a negative weight is dropped.
    """
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    weighted = features.T * counts
    for _ in range(30):
        scores = _sigmoid(features @ weights)
        hessian = (weighted * scores * (1 - scores)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, weighted @ (scores - labels) + ridge @ weights
        )
    if weights[1:].min() < 0:
        feature_mask = np.arange(len(weights)) != 1 + weights[1:].argmin()
        return _fit_logistic(features * feature_mask, labels, counts)
    return counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights)), weights


def _calibrate(cells: pa.Table) -> tuple[int, np.ndarray]:
    """Return the lowest threshold not significantly worse than the best, and its fitted weights.

    The minimum-loss threshold may sit just below the weakest toxic window seen, and so overfit.
    """
    fits = {}
    for threshold in _THRESHOLDS:
        rows = cells.filter(cells["threshold"].to_numpy() == threshold)
        features = np.column_stack([rows[name].to_numpy() for name in _FEATURES])
        fits[threshold] = _fit_logistic(
            features, rows["label"].to_numpy(), rows["texts"].to_numpy()
        )
    max_loss = min(loss for loss, _ in fits.values()) + _MIN_SIGNIFICANT_GAIN
    selected = min(
        threshold for threshold, (loss, _) in fits.items() if loss <= max_loss
    )
    return selected, fits[selected][1]


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    window_words: int
    threshold: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        examples: TrainingExamples,
        window_words: int = 32,
        dictionary_bytes: int = 32 << 10,
    ) -> Self:
        """Train the dictionaries on `examples`, and calibrate on all `labelled` (`text`, `label`).

        Duplicate texts count once, with their highest label. If only one class is present, all
        texts get the same score; with no labelled data, that score is 0.5.
        """
        texts = [
            text for batch in examples.text_slices() for text in _encode_texts(batch)
        ]
        word_sets = [
            codes[run_start_mask(codes)]
            for codes in (np.sort(text, None) for text in texts)
        ]
        folds = _folds(texts)

        def train_dictionaries(mask: np.ndarray) -> CompressionDictionaries:
            ordinary = list(compress(word_sets, mask & (examples.labels == 0)))
            toxic = list(compress(word_sets, mask & (examples.labels == 1)))
            return CompressionDictionaries.train(ordinary, toxic, dictionary_bytes)

        out_of_fold_dicts = [
            train_dictionaries(folds != fold) for fold in range(_FOLDS)
        ]
        threshold, weights = _calibrate(
            _calibration_cells(labelled, out_of_fold_dicts, window_words)
        )
        return cls(train_dictionaries(folds >= 0), window_words, threshold, weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        savings = self.dictionaries.savings(_encode_texts(texts), self.window_words)
        return _sigmoid(_extract_features(savings, self.threshold) @ self.weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Add a `score` in [0, 1] that depends only on the text, and `predicted` (1 if score >= 0.5).

    A null or empty text scores the same as one where no window reaches the threshold.
    """

    def classify(texts: pa.Array) -> Columns:
        scores = model.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_rows(docs, keep, "score double, predicted int", classify)
