"""Train a recurrent language model on a full corpus and score texts by log probability.

A text's tokens are its words (split on ASCII whitespace, with A-Z lowercased) plus an end token.
The most frequent words have their own network symbols (see `recurrent`). Every other word maps to
the symbol of its spelling group, and its probability within the group uses add-one smoothing, with
one extra count reserved for unseen words. Next-token probabilities therefore sum to one.

Training runs for one epoch. The corpus is split into rounds; in each, all tasks start from the same
weights and Spark averages the trained weights. Word counts stay in a DataFrame: only words above a
relative frequency threshold are broadcast, which bounds the broadcast size and leaves no hot keys
among the remaining words.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.llm.batches import Columns, map_partitions, map_rows
from closewatch.llm.frames import DOC_ID, PassthroughColumns, materialize_to_parquet
from closewatch.llm.ragged import to_list_array, parent_indices
from closewatch.llm.recurrent import END, Network, NetworkShape, Trainer
from closewatch.llm.words import Words

_SLICE_BYTES = 12 << 20
_MAX_BROADCAST_WORD_LENGTH = 64
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. `window` is the truncated backpropagation length. Rounds double in size."""

    shape: NetworkShape = NetworkShape()
    rounds: int = 4
    window: int = 16
    rate: float = 0.01
    rate_decay: float = 0.7
    max_broadcast_words: int = 1 << 21


def _n_groups(shape: NetworkShape) -> int:
    return shape.symbols // 8 * 2


def _spelling_groups(words: Words, n_groups: int) -> np.ndarray:
    """Assign each word to a group by its first two bytes and whether it ends a sentence."""
    second_byte = words.octets[np.minimum(words.starts + 1, words.ends - 1)]
    prefix_hash = (words.octets[words.starts].astype(np.int32) * 37 + second_byte) % (
        n_groups // 2
    )
    return 2 * prefix_hash + _ENDS_SENTENCE[words.octets[words.ends - 1]]


def _append_end_symbols(symbols: np.ndarray, words: Words) -> np.ndarray:
    return np.insert(symbols, words.bounds[1:], END)


def _count_words(texts: DataFrame, n_groups: int) -> DataFrame:
    """Return each distinct token's `word`, spelling `group` and `count`.

    The end token is represented by the empty string.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words, counts = Words.of(batch.column(0)).strings().value_counts().flatten()
            yield [words, _spelling_groups(Words.of(words), n_groups), counts]
            yield [[""], [None], [len(batch)]]

    partial_counts = map_partitions(
        texts, "word string, group int, count long", count_partition, _SLICE_BYTES
    )
    return partial_counts.groupBy("word", "group").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lexicon:
    """The frequent `words` in descending count order, plus the count statistics that tasks need.

    Symbols are ordered as the end token, the most frequent words, then the spelling groups.
    `masses` holds each symbol's smoothed count.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    n_groups: int

    @property
    def first_group(self) -> int:
        return len(self.masses) - self.n_groups

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (`len(self.words)` if rare) and its symbol."""
        indices = (
            pc.index_in(words.strings(), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        has_own_symbol = indices < min(len(self.words), self.first_group - 1)
        group_symbols = self.first_group + _spelling_groups(words, self.n_groups)
        symbols = np.where(has_own_symbol, indices + 1, group_symbols)
        return indices, symbols.astype(np.min_scalar_type(len(self.masses)))


def _build_lexicon(
    frequent_words: pa.Table, group_counts: dict[int | None, int], shape: NetworkShape
) -> Lexicon:
    """Build the lexicon from the frequent words and per-group counts.

    `group_counts` holds the total add-one smoothed count of each spelling group and the end token.
    """
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    n_groups = _n_groups(shape)
    counts = frequent_words["count"].to_numpy()
    top_words = frequent_words[: shape.symbols - n_groups - 1]
    masses = np.ones(shape.symbols)
    masses[END] = group_counts.get(None, 1)
    masses[1 : 1 + len(top_words)] = counts[: len(top_words)] + 1
    masses[-n_groups:] += [group_counts.get(group, 0) for group in range(n_groups)]
    masses[-n_groups:] -= np.bincount(
        top_words["group"].to_numpy(), counts[: len(top_words)] + 1, n_groups
    )
    return Lexicon(frequent_words["word"].combine_chunks(), counts, masses, n_groups)


def _train_network(
    texts: DataFrame, lexicon: Lexicon, settings: TrainingSettings
) -> Network:
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def train_round(
        round_texts: DataFrame, initial: Network, learning_rate: float
    ) -> Network:
        def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            trainer = Trainer(initial, learning_rate, settings.window)
            n_tokens = 0
            for batch in batches:
                words = Words.of(batch.column(0))
                stream = _append_end_symbols(
                    broadcast_lexicon.value.look_up(words)[1], words
                )
                trainer.learn(stream)
                n_tokens += len(stream)
            if n_tokens:
                yield [
                    [n_tokens],
                    to_list_array(trainer.network.weights, [len(initial.weights)]),
                ]

        weights = (
            map_partitions(
                round_texts,
                "tokens long, weights array<float>",
                train_partition,
                _SLICE_BYTES,
            )
            .selectExpr("tokens", "posexplode(weights) AS (place, weight)")
            .groupBy("place")
            .agg(F.expr("sum(double(weight) * tokens) / sum(tokens) AS weight"))
            .toArrow()
            .sort_by("place")
        )
        return (
            Network(initial.shape, weights["weight"].to_numpy())
            if len(weights)
            else initial
        )

    network = Network.initial(settings.shape, lexicon.masses)
    bucket = F.pmod(F.xxhash64("text"), 2 ** (settings.rounds - 1))
    for round_index in range(settings.rounds):
        round_texts = texts.filter(
            bucket.between(2**round_index // 2, 2**round_index - 1)
        )
        network = train_round(
            round_texts, network, settings.rate * settings.rate_decay**round_index
        )
    return network


@dataclass(frozen=True)
class LanguageModel:
    network: Network
    lexicon: Lexicon
    rare_counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> Self:
        """Count words and train on all of `docs`. A null or empty text is a single end token."""
        texts = docs.select("text")
        counts = materialize_to_parquet(
            _count_words(texts, _n_groups(settings.shape)), "word-counts"
        )
        group_stats = (
            counts.groupBy("group").agg(F.sum("count"), F.count("*")).collect()
        )
        n_tokens = sum(row[1] for row in group_stats)
        n_distinct = sum(row[2] for row in group_stats)
        is_frequent = F.octet_length("word").between(1, _MAX_BROADCAST_WORD_LENGTH) & (
            F.col("count") > n_tokens // settings.max_broadcast_words
        )
        smoothed_counts = {
            group: tokens + distinct for group, tokens, distinct in group_stats
        }
        lexicon = _build_lexicon(
            counts.filter(is_frequent).toArrow(), smoothed_counts, settings.shape
        )
        network = _train_network(texts, lexicon, settings)
        return cls(network, lexicon, counts.filter(~is_frequent), n_tokens, n_distinct)

    def score(self, docs: DataFrame, *, keep: Sequence[str] = DOC_ID) -> DataFrame:
        """Add each text's log10 probability under the model (`score`) and baseline (`base_score`).

        The baseline is a unigram model with add-one smoothing and one count for unseen words.
        `n_known` counts the text's `n_tokens` that occur among the `train_tokens`. A null or empty
        text is a single end token. A model fitted on an empty corpus treats all tokens as unknown.
        """
        passthrough = PassthroughColumns(keep, _RESULT_COLUMNS)
        partial_scores = self._read(
            docs.select("text", *passthrough.columns()), passthrough.aliases
        )
        # Materialize the generated row ids so that both reads below see the same values.
        partial_scores = materialize_to_parquet(
            partial_scores.withColumn("row", F.monotonically_increasing_id()),
            "text-scores",
        )
        rare_word_scores = (
            partial_scores.select("row", F.explode("rare_words").alias("word"))
            .join(self.rare_counts, "word")
            .groupBy("row")
            .agg(
                F.expr("count(*) AS n_rare_known"),
                F.expr("sum(log10(count + 1)) AS rare_logs"),
            )
        )
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        scored = partial_scores.join(rare_word_scores, "row", "left").selectExpr(
            *passthrough.aliases,
            "n_tokens",
            "n_frequent + zeroifnull(n_rare_known) AS n_known",
            f"{self.n_tokens}L AS train_tokens",
            f"count_logs + zeroifnull(rare_logs) - n_tokens * {log_total}D AS base_score",
            "model_logs + zeroifnull(rare_logs) AS score",
        )
        return passthrough.finish(scored)

    def _read(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """Compute both scores treating rare words as unseen, and list `rare_words` for lookup."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.network, self.lexicon)
        )
        is_end_known = self.n_tokens > 0

        def score_batch(texts: pa.Array) -> Columns:
            network, lexicon = broadcast_model.value
            words = Words.of(texts)
            word_indices, symbols = lexicon.look_up(words)
            text_indices = parent_indices(words.counts)
            n_tokens = words.counts + 1
            symbol_log_probs = network.log_likelihoods(
                _append_end_symbols(symbols, words), n_tokens
            )

            log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
            log_masses = np.log10(lexicon.masses)
            grouped_positions = np.flatnonzero(symbols >= lexicon.first_group)
            in_group_log_probs = (
                log_counts[word_indices[grouped_positions]]
                - log_masses[symbols[grouped_positions]]
            )
            rare_positions = np.flatnonzero(word_indices == len(lexicon.words))
            n_rare = np.bincount(text_indices[rare_positions], minlength=len(texts))
            return [
                n_tokens,
                words.counts - n_rare + is_end_known,
                np.bincount(text_indices, log_counts[word_indices], len(texts))
                + log_masses[END],
                symbol_log_probs / math.log(10)
                + np.bincount(
                    text_indices[grouped_positions], in_group_log_probs, len(texts)
                ),
                to_list_array(words.strings(rare_positions), n_rare),
            ]

        score_schema = (
            "n_tokens long, n_frequent long, count_logs double, model_logs double"
        )
        return map_rows(
            docs,
            keep,
            f"{score_schema}, rare_words array<string>",
            score_batch,
            limit=_SLICE_BYTES,
        )
