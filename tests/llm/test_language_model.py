"""Test the GRU against a reference implementation, and the language model on held-out text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from closewatch.llm.language_model import LanguageModel, TrainingSettings
from closewatch.llm.recurrent import END, Network, NetworkShape
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text, words_of

TINY_SHAPE = NetworkShape(classes=4, members=4, embedding=3, hidden=5)


def make_random_network() -> Network:
    size = len(Network(TINY_SHAPE).weights)
    return Network(TINY_SHAPE, np.random.default_rng(1).normal(0, 0.5, size))


def compute_reference_score(network: Network, symbols: list[int]) -> float:
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(TINY_SHAPE.hidden)
    log_likelihood = 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        input_proj = np.split(
            network.inward @ network.embedding[previous] + network.bias[:, 0], 3
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_SHAPE.members)
        log_likelihood += log_softmax(network.to_class @ np.append(state, 1))[class_id]
        log_likelihood += log_softmax(
            network.to_member[class_id] @ np.append(state, 1)
        )[member_id]
    return log_likelihood


def test_windowed_scoring_matches_full_sequence_scoring():
    network = make_random_network()
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(1, TINY_SHAPE.symbols, size), END]
        for size in (3, 0, 9000, 3, 700)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [compute_reference_score(network, text) for text in texts], rel=1e-5
    )


def test_gradient_matches_finite_differences():
    network = make_random_network()
    streams = [[[3, 9, END], [9, 15, END]], [[1, 2, 3, 4, 5, END]]]
    targets = np.array([np.concatenate(stream) for stream in streams]).T
    state = np.ones((TINY_SHAPE.hidden, 2), np.float32)
    gradient, _ = network.backpropagate(np.roll(targets, 1, axis=0), targets, state)

    def loss(weights: np.ndarray) -> float:
        return -sum(
            compute_reference_score(Network(TINY_SHAPE, weights), text)
            for stream in streams
            for text in stream
        )

    perturbations = 0.01 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(network.weights + d) - loss(network.weights - d)) / 0.02
        for d in perturbations
    ]
    assert gradient.weights == pytest.approx(numerical_gradient, abs=2e-3)


def test_counts_and_base_scores_are_exact_for_frequent_and_rare_words(spark):
    rng = Random(3)
    train_texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 60, "ab") for _ in range(20))]
    eval_texts = [*train_texts, "one two three", generate_text(rng, 30_000, "abc")]
    ids = [*range(len(train_texts)), 5, 99]
    settings = TrainingSettings(TINY_SHAPE, rounds=1, max_broadcast_words=200)
    model = LanguageModel.fit(documents(spark, train_texts), settings)
    assert 0 < len(model.lexicon.words) < model.n_distinct / 2

    rows = sorted(model.score(documents(spark, eval_texts, ids)).collect())

    counts = Counter(token for text in train_texts for token in [*words_of(text), ""])
    total = counts.total() + len(counts) + 1
    for row, (_, text) in zip(rows, sorted(zip(ids, eval_texts)), strict=True):
        token_counts = [counts[token] for token in [*words_of(text), ""]]
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_spelling_group_probability_is_split_by_smoothed_word_count(spark):
    common_words = [f"w{n}" for n in range(11)]
    train_texts = [" ".join(common_words * 5), "zz1 zz1 zz1 zz2"]
    model = LanguageModel.fit(
        documents(spark, train_texts), TrainingSettings(TINY_SHAPE, rounds=1)
    )

    scores = column(model.score(documents(spark, ["zz1", "zz2", "zz-unseen"])), "score")

    (group,) = np.flatnonzero(model.lexicon.masses == 7)
    group_prob = math.exp(compute_reference_score(model.network, [group, END]))
    assert [10**score / group_prob for score in scores] == pytest.approx(
        [4 / 7, 2 / 7, 1 / 7], 1e-4
    )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = Random(4)

    def generate_sequence() -> str:
        start = rng.randrange(40)
        return " ".join(f"w{(start + step) % 40}" for step in range(50))

    model = LanguageModel.fit(
        documents(spark, [generate_sequence() + f" w{n % 37}" for n in range(600)])
    )
    ordered_text = generate_sequence()
    scored = model.score(
        documents(spark, [ordered_text, " ".join(reversed(ordered_text.split()))])
    )

    (forward_score, reversed_score), (forward_base, reversed_base) = (
        column(scored, x) for x in ("score", "base_score")
    )
    assert forward_base == pytest.approx(reversed_base)
    assert reversed_score < forward_base < 3 * forward_score


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = LanguageModel.fit(
        documents(spark, []), TrainingSettings(TINY_SHAPE, rounds=1)
    )
    (row,) = model.score(documents(spark, ["a b"], [None])).collect()
    assert row[:5] == (None, 3, 0, 0, 0) and row.score < 0
