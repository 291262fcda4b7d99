"""Test the toxicity and quality classifiers on held-out texts. Insults and noise are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closewatch.llm.examples import sample_examples, labelled_texts
from closewatch.llm.quality_classifier import NeighbourModel, score_quality
from closewatch.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, labels, generate_text

INSULTS = ["grobnik", "zut", "flarnhead", "Snorgle", "dimwozzle", "blurf"]


def add_insults(rng: Random, text: str) -> str:
    words = text.split()
    for _ in range(3 + len(words) // 50):
        words.insert(rng.randrange(len(words)), f"{rng.choice(INSULTS)},")
    return " ".join(words)


def corrupt_text(rng: Random, text: str) -> str:
    repetitive_text = " ".join(word for word in text.split()[:10] for _ in range(9))
    return rng.choice([text.upper(), text.replace(" ", "$$ "), repetitive_text])


@pytest.mark.parametrize("dictionary_bytes", [512, 32 << 10])
def test_classifies_toxic_and_non_toxic_texts(spark, dictionary_bytes):
    rng = Random(1)
    true_labels = [int(n % 5 == 0) for n in range(700)]
    texts = [generate_text(rng, rng.randint(10, 300), "abcdefg") for _ in true_labels]
    texts = [
        add_insults(rng, text) if is_toxic else text
        for text, is_toxic in zip(texts, true_labels)
    ]
    long_text = generate_text(rng, 30_000)
    docs = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, long_text, f"{long_text} {add_insults(rng, 'you')}"],
    )

    labels_df = labels(spark, dict(enumerate(true_labels[:500])))
    labelled = labelled_texts(docs, labels_df)
    examples = sample_examples(docs, labels_df)
    model = ToxicityModel.fit(labelled, examples, dictionary_bytes=dictionary_bytes)
    scored = score_toxicity(docs, model)

    assert column(scored, "predicted")[500:-1] == true_labels[500:] + [0] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    *scores, clean_score, toxic_suffix_score = column(scored, "score")
    assert (
        all(0 <= score <= 1 for score in scores)
        and toxic_suffix_score > 10 * clean_score
    )


def test_calibration_uses_out_of_sample_labels_and_ignores_duplicates(spark):
    rng = Random(3)
    clean_texts = [generate_text(rng, 60, "abcdefg") for _ in range(700)]
    texts = [
        add_insults(rng, text) if n % 2 else text for n, text in enumerate(clean_texts)
    ]
    # Outside the sample, most texts with insults are non-toxic: only 100 of all 350 are toxic.
    label_by_id = {n: int(n % 2 == 1 and n < 200) for n in range(700)}
    docs = documents(spark, texts + [texts[1]] * 1000)
    sample = sample_examples(
        docs, labels(spark, {n: label_by_id[n] for n in range(100)})
    )
    labelled = labelled_texts(
        docs, labels(spark, label_by_id | dict.fromkeys(range(700, 1700), 1))
    )

    scores = ToxicityModel.fit(labelled, sample).scores(pa.array(texts))

    assert scores[1::2].mean() == pytest.approx(100 / 350, abs=0.05)
    assert scores[::2].mean() < 0.02


def test_knn_scores_match_brute_force_cosine_search(spark):
    rng = Random(2)
    true_labels = [int(n % 4 > 0) for n in range(600)]
    texts = [generate_text(rng, rng.randint(20, 120)) for _ in true_labels]
    texts = [
        text if is_clean else corrupt_text(rng, text)
        for text, is_clean in zip(texts, true_labels)
    ]
    texts += [generate_text(rng, 30_000), *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)

    examples = sample_examples(docs, labels(spark, dict(enumerate(true_labels[:300]))))
    model = NeighbourModel.fit(docs, examples)
    scored = score_quality(docs, model, neighbours=7)

    assert column(scored, "predicted")[300:601] == [*true_labels[300:], 1]
    scores = column(scored, "score")
    similarities = np.vstack(list(model.embed(pa.array(texts[:600])))) @ model.vectors.T
    nearest = np.argsort(-similarities)[:, :7]
    weights = np.take_along_axis(similarities, nearest, 1)
    assert scores[:600] == pytest.approx(
        np.average(model.labels[nearest], 1, weights), abs=0.01
    )
    assert scores[601:604] == pytest.approx([226 / 302] * 3)


def test_knn_includes_all_ties_for_kth_neighbour(spark):
    docs = documents(spark, ["a b", "a  b", "a\nb", "b a", "QQQQ!"])
    model = NeighbourModel.fit(
        docs, sample_examples(docs, labels(spark, {0: 1, 1: 0, 2: 0, 4: 1}))
    )
    scores = column(score_quality(docs, model, neighbours=1), "score")
    assert scores[3] == pytest.approx(1 / 3, rel=0.01)


@pytest.mark.parametrize(
    ("marks", "predicted"), [({}, 1), ({0: 0, 1: None}, 0), ({0: 1}, 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, marks, predicted):
    docs = documents(spark, ["a b", "a b", "c", None], [0, 0, None, 1])
    labels_df = labels(spark, marks)
    examples = sample_examples(docs, labels_df)
    for scored in (
        score_toxicity(
            docs, ToxicityModel.fit(labelled_texts(docs, labels_df), examples)
        ),
        score_quality(docs, NeighbourModel.fit(docs, examples), keep=docs.columns),
    ):
        assert [row.predicted for row in scored.collect()] == [predicted] * 4


def test_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [f"{n:010d}" for n in range(100)] + ["x" * 1000])
    labels_df = labels(spark, dict.fromkeys(range(101), 1))
    assert len(sample_examples(docs, labels_df, max_examples=30).texts) == 30
    assert len(sample_examples(docs, labels_df, max_bytes=255).texts) == 25
