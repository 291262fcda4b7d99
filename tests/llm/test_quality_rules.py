"""Test text statistics against plain Python and robust covariance against NumPy (synthetic data)."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closewatch.llm import robust_covariance
from closewatch.llm.quality_rules import evaluate_quality, remove_low_quality
from closewatch.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of


def by_brute_force(text: str | None) -> tuple:
    words = words_of(text, fold=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_statistics_match_brute_force_without_python_udfs(spark):
    rng = Random(1)
    repeated_passage = generate_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "<#*$%&|>",
        generate_text(rng, 49),
        generate_text(rng, 50),
    ]
    texts += [
        f"{repeated_passage} {generate_text(rng, n)} {repeated_passage}"
        for n in (29, 30)
    ]
    texts += [generate_text(rng, 30_000, "ab")]
    texts += ["".join(rng.choices("ab \n\t#", k=200)) for _ in range(20)]

    result = evaluate_quality(documents(spark, texts))

    rows = sorted(result.collect())
    assert [row[1:7] for row in rows] == list(map(by_brute_force, texts))
    assert all(row.kept is not row.base_failed for row in rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_estimate_is_robust_to_20_percent_outliers(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(robust_covariance, "_MAX_BROADCAST_COHORTS", max_broadcast)
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4000)
    contaminated = np.vstack([inliers, rng.normal([7, -7], 0.3, (1000, 2))])
    table = pa.table(
        {"cohort": [0] * 4000 + [1] * 5000, "vector": [*inliers, *contaminated]}
    )

    model = RobustCovariance(spark.createDataFrame(table), floors=[1e-3, 1e-3])

    clean, robust = sorted(model.estimates.collect())
    assert np.linalg.inv(np.reshape(clean.precision, (2, 2))) == pytest.approx(
        covariance, abs=0.1
    )
    assert robust.centre == pytest.approx([5, -5], abs=0.1)
    precision = np.reshape(robust.precision, (2, 2))
    offsets = contaminated - robust.centre
    nearest = np.argsort(((offsets @ precision) * offsets).sum(1))[:3750]
    assert nearest.max() < 4000
    scaled_identity = np.cov(contaminated[nearest].T) @ precision
    assert scaled_identity / scaled_identity[0, 0] == pytest.approx(np.eye(2), abs=0.05)
    assert robust.log_determinant == pytest.approx(-np.log(np.linalg.det(precision)))


def test_quality_is_evaluated_per_language_and_source(spark):
    rng = Random(3)
    groups = [
        ("en", "web", False, 60, True),
        ("en", "web", True, 8, False),
        ("en", None, True, 31, True),
        ("fr", "web", False, 40, True),
        ("fr", "small", True, 2, False),
        ("fr", "small", False, 2, True),
        (None, "tiny", True, 1, True),
    ]
    langs, sources, uppercase_flags, should_keep = zip(
        *((*g[:3], g[4]) for g in groups for _ in range(g[3]))
    )
    texts = [generate_text(rng, rng.choice([60, 200, 3000])) for _ in langs]
    texts = [
        text.upper() if is_upper else text
        for text, is_upper in zip(texts, uppercase_flags)
    ]
    docs = documents(spark, texts, lang=langs, source=sources)

    assert sorted(remove_low_quality(docs).collect()) == [
        row for row in sorted(docs.collect()) if should_keep[row.doc_id]
    ]
