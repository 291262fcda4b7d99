"""Test sketches against exact results, and models and match suggestions against held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closewatch import Warehouse
from closewatch.jobs.scoring import score_momentum
from closewatch.models.clusters import FEATURES, cluster_assets
from closewatch.models.momentum import MomentumModel
from closewatch.models.regression import fit_per_market
from closewatch.operators.matching import suggest_assets
from closewatch.operators.sketches import find_frequent_isins
from closewatch.plans import common_sql as sql
from closewatch.plans import loads, research, signals
from closewatch.plans.inputs import tables
from tests.builders import day, make_df, make_price_rows, store, values
from tests.comparison import connect

SPLIT_DATE = date(2024, 9, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def test_feed_coverage_is_within_five_percent(spark, data_dir):
    expected_rows = run_reference_query(
        data_dir,
        f"""SELECT {sql.MARKET_EXPR}, count(*), count(DISTINCT yahoo_ticker),
              count(DISTINCT (yahoo_ticker, bar_time[:10])) FILTER (bar_time IS NOT NULL)
            FROM raw_bars GROUP BY 1 ORDER BY 1""",
    )
    for actual, expected in zip(
        values(loads.approx_feed_coverage(spark, data_dir)), expected_rows, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_rsi_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        f"""WITH {sql.INDICATORS_CTE} SELECT bar_date, list(rsi ORDER BY rsi) FROM record
            WHERE rsi IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    actual = values(signals.approx_rsi_quantiles(spark, data_dir))
    for (bar_date, count, *estimates), (expected_date, rsi_values) in zip(
        actual, expected, strict=True
    ):
        assert (bar_date, count, estimates) == (
            expected_date,
            len(rsi_values),
            sorted(estimates),
        )
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            ranks = [rank for rank, rsi in enumerate(rsi_values, 1) if rsi == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_finds_frequent_isins_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {"HOT": 100_000, "JUST IN": 600, "TOO RARE": 299}
    isin_expr = """CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 1500 IN (1, 2, 4) THEN 'JUST IN'
      WHEN id % 3 = 1 AND id BETWEEN 7 AND 901 THEN 'TOO RARE' ELSE string(id) END AS isin"""
    actual = values(
        find_frequent_isins(spark.range(300_000, numPartitions=8).selectExpr(isin_expr))
    )
    assert [row[0] for row in actual] == ["HOT", "JUST IN"]
    for isin, line_count, total_lines in actual:
        assert (line_count, total_lines) == (
            pytest.approx(exact_counts[isin], abs=300),
            300_000,
        )


def test_clusters_converge_and_are_as_compact_as_volatility_quartiles(
    spark, sample_dir
):
    actual = np.array(values(research.asset_clusters(spark, sample_dir)))
    expected_features = run_reference_query(
        sample_dir,
        f"""WITH {sql.CLOSES_CTE}, {sql.MOVES_CTE}
            SELECT asset_id, avg(least(abs(delta / (cents - delta)), 0.2)), avg((delta > 0)::INT)
            FROM moves WHERE cents - delta > 0 GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1""",
    )
    np.testing.assert_allclose(actual[:, :3], expected_features)

    points = (actual[:, 1:3] - actual[:, 1:3].mean(axis=0)) / actual[:, 1:3].std(axis=0)
    clusters = actual[:, 3].astype(int)
    quartiles = points[:, 0].argsort(kind="stable").argsort() * 4 // len(points)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels: np.ndarray) -> float:
        return compute_squared_distances(labels)[np.arange(len(points)), labels].sum()

    assert set(clusters) == {0, 1, 2, 3}
    assert (
        compute_squared_distances(clusters).argmin(axis=1) == clusters
    ).mean() >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(quartiles)


def test_assets_with_identical_features_form_one_cluster(spark):
    features_df = make_df(spark, dict.fromkeys(FEATURES, "double"), [(0.1, 0.3)] * 7)
    assert set(values(cluster_assets(features_df), "cluster")) == {0}


def _area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def _log_loss(scores: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def _rsi_only_scores(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Fit an RSI-only logistic regression with Newton's method and score the test set."""
    features = np.c_[np.ones(len(train)), train.rsi]
    weights = np.zeros(2)
    for _ in range(10):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features
        weights += np.linalg.solve(
            hessian, features.T @ (train.rose.to_numpy(float) - probs)
        )
    return 1 / (1 + np.exp(-weights[0] - weights[1] * test.rsi.to_numpy()))


def test_momentum_model_outperforms_rsi_baseline_on_holdout(spark, sample_dir):
    bars = pd.DataFrame(
        run_reference_query(
            sample_dir,
            f"""WITH {sql.CLOSES_CTE}, {sql.BARS_CTE}
                SELECT asset_id, bar_date, rsi, lead(cents, 5) OVER w > cents,
                  lead(bar_date, 5, DATE '9999-01-01') OVER w
                FROM bars {sql.DATE_WINDOW_CLAUSE} QUALIFY rsi + sma_10 IS NOT NULL ORDER BY 1, 2""",
        ),
        columns=["asset_id", "bar_date", "rsi", "rose", "known_on"],
    )
    train = bars[bars.known_on < SPLIT_DATE]
    test = bars[bars.bar_date >= SPLIT_DATE]
    predictions = values(research.momentum_score_model(spark, sample_dir))
    keys = [(asset_id, bar_date, label) for asset_id, bar_date, _, label in predictions]
    assert keys == list(zip(test.asset_id, test.bar_date, test.rose))

    has_label = test.rose.notna().to_numpy()
    scores = np.array([row[2] for row in predictions])[has_label]
    labels = test.rose[has_label].to_numpy(bool)
    baseline = _rsi_only_scores(train, test[has_label])
    assert _area_under_curve(scores, labels) > _area_under_curve(baseline, labels)
    assert _log_loss(scores, labels) < _log_loss(baseline, labels)


def test_scoring_has_no_lookahead_bias_and_reuses_trained_model(
    spark, sample_dir, monkeypatch
):
    full_warehouse = Warehouse(spark, sample_dir).trial()
    truncated_warehouse = Warehouse(spark, sample_dir).trial(without=["price_history"])
    before_cutoff = "bar_date < DATE '2024-09-15'"
    truncated_warehouse.append(
        "price_history", full_warehouse.read("price_history").where(before_cutoff)
    )

    def score_before_cutoff(warehouse: Warehouse) -> list[float]:
        return [
            row[2]
            for row in values(
                score_momentum(warehouse, SPLIT_DATE).where(before_cutoff)
            )
        ]

    expected = score_before_cutoff(full_warehouse)
    assert score_before_cutoff(truncated_warehouse) == pytest.approx(expected, abs=1e-6)
    monkeypatch.delattr(MomentumModel, "train")
    assert score_before_cutoff(full_warehouse) == expected


def test_score_defaults_to_one_half_without_training_data(warehouse):
    store(warehouse.root, price_history=make_price_rows(1, range(1, 12)))
    assert values(score_momentum(warehouse, since=day(0)), "score") == [0.5, 0.5]
    with pytest.raises(ValueError, match="may know outcomes"):
        score_momentum(warehouse, since=day(-1))


def test_regression_recovers_coefficients_and_returns_null_for_collinear_features(
    spark,
):
    points = {
        "plane": [(0.1, -1), (0.7, 1), (0.3, 0), (0.9, -1)],
        "one trend": [(0.1, 1), (0.7, 1), (0.3, 1)],
        "one strength": [(0.1, -1), (0.1, 1), (0.1, 0)],
        "in step": [(0.1, -1), (0.4, 0), (0.7, 1), (0.7, 1)],
    }
    schema = {
        "asset_id": "string",
        **dict.fromkeys(("strength", "trend", "target"), "double"),
    }
    rows = [(name, x, t, 1 + 2 * x - 3 * t) for name in points for x, t in points[name]]
    markets_df = make_df(
        spark, {"asset_id": "string", "market": "string"}, [(n, n) for n in points]
    )

    fits_df = fit_per_market(make_df(spark, schema, rows), markets_df)
    coefficients = {row[0]: row[2:] for row in values(fits_df)}

    assert coefficients.pop("plane") == pytest.approx((1, 2, -3))
    assert set(coefficients.values()) == {(None, None, None)}


def test_matching_recovers_masked_isins_from_fill_prices(spark, sample_dir):
    fills_df, assets_df, prices_df = tables(
        spark, sample_dir, "broker_exports", "assets", "price_history"
    )
    expected_matches = set(
        values(assets_df.join(fills_df, "isin", "left_semi"), "isin", "asset_id")
    )
    masked_isins = {isin for isin, _ in expected_matches}
    masked_assets_df = assets_df.withColumn("isin", F.lit(""))

    suggestions = values(
        suggest_assets(fills_df, masked_assets_df, prices_df), "isin", "asset_id"
    )

    is_correct = [
        pair in expected_matches for pair in suggestions if pair[0] in masked_isins
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert sum(is_correct) >= 0.75 * len(masked_isins)


def test_matching_requires_unambiguous_prices_or_normalized_isin_match(spark):
    assets_df = make_df(
        spark, "assets", [(1, "A", "XX1"), (2, "B", None), (3, "C", None), (4, "D", "")]
    )
    closes = {1: [5, 5], 2: [20, 21], 3: [20, 30], 4: [20, 30]}
    prices = [
        row
        for asset_id in closes
        for row in make_price_rows(asset_id, closes[asset_id])
    ]
    fills = {"xx1 ": [99, 99], "CLEAR": [20, 21], "TIED": [20, 30], "NOWHERE": [7, 7]}
    fills_df = make_df(
        spark,
        dict.fromkeys(("isin", "trade_date", "price"), "string"),
        [
            (isin, f"{n}-1-2024", str(p))
            for isin in fills
            for n, p in enumerate(fills[isin], 1)
        ],
    ).withColumn("exchange_code", F.lit("EX"))
    assert values(
        suggest_assets(fills_df, assets_df, make_df(spark, "price_history", prices))
    ) == [
        ("CLEAR", 2, "B", "prices", 2, 2, 2, 0),
        ("xx1 ", 1, "A", "spelling", None, None, None, None),
    ]


def test_matching_restricts_candidates_to_markets_of_known_exchange(spark):
    assets = [
        (1, "KNOWN.QA", "XX1"),
        (2, "twin.qa ", None),
        (3, "TWIN.QB", None),
        (4, None, None),
    ]
    closes = {2: [20, 21], 3: [20, 21], 4: [50, 51]}
    prices = [
        row
        for asset_id in closes
        for row in make_price_rows(asset_id, closes[asset_id])
    ]
    fills = {
        ("XX1", "EXA"): [5],
        ("HOME", "EXA"): [20, 21],
        ("ABROAD", "NEW"): [50, 51],
    }
    fills_df = make_df(
        spark,
        dict.fromkeys(("isin", "exchange_code", "trade_date", "price"), "string"),
        [
            (*key, f"{n}-1-2024", str(p))
            for key in fills
            for n, p in enumerate(fills[key], 1)
        ],
    )
    reference_dfs = make_df(spark, "assets", assets), make_df(
        spark, "price_history", prices
    )
    suggestions_df = suggest_assets(fills_df, *reference_dfs)
    assert values(suggestions_df, "isin", "asset_id") == [("ABROAD", 4), ("HOME", 2)]


def test_matching_handles_rare_market_and_missing_bar(spark):
    known_assets = [
        (100 + n, f"K{n}.{'QA' if n else 'RARE'}", f"XX{n}") for n in range(100)
    ]
    assets_df = make_df(spark, "assets", [*known_assets, (1, "WANTED.RARE", None)])
    prices_df = make_df(
        spark,
        "price_history",
        make_price_rows(1, [20]) + make_price_rows(1, [40], first=2),
    )
    fills = [(isin, "EXA", "1-1-2024", "5") for *_, isin in known_assets]
    fills += [("OPEN", "EXA", f"{n}-1-2024", f"{10 + 10 * n}") for n in (1, 2, 3)]
    schema = dict.fromkeys(("isin", "exchange_code", "trade_date", "price"), "string")
    suggestions_df = suggest_assets(make_df(spark, schema, fills), assets_df, prices_df)
    assert values(suggestions_df) == [("OPEN", 1, "WANTED.RARE", "prices", 3, 2, 2, 0)]


def test_matching_recovers_masked_subset_of_isins(spark, sample_dir):
    fills_df, assets_df, prices_df = tables(
        spark, sample_dir, "broker_exports", "assets", "price_history"
    )
    is_masked = F.xxhash64("isin") > 0
    expected_matches = values(
        assets_df.where(is_masked).join(fills_df, "isin", "left_semi"),
        "isin",
        "asset_id",
    )
    masked_isins = {isin for isin, _ in expected_matches}
    masked_assets_df = assets_df.withColumn("isin", F.when(~is_masked, F.col("isin")))

    suggestions = values(
        suggest_assets(fills_df, masked_assets_df, prices_df), "isin", "asset_id"
    )

    is_correct = [
        pair in expected_matches for pair in suggestions if pair[0] in masked_isins
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert sum(is_correct) >= 0.75 * len(masked_isins)
