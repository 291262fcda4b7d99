"""Cluster assets by price behaviour so that each cluster can have its own indicator settings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.operators.backtests import relative_change_sql
from closewatch.operators.series import DATE_ASC_WINDOW
from closewatch.session import materialize

FEATURES = ("volatility", "up_share")

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def compute_price_features(
    closes: DataFrame, min_periods: int = 20, cap: float = 0.2
) -> DataFrame:
    """Compute each asset's mean absolute return and its fraction of positive returns.

    Assets with fewer than `min_periods` returns are dropped. Absolute returns are clipped to `cap`
    so that a single unadjusted stock split does not dominate an asset's volatility.
    """
    return (
        closes.selectExpr(
            "*", f"lag(close_price) OVER {DATE_ASC_WINDOW} AS previous_close"
        )
        .filter("previous_close > 0")
        .selectExpr(
            "asset_id",
            f"{relative_change_sql('previous_close', 'close_price')} AS move",
        )
        .groupBy("asset_id")
        .agg(
            F.expr(f"avg(least(abs(move), {cap}D)) AS volatility"),
            F.expr("count_if(move > 0) / count(*) AS up_share"),
            F.expr("count(*) AS moves"),
        )
        .filter(f"moves >= {min_periods}")
        .drop("moves")
    )


def cluster_assets(
    price_features: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add a k-means `cluster` column, using standardized features from `compute_price_features`."""
    assets = materialize(price_features)
    stats = assets.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in FEATURES)
    ).first()
    standardized = [
        f"({name} - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not standardized:
        return assets.withColumn("cluster", F.lit(0))
    feature_vector = array_to_vector(F.expr(f"array({', '.join(standardized)})"))
    assembled = assets.withColumn("features", feature_vector)
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit(
        assembled
    )
    return model.transform(assembled).drop("features")
