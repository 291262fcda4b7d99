"""A momentum score: the estimated probability that an asset closes higher a few bars later."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields
from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewatch.operators.backtests import lead_close_sql
from closewatch.operators.indicators import rsi, with_running_totals
from closewatch.operators.series import DATE_ASC_WINDOW
from closewatch.schemas import BAR_KEY
from closewatch.session import materialize
from closewatch.settings import DEFAULT_WINDOWS
from closewatch.sources import folders

HORIZON = 5
SLOW_RSI_WINDOW = 20

# Minimal L2 regularization to keep the weights finite if the training data is perfectly separable.
_RIDGE_PENALTY = 1e-3


def examples(closes: DataFrame) -> DataFrame:
    """Build features and labels for the bars that have all indicators.

    The features, `rsi` and `slow_rsi`, have no lookahead. `slow_rsi` falls back to `rsi` until a
    series has enough history. The label `went_up` is null until the `outcome_date` bar is stored.
    """
    return (
        with_running_totals(closes)
        .withColumns(
            {"rsi": rsi(DEFAULT_WINDOWS.rsi), "slow_rsi": rsi(SLOW_RSI_WINDOW)}
        )
        .selectExpr(
            *BAR_KEY,
            "bar_no",
            "rsi",
            "coalesce(slow_rsi, rsi) AS slow_rsi",
            f"{lead_close_sql(HORIZON)} > close_price AS went_up",
            f"lead(bar_date, {HORIZON}) OVER {DATE_ASC_WINDOW} AS outcome_date",
        )
        .filter(f"rsi IS NOT NULL AND bar_no >= {DEFAULT_WINDOWS.long}")
        .drop("bar_no")
    )


@dataclass(frozen=True)
class MomentumModel:
    """A logistic regression on the RSI over two windows, with its training cutoff date."""

    trained_before: date
    intercept: float
    rsi_weight: float = 0.0
    slow_rsi_weight: float = 0.0

    @classmethod
    def train(cls, samples: DataFrame, before: date) -> MomentumModel:
        """Fit on all `examples` whose outcome was known before the date `before`.

        Samples are pre-aggregated into bins by rounded RSI values. The optimizer then iterates
        over at most 101 x 101 x 2 weighted rows, regardless of history length.
        """
        bin_counts = materialize(
            samples.filter(f"outcome_date < DATE '{before.isoformat()}'")
            .selectExpr(
                "array(rint(rsi), rint(slow_rsi)) AS point", "double(went_up) AS label"
            )
            .groupBy("point", "label")
            .agg(F.expr("double(count(*)) AS bars"))
        )
        positives, negatives = bin_counts.selectExpr(
            "sum(bars * label)", "sum(bars * (1 - label))"
        ).first()
        if not positives or not negatives:
            return cls(
                before, intercept=log(((positives or 0) + 1) / ((negatives or 0) + 1))
            )
        regression = LogisticRegression(weightCol="bars", regParam=_RIDGE_PENALTY)
        model = regression.fit(
            bin_counts.withColumn("features", array_to_vector(F.col("point")))
        )
        return cls(before, model.intercept, *map(float, model.coefficients))

    def score(self, samples: DataFrame) -> DataFrame:
        """Add the predicted probability as `score` to the output of `examples`."""
        log_odds = (
            self.intercept
            + self.rsi_weight * F.col("rsi")
            + self.slow_rsi_weight * F.col("slow_rsi")
        )
        return samples.withColumn("score", 1 / (1 + F.exp(-log_odds)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON line to the new directory `path`."""
        columns = (F.lit(value).alias(name) for name, value in asdict(self).items())
        folders.publish_atomically(
            spark, path, spark.range(1, numPartitions=1).select(*columns).write.json
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MomentumModel:
        weights_ddl = ", ".join(f"{field.name} double" for field in fields(cls)[1:])
        schema = f"trained_before date, {weights_ddl}"
        return cls(*spark.read.json(path, schema, mode="FAILFAST").first())
