"""Per-cohort minimum covariance determinant (MCD) estimation using only DataFrame functions.

Concentration steps (C-steps) follow Rousseeuw and Van Driessen (Technometrics 1999), initialized
at the medians and with ridge regularization as in Boudt et al. (Statistics and Computing 2020).
Each step needs the moments of each cohort's nearest points. Moments are pre-aggregated into narrow
distance buckets (`ring`) before the shuffle, and buckets are included by increasing distance, with
a fractional weight for the last one. Every step therefore considers all points, only buckets are
sorted, and cohorts can be of any size.

Points have `cohort` and `vector` columns. Matrices are arrays in row-major order.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.operators.joins import salted_join
from closewatch.session import materialize

_RINGS_PER_UNIT = 64
_SETTLED_LOG_DETERMINANT = 0.002
_NORMAL_QUARTILE_RANGE = 1.349

# Each cohort's estimate takes a few hundred bytes.
_COHORTS_PER_TASK = 50_000
_MAX_BROADCAST_COHORTS = 100_000


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(400)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(share: float, dof: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def _invert_covariance(estimates: DataFrame, dim: int) -> DataFrame:
    """Replace `covariance` with `precision` and `log_determinant` using the sweep operator."""
    row = f"int(cell DIV {dim})"
    column = f"(cell % {dim})"
    pivot = f"swept.cells[k * {dim + 1}]"
    sweep_sql = f"""aggregate(
        sequence(0, {dim - 1}),
        struct(covariance AS cells, 0D AS log_determinant),
        (swept, k) -> struct(
            transform(swept.cells, (value, cell) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / value
                WHEN {row} = k OR {column} = k THEN value / {pivot}
                ELSE value
                    - swept.cells[{row} * {dim} + k] * swept.cells[k * {dim} + {column}] / {pivot}
            END) AS cells,
            swept.log_determinant + ln({pivot}) AS log_determinant))"""
    return estimates.withColumn("swept", F.expr(sweep_sql)).selectExpr(
        "* EXCEPT (covariance, swept)",
        "transform(swept.cells, value -> -value) AS precision",
        "swept.log_determinant",
    )


class RobustCovariance:
    """Estimates location and scatter from the most concentrated `support` fraction of each cohort.

    `points` should be materialized. `floors` gives a minimum standard deviation per dimension,
    whose square is added to the covariance diagonal. This keeps the matrix invertible when most
    points are identical and sets the scale below which differences are negligible. Iteration stops
    when no cohort's determinant is still decreasing, or after `max_steps`.
    """

    def __init__(
        self,
        points: DataFrame,
        floors: Sequence[float],
        support: float = 0.75,
        max_steps: int = 12,
    ) -> None:
        self._floors = floors
        self._support = support
        self._axes = range(len(floors))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        points = points.select("cohort", "vector")
        # The initial estimate is not a subset covariance, so the first step may raise the determinant.
        self.estimates = materialize(
            self._start(points).withColumn("log_determinant", F.col("previous"))
        )
        self._n_cohorts = self.estimates.count()
        for _ in range(max_steps):
            updated = self._concentrate(points).coalesce(
                1 + self._n_cohorts // _COHORTS_PER_TASK
            )
            self.estimates = materialize(updated)
            not_converged = (
                F.col("previous") - F.col("log_determinant") > _SETTLED_LOG_DETERMINANT
            )
            if self.estimates.filter(not_converged).isEmpty():
                break

    def with_distances(self, points: DataFrame) -> DataFrame:
        """Add the cohort's `population` and each point's Mahalanobis `squared_distance`."""
        if self._n_cohorts <= _MAX_BROADCAST_COHORTS:
            joined = points.join(F.broadcast(self.estimates), "cohort", "left")
        else:
            joined = salted_join(points, self.estimates, ["cohort"], "left")
        terms = (
            f"{1 + (i < j)} * precision[{i * len(self._axes) + j}]"
            f" * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
            for i, j in self._pairs
        )
        return joined.withColumn("squared_distance", F.abs(F.expr(" + ".join(terms))))

    def _estimate(self, rows: DataFrame, centre: list[str], scatter: dict) -> DataFrame:
        covariance_exprs = (
            f"{scatter.get((min(i, j), max(i, j)), '0')} + {(i == j) * self._floors[i] ** 2}D"
            for i, j in product(self._axes, repeat=2)
        )
        estimates = rows.selectExpr(
            "cohort",
            "population",
            "previous",
            f"array({', '.join(centre)}) AS centre",
            f"array({', '.join(covariance_exprs)}) AS covariance",
        )
        return _invert_covariance(estimates, len(self._axes))

    def _start(self, points: DataFrame) -> DataFrame:
        quartiles = points.groupBy("cohort").agg(
            F.count("*").alias("population"),
            F.lit(math.inf).alias("previous"),
            *(
                F.expr(
                    f"approx_percentile(vector[{i}], array(0.25, 0.5, 0.75), 1000) AS q{i}"
                )
                for i in self._axes
            ),
        )
        variances = {
            (i, i): f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_QUARTILE_RANGE}, 2)"
            for i in self._axes
        }
        return self._estimate(quartiles, [f"q{i}[1]" for i in self._axes], variances)

    def _concentrate(self, points: DataFrame) -> DataFrame:
        moments = {f"m{i}": f"vector[{i}]" for i in self._axes}
        moments |= {f"m{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._pairs}
        bucket = F.expr(f"floor(log1p(squared_distance) * {_RINGS_PER_UNIT}) AS ring")
        bucket_sums = (
            self.with_distances(points)
            .groupBy(
                "cohort",
                "population",
                F.col("log_determinant").alias("previous"),
                bucket,
            )
            .agg(
                F.expr("count(*) AS n"),
                *(F.expr(f"sum({x}) AS {m}") for m, x in moments.items()),
            )
        )
        n_preceding = "sum(n) OVER (PARTITION BY cohort ORDER BY ring) - n"
        weight = F.expr(
            f"least((ceil({self._support} * population) - ({n_preceding})) / n, 1D)"
        )
        means = (
            bucket_sums.withColumn("share", weight)
            .filter("share > 0")
            .groupBy("cohort", "population", "previous")
            .agg(
                *(F.expr(f"sum(share * {m}) / sum(share * n) AS {m}") for m in moments)
            )
        )
        # The consistency factor corrects for the lower variance of a truncated normal distribution.
        cutoff = chi_square_quantile(self._support, len(self._axes))
        correction = self._support / chi_square_cdf(cutoff, len(self._axes) + 2)
        scatter = {
            (i, j): f"{correction}D * (m{i}_{j} - m{i} * m{j})" for i, j in self._pairs
        }
        return self._estimate(means, [f"m{i}" for i in self._axes], scatter)
