"""Minimum covariance determinant (MCD) estimation for many cohorts in parallel, in Spark SQL.

Concentration steps (C-steps; Rousseeuw and Van Driessen 1999) run over all rows from several initial estimates
at once: the sample mean and covariance, the medians, and a few sampled points. Each step needs the rows closest
to the previous fit. It aggregates their moments into narrow distance bins, which allows map-side aggregation,
then takes bins in order of increasing distance until it has enough rows, weighting the last bin proportionally.
A cohort's rows therefore never need to be sorted or collected, regardless of its size.

Each covariance is regularized by adding the identity (as in Boudt et al. 2020), which keeps it invertible when a
feature is constant across most rows. Scale each feature so that one unit is its smallest meaningful difference.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cartoncast.errors import SettingsError
from cartoncast.llm.corpus import broadcast_if_small, checkpoint_table

_RINGS_PER_DOUBLING = 32
# Fraction of normally distributed data retained for the final reweighted estimate.
_REWEIGHTING_QUANTILE = 0.975


@dataclass(frozen=True)
class RobustFit:
    """MCD estimator for points with a non-null ``cohort`` and feature columns ``x0``, ``x1``, etc."""

    dimensions: int
    # Fraction of each cohort used for the estimate. The remaining rows may be arbitrarily extreme outliers.
    support: float = 0.6
    # A fit has converged when a step reduces its log determinant by less than this.
    tolerance: float = 0.01
    # Number of initial centers sampled by hash. Higher values lower the risk of converging to a local minimum.
    drawn_starts: int = 3

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or self.tolerance <= 0:
            raise SettingsError(
                "support must be from 0.5 to under 1, and tolerance positive"
            )

    def estimates(self, points: DataFrame) -> DataFrame:
        """Estimate the ``center``, row-major ``precision`` matrix and covariance ``log_det`` for each ``cohort``."""
        active_df = checkpoint_table(self._starts(points), "robust-starts")
        converged_df = active_df.limit(0)
        while n_active := active_df.count():
            updated_df = checkpoint_table(
                self._concentrate(points, active_df, n_active), "robust-step"
            )
            converged_df = converged_df.unionByName(
                updated_df.filter(f"gain < {self.tolerance}").drop("gain")
            )
            active_df = updated_df.filter(f"gain >= {self.tolerance}").drop("gain")

        best_fit = expr(
            "min_by(struct(center, precision), struct(log_det, start)) AS best"
        )
        raw_fits_df = checkpoint_table(
            converged_df.groupBy("cohort").agg(best_fit).select("cohort", "best.*"),
            "robust-raw",
        )
        cutoff = chi_square_quantile(
            _REWEIGHTING_QUANTILE, self.dimensions
        ) * self._consistency(self.support)
        inliers_df = self.distances(points, raw_fits_df).filter(f"distance <= {cutoff}")
        moments_df = inliers_df.groupBy("cohort").agg(*self._sums())
        return checkpoint_table(
            self._solve(
                moments_df, ["cohort"], self._consistency(_REWEIGHTING_QUANTILE)
            ),
            "robust-estimates",
        )

    def distances(
        self, points: DataFrame, fits: DataFrame, n_fits: int | None = None
    ) -> DataFrame:
        """Join each point to every fit for its cohort and add the squared Mahalanobis ``distance``."""
        p = self.dimensions
        estimated_bytes = (n_fits or fits.count()) * (8 * p * (p + 1) + 256)
        terms = (
            f"{1 if i == j else 2} * precision[{i * p + j}] * (x{i} - center[{i}]) * (x{j} - center[{j}])"
            for i, j in combinations_with_replacement(range(p), 2)
        )
        joined_df = points.join(broadcast_if_small(fits, estimated_bytes), "cohort")
        return joined_df.selectExpr("*", f"{' + '.join(terms)} AS distance")

    def _starts(self, points: DataFrame) -> DataFrame:
        p = self.dimensions
        empirical_df = self._solve(
            points.groupBy("cohort").agg(*self._sums()), ["cohort"]
        )
        # Round to limit the number of distinct values that the exact median has to track.
        medians_expr = (
            f"array({', '.join(f'median(round(x{i}, 1))' for i in range(p))})"
        )
        point_expr = f"array({', '.join(f'x{i}' for i in range(p))})"
        sample_exprs = [
            f"min_by({point_expr}, xxhash64({seed}, {point_expr}))"
            for seed in range(self.drawn_starts)
        ]
        spherical_df = (
            points.groupBy("cohort")
            .agg(expr(f"array({', '.join([medians_expr, *sample_exprs])}) AS centers"))
            .selectExpr("cohort", "posexplode(centers) AS (start, center)")
            .withColumn(
                "precision",
                lit([float(index % (p + 1) == 0) for index in range(p * p)]),
            )
        )
        initial_fits_df = spherical_df.unionByName(
            empirical_df.selectExpr("cohort", "-1 AS start", "center", "precision")
        )
        return initial_fits_df.selectExpr("*", "double('Infinity') AS log_det")

    def _concentrate(
        self, points: DataFrame, fits: DataFrame, n_fits: int
    ) -> DataFrame:
        keys = ["cohort", "start", "previous"]
        distance_bin = expr(
            f"floor({_RINGS_PER_DOUBLING} * log2(1 + distance)) AS ring"
        )
        distances_df = self.distances(points, fits, n_fits).withColumnRenamed(
            "log_det", "previous"
        )
        support_size_expr = f"least(total, greatest(ceil({self.support}D * total), (total + {self.dimensions + 1}) DIV 2))"
        bins_df = (
            distances_df.groupBy(*keys, distance_bin)
            .agg(*self._sums())
            .selectExpr(
                "*",
                "sum(n) OVER (PARTITION BY cohort, start ORDER BY ring) - n AS inside",
                "sum(n) OVER (PARTITION BY cohort, start) AS total",
            )
            .selectExpr("*", f"least(({support_size_expr} - inside) / n, 1) AS share")
            .filter("share > 0")
        )
        moments_df = bins_df.groupBy(*keys).agg(
            *(expr(f"sum(share * {name}) AS {name}") for name in self._moments())
        )
        return (
            self._solve(moments_df, keys)
            .withColumn("gain", expr("previous - log_det"))
            .drop("previous")
        )

    def _solve(
        self, moments_df: DataFrame, keys: list[str], consistency_factor: float = 1.0
    ) -> DataFrame:
        """Compute the means, then the inverse and log determinant of the covariance by Gauss-Jordan elimination."""
        p = self.dimensions
        covariance_expr = ", ".join(
            f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
            for i in range(p)
            for j in range(p)
        )
        pivot = f"m.cells[k * {p + 1}]"
        in_pivot_row = f"cell DIV {p} = k"
        in_pivot_column = f"cell % {p} = k"
        elimination_expr = f"""transform(m.cells, (value, cell) -> CASE
            WHEN {in_pivot_row} AND {in_pivot_column} THEN 1 / {pivot}
            WHEN {in_pivot_row} THEN value / {pivot}
            WHEN {in_pivot_column} THEN -value / {pivot}
            ELSE value - m.cells[cell - cell % {p} + k] * m.cells[k * {p} + cell % {p}] / {pivot} END)"""
        inverse_expr = f"""aggregate(sequence(0, {p - 1}), struct(array({covariance_expr}) AS cells, 0D AS log_det),
            (m, k) -> struct({elimination_expr} AS cells, m.log_det + ln({pivot}) AS log_det))"""
        center_expr = f"array({', '.join(f's{i} / n' for i in range(p))}) AS center"
        solved_df = moments_df.selectExpr(
            *keys, center_expr, f"{inverse_expr} AS inverse"
        )
        return solved_df.selectExpr(
            *keys, "center", "inverse.cells AS precision", "inverse.log_det"
        )

    def _moments(self) -> dict[str, str]:
        axes = range(self.dimensions)
        products = {
            f"s{i}_{j}": f"x{i} * x{j}"
            for i, j in combinations_with_replacement(axes, 2)
        }
        return {"n": "1"} | {f"s{i}": f"x{i}" for i in axes} | products

    def _sums(self) -> list:
        return [
            expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        ]

    def _consistency(self, fraction: float) -> float:
        """Return the consistency factor for a covariance estimated from the central ``fraction`` of normal data."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, self.dimensions), self.dimensions + 2
        )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    half_value = value / 2
    shapes = (dof / 2 + k for k in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection on the CDF."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
