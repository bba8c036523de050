"""Linear models fitted via the normal equations, whose sums Spark aggregates without shuffling the input rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviations and eigenvalues below this are treated as floating-point noise.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. The solution is not unique if features are constant or collinear."""

    intercept: float
    slopes: Mapping[str, float]
    rows: int
    is_unique: bool

    def prediction(self) -> Column:
        """Return an expression that predicts the target from the feature columns."""
        return sum(
            (slope * F.col(name) for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit ordinary least squares, or return None for empty input. `df` must have no nulls and should be materialized."""
    problem = _Problem.of(df, features, target)
    return problem.solve(F.lit(1.0))[0] if problem else None


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    prior_stddevs: Mapping[str, float],
) -> LinearModel | None:
    """Fit a ridge regression with a zero-mean prior on each slope listed in `prior_stddevs`.

    The penalty scales with the residual variance of an OLS fit, so smaller or noisier samples shrink those slopes
    further towards 0. With no residual degrees of freedom the variance is unknown, and those slopes are set to 0.
    """
    problem = _Problem.of(df, features, target)
    if problem is None:
        return None
    ols_model, _ = problem.solve(F.lit(1.0))
    (rss,) = df.agg(F.sum((F.col(target) - ols_model.prediction()) ** 2)).first()
    degrees_of_freedom = problem.count - 1 - np.count_nonzero(problem.scales)
    variance = rss / degrees_of_freedom if degrees_of_freedom > 0 else np.inf
    return problem.solve(
        F.lit(1.0),
        penalties={
            name: variance / stddev**2 for name, stddev in prior_stddevs.items()
        },
    )[0]


def fit_huber(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    threshold: float,
    weight: Column | None = None,
    tolerance: float = 1e-7,
) -> LinearModel | None:
    """Minimise the Huber loss by iteratively reweighted least squares, to a relative `tolerance` on the loss.

    The loss is convex and decreases with every iteration. MLlib's Huber regression is unsuitable here because it
    multiplies the threshold by a scale parameter that it estimates from the data.
    """
    problem = _Problem.of(df, features, target)
    if problem is None:
        return None
    weight = F.lit(1.0) if weight is None else weight
    # Initialise at the median to limit the influence of outliers from the first iteration.
    prediction = F.lit(problem.median)
    previous_loss = np.inf
    while True:
        residual = F.col(target) - prediction
        huber_weight = threshold / F.greatest(F.abs(residual), F.lit(threshold))
        model, loss = problem.solve(
            weight * huber_weight, weight * huber_loss(residual, threshold)
        )
        if not np.isfinite(loss):
            raise ArithmeticError(f"the loss of {target} is not a finite number")
        if previous_loss - loss <= tolerance * loss:
            return model
        prediction = model.prediction()
        previous_loss = loss


def huber_loss(residual: Column, threshold: float) -> Column:
    """Return the Huber loss, which is quadratic up to the threshold and linear beyond it."""
    abs_residual = F.abs(residual)
    return F.when(abs_residual <= threshold, abs_residual * abs_residual / 2).otherwise(
        threshold * (abs_residual - threshold / 2)
    )


@dataclass(frozen=True)
class _Problem:
    """Training data, with the means and scale factors used to standardise the features for numerical stability."""

    rows: DataFrame
    features: Sequence[str]
    target: str
    count: int
    median: float
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], target: str
    ) -> "_Problem | None":
        count, median, means, stddevs = df.agg(
            F.count("*"),
            F.percentile_approx(target, 0.5, 100),
            F.array(*map(F.avg, features)),
            F.array(*map(F.stddev_pop, features)),
        ).first()
        if count == 0:
            return None
        scales = [
            1 / stddev if stddev > RANK_TOLERANCE * abs(mean) else 0.0
            for mean, stddev in zip(means, stddevs)
        ]
        return cls(df, features, target, count, float(median), means, scales)

    def solve(
        self,
        weight: Column,
        loss: Column | None = None,
        penalties: Mapping[str, float] | None = None,
    ) -> tuple[LinearModel, float]:
        """Fit weighted least squares and sum `loss` in a single pass. `penalties` holds per-feature L2 penalties."""
        scaling_params = zip(self.features, self.means, self.scales)
        standardised = [
            (F.col(name) - mean) * scale for name, mean, scale in scaling_params
        ]
        terms = [F.lit(1.0), *standardised, F.col(self.target)]
        n_coefs = len(terms) - 1
        upper_indices = [(i, j) for i in range(n_coefs) for j in range(i, n_coefs + 1)]
        design_df = self.rows.select(
            weight.alias("weight"),
            (F.lit(0.0) if loss is None else loss).alias("loss"),
            *(term.alias(f"term{i}") for i, term in enumerate(terms)),
        )
        sums_of_products = [
            f"sum(weight * term{i} * term{j})" for i, j in upper_indices
        ]
        total_loss, *sums = design_df.selectExpr("sum(loss)", *sums_of_products).first()

        gram = np.zeros((n_coefs + 1, n_coefs + 1))
        for (i, j), value in zip(upper_indices, sums):
            gram[i, j] = gram[j, i] = value
        for name, penalty in (penalties or {}).items():
            i = 1 + self.features.index(name)
            diagonal = (
                gram[i, i] + penalty * self.scales[i - 1] ** 2
                if self.scales[i - 1]
                else np.inf
            )
            # Normalise the equation by its diagonal to keep it on the same scale as the others for any penalty.
            gram[i] *= self.count / diagonal
            gram[i, i] = self.count
        solution, _, rank, _ = np.linalg.lstsq(
            gram[:n_coefs, :n_coefs], gram[:n_coefs, n_coefs], rcond=RANK_TOLERANCE
        )
        slopes = solution[1:] * self.scales
        intercept = float(solution[0] - slopes @ self.means)
        return (
            LinearModel(
                intercept,
                dict(zip(self.features, slopes.tolist())),
                self.count,
                rank == n_coefs,
            ),
            total_loss,
        )
