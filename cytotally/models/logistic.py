"""Logistic regression with L2 (ridge) regularization.

Newton's method converges in about five passes over the data, and the models for all cross-validation folds
are fitted in the same passes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from cytotally.functions.expressions import join_exprs, alias_exprs

# The objective is the mean log loss plus PENALTY times the sum of squared weights. The intercept is not penalized.
PENALTY = 0.005

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @property
    def log_odds(self) -> str:
        terms = (f"{weight!r}D * {feature}" for feature, weight in self.weights.items())
        return f"({self.intercept!r}D + {' + '.join(terms)})"

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        coefficients = {"intercept": self.intercept, **self.weights}
        return spark.range(1, numPartitions=1).select(
            *alias_exprs(**{name: f"{x!r}D" for name, x in coefficients.items()})
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        """Load a model serialized by ``to_table``."""
        weights = table.first().asDict()
        return cls(weights.pop("intercept"), weights)


def sigmoid(log_odds: str) -> str:
    """Build a SQL expression for the probability of label 1."""
    return f"(1 / (1 + exp(-{log_odds})))"


def log_loss(log_odds: str) -> str:
    """Build an overflow-safe SQL expression for the log loss against ``label``, using the natural logarithm."""
    return (
        f"(greatest({log_odds}, 0) + log1p(exp(-abs({log_odds}))) - label * {log_odds})"
    )


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    num_models: int = 1,
    penalty: float = PENALTY,
) -> list[LogisticModel | None]:
    """Fit one model per value of the zero-based ``model`` column to predict a ``label`` of 0 or 1.

    Models whose examples lack either class are returned as None. Every iteration scans ``examples``, so cache it.
    """
    size = len(features) + 1
    terms = ["1", *features]
    upper_indices = list(zip(*np.triu_indices(size)))
    aggregates = alias_exprs(
        has_both_classes="min(label) < max(label)",
        loss=f"avg({log_loss('log_odds')})",
        gradient=f"array({join_exprs(f'avg((chance - label) * {term})' for term in terms)})",
        curvature=f"array({join_exprs(f'avg(chance * (1 - chance) * {terms[i]} * {terms[j]})' for i, j in upper_indices)})",
    )
    solvers = [_NewtonSolver(size, penalty) for _ in range(num_models)]
    for _ in range(_MAX_ITERATIONS):
        trial_coefficients = join_exprs(
            f"{value!r}D" for solver in solvers for value in solver.trial.tolist()
        )
        log_odds = " + ".join(
            f"trials[model * {size} + {index}] * {term}"
            for index, term in enumerate(terms)
        )
        scored = examples.select(
            "*",
            *alias_exprs(
                trials=f"array({trial_coefficients})",
                log_odds=log_odds,
                chance=sigmoid("log_odds"),
            ),
        )
        model_stats = (
            scored.groupBy("model")
            .agg(*aggregates)
            .filter("has_both_classes")
            .collect()
        )
        converged_by_model = {
            row["model"]: solvers[row["model"]].advance(row) for row in model_stats
        }
        if all(converged_by_model.values()):
            return [
                solver.model(features) if model_id in converged_by_model else None
                for model_id, solver in enumerate(solvers)
            ]
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_ITERATIONS} passes."
    )


class _NewtonSolver:
    """Newton's method with backtracking for a single model. A step that increases the objective is halved."""

    def __init__(self, size: int, penalty: float):
        self.ridge = np.array([0.0] + [penalty] * (size - 1))
        self.trial = self.best = np.zeros(size)
        self.best_objective = np.inf

    def advance(self, stats: Row) -> bool:
        """Update the trial coefficients from their mean loss, gradient and Hessian. Return True on convergence."""
        objective = stats["loss"] + self.ridge @ self.trial**2
        if objective > self.best_objective + _TOLERANCE:
            self.trial = (self.trial + self.best) / 2
            return False
        upper_triangle = np.zeros((len(self.trial),) * 2)
        upper_triangle[np.triu_indices(len(self.trial))] = stats["curvature"]
        hessian = (
            upper_triangle + np.triu(upper_triangle, 1).T + 2 * np.diag(self.ridge)
        )
        gradient = np.array(stats["gradient"]) + 2 * self.ridge * self.trial
        step = np.linalg.solve(hessian, gradient)
        self.best, self.best_objective, self.trial = (
            self.trial,
            objective,
            self.trial - step,
        )
        return gradient @ step < _TOLERANCE * objective

    def model(self, features: Sequence[str]) -> LogisticModel:
        intercept, *weights = self.trial.tolist()
        return LogisticModel(intercept, dict(zip(features, weights)))
