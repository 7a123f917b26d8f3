"""Principal component analysis (PCA) from a covariance matrix that Spark computes in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cytotally.functions.expressions import any_of, join_exprs, alias_exprs


@dataclass(frozen=True)
class Component:
    """A principal component: unit-norm ``loadings`` by feature, its ``variance`` and its explained variance ratio."""

    loadings: dict[str, float]
    centre: dict[str, float]
    variance: float
    explained: float

    @property
    def score(self) -> str:
        """The SQL expression that projects a point onto this component."""
        return " + ".join(
            f"({name} - {mean!r}D) * {self.loadings[name]!r}D"
            for name, mean in self.centre.items()
        )


def principal_components(points: DataFrame, features: Sequence[str]) -> list[Component]:
    """Compute the principal components of the centred, unscaled points, in descending order of variance.

    Each is oriented so that its largest-magnitude loading is positive. Returns an empty list if all points are equal.
    """
    lower_indices = np.tril_indices(len(features))
    moments = points.agg(
        *alias_exprs(
            varies=any_of(f"min({name}) < max({name})" for name in features),
            centre=f"array({join_exprs(f'avg({name})' for name in features)})",
            covariances=f"array({join_exprs(f'covar_samp({features[i]}, {features[j]})' for i, j in zip(*lower_indices))})",
        )
    ).first()
    if not moments["varies"]:
        return []
    covariance = np.zeros((len(features),) * 2)
    covariance[lower_indices] = moments["covariances"]
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return [
        Component(
            loadings=dict(
                zip(
                    features,
                    (vector * np.sign(vector[np.abs(vector).argmax()])).tolist(),
                )
            ),
            centre=dict(zip(features, moments["centre"])),
            variance=variance,
            explained=variance / float(covariance.trace()),
        )
        for variance, vector in zip(
            eigenvalues.clip(min=0)[::-1].tolist(), eigenvectors.T[::-1]
        )
    ]
