"""Linear mixed model for repeated measures, fitted by restricted maximum likelihood (REML)::

    value = intercept + response_effect * responder + time_effect * day + subject effect + residual

The likelihood depends on the data only through within-subject moments and moments of the subject means, and the
latter are additive across subjects with the same number of observations. A single pass aggregates each group to one
row per arm and observation count, at most 2 * sqrt(n) rows for n observations. The likelihood is maximized using
these sufficient statistics.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cytotally.functions.expressions import join_exprs, alias_exprs

ESTIMATES = (
    "intercept",
    "response_effect",
    "time_effect",
    "response_se",
    "subject_variance",
    "residual_variance",
)

# Grid of subject-to-residual variance ratios used to bracket local optima.
_RATIO_GRID = np.concatenate([[0.0], np.logspace(-8, 13, 85)])


def fit_random_intercept(
    df: DataFrame, groups: Sequence[str], value_col: str, day_col: str
) -> DataFrame:
    """Fit one model per group to rows with a ``subject`` and a ``response`` of yes or no.

    Return ``n``, ``num_subjects`` and the estimates. The estimates are null if the fixed effects are collinear,
    no subject has repeated observations, or the best fit has zero residual variance.
    """
    subject_stats = df.groupBy(*groups, "response", "subject").agg(
        *alias_exprs(
            size="count(*)",
            t=f"avg({day_col})",
            y=f"avg({value_col})",
            tt=f"regr_sxx({value_col}, {day_col})",
            ty=f"regr_sxy({value_col}, {day_col})",
            yy=f"regr_syy({value_col}, {day_col})",
        )
    )
    strata = subject_stats.groupBy(*groups, "response", "size").agg(
        *alias_exprs(
            subjects="count(*)",
            t="avg(t)",
            y="avg(y)",
            between="array(regr_sxx(y, t), regr_sxy(y, t), regr_syy(y, t))",
            within="array(sum(tt), sum(ty), sum(yy))",
        )
    )

    def fit_group(key: tuple, moments: pd.DataFrame) -> pd.DataFrame:
        likelihood = _RestrictedLikelihood(moments.sort_values(["response", "size"]))
        return pd.DataFrame(
            [(*key, likelihood.n, moments["subjects"].sum(), *likelihood.estimates())]
        )

    fit_schema = StructType.fromDDL(
        f"n long, num_subjects long, {join_exprs(f'{name} double' for name in ESTIMATES)}"
    )
    return strata.groupBy(*groups).applyInPandas(
        fit_group, StructType([*df.select(*groups).schema, *fit_schema])
    )


class _RemlFit(NamedTuple):
    ratio: float
    deviance: float
    slope: float
    effects: np.ndarray
    covariance: np.ndarray
    residual_variance: float


class _RestrictedLikelihood:
    """A group's restricted likelihood as a function of the subject-to-residual variance ratio."""

    def __init__(self, strata: pd.DataFrame):
        self.sizes = strata["size"].to_numpy()
        self.subjects = strata["subjects"].to_numpy()
        self.n = int(self.sizes @ self.subjects)
        self.means = np.column_stack(
            [
                np.ones(len(strata)),
                strata["response"] == "yes",
                strata["t"],
                strata["y"],
            ]
        )
        self.between = np.stack(strata["between"].to_list())
        self.within = np.stack(strata["within"].to_list()).sum(axis=0)

    def estimates(self) -> list[float]:
        """Return the values of ``ESTIMATES``, or NaNs (which Spark reads as null) if the model can't be fitted."""
        best_fit = self._optimum() if self._is_estimable() else None
        if best_fit is None:
            return [np.nan] * len(ESTIMATES)
        subject_variance = best_fit.ratio * best_fit.residual_variance
        return [
            *best_fit.effects,
            np.sqrt(best_fit.covariance[1, 1]),
            subject_variance,
            best_fit.residual_variance,
        ]

    def _is_estimable(self) -> bool:
        arms, days = self.means[:, 1], self.means[:, 2]
        days_vary = (
            self.within[0] > 0
            or self.between[:, 0].any()
            or len(set(zip(arms, days))) > 2
        )
        if len(set(arms)) < 2 or not days_vary or self.sizes.max() < 2 or self.n <= 3:
            return False
        # The likelihood is unbounded if the within-subject fit is exact and degrees of freedom remain.
        tt, ty, yy = self.within
        within_dof = self.n - self.subjects.sum() - (tt > 0)
        if within_dof > 0:
            return yy - (ty**2 / tt if tt > 0 else 0) > 1e-13 * yy
        gram = self._products(self.sizes, self.within)
        return np.linalg.det(gram) > 1e-14 * np.linalg.det(gram[:3, :3]) * gram[3, 3]

    def _products(self, weights: np.ndarray, within: np.ndarray | float) -> np.ndarray:
        """Return the Gram matrix of (1, responder, day, value), weighting the subject means by stratum."""
        gram = (self.means.T * weights * self.subjects) @ self.means
        tt, ty, yy = weights @ self.between + within
        gram[2:, 2:] += [[tt, ty], [ty, yy]]
        return gram

    def _at(self, ratio: float) -> _RemlFit:
        weights = self.sizes / (1 + self.sizes * ratio)
        gram = self._products(weights, self.within)
        gram_derivative = self._products(-(weights**2), 0.0)
        gram_inverse = np.linalg.inv(gram[:3, :3])
        effects = gram_inverse @ gram[:3, 3]
        contrast = np.append(-effects, 1)
        rss = max(contrast @ gram @ contrast, np.finfo(float).tiny)
        dof = self.n - 3
        deviance = (
            dof * np.log(rss)
            + self.subjects @ np.log1p(self.sizes * ratio)
            + np.linalg.slogdet(gram[:3, :3]).logabsdet
        )
        slope = (
            dof * (contrast @ gram_derivative @ contrast) / rss
            + self.subjects @ weights
            + np.trace(gram_inverse @ gram_derivative[:3, :3])
        )
        return _RemlFit(
            ratio, deviance, slope, effects, gram_inverse * rss / dof, rss / dof
        )

    def _optimum(self) -> _RemlFit | None:
        """Return the lowest-deviance fit among ratio 0 and the local minima; None if the largest ratio fits better."""
        grid_fits = [self._at(ratio) for ratio in _RATIO_GRID]
        local_minima = [
            self._turn(low, high)
            for low, high in zip(grid_fits, grid_fits[1:])
            if low.slope < 0 <= high.slope
        ]
        best_fit = min([grid_fits[0], *local_minima], key=lambda fit: fit.deviance)
        return None if grid_fits[-1].deviance < best_fit.deviance - 1e-6 else best_fit

    def _turn(self, low: _RemlFit, high: _RemlFit) -> _RemlFit:
        for _ in range(45):
            mid = self._at((low.ratio + high.ratio) / 2)
            low, high = (mid, high) if mid.slope < 0 else (low, mid)
        return high
