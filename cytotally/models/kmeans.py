"""K-means clustering that is deterministic regardless of how the data is partitioned.

The points are summarized by a coreset (Bachem, Lucic and Krause, 2017): a small weighted sample in which a point's
sampling probability grows with its potential contribution to the cost, so that both outliers and dense clusters are
represented. Multiple restarts run cheaply on the coreset, and the best result is refined with Lloyd's algorithm on
the full data, which then needs only a few iterations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.sources.scratch import cached

_CORESET_SIZE = 8000
_NUM_RESTARTS = 24
_MAX_ITERATIONS = 200

# Refinement has converged once at most this fraction of the points would be reassigned to another cluster.
_CONVERGENCE_FRACTION = 0.005


@dataclass(frozen=True)
class Clustering:
    """Assigns points to the nearest centre in ``anchors``. ``means`` and ``sizes`` describe the resulting clusters."""

    features: Sequence[str]
    anchors: np.ndarray
    means: np.ndarray
    sizes: Sequence[int]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cluster`` and its ``distance`` from that cluster's mean."""
        distance = f"sqrt({_squared_distances(self.features, self.means)}[cluster])"
        return points.select(
            "*",
            *alias_exprs(
                cluster=_nearest_centre_index(self.features, self.anchors),
                distance=distance,
            ),
        )


def fit_kmeans(
    points: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> Clustering:
    """Fit ``k`` clusters, or one per distinct point if there are fewer. Every iteration scans ``points``."""
    with cached(
        points.groupBy(*features).agg(*alias_exprs(copies="count(*)"))
    ) as distinct_points:
        centres = _init_centres(distinct_points, features, k, seed)
    if not len(centres):
        return Clustering(features, centres, centres, [])
    clustering = None
    for _ in range(_MAX_ITERATIONS):
        centres = _add_farthest_centres(points, features, centres, k)
        cluster = _nearest_centre_index(features, centres)
        previous_cluster = (
            _nearest_centre_index(features, clustering.anchors) if clustering else "-1"
        )
        cluster_stats = sorted(
            points.select("*", *alias_exprs(cluster=cluster, before=previous_cluster))
            .groupBy("cluster")
            .agg(
                *alias_exprs(
                    size="count(*)",
                    moved="count_if(cluster != before)",
                    mean=_centroid(features),
                )
            )
            .collect()
        )
        sizes = [row["size"] for row in cluster_stats]
        converged = sum(
            row["moved"] for row in cluster_stats
        ) <= _CONVERGENCE_FRACTION * sum(sizes)
        if converged and len(clustering.anchors) == len(centres):
            return clustering
        assignment_centres = centres[[row["cluster"] for row in cluster_stats]]
        centres = np.array([row["mean"] for row in cluster_stats])
        clustering = Clustering(features, assignment_centres, centres, sizes)
    raise ArithmeticError(f"K-means did not settle in {_MAX_ITERATIONS} passes.")


def _centroid(features: Sequence[str]) -> str:
    """Build a SQL aggregate for the centroid, rounded to drop the digits that depend on summation order."""
    return (
        f"array({join_exprs(f'rint(avg({name}) * 1e12) / 1e12' for name in features)})"
    )


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> str:
    distances = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(features, centre)
        )
        for centre in centres.tolist()
    )
    return f"CAST(array({join_exprs(distances)}) AS ARRAY<DOUBLE>)"


def _nearest_centre_index(features: Sequence[str], centres: np.ndarray) -> str:
    distances = _squared_distances(features, centres)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _init_centres(
    distinct_points: DataFrame, features: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Choose initial centres for distinct points weighted by ``copies``. Empty input yields no centres.

    A coreset's error is proportional to the cost of the centres used to sample it. Sampling therefore starts from
    the global mean and is repeated with each improved set of centres for as long as the cost keeps halving.
    """
    mean = distinct_points.selectExpr(
        *(f"round(sum({name} * copies) / sum(copies), 12)" for name in features)
    ).first()
    if mean[0] is None:
        return np.empty((0, len(features)))
    centres = np.array([mean])
    best_centres = None
    best_cost = np.inf
    while True:
        min_sq_distance = f"array_min({_squared_distances(features, centres)})"
        assigned = distinct_points.select(
            "*",
            *alias_exprs(
                cluster=_nearest_centre_index(features, centres), gap=min_sq_distance
            ),
        )
        cluster_stats = (
            assigned.groupBy("cluster")
            .agg(*alias_exprs(size="sum(copies)", cost="sum(copies * gap)"))
            .collect()
        )
        cost = sum(row["cost"] for row in cluster_stats)
        if not 0 < cost < best_cost / 2:
            return centres if cost < best_cost else best_centres
        best_centres, best_cost = centres, cost

        # Allocate half of the sample in proportion to cost, and split the other half evenly across clusters.
        scaled_sizes = join_exprs(
            f"{row['cluster']}, {row['size'] * len(cluster_stats)}D"
            for row in cluster_stats
        )
        probability = f"least(1D, {_CORESET_SIZE // 2} * copies * (gap / {cost!r}D + 1 / map({scaled_sizes})[cluster]))"
        uniform_hash = f"shiftrightunsigned(xxhash64({seed}, {join_exprs(features)}), 11) / {2**53}"
        sampled = assigned.filter(f"{uniform_hash} < {probability}").selectExpr(
            *features, f"copies / {probability}"
        )
        coreset = np.array(sorted(sampled.collect()))
        centres = _fit_coreset(
            coreset[:, :-1], coreset[:, -1], k, np.random.default_rng(seed)
        )


def _fit_coreset(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-cost centres from several weighted k-means++ runs on a coreset."""
    if len(points) <= k:
        return points

    def squared_distances_to(centres: np.ndarray) -> np.ndarray:
        return np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres])

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, points.shape[1]))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances_to(centres).min(axis=0)
        for _ in range(_MAX_ITERATIONS):
            member_weights = weights * (
                squared_distances_to(centres).argmin(axis=0)
                == np.arange(len(centres))[:, None]
            )
            member_weights = member_weights[member_weights.any(axis=1)]
            centres, previous_centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True),
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centres: weights @ squared_distances_to(centres).min(axis=0),
    )


def _add_farthest_centres(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, k: int
) -> np.ndarray:
    """Add centres by farthest-first traversal until there are ``k`` or every point coincides with a centre."""
    while len(centres) < k:
        sq_distance = f"array_min({_squared_distances(features, centres)})"
        sq_distance, *farthest = points.agg(
            *alias_exprs(farthest=f"max(array({sq_distance}, {join_exprs(features)}))")
        ).first()["farthest"]
        if sq_distance < 1e-22:
            break
        centres = np.vstack([centres, farthest])
    return centres
