"""Joint log-normal mixed model of all population counts, with random effects for subjects nested in projects::

    log(count + 1/2) = intercept + response_effect * responder + time_effect * day
                       + project effect + subject effect + residual

Each population has its own three coefficients, and the random effects are shared. Cell counts are heavily
overdispersed, with a spread proportional to their size, and a single extreme outlier would dominate a Poisson fit.

The model is fitted by feasible generalized least squares (GLS): run ordinary least squares (OLS), estimate the
variance components by the method of moments, then solve the weighted normal equations. Nesting allows the covariance
to be inverted level by level, so each step only aggregates by subject, project and population. The raw counts are
scanned once.

To scale to any number of populations, they are kept as DataFrame rows and the equations are solved by conjugate
gradients. The preconditioner is the same model with a fixed number of *slots*: the most frequently observed
populations get one each, and the rest share the last. It also provides the standard errors. If no slot is shared,
both its standard errors and its solution are exact, so no iterations are needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from cytotally.functions.arrays import constant_array, sum_arrays
from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.functions.matrices import dot, inverse, plus, matvec
from cytotally.operators.keys import join_summary
from cytotally.sources.scratch import ScratchTable, materialize

TERMS = ("intercept", "response_effect", "time_effect")

_MAX_SLOTS = 16
_MAX_ITERATIONS = 500

# Iteration stops when the coefficients are jointly within this many standard errors of the solution.
_TOLERANCE = 1e-4

# Sums of the three regressors over one subject's counts for one population.
_REGRESSORS = "array(double(n), double(n * responder), t)"


@dataclass(frozen=True)
class CountModel:
    """A fitted model: three variance components, plus ``n``, ``coefficients`` and standard ``errors`` per population.

    The coefficient and standard error are null for a term that isn't estimable.
    """

    estimates: DataFrame
    project_variance: float
    subject_variance: float
    residual_variance: float


def fit_nested_counts(counts: DataFrame, day_col: str) -> CountModel | None:
    """Fit non-negative counts with ``population``, ``project``, ``subject`` and ``response``; return None if empty."""
    count_stats = materialize(
        counts.selectExpr(
            "*",
            f"double({day_col}) AS t",
            "ln(count + 0.5D) AS y",
            "int(response = 'yes') AS responder",
        )
        .groupBy("project", "subject", "responder", "population")
        .agg(
            *alias_exprs(n="count(*)", first_day="min(t)", last_day="max(t)"),
            *alias_exprs(
                t="sum(t)",
                y="sum(y)",
                tt="sum(t * t)",
                ty="sum(t * y)",
                yy="sum(y * y)",
            ),
        )
    )
    fits = _with_slot(materialize(_fit_ols(count_stats)))
    total_exprs = alias_exprs(
        populations="count(*)", n="sum(n)", squares="sum(squares)"
    )
    slots = sorted(
        fits.groupBy("slot").agg(*total_exprs, sum_arrays("products")).collect()
    )
    if not slots:
        return None
    num_observations, rss = (
        sum(slot[name] for slot in slots) for name in ("n", "squares")
    )

    subjects = materialize(_aggregate_by_subject(count_stats, fits, len(slots)))
    subject_scatter = _compute_residual_scatter(subjects, ["project"])
    dof = num_observations - subject_scatter["units"]
    residual_variance = (
        (rss - subject_scatter["explained"]) / dof if dof else rss / num_observations
    )
    residual_variance = max(residual_variance, 1e-9)
    subject_variance = _estimate_variance_component(subject_scatter, residual_variance)
    subject_corrections, projects = _absorb_random_effect(
        subjects, subject_variance / residual_variance, ["project"]
    )
    project_variance = _estimate_variance_component(
        _compute_residual_scatter(projects, []), residual_variance
    )
    project_corrections, _ = _absorb_random_effect(
        projects, project_variance / residual_variance, []
    )

    # Build the per-slot cross products and their random-effect correction. The residual is the last regressor.
    slot_grams = np.reshape(
        [slot["products"] for slot in slots], (-1, len(TERMS), len(TERMS))
    )
    ols_gram = np.einsum("sij,st->sitj", slot_grams, np.eye(len(slots))).reshape(
        len(slots) * len(TERMS), -1
    )
    correction = _gram_matrix(
        subject_corrections.union(project_corrections), len(ols_gram) + 1
    )
    covariance = _pseudo_inverse(ols_gram - correction[:-1, :-1])
    coupling = covariance - _pseudo_inverse(ols_gram)

    fits = _with_slot_terms(fits, "shift", -covariance @ correction[:-1, -1])
    fits = _with_columns(fits, beta=plus("beta", "shift")).drop("shift")
    if slots[-1]["populations"] > 1:
        ratios = (
            subject_variance / residual_variance,
            project_variance / residual_variance,
        )
        fits = _conjugate_gradients(
            count_stats, fits, ratios, coupling, _TOLERANCE**2 * residual_variance
        )

    def map_estimable_terms(value_expr: str) -> str:
        return f"transform(estimable, (flag, i) -> if(flag = 1, {value_expr}, NULL))"

    std_error = f"sqrt({residual_variance!r}D * (own_covariance[{len(TERMS) + 1} * i] + added[i]))"
    estimates = _with_slot_terms(fits, "added", coupling.diagonal())
    estimates = estimates.select(
        "population",
        "n",
        *alias_exprs(
            coefficients=map_estimable_terms("beta[i]"),
            errors=map_estimable_terms(std_error),
        ),
    )
    return CountModel(estimates, project_variance, subject_variance, residual_variance)


def _fit_ols(count_stats: DataFrame) -> DataFrame:
    """Fit OLS per population, returning ``estimable`` flags, cross ``products`` and the coefficients ``beta``.

    Non-estimable terms are zeroed everywhere, including in ``own_covariance``, the inverse of the cross products.
    """

    def days_vary(arm: int) -> str:
        return f"min(first_day) FILTER (WHERE responder = {arm}) < max(last_day) FILTER (WHERE responder = {arm})"

    def sum_terms(*terms: str) -> str:
        return f"array({join_exprs(f'double(sum({term}))' for term in terms)})"

    def mask_non_estimable(matrix: str, fill_value: str = "0D") -> str:
        return f"transform({matrix}, (x, i) -> if(estimable[int(i div 3)] * estimable[i % 3] = 1, x, {fill_value}))"

    estimable_checks = (
        "true",
        "min(responder) < max(responder)",
        f"{days_vary(0)} OR {days_vary(1)}",
    )
    responder_n = "n * responder"
    responder_t = "t * responder"
    products = (
        *("n", responder_n, "t"),
        *(responder_n, responder_n, responder_t),
        *("t", responder_t, "tt"),
    )
    fits = count_stats.groupBy("population").agg(
        *alias_exprs(
            n="sum(n)",
            squares="sum(yy)",
            products=sum_terms(*products),
            moments=sum_terms("y", "y * responder", "ty"),
        ),
        *alias_exprs(
            estimable=f"array({join_exprs(f'if({condition}, 1D, 0D)' for condition in estimable_checks)})"
        ),
    )
    fits = _with_columns(
        fits,
        products=mask_non_estimable("products"),
        regular=mask_non_estimable("products", "if(i % 4 = 0, 1D, 0D)"),
    )
    fits = _with_columns(
        fits, own_covariance=mask_non_estimable(inverse("regular"))
    ).drop("regular")
    fits = _with_columns(fits, beta=matvec("own_covariance", "moments"))
    return _with_columns(fits, squares=f"squares - {dot('beta', 'moments')}")


def _with_slot(fits: DataFrame) -> DataFrame:
    top_populations = (
        fits.orderBy(fits["n"].desc(), "population")
        .select("population")
        .take(_MAX_SLOTS - 1)
    )
    fits_with_names = fits.withColumn(
        "names", constant_array((row[0] for row in top_populations), "string")
    )
    slot_expr = (
        "int(coalesce(nullif(array_position(names, population), 0) - 1, size(names)))"
    )
    return _with_columns(fits_with_names, slot=slot_expr).drop("names")


def _with_slot_terms(fits: DataFrame, output_col: str, values: np.ndarray) -> DataFrame:
    """Add each population's slice of ``values``, looked up by slot, with non-estimable terms zeroed."""
    lookup_expr = f"transform(estimable, (flag, i) -> flag * {output_col}[{len(TERMS)} * slot + i])"
    return _with_columns(
        fits.withColumn(output_col, constant_array(values.tolist(), "double")),
        **{output_col: lookup_expr},
    )


def _with_columns(rows: DataFrame, **columns: str) -> DataFrame:
    return rows.select(
        *(name for name in rows.columns if name not in columns), *alias_exprs(**columns)
    )


def _aggregate_by_subject(
    count_stats: DataFrame, fits: DataFrame, num_slots: int
) -> DataFrame:
    """Return one row per subject with its ``weight``, summed ``residual`` and per-slot regressor sums."""
    terms = [
        f"sum(if(slot = {slot}, x[{i}] * estimable[{i}], 0D))"
        for slot in range(num_slots)
        for i in range(3)
    ]
    sum_exprs = {f"x_{index}": term for index, term in enumerate(terms)}
    return (
        count_stats.selectExpr("*", f"{_REGRESSORS} AS x")
        .join(fits.select("population", "slot", "estimable", "beta"), "population")
        .groupBy("project", "subject")
        .agg(
            *alias_exprs(
                weight="double(sum(n))",
                residual=f"sum(y - {dot('x', 'beta')})",
                **sum_exprs,
            )
        )
    )


def _compute_residual_scatter(level_df: DataFrame, parent_keys: Sequence[str]) -> Row:
    """Compute ANOVA statistics for the spread of a level's mean residuals around their parent group's mean."""
    parent_stats = level_df.groupBy(*parent_keys).agg(
        *alias_exprs(
            units="count(*)",
            freedom="count(*) - 1",
            explained="sum(residual * residual / weight)",
            squares="sum(residual * residual / weight) - pow(sum(residual), 2) / sum(weight)",
            leverage="sum(weight) - sum(weight * weight) / sum(weight)",
        )
    )
    return parent_stats.agg(
        *alias_exprs(
            **{
                name: f"sum({name})"
                for name in parent_stats.columns
                if name not in parent_keys
            }
        )
    ).first()


def _estimate_variance_component(scatter: Row, residual_variance: float) -> float:
    """Estimate a level's random-effect variance from the variation that lower levels don't explain."""
    if not scatter["freedom"]:
        return 0.0
    return max(
        0.0,
        (scatter["squares"] - residual_variance * scatter["freedom"])
        / scatter["leverage"],
    )


def _absorb_random_effect(
    level_df: DataFrame, ratio: float, parent_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Eliminate a level's random effect, with ``ratio`` times the residual variance, from the normal equations.

    Return the vectors whose outer products are subtracted from the cross products, and the parent-level aggregates.
    """
    regressors = [
        *(name for name in level_df.columns if name.startswith("x_")),
        "residual",
    ]
    shrinkage_df = level_df.selectExpr("*", f"1 / (1 + {ratio!r}D * weight) AS shrink")
    corrections = shrinkage_df.selectExpr(
        f"transform(array({join_exprs(regressors)}), x -> x * sqrt({ratio!r}D * shrink)) AS vector"
    )
    sum_exprs = {name: f"sum(shrink * {name})" for name in ("weight", *regressors)}
    return corrections, shrinkage_df.groupBy(*parent_keys).agg(
        *alias_exprs(**sum_exprs)
    )


def _gram_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the sum of the outer products of the ``vector`` column."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            block = batch["vector"].flatten().to_numpy().reshape(-1, dim)
            gram += block.T @ block
        yield pa.record_batch({"gram": [gram.ravel()]})

    total = (
        vectors.mapInArrow(compute_partition_gram, "gram array<double>")
        .agg(sum_arrays("gram"))
        .first()
    )
    return np.reshape(total["gram"], (dim, dim))


def _pseudo_inverse(gram: np.ndarray) -> np.ndarray:
    """Return the pseudo-inverse of a Gram matrix. Terms whose cross products are all zero remain zero."""
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    scale = np.outer(norms, norms)
    # Avoid np.linalg.inv: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
    return np.linalg.pinv(gram / scale, hermitian=True) / scale


def _conjugate_gradients(
    count_stats: DataFrame,
    fits: DataFrame,
    ratios: tuple[float, float],
    coupling: np.ndarray,
    tolerance: float,
) -> DataFrame:
    """Solve the GLS equations for ``beta`` by preconditioned conjugate gradients. ``slack`` holds their residual."""
    checkpoint = ScratchTable()
    fits = _with_random_effect_products(
        count_stats, fits, ratios, "beta", f"y - {dot('x', 'beta')}"
    )
    residual_expr = plus(
        plus("moments", matvec("products", "beta"), -1), "absorbed", -1
    )
    fits = checkpoint.replace(
        _with_columns(fits, slack=residual_expr, direction="array(0D, 0D, 0D)").drop(
            "absorbed"
        )
    )
    prev_sq_norm = np.inf
    for _ in range(_MAX_ITERATIONS):
        fits = _with_columns(fits, own_step=matvec("own_covariance", "slack"))
        slots = fits.groupBy("slot").agg(
            sum_arrays("slack"), *alias_exprs(gap=f"sum({dot('slack', 'own_step')})")
        )
        _, slot_residuals, slot_sq_norms = zip(*sorted(slots.collect()))
        shared_step = coupling @ np.ravel(slot_residuals)
        sq_norm = sum(slot_sq_norms) + np.ravel(slot_residuals) @ shared_step
        if sq_norm <= tolerance:
            return fits

        direction = plus(
            plus("own_step", "shared_step"), "direction", sq_norm / prev_sq_norm
        )
        fits = _with_columns(
            _with_slot_terms(fits, "shared_step", shared_step), direction=direction
        )
        fits = _with_random_effect_products(
            count_stats, fits, ratios, "direction", dot("x", "direction")
        )
        fits = _with_columns(
            fits, pull=plus(matvec("products", "direction"), "absorbed", -1)
        )
        fits = checkpoint.replace(fits.drop("absorbed"))
        step_size = (
            sq_norm / fits.selectExpr(f"sum({dot('direction', 'pull')})").first()[0]
        )
        fits = _with_columns(
            fits,
            beta=plus("beta", "direction", step_size),
            slack=plus("slack", "pull", -step_size),
        )
        prev_sq_norm = sq_norm
    raise ArithmeticError(
        f"The count model did not settle in {_MAX_ITERATIONS} passes."
    )


def _with_random_effect_products(
    count_stats: DataFrame,
    fits: DataFrame,
    ratios: tuple[float, float],
    vector_col: str,
    value_expr: str,
) -> DataFrame:
    """Fit the random effects to ``value_expr`` and add their cross products with each population's regressors."""
    subject_ratio, project_ratio = (f"{ratio!r}D" for ratio in ratios)
    count_stats = count_stats.selectExpr("*", f"{_REGRESSORS} AS x")
    subjects = (
        count_stats.join(fits.select("population", vector_col), "population")
        .groupBy("project", "subject")
        .agg(
            *alias_exprs(
                weight="sum(n)",
                total=f"sum({value_expr})",
                shrink=f"1 / (1 + {subject_ratio} * weight)",
            )
        )
    )
    project_effect = f"{project_ratio} * sum(shrink * total) / (1 + {project_ratio} * sum(shrink * weight))"
    effects = join_summary(
        subjects,
        subjects.groupBy("project").agg(*alias_exprs(term=project_effect)),
        ["project"],
    )
    effects = effects.selectExpr(
        "project", "subject", f"shrink * ({subject_ratio} * total + term) AS term"
    )
    product_exprs = alias_exprs(
        absorbed=f"array({join_exprs(f'sum(x[{i}] * term)' for i in range(len(TERMS)))})"
    )
    products = (
        join_summary(count_stats, effects, ["project", "subject"])
        .groupBy("population")
        .agg(*product_exprs)
    )
    return _with_columns(
        fits.join(products, "population"),
        absorbed="zip_with(absorbed, estimable, (x, flag) -> x * flag)",
    )
