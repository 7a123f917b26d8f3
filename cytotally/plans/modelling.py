"""Models of treatment response and sample composition."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.cohort import (
    HAS_VALID_RESPONSE,
    STUDY_COHORT,
    Cohort,
    restrict_to_baseline,
)
from cytotally.functions.distributions import normal_two_sided
from cytotally.functions.expressions import join_exprs, alias_exprs, is_in
from cytotally.models.components import principal_components
from cytotally.models.kmeans import fit_kmeans
from cytotally.models.logistic import LogisticModel, fit_logistic, log_loss, sigmoid
from cytotally.models.nested_counts import fit_nested_counts
from cytotally.models.random_intercept import fit_random_intercept
from cytotally.operators.composition import normalize_counts
from cytotally.operators.ordering import (
    with_row_number,
    sample_split_points,
    with_key_range,
)
from cytotally.operators.reshape import to_wide
from cytotally.plans.selection import (
    get_arm_frequencies,
    get_cohort_counts,
    get_valid_frequencies,
)
from cytotally.schema import DAY, POPULATIONS, InvalidInput
from cytotally.sources.local import create_local_df
from cytotally.sources.releases import latest_release, publishing
from cytotally.sources.scratch import materialize
from cytotally.sources.tables import Store, read_sheet

_LABEL_EXPR = "int(response = 'yes') AS label"


def mixed_effects_response(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate response and time effects on each population's percentage, with a random intercept per subject."""
    frequencies = get_arm_frequencies(
        Store.open(spark, data_dir), cohort, f"{DAY} IS NOT NULL"
    )
    return fit_random_intercept(
        frequencies.filter(is_in("population", POPULATIONS)),
        ["population"],
        "percentage",
        DAY,
    )


def count_mixed_model(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Fit a joint model of all populations' raw counts, with nested random effects for project and subject.

    The model is log-normal and uses the cohort's non-negative counts with a time point and a valid response. Returns
    one row per population with log-scale effects; ``response_ratio`` is the fold change of responders over
    non-responders. Unidentifiable effects are null. The three variance components are shared by all rows.
    """
    counts = get_cohort_counts(
        Store.open(spark, data_dir),
        cohort,
        f"{HAS_VALID_RESPONSE} AND {DAY} IS NOT NULL",
    )
    estimate_columns = (
        "intercept",
        "response_effect",
        "time_effect",
        "response_se",
        "time_se",
    )
    variance_columns = ("project_variance", "subject_variance", "residual_variance")
    if model := fit_nested_counts(counts.filter("count >= 0"), DAY):
        estimate_exprs = dict(
            zip(
                estimate_columns,
                (
                    "coefficients[0]",
                    "coefficients[1]",
                    "coefficients[2]",
                    "errors[1]",
                    "errors[2]",
                ),
            )
        )
        variance_exprs = {
            name: f"{getattr(model, name)!r}D" for name in variance_columns
        }
        estimates = model.estimates.select(
            "*", *alias_exprs(**estimate_exprs, **variance_exprs)
        )
    else:
        estimates = create_local_df(
            spark,
            [],
            f"population string, n long, {_double_columns_ddl(*estimate_columns, *variance_columns)}",
        )
    response_stats = alias_exprs(
        response_ratio="exp(response_effect)",
        response_p_value=normal_two_sided("try_divide(response_effect, response_se)"),
    )
    return estimates.select(
        "population", "n", *estimate_columns, *response_stats, *variance_columns
    )


def response_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Train a logistic regression of response on baseline percentages, publish it, and score every cohort subject.

    If either class is missing, no model can be trained: all probabilities are null, and an empty model is
    published so that a stale one isn't used by mistake.
    """
    features = materialize(
        _build_baseline_features(Store.open(spark, data_dir), cohort)
    )
    [model] = fit_logistic(
        features.filter(HAS_VALID_RESPONSE).selectExpr("*", _LABEL_EXPR, "0 AS model"),
        POPULATIONS,
    )
    with publishing(spark, output_dir) as release:
        release.write(
            model=(
                model.to_table(spark)
                if model
                else create_local_df(spark, [], _double_columns_ddl("intercept"))
            )
        )
    return _predict_response(features, model)


def score_subjects(
    spark: SparkSession, data_dir: str, model_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Score the cohort's subjects with a model that ``response_classifier`` published earlier."""
    release = latest_release(spark, model_dir, holding=["model"])
    if release is None:
        raise InvalidInput(f"No model has been published at {model_dir}")
    model_table = release.read("model")
    if model_table.isEmpty():
        raise InvalidInput(
            f"The last training at {model_dir} lacked one of the two responses, and gave no model."
        )
    model = LogisticModel.from_table(model_table)
    return _predict_response(
        _build_baseline_features(Store.open(spark, data_dir), cohort), model
    )


def cross_project_validation(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT, folds: int = 5
) -> DataFrame:
    """Cross-validate how well baseline percentages predict response in held-out projects.

    Projects are assigned to folds round-robin in name order. Each fold is scored by a model trained on the others.
    """
    examples = materialize(
        _build_baseline_features(Store.open(spark, data_dir), cohort).filter(
            HAS_VALID_RESPONSE
        )
    )
    projects = examples.select("project").distinct()
    numbered_projects = with_row_number(
        with_key_range(projects, "project", sample_split_points(examples, "project")),
        ["project"],
    )
    fold_expr = f"int((row_no - 1) % {folds:d}) AS fold"
    examples_with_fold = materialize(
        examples.join(numbered_projects, "project").selectExpr(
            "project", *POPULATIONS, _LABEL_EXPR, fold_expr
        )
    )
    training = examples_with_fold.selectExpr(
        "*", f"explode(array_remove(sequence(0, {folds - 1}), fold)) AS model"
    )
    models = fit_logistic(training, POPULATIONS, folds)
    log_odds = f"array({join_exprs(model.log_odds if model else 'double(NULL)' for model in models)})[fold]"
    metrics = alias_exprs(
        num_projects="count(DISTINCT project)",
        num_subjects="count(*)",
        log_loss=f"avg({log_loss('log_odds')})",
        brier=f"avg(pow({sigmoid('log_odds')} - label, 2))",
    )
    return (
        examples_with_fold.select("*", *alias_exprs(log_odds=log_odds))
        .groupBy("fold")
        .agg(*metrics)
    )


def sample_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster the stored samples with k-means on their five population proportions, and publish the centroids."""
    features = materialize(
        normalize_counts(to_wide(Store.open(spark, data_dir).counts), ["sample"])
    )
    clustering = fit_kmeans(features, POPULATIONS, clusters, seed)
    centroids = [
        (index, size, *mean)
        for index, (size, mean) in enumerate(zip(clustering.sizes, clustering.means))
    ]
    schema = f"cluster int, size long, {_double_columns_ddl(*POPULATIONS)}"
    with publishing(spark, output_dir) as release:
        release.write(centres=create_local_df(spark, centroids, schema))
    return clustering.assign(features).select("sample", "cluster", "distance")


def composition_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = 2,
) -> DataFrame:
    """Run PCA on the composition of the delivered samples, publish each row's scores, and return the loadings.

    Scores that separate by project indicate a lab or batch effect.
    """
    features = normalize_counts(read_sheet(spark, data_dir), ["row_id", "project"])
    top_components = dict(
        enumerate(principal_components(features, POPULATIONS)[:components], start=1)
    )
    score_exprs = {
        f"component_{n}": (
            top_components[n].score if n in top_components else "double(NULL)"
        )
        for n in range(1, components + 1)
    }
    with publishing(spark, output_dir) as release:
        release.write(
            scores=features.select("row_id", "project", *alias_exprs(**score_exprs))
        )
    rows = [
        (number, population, loading, component.variance, component.explained)
        for number, component in top_components.items()
        for population, loading in component.loadings.items()
    ]
    return create_local_df(
        spark,
        rows,
        f"component int, population string, {_double_columns_ddl('loading', 'variance', 'explained')}",
    )


def _build_baseline_features(store: Store, cohort: Cohort) -> DataFrame:
    """Return each subject's mean day 0 percentage per population, dropping subjects missing any of the five."""
    mean_exprs = {
        name: f"avg(basis_points) FILTER (WHERE population = {name!r}) / 100"
        for name in POPULATIONS
    }
    features = (
        get_valid_frequencies(store, restrict_to_baseline(cohort))
        .groupBy("subject", "project", "response")
        .agg(*alias_exprs(**mean_exprs))
    )
    return features.dropna(subset=POPULATIONS)


def _double_columns_ddl(*columns: str) -> str:
    return join_exprs(f"{name} double" for name in columns)


def _predict_response(subjects: DataFrame, model: LogisticModel | None) -> DataFrame:
    probability = sigmoid(model.log_odds) if model else "double(NULL)"
    return subjects.select("subject", "response", *alias_exprs(probability=probability))
