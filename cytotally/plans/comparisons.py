"""Rank tests and effect sizes comparing responders with non-responders.

Pooled tests treat a subject's samples as independent, which overstates significance. ``rank_test_subject_means``,
``subject_bootstrap`` and ``subject_permutation_test`` account for repeated measures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cytotally.cohort import (
    HAS_VALID_RESPONSE,
    STUDY_COHORT,
    Cohort,
    restrict_to_baseline,
)
from cytotally.functions.arithmetic import round_half_even
from cytotally.functions.distributions import ALPHA
from cytotally.functions.expressions import alias_exprs
from cytotally.operators.composition import DOUBLE_ROW_TOTAL, unpivot_shares
from cytotally.operators.effect_sizes import find_optimal_cutoffs, hodges_lehmann
from cytotally.operators.keys import get_latest_per_key
from cytotally.operators.load_rules import NEGATIVE_COUNT
from cytotally.operators.multiple_testing import benjamini_hochberg
from cytotally.operators.ordering import KEY_RANGE, sample_split_points, with_key_range
from cytotally.operators.rank_tests import (
    build_arm_histogram,
    kruskal_wallis,
    mann_whitney,
    signed_rank,
    spearman,
    van_elteren,
)
from cytotally.operators.resampling import bootstrap_median_difference, permutation_test
from cytotally.plans.selection import (
    get_arm_frequencies,
    get_frequencies,
    build_response_histogram,
    get_valid_frequencies,
)
from cytotally.schema import DAY, POPULATIONS, SHEET_VERSION_COLUMNS
from cytotally.sources.tables import Store, read_sheet

_POPULATION_KEY = ("population",)
_TEST_COLUMNS = ("n_yes", "n_no", "statistic", "p_value")
MEDIAN_COLUMNS = ("responders_median", "non_responders_median")
_HAS_BOTH_ARMS = "n_yes > 0 AND n_no > 0"


def response_statistics(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = STUDY_COHORT,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare the cohort's responders and non-responders per population using a Mann-Whitney test and medians."""
    return build_comparison_table(
        build_response_histogram(get_frequencies(Store.open(spark, data_dir), cohort)),
        alpha,
    )


def build_comparison_table(histogram: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compute the pooled test and both arm medians per population from ``build_response_histogram`` output.

    P-values are rounded to 4 decimal places and medians to 2. A population with an empty arm, or with a null
    percentage in either arm, is returned without a test result.
    """
    test_results = mann_whitney(
        _basis_points_to_percentages(histogram, "value"),
        _POPULATION_KEY,
        skip_nulls=False,
    )
    rounded_exprs = {
        "p_value": round_half_even("p_value", 4),
        **{name: round_half_even(name, 2) for name in MEDIAN_COLUMNS},
    }
    return test_results.select(
        "population",
        "statistic",
        *alias_exprs(**rounded_exprs, significant=_significance_expr(alpha)),
    )


def rank_test_all_cohorts(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Screen every cohort and population for a response difference, with Benjamini-Hochberg q-values."""
    group = ("condition", "treatment", "sample_type", "population")
    frequencies = get_arm_frequencies(
        Store.open(spark, data_dir),
        samples_where="condition IS NOT NULL AND treatment IS NOT NULL",
    )
    test_results = _run_rank_tests(
        build_arm_histogram(frequencies, group, "basis_points"), group
    )
    return benjamini_hochberg(test_results).select(
        *group,
        *_TEST_COLUMNS,
        "q_value",
        *alias_exprs(significant=_significance_expr(alpha, "q_value")),
    )


def rank_test_by_project(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = STUDY_COHORT,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare the response arms within each project, using exact p-values for small projects."""
    group = ("project", "population")
    histogram = build_arm_histogram(
        get_arm_frequencies(Store.open(spark, data_dir), cohort), group, "basis_points"
    )
    return mann_whitney(histogram, group).select(
        *group,
        *_TEST_COLUMNS,
        "method",
        *alias_exprs(significant=_significance_expr(alpha)),
    )


def rank_test_by_timepoint(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = STUDY_COHORT,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare the response arms on each day, using one sample per subject, to show whether they differ at baseline."""
    group = ("population", DAY)
    frequencies = get_arm_frequencies(
        Store.open(spark, data_dir), cohort, f"{DAY} IS NOT NULL"
    )
    visits = frequencies.groupBy(*group, "subject", "response").agg(
        *alias_exprs(basis_points="min_by(basis_points, sample)")
    )
    return _run_rank_tests(
        build_arm_histogram(visits, group, "basis_points"), group
    ).select("*", *alias_exprs(significant=_significance_expr(alpha)))


def rank_test_subject_means(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = STUDY_COHORT,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare the response arms using each subject's mean percentage.

    Means are computed to 20 decimal places, so they tie only if they are equal as fractions. Ranking is
    partitioned into ranges one basis point wide, each of which can contain only a few distinct fractions.
    """
    mean_expr = (
        "CAST(sum(basis_points) AS DECIMAL(38, 20)) / CAST(count(*) AS DECIMAL(18, 0))"
    )
    frequencies = get_arm_frequencies(Store.open(spark, data_dir), cohort)
    subject_means = frequencies.groupBy("population", "subject", "response").agg(
        *alias_exprs(mean=mean_expr)
    )
    histogram = build_arm_histogram(subject_means, _POPULATION_KEY, "mean").select(
        "*", *alias_exprs(**{KEY_RANGE: "bigint(value)"})
    )
    return _run_rank_tests(histogram, _POPULATION_KEY).select(
        "*", *alias_exprs(significant=_significance_expr(alpha))
    )


def rank_test_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the response arms using unrounded shares from the latest version of every delivered sample.

    Nearly every share is distinct, so ranking is range partitioned using split points sampled from the data.
    """
    sheet = read_sheet(spark, data_dir).select(
        "sample", "response", *POPULATIONS, *SHEET_VERSION_COLUMNS
    )
    latest_samples = get_latest_per_key(
        sheet.filter("sample IS NOT NULL"), ["sample"], SHEET_VERSION_COLUMNS
    )
    shares = unpivot_shares(
        latest_samples.filter(f"{HAS_VALID_RESPONSE} AND NOT {NEGATIVE_COUNT}"),
        ["response"],
    )
    histogram = build_arm_histogram(shares, _POPULATION_KEY, "share")
    split_points = sample_split_points(
        sheet, *(f"try_divide({name}, {DOUBLE_ROW_TOTAL})" for name in POPULATIONS)
    )
    histogram_with_ranges = with_key_range(histogram, "value", split_points)
    return (
        mann_whitney(histogram_with_ranges, _POPULATION_KEY)
        .filter(_HAS_BOTH_ARMS)
        .select("population", *_TEST_COLUMNS, *MEDIAN_COLUMNS)
    )


def rank_test_stratified(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Run van Elteren's test for an overall response difference, stratified by project."""
    test_results = van_elteren(
        get_arm_frequencies(Store.open(spark, data_dir), cohort),
        _POPULATION_KEY,
        "project",
        "basis_points",
    )
    return test_results.withColumnRenamed("num_strata", "num_projects")


def paired_change_test(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT, day: int = 14
) -> DataFrame:
    """Run a Wilcoxon signed-rank test on the change from baseline to ``day``, per population and arm."""

    def build_visit_value_expr(visit_day: int) -> str:
        return f"min_by(basis_points, sample) FILTER (WHERE {DAY} = {visit_day:d})"

    group = ("population", "response")
    visits = get_arm_frequencies(
        Store.open(spark, data_dir), cohort, f"{DAY} IN (0, {day:d})"
    )
    changes = visits.groupBy(*group, "subject").agg(
        *alias_exprs(
            change=f"{build_visit_value_expr(day)} - {build_visit_value_expr(0)}"
        )
    )
    return signed_rank(changes.filter("change IS NOT NULL"), group, "change")


def project_effect_test(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = STUDY_COHORT,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a Kruskal-Wallis test on baseline percentages across projects, as a check before pooling them."""
    baseline = get_valid_frequencies(
        Store.open(spark, data_dir), restrict_to_baseline(cohort)
    )
    test_results = kruskal_wallis(baseline, _POPULATION_KEY, "project", "basis_points")
    return test_results.withColumnRenamed("num_levels", "num_projects").select(
        "*", *alias_exprs(significant=_significance_expr(alpha))
    )


def population_correlations(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Compute Spearman's correlation for each pair of populations, per arm, over the samples that have both.

    Pairs are generated by exploding each sample's small array of populations. Samples are never joined to each other.
    """
    by_sample = get_arm_frequencies(Store.open(spark, data_dir), cohort).groupBy(
        "sample", "response"
    )
    population_pairs = (
        by_sample.agg(
            *alias_exprs(
                panel="sort_array(collect_list(struct(population, basis_points)))"
            )
        )
        .selectExpr("response", "panel", "posexplode(panel) AS (position, a)")
        .selectExpr(
            "response", "a", "explode(slice(panel, position + 2, size(panel))) AS b"
        )
        .selectExpr(
            "response",
            *(
                f"{side}.{name} AS {name}_{side}"
                for name in ("population", "basis_points")
                for side in "ab"
            ),
        )
    )
    return spearman(
        population_pairs,
        ("response", "population_a", "population_b"),
        "basis_points_a",
        "basis_points_b",
    )


def response_effect_sizes(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Estimate the Hodges-Lehmann shift of responders vs. non-responders per population, with its 95% interval."""
    histogram = build_response_histogram(
        get_arm_frequencies(Store.open(spark, data_dir), cohort)
    )
    return _basis_points_to_percentages(
        hodges_lehmann(histogram, _POPULATION_KEY), "shift", "shift_low", "shift_high"
    )


def baseline_cutoffs(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Find the baseline percentage that best separates eventual responders from non-responders, per population."""
    baseline = get_arm_frequencies(
        Store.open(spark, data_dir), restrict_to_baseline(cohort)
    )
    return _basis_points_to_percentages(
        find_optimal_cutoffs(build_response_histogram(baseline), _POPULATION_KEY),
        "cutoff",
    )


def subject_bootstrap(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = STUDY_COHORT,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the difference in the arms' median percentages, resampling subjects."""
    frequencies = get_arm_frequencies(Store.open(spark, data_dir), cohort)
    intervals = bootstrap_median_difference(
        frequencies, _POPULATION_KEY, "basis_points", replicates=replicates, seed=seed
    )
    return _basis_points_to_percentages(intervals, "difference", "low", "high")


def subject_permutation_test(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = STUDY_COHORT,
    replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute a pooled rank test p-value that accounts for repeated measures by permuting subjects' responses."""
    frequencies = get_arm_frequencies(Store.open(spark, data_dir), cohort)
    return permutation_test(
        frequencies, _POPULATION_KEY, "basis_points", replicates=replicates, seed=seed
    )


def _run_rank_tests(histogram: DataFrame, group: Sequence[str]) -> DataFrame:
    return (
        mann_whitney(histogram, group)
        .filter(_HAS_BOTH_ARMS)
        .select(*group, *_TEST_COLUMNS)
    )


def _significance_expr(alpha: float, column: str = "p_value") -> str:
    return f"coalesce({column} < {float(alpha)!r}D, false)"


def _basis_points_to_percentages(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.selectExpr(
        *(
            f"{name} / 100 AS {name}" if name in columns else name
            for name in rows.columns
        )
    )
