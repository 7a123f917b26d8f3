"""Descriptive statistics for stored cohorts: sizes, demographics, completeness and mean counts."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.arithmetic import rounded_mean
from cytotally.functions.expressions import all_of, join_exprs, alias_exprs
from cytotally.operators.ordering import with_running_totals
from cytotally.operators.quantiles import median
from cytotally.plans.selection import get_cohort_counts, get_cohort_samples
from cytotally.schema import DAY
from cytotally.sources.scratch import materialize
from cytotally.sources.tables import Store

# Scheduled visit days. Each subject is expected to have one sample per visit.
PLANNED_DAYS = (0, 7, 14)

_ARM_SIZES = {
    "num_subjects": "count(*)",
    "responders": "count_if(response = 'yes')",
    "non_responders": "count_if(response = 'no')",
}


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples with cell counts, subjects, projects and arm sizes per condition, treatment and sample type."""
    store = Store.open(spark, data_dir)
    samples_with_counts = store.samples.join(
        store.counts.select("sample").distinct(), "sample"
    )
    samples_per_subject = samples_with_counts.groupBy("subject", "sample_type").agg(
        *alias_exprs(num_samples="count(*)")
    )
    group_columns = ("condition", "treatment", "sample_type")
    return (
        samples_per_subject.join(store.subjects, "subject")
        .groupBy(*group_columns)
        .agg(
            *alias_exprs(
                num_samples="sum(num_samples)",
                num_projects="count(DISTINCT project)",
                **_ARM_SIZES,
            )
        )
        .select(
            *group_columns,
            "num_samples",
            "num_subjects",
            "num_projects",
            "responders",
            "non_responders",
        )
    )


def arm_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, response rate, sex, missing demographics and median age per project, condition and treatment."""
    group_columns = ("project", "condition", "treatment")
    demographic_exprs = {
        "males": "count_if(sex = 'M')",
        "females": "count_if(sex = 'F')",
        "missing_demographics": "count_if(age IS NULL OR sex IS NULL)",
    }
    by_age = Store.open(spark, data_dir).subjects.groupBy(
        *group_columns, *alias_exprs(value="age")
    )
    by_age = by_age.agg(*alias_exprs(n="count(age)", **_ARM_SIZES, **demographic_exprs))
    agg_exprs = alias_exprs(
        **{name: f"sum({name})" for name in _ARM_SIZES},
        response_rate="try_divide(sum(responders), sum(responders + non_responders))",
        **{name: f"sum({name})" for name in demographic_exprs},
        median_age=median(),
    )
    return (
        with_running_totals(by_age, group_columns, ["n"])
        .groupBy(*group_columns)
        .agg(*agg_exprs)
    )


def missing_timepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects with missing or duplicate planned visits for any sample type, which unbalance pooled tests."""
    store = Store.open(spark, data_dir)
    planned_day_exprs = {
        f"day_{day}": f"count_if({DAY} = {day})" for day in PLANNED_DAYS
    }
    count_exprs = {
        **planned_day_exprs,
        "other_days": f"count(*) - count_if({DAY} IN {PLANNED_DAYS})",
    }
    visit_counts = store.samples.groupBy("subject", "sample_type").agg(
        *alias_exprs(**count_exprs)
    )
    return (
        store.subjects.join(visit_counts, "subject", "left")
        .select(
            "subject",
            "sample_type",
            "project",
            *alias_exprs(**{name: f"coalesce({name}, 0)" for name in count_exprs}),
        )
        .filter("NOT " + all_of(f"{name} = 1" for name in planned_day_exprs))
        .select(
            "*",
            *alias_exprs(
                status=f"if(least({join_exprs(planned_day_exprs)}) = 0, 'missing', 'repeated')"
            ),
        )
    )


def mean_counts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raw count per population, condition, sex, response and day, rounded to 2 decimal places."""
    group_columns = ["condition", "sex", "response", DAY]
    counts = get_cohort_counts(
        Store.open(spark, data_dir),
        samples_where=all_of(f"{name} IS NOT NULL" for name in group_columns),
    )
    return counts.groupBy("population", *group_columns).agg(
        *alias_exprs(n="count(count)", avg_count=rounded_mean("count"))
    )


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples with a non-null count, a null count or no row, per project and observed population.

    Counts are pre-aggregated by project and population. Projects and populations are then cross joined to include
    populations that a project never measured. Neither side of the cross join grows with the number of samples.
    """
    store = Store.open(spark, data_dir)
    coverage = materialize(
        get_cohort_counts(store)
        .groupBy("project", "population")
        .agg(
            *alias_exprs(measured="count(count)", null_counts="count_if(count IS NULL)")
        )
    )
    return (
        get_cohort_samples(store)
        .groupBy("project")
        .agg(*alias_exprs(samples="count(*)"))
        .crossJoin(coverage.select("population").distinct())
        .join(coverage, ["project", "population"], "left")
        .fillna(0, ["measured", "null_counts"])
        .selectExpr(
            "project",
            "population",
            "measured",
            "null_counts",
            "samples - measured - null_counts AS absent",
        )
    )
