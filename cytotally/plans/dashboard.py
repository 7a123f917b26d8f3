"""Publish and read precomputed datasets for the dashboard's overview, comparison and baseline pages."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytotally.cohort import STUDY_COHORT, Cohort
from cytotally.functions.distributions import ALPHA
from cytotally.functions.expressions import join_exprs
from cytotally.plans.baseline import (
    BREAKDOWNS,
    REPORT_SCHEMA,
    marked_counts,
    write_baseline,
)
from cytotally.plans.comparisons import build_comparison_table
from cytotally.plans.distributions import in_plot_order, outliers, response_boxes
from cytotally.plans.frequencies import (
    numbered_frequencies,
    overview,
    count_subjects_and_samples,
)
from cytotally.plans.selection import build_response_histogram
from cytotally.schema import SUMMARY_SCHEMA, InvalidInput
from cytotally.sources.releases import (
    Release,
    run_concurrently,
    latest_release,
    publishing,
)
from cytotally.sources.sizing import tasks_sized_for
from cytotally.sources.tables import Store

POPULATION_DATASETS = ("rank_tests", "boxes", "outliers")

# The datasets that each page shows.
PAGES = {
    "overview": ("overview", "summary"),
    "comparison": ("cohort_size", *POPULATION_DATASETS),
    "baseline": (
        "baseline_report",
        "baseline_samples",
        *(f"baseline_by_{name}" for name in BREAKDOWNS),
    ),
}

_BOX_MEDIANS_SCHEMA = "population string, response string, median double"


def dashboard_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = STUDY_COHORT,
    alpha: float = ALPHA,
) -> DataFrame:
    """Publish the datasets for all three pages from a single scan of the counts and return the headline metrics."""
    store = Store.open(spark, data_dir)
    with tasks_sized_for(store.counts, store.samples):
        frequencies = numbered_frequencies(store, marked_counts(store, cohort))
        with publishing(spark, output_dir) as release:
            run_concurrently(
                spark,
                lambda: _write_comparison(
                    release, frequencies.filter("in_cohort"), alpha
                ),
                lambda: release.write(
                    summary=frequencies.select("row_no", *SUMMARY_SCHEMA.names),
                    overview=overview(frequencies),
                ),
                lambda: write_baseline(
                    release,
                    store,
                    cohort,
                    frequencies.filter("in_baseline_mean"),
                    numbered=True,
                ),
            )
    return Dashboard(release).headlines()


def dashboard_dataset(
    spark: SparkSession, dashboard_dir: str, dataset: str, population: str | None = None
) -> DataFrame:
    """Read a dataset published by ``dashboard_datasets``, optionally filtered to one population."""
    valid_datasets = POPULATION_DATASETS if population else sum(PAGES.values(), ())
    if dataset not in valid_datasets:
        raise InvalidInput(
            f"Choose one of these datasets: {join_exprs(valid_datasets)}"
        )
    dashboard = Dashboard.open(spark, dashboard_dir)
    return (
        dashboard.population(population)[dataset]
        if population
        else dashboard.release.read(dataset)
    )


def _write_comparison(release: Release, frequencies: DataFrame, alpha: float) -> None:
    histogram = build_response_histogram(frequencies)
    box_stats = in_plot_order(response_boxes(histogram))
    release.write(
        boxes=box_stats,
        rank_tests=build_comparison_table(histogram, alpha),
        cohort_size=count_subjects_and_samples(frequencies),
    )
    release.write(
        outliers=outliers(frequencies, release.read("boxes", box_stats.schema))
    )


@dataclass(frozen=True)
class Dashboard:
    """Reader for published dashboard datasets. All reads use the same release, and no analysis is recomputed."""

    release: Release

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Dashboard":
        """Open the latest dashboard release at ``location``."""
        release = latest_release(spark, location, holding=POPULATION_DATASETS)
        if release is None:
            raise InvalidInput(f"No dashboard has been published at {location}")
        return cls(release)

    def page(self, name: str) -> dict[str, DataFrame]:
        """Return a page's datasets, keyed by dataset name."""
        return {dataset: self.release.read(dataset) for dataset in PAGES[name]}

    def population(self, name: str) -> dict[str, DataFrame]:
        """Return the rank test, box plot statistics and outliers for one population."""
        population_filter = col("population") == name
        return {
            dataset: self.release.read(dataset).filter(population_filter)
            for dataset in POPULATION_DATASETS
        }

    def summary_rows(self, first: int, last: int) -> DataFrame:
        """Return summary rows ``first`` to ``last``, inclusive. Parquet statistics let the scan skip the rest."""
        return (
            self.release.read("summary")
            .filter(col("row_no").between(first, last))
            .orderBy("row_no")
        )

    def headlines(self) -> DataFrame:
        """Return the metrics shown at the top of each page, keyed by ``page``, ``item`` and ``metric``."""

        def read_count_metrics(page: str, dataset: str, *metrics: str) -> DataFrame:
            wide_metrics = self.release.read(
                dataset, join_exprs(f"{name} long" for name in metrics)
            )
            unpivoted_metrics = wide_metrics.unpivot(
                [], list(metrics), "metric", "value"
            )
            return unpivoted_metrics.selectExpr(
                f"{page!r} AS page", "'all' AS item", "metric", "double(value) AS value"
            )

        arm_metrics_expr = "stack(2, 'yes', 'responders_median', 'no', 'non_responders_median') AS (response, metric)"
        medians = (
            self.release.read("rank_tests", "population string")
            .selectExpr("population", arm_metrics_expr)
            .join(
                self.release.read("boxes", _BOX_MEDIANS_SCHEMA),
                ["population", "response"],
                "left",
            )
        )
        baseline = self.release.read("baseline_report", REPORT_SCHEMA).filter(
            "section = 'samples'"
        )
        metric_dfs = (
            read_count_metrics(
                "overview", "overview", "rows", "samples", "subjects", "populations"
            ),
            read_count_metrics("comparison", "cohort_size", "samples", "subjects"),
            medians.selectExpr("'comparison'", "population", "metric", "median"),
            baseline.selectExpr("'baseline'", "label", "section", "value"),
        )
        return reduce(DataFrame.union, metric_dfs)
