"""Relative frequencies of cell populations within each sample."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cytotally.cohort import STUDY_COHORT, Cohort
from cytotally.functions.expressions import alias_exprs
from cytotally.operators.composition import with_shares
from cytotally.operators.normalize import join_samples
from cytotally.operators.ordering import (
    KEY_RANGE,
    with_row_number,
    sample_split_points,
    with_key_range,
)
from cytotally.plans.selection import (
    get_cohort_counts,
    get_cohort_samples,
    get_frequencies,
    get_matched_counts,
)
from cytotally.schema import DAY, SUMMARY_SCHEMA
from cytotally.sources.releases import publishing
from cytotally.sources.sizing import tasks_sized_for
from cytotally.sources.tables import Store

log = logging.getLogger(__name__)

FREQUENCY_COLUMNS = (
    "sample",
    "subject",
    "condition",
    "treatment",
    "response",
    "sample_type",
    DAY,
    "population",
    "count",
    "total_count",
    "percentage",
)
SUMMARY_ORDER = ("sample", "population")


def relative_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each population's share of its sample, joined with sample and subject attributes.

    Shares are computed before the join so that attribute filters can be pushed down to the table scans.
    """
    store = Store.open(spark, data_dir)
    return join_samples(with_shares(store.counts), get_cohort_samples(store)).select(
        *FREQUENCY_COLUMNS
    )


def cohort_frequencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = STUDY_COHORT,
) -> DataFrame:
    """Return a cohort's frequencies at all timepoints and publish them with its subject and sample counts."""
    frequencies = get_frequencies(Store.open(spark, data_dir), cohort).select(
        *FREQUENCY_COLUMNS
    )
    with publishing(spark, output_dir) as release:
        release.write(frequencies=frequencies)
        written_frequencies = release.read("frequencies", frequencies.schema)
        release.write(cohort_size=count_subjects_and_samples(written_frequencies))
    size_row = release.read("cohort_size", "subjects long, samples long").first()
    log.info("The cohort has %d subjects and %d samples.", *size_row)
    return written_frequencies


def cohort_size(
    spark: SparkSession, data_dir: str, cohort: Cohort = STUDY_COHORT
) -> DataFrame:
    """Count the distinct subjects and samples in a cohort's frequencies."""
    return count_subjects_and_samples(
        get_cohort_counts(Store.open(spark, data_dir), cohort)
    )


def frequency_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and the distinct samples, subjects and populations in the frequencies."""
    return overview(get_cohort_counts(Store.open(spark, data_dir)))


def summary_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first rows of the frequency summary, ordered by sample and population.

    The limit is applied before aggregation, so totals are computed only for the samples in the preview.
    """
    store = Store.open(spark, data_dir)
    preview_samples = (
        get_matched_counts(store).select("sample").orderBy("sample").limit(rows)
    )
    preview = with_shares(store.counts.join(preview_samples, "sample", "left_semi"))
    return preview.select(*SUMMARY_SCHEMA.names).orderBy(*SUMMARY_ORDER).limit(rows)


def numbered_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency summary, numbered from 1 in sample and population order for pagination."""
    store = Store.open(spark, data_dir)
    with tasks_sized_for(store.counts, store.samples):
        return numbered_frequencies(store, get_matched_counts(store)).select(
            "row_no", *SUMMARY_SCHEMA.names
        )


def summary(store: Store) -> DataFrame:
    """Return the five-column frequency summary."""
    return get_frequencies(store).select(*SUMMARY_SCHEMA.names)


def numbered_frequencies(store: Store, counts: DataFrame) -> DataFrame:
    """Add shares and ``row_no`` to stored counts. Key ranges never split a sample, so both use the same sort."""
    counts_with_ranges = with_key_range(
        counts, "sample", sample_split_points(store.samples, "sample")
    )
    return with_row_number(
        with_shares(counts_with_ranges, [KEY_RANGE, "sample"]), SUMMARY_ORDER
    )


def count_subjects_and_samples(counts: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct ``subjects`` and ``samples`` in ``counts``."""
    samples = counts.select("sample", "subject").distinct()
    return samples.agg(
        *alias_exprs(subjects="count(DISTINCT subject)", samples="count(*)")
    )


def overview(counts: DataFrame) -> DataFrame:
    """Return a single row with the number of ``rows`` and of distinct ``samples``, ``subjects`` and ``populations``.

    The input is pre-aggregated to one row per sample and one row per population before the distinct count.
    """
    grouped_counts = counts.groupingSets(
        [["subject", "sample"], ["population"]], "subject", "sample", "population"
    ).count()
    agg_exprs = alias_exprs(
        rows="coalesce(sum(count) FILTER (WHERE population IS NOT NULL), 0)",
        samples="count(sample)",
        subjects="count(DISTINCT subject)",
        populations="count(population)",
    )
    return grouped_counts.agg(*agg_exprs)
