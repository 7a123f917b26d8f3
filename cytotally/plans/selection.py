"""Joins and filters shared by the analyses of the stored tables.

Samples are filtered before the join to counts, so cohort filters are pushed down to the scans and totals are
computed only for the selected samples. There are no broadcast hints, because every join input grows with the data.
"""

from pyspark.sql import DataFrame

from cytotally.cohort import (
    ALL_SUBJECTS,
    HAS_VALID_RESPONSE,
    Cohort,
    build_cohort_filter,
)
from cytotally.functions.expressions import alias_exprs
from cytotally.operators.composition import HAS_SHARE, with_shares
from cytotally.operators.normalize import join_samples
from cytotally.operators.rank_tests import build_arm_histogram
from cytotally.schema import TABLE_SCHEMAS
from cytotally.sources.scratch import materialize
from cytotally.sources.tables import Store


def get_cohort_samples(store: Store, cohort: Cohort = ALL_SUBJECTS) -> DataFrame:
    """Return the cohort's samples with their subject attributes, excluding samples with no matching subject."""
    return store.samples.join(store.subjects, "subject").filter(
        build_cohort_filter(cohort)
    )


def get_cohort_subjects(store: Store, cohort: Cohort) -> DataFrame:
    """Return the subjects that have samples in the cohort, with ``num_samples`` aggregated before the join."""
    sample_filters = {
        name: value
        for name, value in cohort.items()
        if name in TABLE_SCHEMAS["samples"].names
    }
    subject_filters = {
        name: value for name, value in cohort.items() if name not in sample_filters
    }
    samples_per_subject = (
        store.samples.filter(build_cohort_filter(sample_filters))
        .groupBy("subject")
        .agg(*alias_exprs(num_samples="count(*)"))
    )
    return store.subjects.filter(build_cohort_filter(subject_filters)).join(
        samples_per_subject, "subject"
    )


def get_matched_counts(store: Store) -> DataFrame:
    """Return the counts that have a matching sample and subject."""
    return store.counts.join(
        store.samples.join(store.subjects, "subject", "left_semi"),
        "sample",
        "left_semi",
    )


def get_cohort_counts(
    store: Store, cohort: Cohort = ALL_SUBJECTS, samples_where: str = "true"
) -> DataFrame:
    """Return the counts of the cohort's samples that match ``samples_where``, with sample and subject attributes.

    When a cohort is given, its samples are materialized first. If the result is small, Spark broadcasts it, which
    avoids shuffling the counts of all other samples.
    """
    samples = get_cohort_samples(store, cohort).filter(samples_where)
    if not cohort:
        return join_samples(store.counts, samples)
    return store.counts.join(materialize(samples), "sample")


def get_frequencies(
    store: Store, cohort: Cohort = ALL_SUBJECTS, samples_where: str = "true"
) -> DataFrame:
    """Return the result of ``get_cohort_counts`` with each count's share of its sample total."""
    return with_shares(get_cohort_counts(store, cohort, samples_where))


def get_valid_frequencies(
    store: Store, cohort: Cohort = ALL_SUBJECTS, samples_where: str = "true"
) -> DataFrame:
    """Return the frequencies with a defined percentage: a non-null count and a non-zero sample total."""
    return get_frequencies(store, cohort, samples_where).filter(HAS_SHARE)


def get_arm_frequencies(
    store: Store, cohort: Cohort = ALL_SUBJECTS, samples_where: str = "true"
) -> DataFrame:
    """Return the valid frequencies of responders and non-responders."""
    return get_valid_frequencies(
        store, cohort, f"{HAS_VALID_RESPONSE} AND ({samples_where})"
    )


def build_response_histogram(frequencies: DataFrame) -> DataFrame:
    """Count each arm's samples per population and basis-point value, which suffices for pooled tests and box plots."""
    return build_arm_histogram(frequencies, ["population"], "basis_points")
