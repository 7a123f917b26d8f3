"""Normalize wide rows into the four trial tables, and join tables into a denormalized view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytotally.operators.keys import get_latest_per_key
from cytotally.operators.reshape import to_long
from cytotally.schema import (
    DAY,
    POPULATIONS,
    SUBJECT_ATTRIBUTES,
    TABLE_SCHEMAS,
    build_schema,
)

JOINED_COLUMNS = (
    "sample",
    "population",
    "count",
    "sample_type",
    DAY,
    "subject",
    *SUBJECT_ATTRIBUTES,
)


def get_latest_subjects(df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Return the attributes and version columns of each subject's latest row."""
    return get_latest_per_key(
        df.select(*TABLE_SCHEMAS["subjects"].names, *version_cols),
        ["subject"],
        version_cols,
    )


def get_latest_samples(df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Return the attributes, five population counts and version columns of each sample's latest row."""
    return get_latest_per_key(
        df.select(*TABLE_SCHEMAS["samples"].names, *POPULATIONS, *version_cols),
        ["sample"],
        version_cols,
    )


def build_projects_table(df: DataFrame) -> DataFrame:
    """Build the projects table from wide rows or subjects."""
    return df.to(TABLE_SCHEMAS["projects"]).distinct()


def build_trial_tables(
    subjects: DataFrame, samples: DataFrame, keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the counts, samples and subjects tables from one wide row per subject and one per sample.

    Each table has its declared schema, followed by the ``keep`` columns.
    """
    tables = {
        "counts": to_long(samples, ["sample", *keep]),
        "samples": samples,
        "subjects": subjects,
    }
    return {
        name: table.to(build_schema(*TABLE_SCHEMAS[name].names, *keep))
        for name, table in tables.items()
    }


def join_samples(counts: DataFrame, samples: DataFrame) -> DataFrame:
    """Join counts to the given samples. The result is partitioned and sorted by sample.

    Spark overestimates the size of samples joined to subjects, and would broadcast the counts, which compress well
    but are the larger side. A sort-merge join prevents that, and per-sample totals can reuse its sort order.
    """
    return counts.join(samples.hint("merge"), "sample")


def join_tables(
    counts: DataFrame, samples: DataFrame, subjects: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sample and population, with the attributes of the sample and its subject.

    Subjects compress so well that Spark would broadcast millions of them, so a sort-merge join is forced.
    """
    return join_samples(counts, samples.join(subjects.hint("merge"), "subject")).select(
        *JOINED_COLUMNS, *keep
    )
