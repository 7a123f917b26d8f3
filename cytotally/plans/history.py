"""Version history (SCD Type 2) of delivered subjects and samples, for correction audits and point-in-time restores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from cytotally.operators.load_rules import split_by_row_rules
from cytotally.operators.normalize import build_trial_tables
from cytotally.operators.versions import build_version_history
from cytotally.plans.loading import stored_per_project, write_load
from cytotally.schema import (
    POPULATIONS,
    SAMPLE_ATTRIBUTES,
    SUBJECT_ATTRIBUTES,
    InvalidInput,
)
from cytotally.sources.buckets import repartition_into_buckets
from cytotally.sources.releases import run_concurrently, latest_release, publishing
from cytotally.sources.sizing import tasks_sized_for
from cytotally.sources.tables import Store, read_sheet

_VERSION_COLUMNS = ("version", "row_id", "valid_from", "valid_to", "changed")


def trial_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the subject and sample histories and return each version's validity period and changed fields.

    Versions are ordered by export time, even for late-arriving rows. Rows that fail a row rule go to ``rejected_rows``.
    """
    accepted_rows, rejected_rows = split_by_row_rules(read_sheet(spark, data_dir))
    with tasks_sized_for(accepted_rows), publishing(spark, output_dir) as release:
        run_concurrently(
            spark,
            lambda: release.write(
                subject_history=build_version_history(
                    accepted_rows, "subject", SUBJECT_ATTRIBUTES
                )
            ),
            lambda: release.write(
                sample_history=build_version_history(
                    accepted_rows, "sample", (*SAMPLE_ATTRIBUTES, *POPULATIONS)
                )
            ),
            lambda: release.write(rejected_rows=rejected_rows),
        )
    histories = (
        release.read(f"{key}_history").selectExpr(
            f"'{key}s' AS table_name", f"{key} AS row_key", *_VERSION_COLUMNS
        )
        for key in ("subject", "sample")
    )
    return reduce(DataFrame.union, histories)


def restore_trial_tables(
    spark: SparkSession, history_dir: str, as_of: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four tables as of a timestamp, such as '2025-03-01 12:00:00Z', and return a per-project summary.

    Reads only the output of ``trial_history``.
    """
    history_release = latest_release(
        spark, history_dir, holding=["subject_history", "sample_history"]
    )
    if history_release is None:
        raise InvalidInput(f"No history has been published at {history_dir}")
    as_of_ts = to_timestamp(lit(as_of))
    as_of_filter = (col("valid_from") <= as_of_ts) & (
        col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    )
    subjects, samples = (
        history_release.read(f"{key}_history").filter(as_of_filter)
        for key in ("subject", "sample")
    )
    with publishing(spark, output_dir) as release:
        write_load(
            release,
            build_trial_tables(subjects, repartition_into_buckets(samples, "sample")),
        )
    return stored_per_project(Store.of_release(release))
