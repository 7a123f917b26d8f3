"""CSV exports of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.operators.reshape import to_wide
from cytotally.plans.frequencies import summary
from cytotally.plans.selection import get_cohort_samples
from cytotally.schema import SUMMARY_SCHEMA, TRIAL_COLUMNS, build_schema
from cytotally.sources.releases import CsvExport, publishing
from cytotally.sources.tables import Store


def summary_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five-column frequency summary as CSV and read it back."""
    with publishing(spark, output_dir) as release:
        release.write(summary=CsvExport(summary(Store.open(spark, data_dir))))
    # sample and population are never null, so an empty CSV field must be an empty string.
    return release.read_export("summary", SUMMARY_SCHEMA).fillna(
        "", ["sample", "population"]
    )


def wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored tables as CSV in the 15-column delivery format and read the export back.

    Samples without counts are included. Only the five standard populations are exported.
    """
    store = Store.open(spark, data_dir)
    sheet = (
        get_cohort_samples(store)
        .join(to_wide(store.counts), "sample", "left")
        .select(*TRIAL_COLUMNS)
    )
    with publishing(spark, output_dir) as release:
        release.write(sheet=CsvExport(sheet))
    return release.read_export("sheet", build_schema(*TRIAL_COLUMNS))
