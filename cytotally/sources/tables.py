"""Access to delivered and stored tables.

A data folder contains one ``<table>.parquet`` file or folder per table. For the four trial tables, the output location
of a batch or streaming load can also be used as a data folder.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cytotally.schema import (
    PRIMARY_KEYS,
    SHEET_VERSION_COLUMNS,
    TABLE_SCHEMAS,
    build_schema,
    require_columns,
)
from cytotally.sources.buckets import read_bucketed, write_bucketed
from cytotally.sources.journal import Journal, Table
from cytotally.sources.releases import Release, run_concurrently, latest_release

# Streaming definitions of the trial tables. Mutable rows include the version columns of their source row.
STREAMED_TABLES = {
    "projects": Table("projects", TABLE_SCHEMAS["projects"], PRIMARY_KEYS["projects"]),
    **{
        name: Table(
            name,
            build_schema(*TABLE_SCHEMAS[name].names, *SHEET_VERSION_COLUMNS),
            PRIMARY_KEYS[name],
            SHEET_VERSION_COLUMNS,
        )
        for name in ("subjects", "samples", "counts")
    },
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the wide-format sample sheet. Raise an error listing any missing columns instead of null-filling them."""
    sheet_df = spark.read.parquet(f"{folder}/sample_sheet.parquet")
    require_columns(sheet_df.columns, TABLE_SCHEMAS["sample_sheet"].names)
    return sheet_df.to(TABLE_SCHEMAS["sample_sheet"])


def write_by_sample(
    release: Release,
    bucketed: Mapping[str, DataFrame],
    num_buckets: int = 0,
    **unbucketed: DataFrame,
) -> None:
    """Write tables concurrently, bucketing those in ``bucketed`` by sample.

    Bucketing avoids shuffling the counts table, which is the most expensive step of nearly every analysis.
    """
    dfs_by_path = {release.table_path(name): df for name, df in bucketed.items()}
    bucketed_writes = (
        partial(write_bucketed, df, path, "sample", num_buckets)
        for path, df in dfs_by_path.items()
    )
    run_concurrently(
        release.spark, *bucketed_writes, partial(release.write, **unbucketed)
    )


@dataclass(frozen=True)
class Store:
    """A consistent snapshot of the four trial tables. From parent to child: projects, subjects, samples, counts."""

    spark: SparkSession
    table: Callable[[str], DataFrame]

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Store":
        """Open the current snapshot of a data folder. Later loads don't affect the result."""
        if release := latest_release(spark, data_dir, holding=PRIMARY_KEYS):
            return cls.of_release(release)
        journal = Journal.open(spark, data_dir)
        return (
            cls.of_journal(journal)
            if journal.releases
            else cls(spark, partial(read_table, spark, data_dir))
        )

    @classmethod
    def of_release(cls, release: Release) -> "Store":
        """Create a store from the release written by a load."""

        def read_release_table(name: str) -> DataFrame:
            return read_bucketed(
                release.spark,
                release.table_path(name),
                TABLE_SCHEMAS[name],
                PRIMARY_KEYS[name][0],
            )

        return cls(release.spark, read_release_table)

    @classmethod
    def of_journal(cls, journal: Journal) -> "Store":
        """Create a store from the committed batches of a streaming load."""
        return cls(
            journal.spark,
            lambda name: journal.current(STREAMED_TABLES[name]).drop(
                *SHEET_VERSION_COLUMNS
            ),
        )

    @cached_property
    def projects(self) -> DataFrame:
        return self.table("projects")

    @cached_property
    def subjects(self) -> DataFrame:
        return self.table("subjects")

    @cached_property
    def samples(self) -> DataFrame:
        return self.table("samples")

    @cached_property
    def counts(self) -> DataFrame:
        return self.table("counts")

    def create_views(self) -> None:
        """Register each of the four tables as a temporary view of the same name."""
        for name in PRIMARY_KEYS:
            self.table(name).createOrReplaceTempView(name)
