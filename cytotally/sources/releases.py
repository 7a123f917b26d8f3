"""Publish multiple datasets atomically.

A job writes to a new folder and then commits by creating an empty marker file::

    <location>/releases/00000002-5f1c.../counts.parquet
    <location>/_complete/00000002-5f1c...

Readers use the highest-numbered committed release that contains the tables they need. A rerun therefore replaces their
view atomically, while another job's release or an interrupted run has no effect. Nothing is overwritten or deleted,
so in-progress reads of an older release can finish.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytotally.sources.csv_sheets import read_export, write_export
from cytotally.sources.filesystem import create_marker, list_folder
from cytotally.sources.scratch import COMPACT_PARQUET, create_scratch_folder

_MARKERS_DIR = "_complete"


@dataclass(frozen=True)
class CsvExport:
    """Rows to be written as a CSV export instead of a Parquet table."""

    rows: DataFrame


@dataclass(frozen=True)
class Release:
    """The datasets written by a single run."""

    spark: SparkSession
    location: str
    name: str

    @property
    def number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def folder(self) -> str:
        return f"{self.location}/releases/{self.name}"

    def table_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def export_path(self, name: str) -> str:
        return f"{self.folder}/{name}.csv"

    def holds(self, table_names: Collection[str]) -> bool:
        """Return whether the release contains all of the given tables."""
        return {f"{name}.parquet" for name in table_names} <= set(
            list_folder(self.spark, self.folder)
        )

    def write(self, **datasets: DataFrame | CsvExport) -> None:
        """Write each dataset under its keyword name. Writes run concurrently, so large ones don't block small ones."""
        run_concurrently(
            self.spark,
            *(partial(self._write_one, name, data) for name, data in datasets.items()),
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.table_path(name))

    def read_export(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV export."""
        return read_export(self.spark, self.export_path(name), schema)

    def _write_one(self, name: str, data: DataFrame | CsvExport) -> None:
        if isinstance(data, CsvExport):
            write_export(data.rows, self.export_path(name))
        else:
            data.write.options(**COMPACT_PARQUET).parquet(self.table_path(name))


def list_complete_releases(spark: SparkSession, location: str) -> list[Release]:
    """List the committed releases at a location, oldest first."""
    return [
        Release(spark, location, name)
        for name in list_folder(spark, f"{location}/{_MARKERS_DIR}")
    ]


def latest_release(
    spark: SparkSession, location: str, holding: Collection[str] = ()
) -> Release | None:
    """Return the latest committed release that contains all tables in ``holding``, or None if there is none."""
    return next(
        (
            release
            for release in reversed(list_complete_releases(spark, location))
            if release.holds(holding)
        ),
        None,
    )


@contextmanager
def publishing(
    spark: SparkSession, location: str | None, number: int | None = None
) -> Iterator[Release]:
    """Yield a new release to write to, and commit it if the block exits without an error.

    ``location`` defaults to a scratch folder that is deleted when the application exits.
    ``number`` defaults to the next release number.
    """
    location = location or create_scratch_folder(spark)
    if number is None:
        previous = latest_release(spark, location)
        number = previous.number + 1 if previous else 0
    release = Release(spark, location, f"{number:08d}-{uuid.uuid4().hex}")
    yield release
    _mark_complete(release)


@contextmanager
def supplementing(release: Release) -> Iterator[Release]:
    """Like ``publishing``, but the new release has the same number as ``release`` and sorts directly after it."""
    supplement = Release(
        release.spark, release.location, f"{release.name}-{uuid.uuid4().hex}"
    )
    yield supplement
    _mark_complete(supplement)


def _mark_complete(release: Release) -> None:
    create_marker(release.spark, f"{release.location}/{_MARKERS_DIR}/{release.name}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions concurrently, waiting for all of them before raising the first error."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
