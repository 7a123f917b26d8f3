"""Scratch storage and caching for intermediate results that must tolerate executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cytotally.sources.filesystem import (
    create_temporary_folder,
    default_temporary_folder,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet v2 uses delta encoding, which stores sorted IDs and small numbers compactly.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors: the checkpoint folder if set, else Hadoop's temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    folder = default_temporary_folder(spark)
    if (
        folder.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write."
        )
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder. It is deleted when the application exits."""
    return _new_folder(spark)[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates its lineage and gives Spark accurate size statistics, so joins broadcast it only if it is small.
    """
    return ScratchTable().replace(rows)


class ScratchTable:
    """On-disk state of an iterative job. Only the latest version is retained."""

    def __init__(self) -> None:
        self._remove_previous: Callable[[], None] = lambda: None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back. They may derive from the previous version, which is then deleted."""
        folder, cleanup = _new_folder(rows.sparkSession)
        rows.write.options(**COMPACT_PARQUET).parquet(f"{folder}/rows")
        self._remove_previous()
        self._remove_previous = cleanup
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _new_folder(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    folder = f"{get_shared_folder(spark).rstrip('/')}/cytotally-{uuid.uuid4().hex}"
    return folder, create_temporary_folder(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed.

    The cache is populated eagerly; otherwise concurrent jobs would each compute it.
    """
    rows.persist()
    try:
        run_to_completion(rows.select())
        yield rows
    finally:
        rows.unpersist()


def run_to_completion(rows: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects by writing it to the ``noop`` sink."""
    rows.write.format("noop").mode("append").save()
