"""Checkpoints that truncate the lineage of multi-step jobs by writing tables to the shared directory."""

from pyspark.sql import DataFrame

from cytotally.sources.scratch import ScratchTable

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Checkpoint(ScratchTable):
    """A scratch table whose shuffle files are cleaned up as soon as it is written.

    They would otherwise remain until garbage collection, and an iterative job would fill the disks.
    """

    def replace(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return super().replace(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and return a DataFrame that reads it back."""
    return Checkpoint().replace(df)
