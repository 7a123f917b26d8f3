"""Streaming output storage: one release per micro-batch, numbered by batch ID.

A batch's tables are committed atomically, and a batch replayed after a restart is detected by its ID.
Together with the stream's checkpoint, this provides exactly-once semantics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytotally.operators.keys import get_latest_per_key
from cytotally.sources.buckets import read_bucketed
from cytotally.sources.local import create_local_df
from cytotally.sources.releases import Release, list_complete_releases

# Number of batches between full snapshots of a keyed table. Other batches write only the changed rows.
# Readers also rely on this value, so it must not change during the lifetime of a journal.
BATCHES_PER_SNAPSHOT = 32

# Maximum number of keys to push down as a filter. Larger key sets use a full scan and a semi join.
MOST_LOOKUPS = 2000


@dataclass(frozen=True)
class Table:
    """A streaming output table. If it has a ``key``, the row with the highest ``version`` per key is current."""

    name: str
    schema: StructType | str
    key: Sequence[str] = ()
    version: Sequence[str] = ()


@dataclass(frozen=True)
class Journal:
    """The committed micro-batches of a stream."""

    spark: SparkSession
    releases: Sequence[Release]

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Journal":
        return cls(spark, list_complete_releases(spark, batches_dir(location)))

    def appended(self, table: Table) -> DataFrame:
        """Read an append-only table across all batches."""
        return self._read(table, self.releases)

    def last(self, table: Table) -> DataFrame:
        """Read the latest batch of a table that every batch rewrites in full."""
        return self._read(table, self.releases[-1:])

    def current(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows of a keyed table, optionally filtered on its first key column by ``keys_df``.

        Small key sets are pushed down as a filter. Files are sorted by key, so the scan can skip non-matching pages.
        """
        snapshot_index = max(
            (
                index
                for index, release in enumerate(self.releases)
                if _is_snapshot(release)
            ),
            default=0,
        )
        df = self._read(table, self.releases[snapshot_index:])
        if keys_df is not None:
            key_values = [row[0] for row in keys_df.take(MOST_LOOKUPS + 1)]
            use_pushdown = len(key_values) <= MOST_LOOKUPS
            df = (
                df.filter(df[table.key[0]].isin(key_values))
                if use_pushdown
                else df.join(keys_df, table.key[0], "left_semi")
            )
        return (
            df if len(self.releases) - snapshot_index <= 1 else _deduplicate(table, df)
        )

    def upserted(
        self, table: Table, changes_df: DataFrame, release: Release
    ) -> DataFrame:
        """Return the rows a batch must write to upsert ``changes_df`` (one row per key) into a keyed table."""
        if self.releases and _is_snapshot(release):
            changes_df = _deduplicate(
                table, self.current(table).unionByName(changes_df)
            )
        return changes_df.sortWithinPartitions(*table.key)

    def _read(self, table: Table, releases: Sequence[Release]) -> DataFrame:
        if not releases:
            return create_local_df(self.spark, [], table.schema)
        if len(releases) == 1 and table.key and isinstance(table.schema, StructType):
            return read_bucketed(
                self.spark,
                releases[0].table_path(table.name),
                table.schema,
                table.key[0],
            )
        return self.spark.read.schema(table.schema).parquet(
            *(release.table_path(table.name) for release in releases)
        )


def batches_dir(location: str) -> str:
    """Return the folder that holds the releases under a stream's output location."""
    return f"{location}/batches"


def _is_snapshot(release: Release) -> bool:
    return release.number % BATCHES_PER_SNAPSHOT == 0


def _deduplicate(table: Table, rows: DataFrame) -> DataFrame:
    return (
        get_latest_per_key(rows, table.key, table.version)
        if table.version
        else rows.distinct()
    )
