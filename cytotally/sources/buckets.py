"""Read and write tables bucketed by a key, so that joins and aggregations on that key need no shuffle.

Spark supports bucketing only through a catalog. Here the bucket spec is stored in a marker alongside the data
instead, and an external table is registered just long enough to write or open the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytotally.sources.filesystem import create_marker, list_folder, qualify_path
from cytotally.sources.scratch import COMPACT_PARQUET, create_scratch_folder


def default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at Spark's maximum number of buckets."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in config_keys)


def repartition_into_buckets(
    rows: DataFrame, key: str | Column, buckets: int = 0
) -> DataFrame:
    """Repartition rows by ``key`` so that each partition holds one bucket."""
    return rows.repartition(buckets or default_bucket_count(rows.sparkSession), key)


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int = 0) -> None:
    """Write rows to a new directory as Parquet files bucketed and sorted by ``key``.

    Each task writes one file per bucket it has rows for, so the input should come from ``repartition_into_buckets``
    or from a table with the same bucketing.
    """
    buckets = buckets or default_bucket_count(rows.sparkSession)
    with _external_table(rows.sparkSession) as table_name:
        writer = (
            rows.write.options(**COMPACT_PARQUET).bucketBy(buckets, key).sortBy(key)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=qualify_path(rows.sparkSession, path)
        )
    create_marker(rows.sparkSession, f"{path}/_buckets_by_{key}/_{buckets}")


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize rows as a bucketed scratch table. The input should already be partitioned into buckets."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    write_bucketed(rows, path, key)
    return read_bucketed(rows.sparkSession, path, rows.schema.toNullable(), key)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str
) -> DataFrame:
    """Read a Parquet table, preserving its bucketing if it was bucketed by ``key``."""
    markers = list_folder(spark, f"{path}/_buckets_by_{key}")
    if not markers:
        return spark.read.schema(schema).parquet(path)
    location = qualify_path(spark, path).replace("'", r"\'")
    with _external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(markers[0][1:])} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table doesn't delete its files."""
    table_name = f"cytotally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
