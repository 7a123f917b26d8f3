"""Tune partitioning so that the data volume per task stays constant as the input grows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Trial rows expand to about 30 times their Parquet size when sorted or grouped.
INPUT_BYTES_PER_PARTITION = 2 * 2**20

_PARTITIONS = "spark.sql.shuffle.partitions"
_MOST_PARTITIONS = 2**16
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_TARGET_PARTITION_BYTES = 16 * 2**20


@contextmanager
def tasks_sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Run a block's Spark jobs with small file splits, and with partition and bucket counts scaled to the input size.

    With a fixed partition count, every sort and hash table grows with the input until it spills. Settings that already
    give smaller partitions are left unchanged. Overrides are session-wide, so they are reverted when the block exits.
    """
    spark = inputs[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: _TARGET_PARTITION_BYTES
        for key in _PARTITION_SIZE_SETTINGS
        if parse_bytes(spark.conf.get(key)) > _TARGET_PARTITION_BYTES
    }
    input_bytes = sum(map(_estimate_source_bytes, inputs))
    if input_bytes > _TARGET_PARTITION_BYTES:
        # A task that reads multiple buckets would have to sort all of them before writing any.
        overrides["spark.sql.sources.bucketing.autoBucketedScan.enabled"] = False
    num_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, _MOST_PARTITIONS)
    if num_partitions > int(spark.conf.get(_PARTITIONS)):
        overrides[_PARTITIONS] = num_partitions

    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from plan statistics, ignoring sources of unknown size."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < 2**63 - 1)
