"""Helpers for reading a table as a stream and writing its micro-batches to a journal."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cytotally.schema import TABLE_SCHEMAS, InvalidInput
from cytotally.sources.filesystem import is_file, list_folder
from cytotally.sources.journal import Journal, batches_dir
from cytotally.sources.releases import Release, publishing
from cytotally.sources.scratch import run_to_completion, create_scratch_folder

# Writes a micro-batch's tables to its release, given the batch's rows and the journal of previous batches.
BatchHandler = Callable[[DataFrame, Journal, Release], None]

# State has a row per sample or reading ever seen, so store it on disk in RocksDB unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_NUM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    By default the stream processes all available files in one batch and stops. ``files_per_batch`` limits the
    batch size, and ``watch_every`` sets a processing-time interval, such as ``"1 minute"``, that keeps it running.
    """

    files_per_batch: int | None = None
    watch_every: str | None = None


DEFAULT_TRIGGER = Pace()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    trigger_config: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # A copied file may keep an old modification time and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    path = f"{data_dir}/{table_name}.parquet"
    # The file source requires a directory or a glob, so read a single file through a glob that matches only it.
    return reader.parquet(
        f"{data_dir}/{{{table_name}.parquet}}" if is_file(spark, path) else path
    )


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, however late its duplicates arrive.

    Rows are first deduplicated within salt buckets, so duplicates of a hot key don't all go to one task.
    """
    salted = stream.selectExpr(
        *columns, f"spark_partition_id() % {_NUM_SALT_BUCKETS} AS _lane"
    )
    return (
        salted.dropDuplicates([*columns, "_lane"])
        .dropDuplicates(list(columns))
        .drop("_lane")
    )


def run_stream(
    stream: DataFrame,
    batch_handler: BatchHandler,
    output_dir: str | None,
    trigger_config: Pace = DEFAULT_TRIGGER,
) -> Journal:
    """Run ``batch_handler`` on each micro-batch's new and updated rows, resuming from the output's checkpoint."""
    spark = stream.sparkSession
    location = output_dir or create_scratch_folder(spark)
    checkpoint = f"{location}/checkpoint"
    published = list(Journal.open(spark, location).releases)
    if published and not list_folder(spark, checkpoint):
        raise InvalidInput(
            f"{location} holds batches but no checkpoint, so the stream can't tell where to resume."
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if published and published[-1].number > batch_id:
            raise InvalidInput(
                f"{checkpoint} is older than the batches that were published from it."
            )
        if published and published[-1].number == batch_id:
            # A replayed batch is already published, but must still be consumed for its state to be committed.
            run_to_completion(batch_df)
            return
        with publishing(
            batch_df.sparkSession, batches_dir(location), batch_id
        ) as release:
            batch_handler(
                batch_df, Journal(batch_df.sparkSession, tuple(published)), release
            )
        published.append(release)

    trigger = (
        {"processingTime": trigger_config.watch_every}
        if trigger_config.watch_every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _default_settings(spark, _STATE_SETTINGS):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Journal(spark, published)


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
