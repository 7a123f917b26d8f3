"""Streaming jobs over the feed of individual readings.

State is managed by Spark's streaming aggregation, which partially aggregates readings before the shuffle,
so a hot key, such as a calibration sample with a large share of all readings, does not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import all_of, join_exprs, alias_exprs, is_in
from cytotally.operators.composition import ROW_TOTAL, with_percentage
from cytotally.operators.keys import upsert
from cytotally.operators.reshape import to_long
from cytotally.schema import POPULATIONS, READING_VERSION_COLUMNS, SUMMARY_SCHEMA
from cytotally.sources.journal import Journal, Table
from cytotally.sources.releases import Release, supplementing
from cytotally.sources.scratch import cached
from cytotally.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_stream,
    read_stream,
    run_stream,
)

_HOUR_MICROS = 3_600_000_000

# The delay after which a reading is late, and the time allowed for all of a sample's populations to arrive.
LATE_THRESHOLD_MICROS = _HOUR_MICROS
SAMPLE_TIMEOUT_MICROS = 24 * _HOUR_MICROS

FREQUENCIES = Table(
    "frequencies",
    "sample string, total_count long, population string, count long, percentage double, batch long",
    key=["sample", "population"],
    version=["batch"],
)

_COUNTER_COLUMNS = ("readings", "late_readings", "null_counts", "negative_counts")
DAILY = Table(
    "daily",
    f"day date, population string, {join_exprs(f'{name} long' for name in _COUNTER_COLUMNS)}, "
    "summed_counts decimal(38, 0), mean_count double",
)

_PROGRESS_SCHEMA = "sample string, first_received_at timestamp, missing array<string>, completed_at timestamp"
PENDING_SAMPLES = Table("waiting", _PROGRESS_SCHEMA)
ALERTS = Table(
    "alerts", f"{_PROGRESS_SCHEMA}, batch long", key=["sample"], version=["batch"]
)
CLOCK = Table("clock", "now long")


def stream_sample_frequencies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Aggregate readings by sample, then publish and return frequencies for samples with all five populations.

    Uses the latest valid reading for each population. A recount replaces the sample's rows.
    """
    latest_count_exprs = {
        name: f"max(struct({join_exprs(READING_VERSION_COLUMNS)}, count)) FILTER (WHERE population = {name!r}).count"
        for name in POPULATIONS
    }
    samples = (
        read_stream(spark, data_dir, "count_feed", pace)
        .filter(
            f"sample IS NOT NULL AND count >= 0 AND {is_in('population', POPULATIONS)}"
        )
        .groupBy("sample")
        .agg(*alias_exprs(**latest_count_exprs))
    )
    return (
        run_stream(samples, _publish_complete_samples, output_dir, pace)
        .current(FREQUENCIES)
        .drop("batch")
    )


def _publish_complete_samples(
    samples: DataFrame, before: Journal, release: Release
) -> None:
    complete_samples = samples.dropna().selectExpr("*", f"{ROW_TOTAL} AS total_count")
    frequencies = with_percentage(to_long(complete_samples, ["sample", "total_count"]))
    changes = frequencies.selectExpr(
        *SUMMARY_SCHEMA.names, f"{release.number}L AS batch"
    )
    release.write(frequencies=before.upserted(FREQUENCIES, changes, release))


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain and return the feed's volume, late arrivals, invalid counts and mean count per UTC day and population.

    Redelivered readings are deduplicated, and late readings update the metrics for their original day.
    """
    epoch_day_expr = (
        f"floor(unix_seconds(coalesce(measured_at, received_at)) / {24 * 60 * 60})"
    )
    readings = read_stream(spark, data_dir, "count_feed", pace).select(
        "reading_id",
        "population",
        "count",
        *alias_exprs(
            day=f"date_from_unix_date(int({epoch_day_expr}))",
            late=f"unix_micros(received_at) - unix_micros(measured_at) > {LATE_THRESHOLD_MICROS}",
        ),
    )
    journal = run_stream(
        deduplicate_stream(readings, readings.columns),
        _update_daily_metrics,
        output_dir,
        pace,
    )
    return journal.last(DAILY).drop("summed_counts")


def _update_daily_metrics(
    readings: DataFrame, before: Journal, release: Release
) -> None:
    increments = alias_exprs(
        readings="1L",
        late_readings="if(late, 1L, 0L)",
        null_counts="if(count IS NULL, 1L, 0L)",
        negative_counts="if(count < 0, 1L, 0L)",
        summed_counts="CAST(greatest(count, 0) AS DECIMAL(38, 0))",
    )
    daily = (
        readings.select("day", "population", *increments)
        .union(before.last(DAILY).drop("mean_count"))
        .groupBy("day", "population")
        .agg(
            *alias_exprs(
                **{
                    name: f"sum({name})"
                    for name in (*_COUNTER_COLUMNS, "summed_counts")
                }
            )
        )
    )
    mean_expr = (
        "try_divide(double(summed_counts), readings - null_counts - negative_counts)"
    )
    release.write(daily=daily.select("*", *alias_exprs(mean_count=mean_expr)))


def stream_incomplete_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_ended: bool = True,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Alert on samples whose five populations haven't all arrived within a day of their first reading.

    The current time is the maximum ``received_at`` seen so far. A sample stays pending until it times out and
    triggers an alert, which is updated when the sample completes, or retracted if on-time readings are processed
    later. Returns the active alerts. With ``feed_ended``, no more input is expected, so pending samples alert too.
    """
    arrival_exprs = {
        name: f"min(received_at) FILTER (WHERE population = {name!r} AND count >= 0)"
        for name in POPULATIONS
    }
    overdue_exprs = join_exprs(
        f"if(unix_micros({name}) <= unix_micros(first_received_at) + {SAMPLE_TIMEOUT_MICROS}, NULL, {name!r})"
        for name in sorted(POPULATIONS)
    )
    is_complete = all_of(f"{name} IS NOT NULL" for name in POPULATIONS)
    progress_columns = alias_exprs(
        missing=f"array_compact(array({overdue_exprs}))",
        completed_at=f"if({is_complete}, greatest({join_exprs(POPULATIONS)}), NULL)",
    )
    samples = (
        read_stream(spark, data_dir, "count_feed", pace)
        .filter("sample IS NOT NULL")
        .groupBy("sample")
        .agg(
            *alias_exprs(
                first_received_at="min(received_at)",
                now="max(unix_micros(received_at))",
                **arrival_exprs,
            )
        )
        .select("sample", "first_received_at", *progress_columns, "now")
    )
    journal = run_stream(samples, _emit_alerts, output_dir, pace)
    if feed_ended and not journal.last(PENDING_SAMPLES).isEmpty():
        journal = _flush_pending_alerts(journal)
    return journal.current(ALERTS).filter("size(missing) > 0").drop("batch")


def _flush_pending_alerts(journal: Journal) -> Journal:
    """Add an alert for each pending sample to the last batch."""
    pending_samples = journal.last(PENDING_SAMPLES)
    with supplementing(journal.releases[-1]) as release:
        alerts = journal.upserted(
            ALERTS,
            pending_samples.selectExpr("*", f"{release.number}L AS batch"),
            release,
        )
        release.write(
            alerts=alerts, waiting=pending_samples.limit(0), clock=journal.last(CLOCK)
        )
    return Journal(journal.spark, [*journal.releases, release])


def _emit_alerts(samples: DataFrame, before: Journal, release: Release) -> None:
    with cached(samples):
        now = (
            samples.select("now")
            .union(before.last(CLOCK))
            .agg(*alias_exprs(now="max(now)"))
            .first()["now"]
        )
        now_expr = "bigint(NULL)" if now is None else f"{now}L"
        is_timed_out = (
            f"unix_micros(first_received_at) + {SAMPLE_TIMEOUT_MICROS} < {now_expr}"
        )
        tracked_samples = upsert(before.last(PENDING_SAMPLES), samples, ["sample"])
        incomplete_samples = tracked_samples.filter("size(missing) > 0")
        on_time_samples = samples.drop("now").filter("size(missing) = 0")
        retractions = on_time_samples.join(
            before.current(ALERTS, on_time_samples.select("sample")),
            "sample",
            "left_semi",
        )
        changes = (
            incomplete_samples.filter(is_timed_out)
            .union(retractions)
            .selectExpr("*", f"{release.number}L AS batch")
        )
        release.write(
            alerts=before.upserted(ALERTS, changes, release),
            waiting=incomplete_samples.filter(f"NOT {is_timed_out}"),
            clock=samples.sparkSession.range(1, numPartitions=1).select(
                *alias_exprs(now=now_expr)
            ),
        )
