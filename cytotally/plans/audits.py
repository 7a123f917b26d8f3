"""Data quality audits of the stored tables, and pre-load checks of incoming data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.operators.constraints import (
    summarize_key_violations,
    find_negative_values,
    find_orphans,
    find_unknown_values,
)
from cytotally.operators.keys import join_summary, get_latest_per_key
from cytotally.operators.reshape import to_wide
from cytotally.operators.screening import bloom_prefilter
from cytotally.schema import (
    PRIMARY_KEYS,
    POPULATIONS,
    NOT_NULL_COLUMNS,
    RESPONSES,
    SHEET_VERSION_COLUMNS,
    TRIAL_COLUMNS,
)
from cytotally.sources.tables import Store, read_sheet, read_table


def store_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that violate a foreign key or value constraint. Valid tables give an empty result."""
    store = Store.open(spark, data_dir)
    checks = (
        ("subjects", find_orphans(store.subjects, store.projects, "project")),
        ("subjects", find_unknown_values(store.subjects, "response", RESPONSES)),
        ("samples", find_orphans(store.samples, store.subjects, "subject")),
        ("counts", find_orphans(store.counts, store.samples, "sample")),
        ("counts", find_unknown_values(store.counts, "population", POPULATIONS)),
        ("counts", find_negative_values(store.counts, "count")),
    )
    violations = (
        df.selectExpr(
            f"{table!r} AS table_name",
            f"{PRIMARY_KEYS[table][0]} AS row_key",
            "population" if table == "counts" else "string(NULL) AS population",
            "rule",
            "value",
        )
        for table, df in checks
    )
    return reduce(DataFrame.union, violations)


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys and rows missing a required value in each stored table.

    The analyses assume unique, non-null keys, so run this on tables that weren't written by a load job.
    """
    store = Store.open(spark, data_dir)
    audits = (
        summarize_key_violations(
            store.table(table), key, NOT_NULL_COLUMNS[table]
        ).selectExpr(f"{table!r} AS table_name", "*")
        for table, key in PRIMARY_KEYS.items()
    )
    return reduce(DataFrame.union, audits)


def feed_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per population, the primary key, foreign key and value violations if the feed were appended to counts.

    Readings are aggregated to one row per key before any join, so a calibration sample can't cause join skew.
    """
    store = Store.open(spark, data_dir)
    key_cols = ["sample", "population"]
    key_stats = (
        read_table(spark, data_dir, "count_feed")
        .groupBy(*key_cols, "reading_id")
        .agg(*alias_exprs(copies="count(*)", negative="bool_or(count < 0)"))
        .groupBy(*key_cols)
        .agg(
            *alias_exprs(
                readings="count(*)", copies="sum(copies)", negative="count_if(negative)"
            )
        )
        .join(store.counts.selectExpr(*key_cols, "true AS stored"), key_cols, "left")
        .join(store.samples.selectExpr("sample", "true AS known"), "sample", "left")
    )
    metrics = {
        "readings": "sum(readings)",
        "redeliveries": "sum(copies - readings)",
        "null_samples": "sum(if(sample IS NULL, readings, 0))",
        "orphans": "sum(if(sample IS NOT NULL AND known IS NULL, readings, 0))",
        "negative_counts": "sum(negative)",
        "repeated_keys": "count_if(sample IS NOT NULL AND population IS NOT NULL AND readings > 1)",
        "stored_keys": "count(stored)",
    }
    registry = read_table(spark, data_dir, "populations").selectExpr(
        "population", "true AS listed"
    )
    return (
        key_stats.groupBy("population")
        .agg(*alias_exprs(**metrics))
        .join(registry, "population", "left")
        .selectExpr("population", "listed IS NOT NULL AS registered", *metrics)
    )


def sheet_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level differences between each stored sample and its latest delivered row."""
    store = Store.open(spark, data_dir)
    fields = [name for name in TRIAL_COLUMNS if name != "sample"]
    # Most delivered samples are new, so filter them out before shuffling or comparing versions.
    prefiltered = bloom_prefilter(read_sheet(spark, data_dir), store.samples, "sample")
    redelivered = join_summary(prefiltered, store.samples.select("sample"), ["sample"])
    delivered = get_latest_per_key(redelivered, ["sample"], SHEET_VERSION_COLUMNS)
    stored = store.samples.join(store.subjects, "subject", "left").join(
        to_wide(store.counts), "sample", "left"
    )
    stack_args = join_exprs(
        f"{name!r}, string(stored.{name}), string(delivered.{name})" for name in fields
    )
    return (
        delivered.alias("delivered")
        .join(stored.alias("stored"), "sample")
        .selectExpr(
            "sample",
            f"stack({len(fields)}, {stack_args}) AS (field, stored_value, delivered_value)",
            "row_id",
        )
        .filter("stored_value IS DISTINCT FROM delivered_value")
    )
