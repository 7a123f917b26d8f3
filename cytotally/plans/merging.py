"""Incremental loads that merge new input into the stored tables.

The stored tables are never modified; the merged tables are published as a new release. To keep a store current,
pass its location as both ``tables_dir`` and ``output_dir``. Merges are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import case_when, alias_exprs
from cytotally.operators.composition import with_shares
from cytotally.operators.keys import flag_keys, get_latest_per_key, upsert
from cytotally.operators.load_rules import split_by_row_rules
from cytotally.operators.normalize import (
    JOINED_COLUMNS,
    join_tables,
    get_latest_samples,
    get_latest_subjects,
    build_trial_tables,
)
from cytotally.schema import (
    POPULATIONS,
    READING_VERSION_COLUMNS,
    SHEET_VERSION_COLUMNS,
    SUMMARY_SCHEMA,
    TABLE_SCHEMAS,
    build_schema,
)
from cytotally.sources.buckets import repartition_into_buckets, read_bucketed
from cytotally.sources.releases import publishing
from cytotally.sources.scratch import cached
from cytotally.sources.sizing import tasks_sized_for
from cytotally.sources.tables import Store, read_sheet, read_table, write_by_sample


def upsert_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Upsert new and corrected sample sheet rows into the stored tables.

    The latest valid row per sample replaces its attributes and five standard counts, and the latest valid row per
    subject replaces the subject. Invalid rows go to ``rejected_rows``. Returns the join of the merged tables, with
    an ``action`` column marking each sample as inserted, replaced or kept.
    """
    store = Store.open(spark, tables_dir or data_dir)
    accepted, rejected = split_by_row_rules(read_sheet(spark, data_dir))
    # Stored subjects have null version columns, so any incoming row takes precedence.
    subjects = get_latest_subjects(
        accepted.unionByName(store.subjects, allowMissingColumns=True),
        SHEET_VERSION_COLUMNS,
    )
    latest_samples = get_latest_samples(accepted, SHEET_VERSION_COLUMNS).drop(
        *SHEET_VERSION_COLUMNS
    )
    # Shuffle the incoming rows once, in wide format, so that derived DataFrames reuse the partitioning.
    with (
        tasks_sized_for(accepted, store.counts),
        publishing(spark, output_dir) as release,
        cached(repartition_into_buckets(latest_samples, "sample")) as samples,
    ):
        updates = build_trial_tables(subjects, samples)
        incoming_keys = samples.selectExpr("sample AS delivered").hint("merge")
        is_superseded = (
            store.counts["sample"] == incoming_keys["delivered"]
        ) & store.counts["population"].isin(*POPULATIONS)
        changes = flag_keys(
            samples.select("sample"),
            store.samples,
            ["sample"],
            "was_stored",
            bucketed=True,
        )
        bucketed_tables = {
            "counts": repartition_into_buckets(
                store.counts.join(incoming_keys, is_superseded, "left_anti"), "sample"
            ).union(updates["counts"]),
            "samples": upsert(
                repartition_into_buckets(store.samples, "sample"),
                updates["samples"],
                ["sample"],
                bucketed=True,
            ),
            "changed_samples": changes.selectExpr(
                "sample", "if(was_stored, 'replaced', 'inserted') AS action"
            ),
        }
        write_by_sample(
            release,
            bucketed_tables,
            subjects=updates["subjects"],
            projects=store.projects.union(accepted.select("project")).distinct(),
            rejected_rows=rejected,
        )
    merged_store = Store.of_release(release)
    actions = read_bucketed(
        spark,
        release.table_path("changed_samples"),
        build_schema("sample", "action"),
        "sample",
    )
    joined = join_tables(
        merged_store.counts, merged_store.samples, merged_store.subjects
    ).join(actions.hint("merge"), "sample", "left")
    return joined.selectExpr(*JOINED_COLUMNS, "coalesce(action, 'kept') AS action")


def merge_count_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Merge recounts and newly registered populations into the stored counts, and refresh the frequency summary.

    Uses the latest valid reading per sample and population. Readings with an unknown sample, an unregistered
    population or a negative count go to ``invalid_readings``. Returns the summary, with an ``action`` column
    marking each count as inserted, updated or unchanged.
    """
    store = Store.open(spark, tables_dir or data_dir)
    feed = read_table(spark, data_dir, "count_feed")
    registry = read_table(spark, data_dir, "populations")
    flagged_feed = flag_keys(
        flag_keys(feed, registry, ["population"], "registered"),
        store.samples,
        ["sample"],
        "known",
    )
    rejection_rules = {
        "unknown_sample": "NOT known",
        "unregistered_population": "NOT registered",
        "negative_count": "count < 0",
    }
    invalid_readings = flagged_feed.select(
        *feed.columns, *alias_exprs(reason=case_when(rejection_rules))
    ).filter("reason IS NOT NULL")

    # The lookups depend only on the key, so readings can be deduplicated before the joins.
    key_columns = ["sample", "population"]
    readings = (
        get_latest_per_key(
            feed.filter("count IS NULL OR count >= 0"),
            key_columns,
            READING_VERSION_COLUMNS,
        )
        .join(registry, "population")
        .join(store.samples, "sample")
    )
    with (
        publishing(spark, output_dir) as release,
        cached(_merge_counts(store.counts, readings)) as summary,
    ):
        bucketed_tables = {
            "counts": summary.select(store.counts.columns),
            "samples": repartition_into_buckets(store.samples, "sample"),
        }
        unchanged_tables = {"projects": store.projects, "subjects": store.subjects}
        write_by_sample(
            release,
            bucketed_tables,
            **unchanged_tables,
            summary=summary,
            invalid_readings=invalid_readings,
        )
    return release.read("summary", build_schema(*SUMMARY_SCHEMA.names, "action"))


def _merge_counts(counts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the summary of the merged counts, with ``action``. The merge, totals and bucketing share one shuffle."""
    old_count = "max(count) FILTER (WHERE NOT is_new)"
    new_count = "max(count) FILTER (WHERE is_new)"
    action_conditions = {
        "inserted": "bool_and(is_new)",
        "updated": f"bool_or(is_new) AND {old_count} IS DISTINCT FROM {new_count}",
    }
    columns = TABLE_SCHEMAS["counts"].names
    combined = counts.selectExpr(*columns, "false AS is_new").union(
        readings.selectExpr(*columns, "true")
    )
    merged = (
        repartition_into_buckets(combined, "sample")
        .groupBy("sample", "population")
        .agg(
            *alias_exprs(
                count=f"if(bool_or(is_new), {new_count}, {old_count})",
                action=case_when(action_conditions, "unchanged"),
            )
        )
    )
    return with_shares(merged).select(*SUMMARY_SCHEMA.names, "action")
