"""Restore the integrity of the stored tables by quarantining invalid rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import case_when, alias_exprs
from cytotally.operators.keys import flag_keys
from cytotally.operators.load_rules import BAD_RESPONSE
from cytotally.schema import PRIMARY_KEYS, TABLE_SCHEMAS, build_schema
from cytotally.sources.buckets import repartition_into_buckets, materialize_bucketed
from cytotally.sources.releases import latest_release, publishing
from cytotally.sources.scratch import materialize
from cytotally.sources.tables import Store, read_table, write_by_sample

KEPT = "kept"


def repair_trial_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored tables without orphaned rows or rows with invalid values.

    Deletes cascade from subjects to samples to counts, never upward. Removed rows are written in full to
    ``quarantined_<table>``, and no values are modified. Returns each input row's key and outcome, read back
    from the release.
    """
    store = Store.open(spark, data_dir)
    previous_repair = latest_release(spark, data_dir, holding=["populations"])
    registry = (
        previous_repair.read("populations")
        if previous_repair
        else read_table(spark, data_dir, "populations")
    )

    projects = store.projects.selectExpr("*", f"{KEPT!r} AS outcome")
    subjects = materialize(
        _with_outcome(
            store.subjects, projects, "project", {"bad_response": BAD_RESPONSE}
        )
    )
    samples = materialize_bucketed(
        repartition_into_buckets(
            _with_outcome(store.samples, subjects, "subject", {}), "sample"
        ),
        "sample",
    )
    counts = repartition_into_buckets(
        flag_keys(store.counts, registry, ["population"], "registered"), "sample"
    )
    count_rules = {"bad_population": "NOT registered", "negative_count": "count < 0"}
    counts = materialize_bucketed(
        _with_outcome(counts, samples, "sample", count_rules).drop("registered"),
        "sample",
    )

    checked_tables = {"subjects": subjects, "samples": samples, "counts": counts}
    valid_tables = {
        name: df.filter(f"outcome = {KEPT!r}").to(TABLE_SCHEMAS[name])
        for name, df in checked_tables.items()
    }
    quarantine_tables = {
        f"quarantined_{name}": df.filter(f"outcome != {KEPT!r}")
        for name, df in checked_tables.items()
    }
    unbucketed_tables = {
        "projects": store.projects,
        "populations": registry,
        "subjects": valid_tables.pop("subjects"),
    }
    with publishing(spark, output_dir) as release:
        write_by_sample(release, valid_tables, **unbucketed_tables, **quarantine_tables)

    published_tables = [
        (
            name,
            Store.of_release(release)
            .table(name)
            .selectExpr("*", f"{KEPT!r} AS outcome"),
        )
        for name in PRIMARY_KEYS
    ]
    published_tables += [
        (
            name,
            release.read(
                f"quarantined_{name}", build_schema(*PRIMARY_KEYS[name], "outcome")
            ),
        )
        for name in checked_tables
    ]
    return reduce(
        DataFrame.union, (_select_outcomes(name, df) for name, df in published_tables)
    )


def _with_outcome(
    rows: DataFrame, parents: DataFrame, key: str, rules: Mapping[str, str]
) -> DataFrame:
    """Add an ``outcome`` column, checking for a missing or removed parent before applying ``rules``."""
    parent_rules = {
        "orphan": "parent_outcome IS NULL",
        "parent_removed": f"parent_outcome != {KEPT!r}",
    }
    joined = rows.join(
        parents.selectExpr(key, "outcome AS parent_outcome"), key, "left"
    )
    return joined.select(
        *rows.columns, *alias_exprs(outcome=case_when({**parent_rules, **rules}, KEPT))
    )


def _select_outcomes(table_name: str, rows: DataFrame) -> DataFrame:
    population_expr = "population" if table_name == "counts" else "string(NULL)"
    return rows.select(
        *alias_exprs(
            table_name=repr(table_name),
            row_key=PRIMARY_KEYS[table_name][0],
            population=population_expr,
        ),
        "outcome",
    )
