"""Build a version history (SCD Type 2) from the rows delivered for each key over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.operators.keys import get_latest_per_key
from cytotally.sources.scratch import materialize

# Hot key detection: the sampling fraction, the minimum sampled rows for a hot key, and the maximum number of hot keys.
_PROBE_SHARE = 0.01
_HOT_IN_PROBE = 20
_MOST_HOT_KEYS = 1000


def build_version_history(
    rows: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per key and 1-based ``version``, with its fields, validity period and ``changed`` field names.

    Rows are deduplicated by key and ``exported_at``, keeping the highest ``row_id``. A row starts a version if it
    differs from the previous row under null-safe comparison. Rows with a null key or timestamp are dropped.

    Most keys have few rows, which are shuffled once. Rows of a hot key, such as a control donor in every delivery,
    are spread across tasks to avoid skew. Hot keys are detected by sampling, which affects performance, not results.
    """
    records = rows.select(
        key,
        "exported_at",
        "row_id",
        *alias_exprs(fields=f"struct({join_exprs(fields)})"),
    )
    records = records.dropna(subset=[key, "exported_at"])
    hot_key_counts = (
        records.select(key)
        .sample(_PROBE_SHARE, seed=0)
        .groupBy(key)
        .count()
        .filter(f"count >= {_HOT_IN_PROBE}")
    )
    hot_keys = [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(_MOST_HOT_KEYS)
    ]
    versions = _find_version_starts(records.filter(~col(key).isin(hot_keys)), key)
    if hot_keys:
        versions = versions.union(
            _find_version_starts_by_day(
                records.filter(col(key).isin(hot_keys)), key
            ).select(versions.columns)
        )

    diff_exprs = join_exprs(
        f"if(previous.{name} <=> fields.{name}, NULL, {name!r})"
        for name in sorted(fields)
    )
    changed = (
        f"if(previous IS NULL, array(), array_compact(array({diff_exprs}))) AS changed"
    )
    return versions.selectExpr(
        key,
        "version",
        "row_id",
        "exported_at AS valid_from",
        "valid_to",
        changed,
        "fields.*",
    )


def _find_version_starts(records: DataFrame, key: str) -> DataFrame:
    """Return the rows that start a ``version``, with ``previous`` fields and ``valid_to``. All steps share one sort."""
    window = f"OVER (PARTITION BY {key} ORDER BY exported_at, row_id DESC)"
    return (
        records.selectExpr(
            "*", f"exported_at <=> lag(exported_at) {window} AS superseded"
        )
        .filter("NOT superseded")
        .selectExpr(*records.columns, f"lag(fields) {window} AS previous")
        .filter("previous IS DISTINCT FROM fields")
        .select(
            "*",
            *alias_exprs(
                version=f"bigint(row_number() {window})",
                valid_to=f"lead(exported_at) {window}",
            ),
        )
    )


def _find_version_starts_by_day(records: DataFrame, key: str) -> DataFrame:
    """Like ``_find_version_starts``, but partitioned by key and day. Only daily summaries are combined across days."""
    deduplicated = get_latest_per_key(records, [key, "exported_at"], ["row_id"])
    day_window = f"OVER (PARTITION BY {key}, day ORDER BY exported_at)"
    candidates = materialize(
        deduplicated.selectExpr("*", "floor(unix_seconds(exported_at) / 86400) AS day")
        .selectExpr("*", f"lag(fields) {day_window} AS previous")
        .filter("previous IS DISTINCT FROM fields")
    )
    version_cols = alias_exprs(
        version=f"versions_before + row_number() {day_window}",
        valid_to=f"coalesce(lead(exported_at) {day_window}, next_opening)",
    )
    return (
        candidates.join(_summarize_day_boundaries(candidates, key), [key, "day"])
        .selectExpr(
            "* EXCEPT (previous)", "coalesce(previous, carried_over) AS previous"
        )
        .filter("previous IS DISTINCT FROM fields")
        .select("*", *version_cols)
    )


def _summarize_day_boundaries(candidates: DataFrame, key: str) -> DataFrame:
    """Return the carried-over fields, prior version count and next version start for each key and day.

    A day's first row doesn't start a version if it repeats the carried-over fields.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY day)"
    daily_aggs = alias_exprs(
        n="count(*)",
        first="min_by(fields, exported_at)",
        last="max_by(fields, exported_at)",
        first_at="min(exported_at)",
        second_at="min(exported_at) FILTER (WHERE previous IS NOT NULL)",
    )
    same_day_cols = alias_exprs(
        opened="n - int(carried_over <=> first)",
        opening="if(carried_over <=> first, second_at, first_at)",
    )
    cross_day_cols = alias_exprs(
        versions_before=f"sum(opened) {window} - opened",
        next_opening=f"lead(opening) IGNORE NULLS {window}",
    )
    daily_summary = (
        candidates.groupBy(key, "day")
        .agg(*daily_aggs)
        .selectExpr("*", f"lag(last) {window} AS carried_over")
    )
    return daily_summary.select("*", *same_day_cols).select(
        key, "day", "carried_over", *cross_day_cols
    )
