"""Key-based operators: deduplication, conflict detection, joins and upserts.

Any key may be skewed. Each operator either reduces a key's rows map-side before the shuffle, or uses a join
whose skewed partitions adaptive query execution (AQE) can split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.functions.expressions import all_of, join_exprs


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, treating null versions as the oldest.

    Spark plans a filter on the first row number as a window group limit before the shuffle, so each map task
    emits at most one row per key.
    """
    newest_first = join_exprs(f"{column} DESC NULLS LAST" for column in version_cols)
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {join_exprs(keys)} ORDER BY {newest_first}) AS _age",
    )
    return ranked_df.filter("_age = 1").drop("_age")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that appear in more than one row, ignoring keys that contain nulls."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return keys whose rows differ in any attribute (null-safe comparison), ignoring keys that contain nulls."""
    return find_duplicate_keys(df.select(*keys, *attributes).distinct(), keys)


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, using null-safe equality.

    The null-safe join also produces a better plan. Spark reshuffles both sides instead of reusing the summary's
    partitioning, which AQE requires to split a skewed key. Spark infers no filters either, so subplans shared by
    the two sides stay identical and are computed once.
    """
    key_aliases = {name: f"_summary_{name}" for name in keys}
    join_condition = expr(
        all_of(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def flag_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    bucketed: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``lookup_df``, which must have unique keys.

    Set ``bucketed`` to preserve the bucketing of an input bucketed by non-null, non-skewed keys.
    """
    marked_keys = lookup_df.selectExpr(*keys, "true AS _listed")
    joined_df = (
        df.join(marked_keys, list(keys), "left")
        if bucketed
        else join_summary(df, marked_keys, keys, "left")
    )
    return joined_df.selectExpr(*df.columns, f"_listed IS NOT NULL AS {flag_col}")


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    bucketed: bool = False,
) -> DataFrame:
    """Return ``target_df`` with rows replaced or inserted from ``updates_df``, which must have one row per key.

    If ``bucketed`` is set, use a sort-merge join on the existing buckets and never broadcast.
    """
    update_keys = (
        updates_df.select(*keys).hint("merge") if bucketed else updates_df.select(*keys)
    )
    return target_df.join(update_keys, list(keys), "left_anti").unionByName(
        updates_df.select(*target_df.columns)
    )
