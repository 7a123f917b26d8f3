"""Queries that find violations of relational constraints.

Parquet doesn't enforce constraints. Row-level checks return the violating rows with the ``rule`` name and the
offending ``value``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cytotally.functions.expressions import any_of, alias_exprs, is_in


def _tag_violations(df: DataFrame, rule: str, value_col: str) -> DataFrame:
    return df.select("*", *alias_exprs(rule=repr(rule), value=f"string({value_col})"))


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null foreign key has no match in ``parent_df``."""
    return _tag_violations(
        df.dropna(subset=key).join(parent_df, key, "left_anti"), "orphan", key
    )


def find_unknown_values(
    df: DataFrame, column: str, allowed_values: Iterable[str]
) -> DataFrame:
    """Return rows where ``column`` is not in ``allowed_values``. Nulls pass the check."""
    return _tag_violations(
        df.filter(f"NOT {is_in(column, allowed_values)}"), f"bad_{column}", column
    )


def find_negative_values(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is negative. Nulls pass the check."""
    return _tag_violations(df.filter(f"{column} < 0"), f"negative_{column}", column)


def summarize_key_violations(
    df: DataFrame, primary_key: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Summarize primary key and not-null checks in one row: ``num_rows``, ``duplicate_keys``, ``incomplete_rows``."""
    has_nulls = any_of(f"{name} IS NULL" for name in (*primary_key, *required_cols))
    return (
        df.groupBy(*primary_key)
        .agg(*alias_exprs(n="count(*)", incomplete=f"count_if({has_nulls})"))
        .agg(
            *alias_exprs(
                num_rows="coalesce(sum(n), 0)",
                duplicate_keys="count_if(n > 1)",
                incomplete_rows="coalesce(sum(incomplete), 0)",
            )
        )
    )
