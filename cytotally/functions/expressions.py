"""Helpers for composing Spark SQL expressions.

Expressions are built as SQL strings, which Spark parses in one call, whereas a tree of ``Column`` objects costs
several JVM calls per node. Only column names and the package's own constants are interpolated into these strings.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Window frames. Spark computes all frames with the same partitioning and ordering in one pass.
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def alias_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def join_exprs(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated argument list."""
    return ", ".join(expressions)


def is_in(column: str, values: Iterable[str]) -> str:
    """True if the column equals one of the values; null if the column is null."""
    return f"{column} IN ({join_exprs(map(repr, values))})"


def any_of(conditions: Iterable[str]) -> str:
    """True if at least one condition holds."""
    return "(" + " OR ".join(conditions) + ")"


def all_of(conditions: Iterable[str]) -> str:
    """True if every condition holds."""
    return "(" + " AND ".join(conditions) + ")"


def case_when(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that yields the label of the first matching condition, or ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {label!r}" for label, condition in cases.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else repr(otherwise)} END"
    )


def over(
    partition_by: Sequence[str],
    order_by: str | None = None,
    frame: str = CUMULATIVE_FRAME,
) -> str:
    """Build an OVER clause that spans the whole partition, or ``frame`` if ``order_by`` is given."""
    order_clause = f" ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {join_exprs(partition_by)}{order_clause})"
