"""Running totals and row numbers over data too large for one task.

Rows are range-partitioned by the sort key. Each range is processed independently, then offset by the total of
the preceding ranges. A row's range depends only on its key, so a retried task gets the same rows.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get

from cytotally.functions.arrays import constant_array
from cytotally.functions.expressions import (
    UNBOUNDED_FRAME,
    PRECEDING_FRAME,
    join_exprs,
    alias_exprs,
    over,
)
from cytotally.operators.keys import join_summary
from cytotally.sources.scratch import materialize

# The column that holds a row's range ID. Any number that is non-decreasing in the sort key is valid.
KEY_RANGE = "key_range"

ROWS_PER_RANGE = 250_000
_MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 8

# Ranges are hash-partitioned across tasks, so each core needs several to balance the load.
_RANGES_PER_CORE = 16


def sample_split_points(df: DataFrame, *keys: str) -> list:
    """Return split points that divide the pooled values of the key columns into ranges of similar size.

    The points come from a random sample of bounded size. Sampling affects load balance, but never the results.
    """
    num_rows = df.count()
    min_ranges = _RANGES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(max(min_ranges, math.ceil(num_rows / ROWS_PER_RANGE)), _MAX_RANGES)
    sampled = df.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_rows * len(keys), 1)), seed=0
    )
    values = sorted(
        value
        for row in sampled.selectExpr(*keys).collect()
        for value in row
        if value is not None
    )
    return sorted(set(values[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def with_key_range(df: DataFrame, key: str, split_points: Sequence) -> DataFrame:
    """Add ``key_range``, the number of split points at or below each row's key, using binary search."""
    steps, index_expr = build_binary_search(key, "_points", len(split_points))
    with_steps = df.withColumn(
        "_points", constant_array(split_points, dict(df.dtypes)[key])
    ).select("*", *steps)
    return with_steps.selectExpr(*df.columns, f"{index_expr} AS {KEY_RANGE}")


def build_binary_search(
    key: str, array: str, max_length: int
) -> tuple[list[Column], str]:
    """Return the step columns of a binary search in a sorted array, and SQL for the number of entries <= the key."""
    index_expr, steps = "0", {}
    for power in reversed(range(max_length.bit_length())):
        stride = 2**power
        steps[f"_step_{power}"] = (
            f"{index_expr} + if({key} >= get({array}, {index_expr} + {stride - 1}), {stride}, 0)"
        )
        index_expr = f"_step_{power}"
    return alias_exprs(**steps), index_expr


def collect_range_aggregates(df: DataFrame, agg_expr: str, default: float) -> list:
    """Collect an aggregate for each key range, in range order. Only one value per range reaches the driver."""
    values_by_range = dict(df.groupBy(KEY_RANGE).agg(expr(agg_expr)).collect())
    return [
        values_by_range.get(index, default)
        for index in range(max(values_by_range, default=0) + 1)
    ]


def lookup_range_value(values: Iterable[float], sql_type: str) -> Column:
    """Look up the entry for each row's key range in a per-range list."""
    return get(constant_array(values, sql_type), KEY_RANGE)


def with_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a global, 1-based ``row_no``. Requires a key range column and an ordering without ties.

    The rows are materialized to a scratch table, so the result is also cheap to reuse.
    """
    local_row_number = f"row_number() OVER (PARTITION BY {KEY_RANGE} ORDER BY {join_exprs(order_by)}) AS _within"
    numbered = materialize(df.selectExpr("*", local_row_number))
    offset = lookup_range_value(
        accumulate(collect_range_aggregates(numbered, "count(*)", 0), initial=0),
        "bigint",
    )
    return numbered.select((offset + col("_within")).alias("row_no"), "*").drop(
        KEY_RANGE, "_within"
    )


def with_running_totals(
    histogram: DataFrame, groups: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_upto``, the sum up to and including a row's ``value``, and ``<weight>_total``, per group.

    The histogram has one row per group and value. Rounded values have bounded cardinality, so a single window is
    enough at any data size. Otherwise the histogram should have a key range column, and is summed per range.
    """

    def build_sum_exprs(suffix: str, window: str) -> dict[str, str]:
        return {f"{weight}_{suffix}": f"sum({weight}) {window}" for weight in weights}

    if KEY_RANGE not in histogram.columns:
        cumulative = over(groups, "value")
        total_window = over(groups, "value", UNBOUNDED_FRAME)
        return histogram.select(
            "*",
            *alias_exprs(
                **build_sum_exprs("upto", cumulative),
                **build_sum_exprs("total", total_window),
            ),
        )

    partition_cols = [*groups, KEY_RANGE]
    preceding_window = over(groups, KEY_RANGE, PRECEDING_FRAME)
    total_window = over(groups, KEY_RANGE, UNBOUNDED_FRAME)
    range_totals = (
        histogram.groupBy(*partition_cols)
        .agg(*alias_exprs(**{weight: f"sum({weight})" for weight in weights}))
        .select(
            *partition_cols,
            *alias_exprs(
                **build_sum_exprs("before", preceding_window),
                **build_sum_exprs("total", total_window),
            ),
        )
    )
    local_sums = histogram.select(
        "*", *alias_exprs(**build_sum_exprs("within", over(partition_cols, "value")))
    )
    cumulative = {
        f"{weight}_upto": f"coalesce({weight}_before, 0) + {weight}_within"
        for weight in weights
    }
    return join_summary(local_sums, range_totals, partition_cols).select(
        *histogram.columns,
        *alias_exprs(**cumulative),
        *build_sum_exprs("total", total_window),
    )
