"""Prefix sums within groups of any size."""

from pyspark.sql import DataFrame

from cytotally.functions.expressions import CUMULATIVE_FRAME, alias_exprs, over
from cytotally.operators.ordering import KEY_RANGE


def with_prefix_sum(
    df: DataFrame,
    value_expr: str,
    order_by: str,
    group: str | None = None,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_expr`` over all preceding rows, optionally within each ``group``.

    ``df`` must have a ``key_range`` that is non-decreasing in the sort order. Ranges are summed independently and only
    their totals are combined per group, so a skewed group is spread across tasks. Groups and ranges must not be null.
    The input is read twice but shuffled once. ``per_group`` has one row per group and is joined in the same shuffle.
    """
    partition_cols = [group, KEY_RANGE] if group else [KEY_RANGE]
    range_window = (
        over([group], KEY_RANGE)
        if group
        else f"OVER (ORDER BY {KEY_RANGE} {CUMULATIVE_FRAME})"
    )
    totals = df.groupBy(*partition_cols).agg(*alias_exprs(_total=f"sum({value_expr})"))
    offsets = totals.select(
        *partition_cols, *alias_exprs(_offset=f"sum(_total) {range_window} - _total")
    )
    if per_group is not None:
        offsets = offsets.join(per_group, group)
    prefix_sum = alias_exprs(
        total_before=f"_offset + sum({value_expr}) {over(partition_cols, order_by)} - ({value_expr})"
    )
    return df.join(offsets, partition_cols).select("*", *prefix_sum).drop("_offset")
