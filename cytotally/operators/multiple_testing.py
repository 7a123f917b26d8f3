"""Multiple testing correction for p-values."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from cytotally.functions.expressions import alias_exprs, over
from cytotally.operators.ordering import (
    KEY_RANGE,
    ROWS_PER_RANGE,
    collect_range_aggregates,
    lookup_range_value,
    sample_split_points,
    with_key_range,
)
from cytotally.sources.scratch import materialize


def benjamini_hochberg(
    tests: DataFrame, tests_per_task: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``q_value``, the ``p_value`` adjusted for the false discovery rate over all rows. P-values must be non-null.

    A q-value is the minimum of ``p * num_tests / rank`` over all p-values at or above the row's own. Inputs with
    more than ``tests_per_task`` rows are range-partitioned by p-value.
    """
    tests = materialize(tests)
    num_tests = tests.count()
    split_points = (
        sample_split_points(tests, "p_value") if num_tests > tests_per_task else []
    )
    histogram = with_key_range(
        tests.groupBy("p_value").agg(*alias_exprs(n="count(*)")),
        "p_value",
        split_points,
    )

    range_sizes = (
        collect_range_aggregates(histogram, "sum(n)", 0) if split_points else []
    )
    rank = lookup_range_value(accumulate(range_sizes, initial=0), "bigint") + expr(
        f"sum(n) {over([KEY_RANGE], 'p_value')}"
    )
    histogram = histogram.withColumn("adjusted", col("p_value") * num_tests / rank)

    range_minima = (
        collect_range_aggregates(histogram, "min(adjusted)", 1.0)
        if split_points
        else []
    )
    suffix_minima = list(accumulate(reversed(range_minima[1:]), min, initial=1.0))[::-1]
    q_value = least(
        lookup_range_value(suffix_minima, "double"),
        expr(f"min(adjusted) {over([KEY_RANGE], 'p_value DESC')}"),
    )
    return tests.join(
        histogram.select("p_value", q_value.alias("q_value")), "p_value"
    ).select(*tests.columns, "q_value")
