"""Exact medians, quartiles and box plot statistics, computed from histograms.

Observations are first counted per group and value, which Spark partially aggregates before the shuffle.
Percentages from 0 to 100 with two decimal places have only 10,001 distinct values, so the sort stays small even
when the data is heavily skewed towards one group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytotally.functions.expressions import alias_exprs, over
from cytotally.operators.ordering import with_running_totals

# The 1-based position of quantile q among n sorted values: types 5 and 7 of Hyndman and Fan (1996).
QUANTILE_POSITIONS = {
    "hazen": "{n} * {q} + 0.5",
    "linear": "({n} - 1) * {q} + 1",
}

# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Build a histogram with the row count ``n`` per group and ``value``. Values must not be null."""
    return df.groupBy(*groups, *alias_exprs(value=value)).agg(
        *alias_exprs(n="count(*)")
    )


def value_at_rank(rank: str, weight: str = "n", window: str = "") -> str:
    """Return a SQL aggregate for the value at a 1-based rank (rounded up) in a histogram with running totals."""
    return f"min(CASE WHEN {weight} > 0 AND {weight}_upto >= {rank} THEN value END) {window}"


def median(weight: str = "n") -> str:
    """Return a SQL aggregate for the interpolated median of a histogram with running totals."""
    lower = value_at_rank(f"{weight}_total / 2", weight)
    upper = value_at_rank(f"({weight}_total + 1) / 2", weight)
    return f"(double({lower}) + {upper}) / 2"


def _quantile(q: float, method: str, window: str) -> str:
    position = f"least(greatest({QUANTILE_POSITIONS[method].format(n='n_total', q=f'{q}D')}, 1), n_total)"
    lower, upper = (
        value_at_rank(rank, window=window) for rank in (f"floor({position})", position)
    )
    return f"{lower} * (1 - {position} % 1) + {upper} * ({position} % 1)"


def compute_box_plot_stats(
    histogram: DataFrame, groups: Sequence[str], method: str = "hazen"
) -> DataFrame:
    """Compute box plot statistics per group, as percentages, from a histogram of basis points.

    Returns ``n``, ``q1``, ``median``, ``q3``, the outlier thresholds ``lower_limit`` and ``upper_limit``,
    and the ``lower_whisker`` and ``upper_whisker``, which end at the most extreme values within the limits.
    In basis points all of these are multiples of 1/8, which doubles represent exactly. Dividing by 100 preserves
    order and equality, so a percentage that lies on a limit compares equal to it.
    """
    window = over(groups)
    with_quartiles = with_running_totals(histogram, groups, ["n"]).select(
        "*",
        *alias_exprs(
            q1=_quantile(0.25, method, window), q3=_quantile(0.75, method, window)
        ),
    )
    lower_limit = f"q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    upper_limit = f"q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    stat_exprs = {
        "q1": "min(q1)",
        "median": median(),
        "q3": "min(q3)",
        "lower_whisker": f"least(min(q1), min(value) FILTER (WHERE value >= {lower_limit}))",
        "upper_whisker": f"greatest(min(q3), max(value) FILTER (WHERE value <= {upper_limit}))",
        "lower_limit": f"min({lower_limit})",
        "upper_limit": f"min({upper_limit})",
    }
    percentage_exprs = {name: f"({expr}) / 100" for name, expr in stat_exprs.items()}
    return with_quartiles.groupBy(*groups).agg(
        *alias_exprs(n="sum(n)", **percentage_exprs)
    )


def find_outliers(
    percentages: DataFrame, limits: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Return the rows whose percentage is strictly outside their group's ``lower_limit`` and ``upper_limit``."""
    with_limits = percentages.join(
        limits.select(*groups, "lower_limit", "upper_limit"), list(groups)
    )
    return with_limits.filter("percentage < lower_limit OR percentage > upper_limit")
