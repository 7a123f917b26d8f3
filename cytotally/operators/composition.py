"""Compute each population's share of its sample's total count.

Shares have two representations: ``basis_points`` is an exact integer in hundredths of a percent, used for
comparing, summing and grouping, and ``percentage`` is the same value for display.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cytotally.functions.arithmetic import basis_points
from cytotally.functions.expressions import all_of, join_exprs, alias_exprs, over
from cytotally.operators.reshape import to_long
from cytotally.schema import POPULATIONS

_TERMS = [f"coalesce({name}, 0)" for name in POPULATIONS]
_DECIMAL_TOTAL = (
    "(" + " + ".join(f"CAST({term} AS DECIMAL(20, 0))" for term in _TERMS) + ")"
)

# Total count of a wide row, as a long (null on 64-bit overflow) and as a double (never null).
ROW_TOTAL = reduce("try_add({}, {})".format, _TERMS)
DOUBLE_ROW_TOTAL = f"coalesce(double({ROW_TOTAL}), double({_DECIMAL_TOTAL}))"

# Predicate for long-format rows whose share is defined.
HAS_SHARE = "count IS NOT NULL AND total_count != 0"


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add ``count`` as a share of ``total_count``; null if the count is null or the total is zero."""
    return counts.select(
        "*",
        *alias_exprs(
            basis_points=basis_points("count", "total_count"),
            percentage="basis_points / 100",
        ),
    )


def with_shares(
    counts: DataFrame, sample_key: Sequence[str] = ("sample",)
) -> DataFrame:
    """Add each sample's ``total_count`` and each count's share of it.

    A sample has one row per population, which bounds the size of each window partition. Filter by population only
    after this step, or the totals will change. If a total overflows 64 bits, it and its shares are null.
    """
    return with_percentage(
        counts.selectExpr("*", f"try_sum(count) {over(sample_key)} AS total_count")
    )


def unpivot_shares(wide_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot counts to long format with the unrounded and rounded ``share``, dropping rows where it is undefined.

    No shuffle is needed. Slower decimal arithmetic is used only for rows whose total overflows 64 bits.
    """
    total_exprs = alias_exprs(
        total=ROW_TOTAL, large_total=f"if(total IS NULL, {_DECIMAL_TOTAL}, NULL)"
    )
    totals_df = wide_df.select("*", *total_exprs).filter("total IS DISTINCT FROM 0")
    share_exprs = alias_exprs(
        share="count / coalesce(double(total), double(large_total))",
        basis_points=f"coalesce({basis_points('count', 'total')}, {basis_points('count', 'large_total')})",
        percentage="basis_points / 100",
    )
    return (
        to_long(totals_df, [*keep_cols, "total", "large_total"])
        .filter("count IS NOT NULL")
        .select("*", *share_exprs)
    )


def normalize_counts(wide_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Divide each count by its row total, keeping only rows with five non-negative counts and a positive total."""
    is_valid = all_of(
        [
            *(f"{name} >= 0" for name in POPULATIONS),
            f"greatest({join_exprs(POPULATIONS)}) > 0",
        ]
    )
    totals_df = wide_df.filter(is_valid).selectExpr("*", f"{DOUBLE_ROW_TOTAL} AS total")
    return totals_df.select(
        *keep_cols, *alias_exprs(**{name: f"{name} / total" for name in POPULATIONS})
    )
