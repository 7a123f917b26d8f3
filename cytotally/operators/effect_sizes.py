"""Effect sizes and optimal classification cutoffs for two-arm comparisons."""

import bisect
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.functions.expressions import alias_exprs
from cytotally.operators.ordering import (
    sample_split_points,
    with_key_range,
    with_running_totals,
)
from cytotally.operators.rank_tests import ARM_COUNTS, RESPONDER_U_STATISTIC
from cytotally.sources.scratch import materialize

# Standard normal critical value for a 95% confidence interval.
Z_95 = 1.96

VALUES_PER_TASK = 1_000_000


def _exact_product(left: str, right: str) -> str:
    return f"CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0))"


def _filter_two_arm_groups(histogram: DataFrame, groups: Sequence[str]) -> DataFrame:
    return with_running_totals(histogram, groups, ARM_COUNTS).where(
        "n_yes_total > 0 AND n_no_total > 0"
    )


def find_optimal_cutoffs(histogram: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the ``auc`` and the ``cutoff`` maximizing sensitivity plus specificity per group of an arm histogram.

    ``direction`` is high if responders are predicted at or above the cutoff, and low if at or below it.
    Cutoffs are scored with exact integer arithmetic; ties are broken in favor of high, then the smallest cutoff.
    """
    candidates = _filter_two_arm_groups(histogram, groups).selectExpr(
        "*",
        """stack(2, 'high', n_yes_total - n_yes_upto + n_yes, n_no_upto - n_no,
                    'low', n_yes_upto, n_no_total - n_no_upto) AS (direction, right_yes, right_no)""",
    )
    score = f"{_exact_product('right_yes', 'n_no_total')} + {_exact_product('right_no', 'n_yes_total')}"
    cutoff_struct = (
        "struct(direction, value AS cutoff, "
        "right_yes / n_yes_total AS sensitivity, right_no / n_no_total AS specificity)"
    )
    auc = f"{RESPONDER_U_STATISTIC} FILTER (WHERE direction = 'high') / min(n_yes_total) / min(n_no_total)"
    best_cutoff = f"min_by({cutoff_struct}, struct(-({score}), direction, value))"
    return (
        candidates.groupBy(*groups)
        .agg(*alias_exprs(auc=auc, best=best_cutoff))
        .select(*groups, "auc", "best.*")
    )


def hodges_lehmann(
    histogram: DataFrame, groups: Sequence[str], values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute the median pairwise difference (responder minus non-responder) per group of an integer arm histogram.

    Return ``n_yes``, ``n_no``, the median as ``shift``, its 95% confidence interval ``shift_low`` to ``shift_high``,
    and ``superiority``. The differences are never materialized: binary search finds the one at a given rank, using
    running totals to count the pairs at or below a candidate shift. If every group has at most ``values_per_task``
    distinct values, each is searched in a single task; otherwise, every search iteration runs as a Spark job.
    """
    histogram = materialize(histogram)
    fits_in_task = (
        histogram.groupBy(*groups).count().where(f"count > {values_per_task}").isEmpty()
    )
    ranged_df = (
        histogram
        if fits_in_task
        else with_key_range(histogram, "value", sample_split_points(histogram, "value"))
    )
    search_results = (_bisect_in_tasks if fits_in_task else _bisect_in_jobs)(
        histogram, _init_binary_searches(ranged_df, groups), groups
    )
    return search_results.groupBy(*groups).agg(
        *alias_exprs(
            n_yes="min(n_yes)",
            n_no="min(n_no)",
            shift="avg(low) FILTER (WHERE role = 'middle')",
            shift_low="min(low) FILTER (WHERE role = 'edge')",
            shift_high="max(low) FILTER (WHERE role = 'edge')",
            superiority="min(superiority)",
        )
    )


def _init_binary_searches(histogram: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Initialize four binary searches per group: two for the median and two for the confidence bounds.

    Each row holds the ``rank`` of the target difference and its search bounds, ``low`` and ``high``.
    """
    summary_exprs = alias_exprs(
        n_yes="sum(n_yes)",
        n_no="sum(n_no)",
        superiority=f"{RESPONDER_U_STATISTIC} / (double(sum(n_yes)) * sum(n_no))",
        low="min(value) - max(value)",
        high="max(value) - min(value)",
    )
    num_pairs = _exact_product("n_yes", "n_no")
    fractional_rank = f"greatest(1, {num_pairs} / 2D - {Z_95}D * sqrt({num_pairs} * (n_yes + n_no + 1D) / 12))"
    # Round down manually: floor() of a double is limited to 64 bits, which the number of pairs can exceed.
    lower_rank = f"CAST({fractional_rank} - {fractional_rank} % 1 AS DECIMAL(37, 0))"
    ranks_expr = f"""inline(array(
        struct('middle' AS role, 1 AS search, ceil({num_pairs} / 2) AS rank),
        struct('middle' AS role, 2 AS search, floor({num_pairs} / 2) + 1 AS rank),
        struct('edge' AS role, 3 AS search, {lower_rank} AS rank),
        struct('edge' AS role, 4 AS search, {num_pairs} + 1 - {lower_rank} AS rank)))"""
    return (
        _filter_two_arm_groups(histogram, groups)
        .groupBy(*groups)
        .agg(*summary_exprs)
        .selectExpr("*", ranks_expr)
    )


def _bisect_in_tasks(
    histogram: DataFrame, searches: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Set each search's ``low`` to the smallest shift with at least ``rank`` differences at or below it."""

    def search_group(
        histogram_pdf: pd.DataFrame, searches_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        values, n_yes, n_no = (
            histogram_pdf.sort_values("value")[["value", *ARM_COUNTS]].to_numpy().T
        )
        cumulative_yes = np.concatenate([[0], n_yes.cumsum()])
        if int(n_yes.sum()) * int(n_no.sum()) >= 2**63:
            cumulative_yes = cumulative_yes.astype(object)

        def count_pairs_up_to(shift: int) -> int:
            return int(
                n_no
                @ cumulative_yes[np.searchsorted(values, values + shift, side="right")]
            )

        search_params = zip(
            searches_pdf["low"], searches_pdf["high"], searches_pdf["rank"]
        )
        shifts = [
            low + bisect.bisect_left(range(low, high), int(rank), key=count_pairs_up_to)
            for low, high, rank in search_params
        ]
        return searches_pdf.assign(low=shifts)

    return (
        histogram.groupBy(*groups)
        .cogroup(searches.groupBy(*groups))
        .applyInPandas(search_group, searches.schema)
    )


def _bisect_in_jobs(
    histogram: DataFrame, searches: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Run a distributed version of ``_bisect_in_tasks``, halving all search intervals in each histogram pass."""
    keys = [*groups, "search"]
    searches = materialize(searches)
    while not searches.where("low < high").isEmpty():
        midpoints = searches.selectExpr("*", "shiftright(low + high, 1) AS trial")
        shifted_df = (
            histogram.join(midpoints.select(*keys, "trial"), list(groups))
            .selectExpr(
                *keys,
                "stack(2, value - trial, n_yes, 0L, value, 0L, n_no) AS (value, n_yes, n_no)",
            )
            .groupBy(*keys, "value")
            .agg(*alias_exprs(n_yes="sum(n_yes)", n_no="sum(n_no)"))
        )
        pair_counts = (
            with_running_totals(
                with_key_range(
                    shifted_df, "value", sample_split_points(shifted_df, "value")
                ),
                keys,
                ["n_yes"],
            )
            .groupBy(*keys)
            .agg(
                *alias_exprs(pairs_upto=f"sum({_exact_product('n_no', 'n_yes_upto')})")
            )
        )
        updated_searches = midpoints.join(pair_counts, keys).withColumns(
            {
                "low": expr("if(pairs_upto < rank, trial + 1, low)"),
                "high": expr("if(pairs_upto < rank, high, trial)"),
            }
        )
        searches = materialize(updated_searches.select(*searches.columns))
    return searches
