"""Rank tests for any number of groups at once.

Observations are counted per distinct value rather than ranked individually, and running totals over that
histogram give each value's mean rank. Statistics are summed as doubles, since rank products overflow 64-bit integers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.functions.distributions import (
    chi_square_tail,
    exact_u_two_sided,
    normal_two_sided,
)
from cytotally.functions.expressions import case_when, alias_exprs
from cytotally.operators.keys import join_summary
from cytotally.operators.ordering import with_running_totals
from cytotally.operators.quantiles import median

# Limits on the smaller arm's size and the number of pairs for using the exact U distribution, which requires no ties.
EXACT_ARM_SIZE = 8
EXACT_PAIRS = 10**6

# The count columns of an arm histogram.
ARM_COUNTS = ("n_yes", "n_no")

# Aggregate over an arm histogram with running totals: pairs where the responder's value is greater. Ties count as 0.5.
RESPONDER_U_STATISTIC = "sum(n_yes * (n_no_upto - n_no / 2))"

# Expression over a histogram with running totals: a value's mean rank minus the mean of all ranks.
_CENTRED_RANK = "((2 * n_upto - n - n_total) / 2)"

# Sum of squared deviations of all ranks from their mean. Ties reduce it, to exactly 0 if all values are tied.
_RANK_SUM_OF_SQUARES = f"sum(n * pow({_CENTRED_RANK}, 2))"


def build_arm_histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Count responders (``n_yes``) and non-responders (``n_no``) per group and ``value``."""
    return df.groupBy(*groups, *alias_exprs(value=value)).agg(
        *alias_exprs(
            n_yes="count_if(response = 'yes')", n_no="count_if(response = 'no')"
        )
    )


def compute_u_statistics(histogram: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the responders' Mann-Whitney U and supporting statistics per group of an arm histogram.

    ``statistic`` counts the pairs in which the responder's value is greater, with ties counting as 0.5, and
    ``variance`` is its tie-corrected variance under the null hypothesis. Null values count only in ``n_missing``.
    """
    non_null_counts = {arm: expr(f"if(value IS NULL, 0, {arm})") for arm in ARM_COUNTS}
    arm_counts = histogram.withColumns(
        {"n_missing": expr("if(value IS NULL, n_yes + n_no, 0)"), **non_null_counts}
    )
    return (
        with_running_totals(arm_counts, groups, ARM_COUNTS)
        .select(
            "*",
            *alias_exprs(
                n="n_yes + n_no",
                n_upto="n_yes_upto + n_no_upto",
                n_total="n_yes_total + n_no_total",
            ),
        )
        .groupBy(*groups)
        .agg(
            *alias_exprs(
                n_yes="sum(n_yes)",
                n_no="sum(n_no)",
                n_missing="sum(n_missing)",
                pairs="double(sum(n_yes)) * sum(n_no)",
                statistic=RESPONDER_U_STATISTIC,
                variance=f"try_divide({_RANK_SUM_OF_SQUARES} * sum(n_yes) * sum(n_no), sum(n) * (sum(n) - 1D))",
                has_ties="max(n) > 1",
                responders_median=median("n_yes"),
                non_responders_median=median("n_no"),
            )
        )
    )


def mann_whitney(
    histogram: DataFrame,
    groups: Sequence[str],
    *,
    exact: bool = True,
    skip_nulls: bool = True,
) -> DataFrame:
    """Run a two-sided Mann-Whitney test per group, adding ``method`` and ``p_value`` to ``compute_u_statistics``.

    Small groups without ties get the exact p-value unless ``exact`` is False; the others use the normal
    approximation with tie and continuity corrections. The statistic and p-value are null for a group with an
    empty arm, or with a null value when ``skip_nulls`` is False.
    """
    method_conditions = {
        "none": "pairs = 0" if skip_nulls else "pairs = 0 OR n_missing > 0"
    }
    if exact:
        method_conditions["exact"] = (
            f"NOT has_ties AND least(n_yes, n_no) <= {EXACT_ARM_SIZE} AND pairs <= {EXACT_PAIRS}"
        )
    stats = compute_u_statistics(histogram, groups).withColumns(
        {
            "method": expr(case_when(method_conditions, "asymptotic")),
            "statistic": expr(f"if({method_conditions['none']}, NULL, statistic)"),
        }
    )
    z = "if(variance > 0, greatest(abs(statistic - pairs / 2) - 0.5, 0) / sqrt(variance), 0)"
    p_value = f"""CASE method
        WHEN 'exact' THEN {exact_u_two_sided("statistic", "n_yes", "n_no")}
        WHEN 'asymptotic' THEN {normal_two_sided("z")} END"""
    return stats.select("*", *alias_exprs(z=z)).select(
        "*", *alias_exprs(p_value=p_value)
    )


def van_elteren(
    df: DataFrame, groups: Sequence[str], stratum: str, value: str
) -> DataFrame:
    """Run van Elteren's test per group, comparing arms within each stratum with weight 1 / (stratum size + 1).

    Returns ``num_strata``, ``n``, ``z`` and ``p_value``. Strata with an empty arm are excluded.
    """
    stratum_keys = [*groups, stratum]
    strata = compute_u_statistics(
        build_arm_histogram(df, stratum_keys, value), stratum_keys
    ).filter("pairs > 0")
    deviation = "sum((statistic - pairs / 2) / (n_yes + n_no + 1))"
    variance = "sum(variance / pow(n_yes + n_no + 1, 2))"
    stats = strata.groupBy(*groups).agg(
        *alias_exprs(
            num_strata="count(*)",
            n="sum(n_yes + n_no)",
            z=f"if({variance} > 0, {deviation} / sqrt({variance}), 0)",
        )
    )
    return stats.select("*", *alias_exprs(p_value=normal_two_sided("z")))


def signed_rank(pairs: DataFrame, groups: Sequence[str], difference: str) -> DataFrame:
    """Run Wilcoxon's signed-rank test per group on non-zero differences, using the tie-corrected normal approximation.

    Returns ``num_pairs``, ``num_changed``, the positive differences' rank sum as ``statistic``, and ``p_value``.
    """
    histogram = pairs.groupBy(*groups, *alias_exprs(value=f"abs({difference})")).agg(
        *alias_exprs(
            num_pairs="count(*)",
            n=f"count_if({difference} != 0)",
            n_up=f"count_if({difference} > 0)",
        )
    )
    rank = "(n_upto - (n - 1) / 2)"
    sum_of_squares = f"sum(n * pow({rank}, 2))"
    stats = (
        with_running_totals(histogram, groups, ["n"])
        .groupBy(*groups)
        .agg(
            *alias_exprs(
                num_pairs="sum(num_pairs)",
                num_changed="sum(n)",
                statistic=f"sum(n_up * {rank})",
                z=f"if({sum_of_squares} > 0, sum((2 * n_up - n) * {rank}) / sqrt({sum_of_squares}), 0)",
            )
        )
    )
    return stats.select("*", *alias_exprs(p_value=normal_two_sided("z"))).drop("z")


def with_centred_rank(
    frequencies: DataFrame, groups: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the mean rank of ``value`` in its group minus the group's mean rank. A row represents ``n`` observations."""
    return join_summary(
        frequencies,
        compute_centred_ranks(frequencies, groups, value, output_col),
        [*groups, value],
    )


def compute_centred_ranks(
    frequencies: DataFrame, groups: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return one row per group and value, with its centred rank in ``output_col``."""
    histogram = frequencies.groupBy(*groups, *alias_exprs(value=value)).agg(
        *alias_exprs(n="sum(n)")
    )
    rank_cols = alias_exprs(**{value: "value", output_col: _CENTRED_RANK})
    return with_running_totals(histogram, groups, ["n"]).select(*groups, *rank_cols)


def kruskal_wallis(
    df: DataFrame, groups: Sequence[str], factor: str, value: str
) -> DataFrame:
    """Run the tie-corrected Kruskal-Wallis test for each group with two or more levels of ``factor``.

    Returns ``num_levels``, ``n``, ``statistic`` and ``p_value``.
    """
    frequencies = df.groupBy(*groups, factor, value).agg(*alias_exprs(n="count(*)"))
    level_stats = (
        with_centred_rank(frequencies, groups, value, "rank")
        .groupBy(*groups, factor)
        .agg(
            *alias_exprs(
                n="sum(n)", rank_sum="sum(n * rank)", spread="sum(n * rank * rank)"
            )
        )
    )
    statistic = "if(sum(spread) > 0, (sum(n) - 1) * sum(rank_sum * rank_sum / n) / sum(spread), 0)"
    stats = level_stats.groupBy(*groups).agg(
        *alias_exprs(num_levels="count(*)", n="sum(n)", statistic=statistic)
    )
    return stats.filter("num_levels > 1").select(
        "*", *alias_exprs(p_value=chi_square_tail("statistic", "num_levels - 1"))
    )


def spearman(df: DataFrame, groups: Sequence[str], x_col: str, y_col: str) -> DataFrame:
    """Compute ``n`` and Spearman's rank ``correlation`` (null if either column is constant) per group."""
    frequencies = df.groupBy(*groups, x_col, y_col).agg(*alias_exprs(n="count(*)"))
    ranked = with_centred_rank(frequencies, groups, x_col, "x")
    ranked = join_summary(
        ranked, compute_centred_ranks(frequencies, groups, y_col, "y"), [*groups, y_col]
    )
    correlation = "try_divide(sum(n * x * y), sqrt(sum(n * x * x) * sum(n * y * y)))"
    return ranked.groupBy(*groups).agg(
        *alias_exprs(n="sum(n)", correlation=correlation)
    )
