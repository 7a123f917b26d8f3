"""Bootstrap and permutation tests that resample at the subject level.

Rows are not duplicated per replicate. Subjects are hashed into blocks; each replicate's draws are allocated to
blocks using the exact multinomial or hypergeometric distribution; and one task runs all replicates of a block.
Blocks are sized per group and RNGs are seeded by group and block, so a group's results are reproducible
across retries, reruns and clusters, and independent of other groups.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cytotally.functions.arrays import sum_arrays
from cytotally.functions.expressions import alias_exprs
from cytotally.operators.keys import join_summary
from cytotally.operators.rank_tests import with_centred_rank
from cytotally.sources.scratch import materialize

# Splits each replicate's draw count across blocks of the given sizes, returning a replicate-by-block matrix.
DrawSplitter = Callable[[np.random.Generator, np.ndarray, np.ndarray], np.ndarray]

# Maximum number of blocks that one task allocates draws to.
FAN_OUT = 1024

# Clipping margin around a block's median, in standard errors, for the first bootstrap attempt.
_MEDIAN_REACH = 10

# Replicates per batch (``lane``). Batching lets several tasks compute a group's bootstrap medians in parallel.
_REPLICATES_PER_LANE = 64


def permutation_test(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    *,
    replicates: int = 2000,
    seed: int = 0,
    rows_per_block: int = 10_000,
) -> DataFrame:
    """Run a rank test for each group with both arms, with a p-value from permuting responses across subjects.

    Returns ``subjects_yes``, ``subjects_no``, U minus its expectation as ``statistic``, and ``p_value``. The
    statistic is the sum of the responders' centred ranks, so each subject is pre-aggregated to one score.
    """
    ranked = with_centred_rank(rows.selectExpr("*", "1L AS n"), groups, value, "rank")
    scores = materialize(
        ranked.groupBy(*groups, "response", "subject").agg(
            *alias_exprs(score="sum(rank)")
        )
    )
    scores, num_blocks = _assign_blocks(scores, groups, rows_per_block)
    blocks = scores.groupBy(*groups, "block").agg(
        *alias_exprs(subjects="count(*)", draws="count_if(response = 'yes')")
    )
    quotas = _allocate_block_quotas(
        blocks, groups, num_blocks, split_without_replacement, replicates, seed
    )

    def permute_block(
        key: tuple, block: pd.DataFrame, quota: pd.DataFrame
    ) -> pd.DataFrame:
        random = _create_rng(seed, key)
        sorted_scores = np.sort(block["score"].to_numpy())
        responder_scores = block["score"][block["response"] == "yes"]
        permuted_sums = [
            random.choice(sorted_scores, draws, replace=False, shuffle=False).sum()
            for draws in quota["quota"][0]
        ]
        return pd.DataFrame(
            [
                (
                    *key[:-1],
                    len(responder_scores),
                    len(block) - len(responder_scores),
                    responder_scores.sum(),
                    permuted_sums,
                )
            ]
        )

    result_ddl = (
        "subjects_yes long, subjects_no long, statistic double, shuffled array<double>"
    )
    totals = alias_exprs(
        subjects_yes="sum(subjects_yes)",
        subjects_no="sum(subjects_no)",
        statistic="sum(statistic)",
    )
    p_value = f"(1 + size(filter(shuffled, other -> abs(other) >= abs(statistic)))) / {replicates + 1}"
    return (
        _apply_per_block(scores, quotas, groups, permute_block, result_ddl)
        .groupBy(*groups)
        .agg(*totals, sum_arrays("shuffled"))
        .where("subjects_yes > 0 AND subjects_no > 0")
        .select(
            *groups,
            "subjects_yes",
            "subjects_no",
            "statistic",
            *alias_exprs(p_value=p_value),
        )
    )


def bootstrap_median_difference(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    *,
    replicates: int = 1000,
    seed: int = 0,
    rows_per_block: int = 2_000_000,
) -> DataFrame:
    """Bootstrap the responders' median minus the non-responders' per group with both arms. Values must be integers.

    Returns ``subjects_yes``, ``subjects_no``, ``difference``, and its 95% confidence interval (``low``, ``high``)
    from resampling each arm's subjects. To keep the shuffle small, each block first clips values far from its
    median. If any resampled median falls among clipped values, the run is retried with a wider margin.
    """
    arm_keys = [*groups, "response"]
    frequencies = materialize(
        rows.groupBy(*arm_keys, "subject", *alias_exprs(value=value)).agg(
            *alias_exprs(n="count(*)")
        )
    )
    frequencies, num_blocks = _assign_blocks(frequencies, arm_keys, rows_per_block)
    blocks = frequencies.groupBy(*arm_keys, "block").agg(
        *alias_exprs(subjects="count(DISTINCT subject)", draws="subjects")
    )
    quotas = _allocate_block_quotas(
        blocks, arm_keys, num_blocks, split_with_replacement, replicates, seed
    )

    def run_bootstrap(num_std_errors: float) -> DataFrame:
        def resample_block(
            key: tuple, block: pd.DataFrame, quota: pd.DataFrame
        ) -> pd.DataFrame:
            histograms = _resample_histograms(
                _create_rng(seed, key), block, quota["quota"][0], num_std_errors
            )
            return histograms.assign(**dict(zip(arm_keys, key)))

        def summarize_batch(key: tuple, histograms: pd.DataFrame) -> pd.DataFrame:
            return _compute_median_differences(histograms).assign(
                **dict(zip([*groups, "lane"], key))
            )

        histogram_ddl = "value long, weights array<double>, subjects long, exact_from long, exact_to long"
        merge_aggs = alias_exprs(
            subjects="sum(subjects)",
            exact_from="max(exact_from)",
            exact_to="min(exact_to)",
        )
        batch_starts = f"sequence(1, size(weights), {_REPLICATES_PER_LANE})"
        batches = f"transform({batch_starts}, start -> slice(weights, start, {_REPLICATES_PER_LANE}))"
        result_ddl = "lane int, subjects_yes long, subjects_no long, differences array<double>, exact boolean"
        return (
            _apply_per_block(
                frequencies, quotas, arm_keys, resample_block, histogram_ddl
            )
            .groupBy(*arm_keys, "value")
            .agg(sum_arrays("weights"), *merge_aggs)
            .selectExpr(
                "* EXCEPT (weights)", f"posexplode({batches}) AS (lane, weights)"
            )
            .groupBy(*groups, "lane")
            .applyInPandas(
                summarize_batch, _build_output_schema(frequencies, groups, result_ddl)
            )
        )

    num_std_errors = _MEDIAN_REACH
    while (
        not (differences := materialize(run_bootstrap(num_std_errors)))
        .where("NOT exact")
        .isEmpty()
    ):
        num_std_errors *= 4
    return _percentile_interval(differences, groups, replicates)


def _resample_histograms(
    random: np.random.Generator,
    block: pd.DataFrame,
    quota: np.ndarray,
    num_std_errors: float,
) -> pd.DataFrame:
    """Return one row per value in a block, with ``weights`` holding its observed count, then its count per resample.

    Clipping doesn't affect medians between ``exact_from`` and ``exact_to``. That range is unbounded on unclipped sides.
    """
    block = block.sort_values("value")
    subject_codes, subject_ids = pd.factorize(block["subject"], sort=True)
    values = block["value"].to_numpy()
    n = block["n"].to_numpy(dtype=float)

    margin = num_std_errors * np.linalg.norm(np.bincount(subject_codes, n)) / 2
    bound_indices = np.searchsorted(
        n.cumsum(), [n.sum() / 2 - margin, n.sum() / 2 + margin]
    )
    exact_from, exact_to = values[bound_indices.clip(max=len(values) - 1)]
    bin_values, bin_indices = np.unique(
        values.clip(exact_from - 1, exact_to + 1), return_inverse=True
    )

    weights = [np.bincount(bin_indices, n)]
    for draws in quota:
        draw_counts = np.bincount(
            random.integers(len(subject_ids), size=draws), minlength=len(subject_ids)
        )
        weights.append(np.bincount(bin_indices, n * draw_counts[subject_codes]))
    return pd.DataFrame(
        {
            "value": bin_values,
            "weights": list(np.column_stack(weights)),
            "subjects": np.where(bin_values == exact_from, len(subject_ids), 0),
            "exact_from": (
                exact_from if exact_from > values[0] else np.iinfo(np.int64).min
            ),
            "exact_to": exact_to if exact_to < values[-1] else np.iinfo(np.int64).max,
        }
    )


def _compute_median_differences(histograms: pd.DataFrame) -> pd.DataFrame:
    """Return one row with the difference in medians for each entry of ``weights``, or no rows if an arm is missing."""
    medians, subject_counts, is_exact = {}, {}, True
    for response, arm in histograms.sort_values("value").groupby("response"):
        cumulative = np.stack(arm["weights"].to_list()).cumsum(axis=0)
        middle_values = arm["value"].to_numpy()[
            [
                (2 * cumulative < cumulative[-1]).sum(axis=0),
                (2 * cumulative <= cumulative[-1]).sum(axis=0),
            ]
        ]
        is_exact &= (
            arm["exact_from"].max() <= middle_values.min()
            and middle_values.max() <= arm["exact_to"].min()
        )
        medians[response], subject_counts[response] = (
            middle_values.mean(axis=0),
            arm["subjects"].sum(),
        )
    rows = (
        [
            (
                subject_counts["yes"],
                subject_counts["no"],
                medians["yes"] - medians["no"],
                is_exact,
            )
        ]
        if len(medians) == 2
        else []
    )
    return pd.DataFrame(
        rows, columns=["subjects_yes", "subjects_no", "differences", "exact"]
    )


def _percentile_interval(
    batches: DataFrame, groups: Sequence[str], replicates: int
) -> DataFrame:
    """Concatenate a group's batches and return the observed (first) difference and the 95% interval of the rest."""
    keys = [*groups, "subjects_yes", "subjects_no"]
    concat_aggs = alias_exprs(
        differences="flatten(sort_array(collect_list(struct(lane, differences))).differences)"
    )
    resampled = f"sort_array(slice(differences, 2, {replicates}))"
    low, high = (
        f"element_at({resampled}, {math.ceil(replicates * per_mille / 1000)})"
        for per_mille in (25, 975)
    )
    return (
        batches.groupBy(*keys)
        .agg(*concat_aggs)
        .select(*keys, *alias_exprs(difference="differences[0]", low=low, high=high))
    )


def split_with_replacement(
    random: np.random.Generator, draws: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the number of draws per replicate and block when sampling with replacement."""
    return random.multinomial(draws, sizes / sizes.sum())


def split_without_replacement(
    random: np.random.Generator, draws: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the number of draws per replicate and block when sampling without replacement.

    Subjects are added or removed independently and with equal probability until the sample has the target size. By
    symmetry every subset is then equally likely. NumPy's hypergeometric sampler is limited to a billion subjects.
    """
    selected = np.zeros((len(draws), len(sizes)), dtype=np.int64)
    while (deficit := (draws - selected.sum(axis=1))[:, None]).any():
        pool_sizes = np.where(deficit > 0, sizes - selected, selected)
        probability = np.abs(deficit) / np.maximum(
            pool_sizes.sum(axis=1, keepdims=True), 1
        )
        selected += np.sign(deficit) * random.binomial(pool_sizes, probability)
    return selected


def _assign_blocks(
    rows: DataFrame, groups: Sequence[str], rows_per_block: int
) -> tuple[DataFrame, int]:
    """Hash each subject to a ``block`` within its group. Return the rows and the largest group's block count."""
    block_counts = materialize(
        rows.groupBy(*groups).agg(
            *alias_exprs(num_blocks=f"ceil(count(*) / {rows_per_block})")
        )
    )
    max_blocks = block_counts.agg(
        *alias_exprs(most="coalesce(max(num_blocks), 1)")
    ).first()["most"]
    block = alias_exprs(block="pmod(xxhash64(subject), num_blocks)")
    return (
        join_summary(rows, block_counts, groups).select(*rows.columns, *block),
        max_blocks,
    )


def _allocate_block_quotas(
    blocks: DataFrame,
    groups: Sequence[str],
    num_blocks: int,
    split: DrawSplitter,
    replicates: int,
    seed: int,
    level: int = 0,
) -> DataFrame:
    """Compute each block's ``quota``: its allocation of the group's total ``draws`` in every replicate.

    With more than ``FAN_OUT`` blocks, they are first grouped into bundles, whose quotas are allocated recursively.
    """
    bundled_blocks = blocks.selectExpr("*", f"block div {FAN_OUT} AS bundle")
    if num_blocks > FAN_OUT:
        bundles = bundled_blocks.groupBy(*groups, *alias_exprs(block="bundle")).agg(
            *alias_exprs(subjects="sum(subjects)", draws="sum(draws)")
        )
        bundle_quotas = _allocate_block_quotas(
            bundles,
            groups,
            math.ceil(num_blocks / FAN_OUT),
            split,
            replicates,
            seed,
            level + 1,
        )
        bundled_blocks = bundled_blocks.join(
            bundle_quotas.withColumnRenamed("block", "bundle"), [*groups, "bundle"]
        )

    def allocate_draws(key: tuple, bundle: pd.DataFrame) -> pd.DataFrame:
        draws = (
            bundle["quota"][0]
            if "quota" in bundle
            else np.full(replicates, bundle["draws"].sum())
        )
        bundle = bundle.sort_values("block")
        allocations = split(
            _create_rng(seed, (level, *key)), draws, bundle["subjects"].to_numpy()
        )
        return bundle[[*groups, "block"]].assign(quota=list(allocations.T))

    schema = _build_output_schema(blocks, [*groups, "block"], "quota array<long>")
    return bundled_blocks.groupBy(*groups, "bundle").applyInPandas(
        allocate_draws, schema
    )


def _apply_per_block(
    rows: DataFrame,
    quotas: DataFrame,
    groups: Sequence[str],
    func: Callable,
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each block, cogrouped with its quota.

    Blocks are small but compute-intensive, so the partition count is fixed to prevent AQE from coalescing partitions.
    """
    keys = [*groups, "block"]
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, quotas = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df in (rows, quotas)
    )
    return blocks.cogroup(quotas).applyInPandas(
        func, _build_output_schema(rows, groups, result_ddl)
    )


def _build_output_schema(
    rows: DataFrame, keys: Sequence[str], result_ddl: str
) -> StructType:
    return StructType(
        [*(rows.schema[name] for name in keys), *StructType.fromDDL(result_ddl)]
    )


def _create_rng(seed: int, key: tuple) -> np.random.Generator:
    return np.random.default_rng([seed, *"\0".join(map(str, key)).encode()])
