"""Test bootstrap and permutation results against an exhaustive enumeration of resamples."""

import math
import random
from itertools import combinations, product
from statistics import median

import numpy as np
import pytest

from cytotally.operators import resampling
from cytotally.operators.resampling import (
    bootstrap_median_difference,
    permutation_test,
    split_without_replacement,
)
from cytotally.plans.comparisons import subject_bootstrap, subject_permutation_test
from cytotally.sources.local import create_local_df
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_tuples


def make_subjects(num_subjects, group_mean, seed):
    rng = random.Random(seed)
    subject_means = [rng.gauss(group_mean, 100) for _ in range(num_subjects)]
    return [
        [round(rng.gauss(subject_mean, 20)) for _ in range(rng.randrange(1, 5))]
        for subject_mean in subject_means
    ]


def make_arms_df(spark, yes, no):
    arms = {"yes": yes, "no": no}
    rows = [
        ("a", arm, f"{arm}{n}", x)
        for arm in arms
        for n, values in enumerate(arms[arm])
        for x in values
    ]
    rows.append(("one arm", "yes", "u", 1))
    return create_local_df(
        spark, rows, "name string, response string, subject string, x long"
    )


@pytest.fixture(params=["one block", "bundled blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(resampling, "FAN_OUT", 3)
    return {"rows_per_block": 10**6 if request.param == "one block" else 3}


def test_permutation_p_value_approximates_exact_value(spark, blocks):
    yes = make_subjects(5, 1100, 1)
    no = make_subjects(7, 1000, 2)
    subjects = yes + no

    def compute_centred_u(yes_indices):
        yes_values = [x for index in yes_indices for x in subjects[index]]
        no_values = [
            x
            for index, values in enumerate(subjects)
            if index not in yes_indices
            for x in values
        ]
        return (
            brute_force.u_statistic(yes_values, no_values)
            - len(yes_values) * len(no_values) / 2
        )

    observed = compute_centred_u(range(5))
    exact = np.mean(
        [
            abs(compute_centred_u(indices)) >= abs(observed)
            for indices in combinations(range(12), 5)
        ]
    )
    [row] = collect_tuples(
        permutation_test(
            make_arms_df(spark, yes, no), ["name"], "x", replicates=10_000, **blocks
        )
    )
    assert row == (
        "a",
        5,
        7,
        observed,
        pytest.approx(exact, abs=4 * math.sqrt(exact * (1 - exact) / 10_000)),
    )


def test_bootstrap_interval_approximates_exact_interval(spark, blocks):
    yes = make_subjects(5, 1100, 3)
    no = make_subjects(4, 1000, 4)
    medians = [
        [median(sum(resample, [])) for resample in product(arm, repeat=len(arm))]
        for arm in (yes, no)
    ]
    bounds = np.quantile(np.subtract.outer(*medians), [0.005, 0.06, 0.94, 0.995])
    [row] = bootstrap_median_difference(
        make_arms_df(spark, yes, no), ["name"], "x", **blocks
    ).collect()
    assert row[:4] == ("a", 5, 4, median(sum(yes, [])) - median(sum(no, [])))
    assert (
        bounds[0] <= row["low"] <= bounds[1] and bounds[2] <= row["high"] <= bounds[3]
    )


@pytest.mark.parametrize(
    "hot_subject", [[], [list(range(3000, 3020)) * 200]], ids=["even", "hot subject"]
)
def test_binning_tail_values_does_not_change_interval(spark, monkeypatch, hot_subject):
    arms_df = make_arms_df(
        spark, make_subjects(3000, 1100, 5) + hot_subject, make_subjects(2000, 1000, 6)
    )
    binned = collect_tuples(
        bootstrap_median_difference(arms_df, ["name"], "x", rows_per_block=5000)
    )
    monkeypatch.setattr(resampling, "_MEDIAN_REACH", math.inf)
    assert binned == collect_tuples(
        bootstrap_median_difference(
            arms_df.repartition(7), ["name"], "x", rows_per_block=5000
        )
    )


def test_bootstrap_terminates_when_blocks_have_disjoint_values(spark):
    yes, no = [[1000 * n] for n in range(1, 6)], [[0]]
    [row] = collect_tuples(
        bootstrap_median_difference(
            make_arms_df(spark, yes, no), ["name"], "x", rows_per_block=1
        )
    )
    # Each extreme value appears in at least three of five draws in 5.8% of resamples, so the interval spans all values.
    assert row == ("a", 5, 1, 3000, 1000, 5000)


def test_splitting_replicates_across_tasks_does_not_change_interval(spark, monkeypatch):
    arms_df = make_arms_df(
        spark, make_subjects(60, 1100, 5), make_subjects(50, 1000, 6)
    )
    split_result = collect_tuples(bootstrap_median_difference(arms_df, ["name"], "x"))
    monkeypatch.setattr(resampling, "_REPLICATES_PER_LANE", 10**6)
    assert split_result == collect_tuples(
        bootstrap_median_difference(arms_df, ["name"], "x")
    )


def test_permutations_do_not_depend_on_partitioning(spark):
    arms_df = make_arms_df(
        spark, make_subjects(60, 1010, 7), make_subjects(50, 1000, 8)
    )
    original_df, repartitioned_df = (
        permutation_test(df, ["name"], "x", rows_per_block=30)
        for df in (arms_df, arms_df.repartition(7))
    )
    assert collect_tuples(original_df) == collect_tuples(repartitioned_df)


@pytest.mark.parametrize("estimate", [permutation_test, bootstrap_median_difference])
def test_group_resampling_does_not_depend_on_other_groups(spark, monkeypatch, estimate):
    monkeypatch.setattr(resampling, "FAN_OUT", 3)
    arms_df = make_arms_df(
        spark, make_subjects(20, 1010, 7), make_subjects(20, 1000, 8)
    )
    other_df = make_arms_df(
        spark, make_subjects(90, 900, 9), make_subjects(90, 900, 10)
    ).replace("a", "b", "name")
    isolated_df, combined_df = (
        estimate(df, ["name"], "x", rows_per_block=30)
        for df in (arms_df, arms_df.union(other_df))
    )
    assert collect_tuples(isolated_df) == collect_tuples(
        combined_df.filter("name = 'a'")
    )


def test_draws_without_replacement_are_hypergeometric():
    draw_counts = split_without_replacement(
        np.random.default_rng(0), np.full(100_000, 6), np.array([4, 1, 5])
    )
    assert (draw_counts.sum(axis=1) == 6).all()
    expected = [
        math.comb(4, k) * math.comb(6, 6 - k) / math.comb(10, 6) for k in range(5)
    ]
    assert np.bincount(draw_counts[:, 0]) / 100_000 == pytest.approx(
        expected, abs=0.005
    )


def test_queries_report_observed_statistics(spark, data_dir):
    differences, statistics = [], []
    for key, rows in brute_force.group_rows(
        brute_force.cohort_observations(data_dir), "population"
    ).items():
        yes, no = brute_force.split_by_arm(rows)
        if yes and no:
            subject_counts = [
                len({row["subject"] for row in rows if row["response"] == arm})
                for arm in ("yes", "no")
            ]
            differences.append((*key, *subject_counts, float(median(yes) - median(no))))
            statistics.append(
                (
                    *key,
                    *subject_counts,
                    brute_force.u_statistic(yes, no) - len(yes) * len(no) / 2,
                )
            )
    assert_rows(
        subject_bootstrap(spark, data_dir).filter("low <= high").drop("low", "high"),
        differences,
    )
    permutation_df = subject_permutation_test(spark, data_dir)
    assert_rows(
        permutation_df.filter("p_value > 0 AND p_value <= 1").drop("p_value"),
        statistics,
    )
