"""Test the comparison queries against brute-force pairwise reference implementations."""

import math
from statistics import mean, median

from cytotally.plans import comparisons
from cytotally.schema import DAY
from tests.support import brute_force
from tests.support.brute_force import (
    split_by_arm,
    groups_with_both_arms,
    cohort_observations,
    group_rows,
    rank_test,
)
from tests.support.compare import assert_rows
from tests.support.datasets import read_rows


def expected_tests(rows, *columns):
    return [
        (*key, len(yes), len(no), *rank_test(yes, no)[:2])
        for key, (yes, no) in groups_with_both_arms(rows, *columns).items()
    ]


def with_significance(rows):
    return [(*row, row[-1] < 0.05) for row in rows]


def first_sample_per_visit(rows):
    return [
        min(visit, key=lambda row: row["sample"])
        for visit in group_rows(rows, "subject", "population", DAY).values()
    ]


def test_rank_test_all_cohorts(spark, data_dir):
    rows = brute_force.filter_arm_observations(brute_force.stored_frequencies(data_dir))
    rows = [row for row in rows if None not in (row["condition"], row["treatment"])]
    tests = expected_tests(rows, "condition", "treatment", "sample_type", "population")
    p_values = sorted(test[-1] for test in tests)

    def compute_q_value(p_value):
        return min(
            p * len(tests) / rank
            for rank, p in enumerate(p_values, start=1)
            if p >= p_value
        )

    expected = with_significance((*test, compute_q_value(test[-1])) for test in tests)
    assert_rows(comparisons.rank_test_all_cohorts(spark, data_dir), expected)


def test_rank_test_by_project(spark, data_dir):
    expected = []
    for key, rows in group_rows(
        cohort_observations(data_dir), "project", "population"
    ).items():
        u, p, method = rank_test(*split_by_arm(rows))
        expected.append(
            (
                *key,
                *map(len, split_by_arm(rows)),
                u,
                p,
                method,
                p is not None and p < 0.05,
            )
        )
    assert_rows(comparisons.rank_test_by_project(spark, data_dir), expected)


def test_rank_test_by_timepoint(spark, data_dir):
    visits = first_sample_per_visit(
        row for row in cohort_observations(data_dir) if row[DAY] is not None
    )
    expected = with_significance(expected_tests(visits, "population", DAY))
    assert_rows(comparisons.rank_test_by_timepoint(spark, data_dir), expected)


def test_rank_test_subject_means(spark, data_dir):
    subjects = group_rows(
        cohort_observations(data_dir), "subject", "population"
    ).values()
    means = [
        {**rows[0], "value": mean(row["value"] for row in rows)} for rows in subjects
    ]
    expected = with_significance(expected_tests(means, "population"))
    assert_rows(comparisons.rank_test_subject_means(spark, data_dir), expected)


def test_rank_test_unrounded(spark, data_dir):
    latest = brute_force.latest_rows(read_rows(data_dir, "sample_sheet"))
    rows = brute_force.sheet_frequencies(
        row for row in latest if not brute_force.has_negative_count(row)
    )
    proportions = [
        {**row, "value": row["count"] / row["total"]}
        for row in brute_force.filter_arm_observations(rows)
    ]
    expected = [
        (*key, len(yes), len(no), *rank_test(yes, no)[:2], median(yes), median(no))
        for key, (yes, no) in groups_with_both_arms(proportions, "population").items()
    ]
    assert_rows(comparisons.rank_test_unrounded(spark, data_dir), expected)


def test_rank_test_stratified(spark, data_dir):
    expected = []
    for key, rows in group_rows(cohort_observations(data_dir), "population").items():
        if strata := groups_with_both_arms(rows, "project").values():
            centred_u = sum(
                (brute_force.u_statistic(x, y) - len(x) * len(y) / 2) / (len(x + y) + 1)
                for x, y in strata
            )
            variance = sum(
                brute_force.u_variance(x, y) / (len(x + y) + 1) ** 2 for x, y in strata
            )
            z = centred_u / math.sqrt(variance) if variance else 0.0
            expected.append(
                (
                    *key,
                    len(strata),
                    sum(len(x + y) for x, y in strata),
                    z,
                    brute_force.normal_p(z),
                )
            )
    assert_rows(comparisons.rank_test_stratified(spark, data_dir), expected)


def test_paired_change(spark, data_dir):
    expected = []
    for key, rows in group_rows(
        first_sample_per_visit(cohort_observations(data_dir)), "population", "response"
    ).items():
        before, after = (
            {row["subject"]: row["value"] for row in rows if row[DAY] == day}
            for day in (0, 14)
        )
        if changes := [
            after[subject] - before[subject] for subject in before if subject in after
        ]:
            abs_changes = [abs(change) for change in changes if change]
            ranks, n = brute_force.mean_ranks(abs_changes), len(abs_changes)
            statistic = float(sum(ranks[change] for change in changes if change > 0))
            variance = (
                n * (n + 1) * (2 * n + 1) / 24 - brute_force.tie_term(abs_changes) / 48
            )
            p = (
                brute_force.normal_p(
                    (statistic - n * (n + 1) / 4) / math.sqrt(variance)
                )
                if n
                else 1.0
            )
            expected.append((*key, len(changes), n, statistic, p))
    assert_rows(comparisons.paired_change_test(spark, data_dir), expected)


def test_project_effect(spark, data_dir):
    cohort = brute_force.filter_study_cohort(brute_force.stored_frequencies(data_dir))
    baseline = [row for row in cohort if row[DAY] == 0 and row["value"] is not None]
    expected = []
    for key, rows in group_rows(baseline, "population").items():
        values, projects = [row["value"] for row in rows], group_rows(
            rows, "project"
        ).values()
        ranks, n = brute_force.mean_ranks(values), len(values)
        if len(projects) > 1:
            rank_sum_term = sum(
                sum(ranks[row["value"]] for row in project) ** 2 / len(project)
                for project in projects
            )
            tie_correction = 1 - brute_force.tie_term(values) / (n**3 - n)
            h = (
                (12 / (n * (n + 1)) * rank_sum_term - 3 * (n + 1)) / tie_correction
                if tie_correction
                else 0.0
            )
            expected.append(
                (
                    *key,
                    len(projects),
                    n,
                    h,
                    brute_force.chi_square_p(h, len(projects) - 1),
                )
            )
    assert_rows(
        comparisons.project_effect_test(spark, data_dir), with_significance(expected)
    )


def test_effect_sizes(spark, data_dir):
    expected = []
    for key, (yes, no) in groups_with_both_arms(
        cohort_observations(data_dir), "population"
    ).items():
        diffs = sorted(x - y for x in yes for y in no)
        k = max(
            1,
            math.floor(
                len(diffs) / 2 - 1.96 * math.sqrt(len(diffs) * (len(yes + no) + 1) / 12)
            ),
        )
        shifts = map(float, (median(diffs), diffs[k - 1], diffs[-k]))
        expected.append(
            (
                *key,
                len(yes),
                len(no),
                *shifts,
                brute_force.u_statistic(yes, no) / len(diffs),
            )
        )
    assert_rows(comparisons.response_effect_sizes(spark, data_dir), expected)
