"""Test invariants that query results must satisfy for any input."""

import random

import pytest

from cytotally.functions.expressions import alias_exprs
from cytotally.plans.comparisons import rank_test_by_project, response_effect_sizes
from cytotally.plans.frequencies import relative_frequencies
from cytotally.plans.modelling import sample_clusters
from cytotally.plans.profiles import unpivot_counts
from tests.support.compare import assert_rows, collect_tuples
from tests.support.datasets import (
    make_edge_case_tables,
    read_rows,
    write_table,
    write_tables,
)


@pytest.fixture(scope="module")
def swapped_dir(tmp_path_factory):
    """Write the edge-case tables with responder and non-responder labels swapped."""
    tables = make_edge_case_tables()
    opposite_response = {"yes": "no", "no": "yes"}
    subjects = [
        {**row, "response": opposite_response.get(row["response"])}
        for row in tables.pop("subjects")
    ]
    return write_tables(tmp_path_factory.mktemp("swapped"), **tables, subjects=subjects)


def test_percentages_sum_to_100_per_sample(spark, awkward_dir):
    by_sample = (
        relative_frequencies(spark, awkward_dir)
        .dropna(subset="percentage")
        .groupBy("sample")
    )
    for _, total, num_rows in by_sample.agg(
        *alias_exprs(total="sum(percentage)", rows="count(*)")
    ).collect():
        assert total == pytest.approx(100, abs=0.005 * num_rows + 1e-9)


def test_swapping_arms_complements_u_and_preserves_p_value(
    spark, awkward_dir, swapped_dir
):
    expected_df = rank_test_by_project(spark, swapped_dir).selectExpr(
        "project",
        "population",
        "n_no",
        "n_yes",
        "n_yes * n_no - statistic",
        "p_value",
        "method",
        "significant",
    )
    assert_rows(rank_test_by_project(spark, awkward_dir), collect_tuples(expected_df))


def test_swapping_arms_negates_shift(spark, awkward_dir, swapped_dir):
    expected_df = response_effect_sizes(spark, swapped_dir).selectExpr(
        "population",
        "n_no",
        "n_yes",
        "-shift",
        "-shift_high",
        "-shift_low",
        "1 - superiority",
    )
    assert_rows(response_effect_sizes(spark, awkward_dir), collect_tuples(expected_df))


def test_clusters_do_not_depend_on_row_order_or_partitioning(
    spark, trial_dir, tmp_path
):
    counts = read_rows(trial_dir, "counts")
    random.Random(0).shuffle(counts)
    for part in range(5):
        write_table(
            tmp_path / "counts.parquet" / f"{part}.parquet", "counts", counts[part::5]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows(
        sample_clusters(session, str(tmp_path)),
        collect_tuples(sample_clusters(spark, trial_dir)),
    )
