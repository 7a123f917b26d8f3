"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from cytotally.operators.keys import get_latest_per_key
from cytotally.plans.audits import sheet_store_diff, store_constraint_audit
from cytotally.plans.comparisons import (
    baseline_cutoffs,
    project_effect_test,
    rank_test_unrounded,
    response_statistics,
)
from cytotally.plans.dashboard import dashboard_datasets
from cytotally.plans.frequencies import numbered_summary, relative_frequencies
from cytotally.plans.frequencies_sql import RELATIVE_FREQUENCIES
from cytotally.plans.intake import parse_csv_files
from cytotally.plans.merging import merge_count_feed, upsert_deliveries
from cytotally.plans.modelling import cross_project_validation
from cytotally.plans.repair import repair_trial_tables
from cytotally.plans.validation import sheet_violation_report, subject_conflicts
from cytotally.schema import DAY, SHEET_VERSION_COLUMNS
from cytotally.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from cytotally.sources.tables import read_sheet
from tests.support.datasets import (
    as_sheet,
    as_stored_tables,
    make_reading,
    wide_row,
    write_table,
)
from tests.support.event_log import collect_job_metrics

# Spark's defaults, with size thresholds lowered so that a few thousand rows count as a large input.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": "4",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed tables in which one subject, with conflicting ages, has half of all samples.

    All subjects are in one project. A calibration sample and the null sample key each have a third of the readings.
    """
    folder = tmp_path_factory.mktemp("hot")
    rows = [
        wide_row(
            f"s{n}",
            f"u{n // 6}" if n % 2 else "donor",
            (n, 500, 600, 700, 800),
            age=n // 6,
            **{DAY: n % 3 * 7},
        )
        for n in range(12_000)
    ]
    feed = [
        make_reading(n, (f"s{n}", "s0", None)[n % 3], "b_cell", n, n)
        for n in range(12_000)
    ]
    source_tables = {
        "sample_sheet": as_sheet(rows),
        "count_feed": feed,
        "populations": [{"population": "b_cell"}],
    }
    for name, table in {**as_stored_tables(rows), **source_tables}.items():
        size = len(table) // 4 + 1
        for part in range(4):
            write_table(
                folder / f"{name}.parquet" / f"{part}.parquet",
                name,
                table[part * size : (part + 1) * size],
            )
    return str(folder)


def executed_plan(df, capsys):
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def work(cluster, tmp_path):
    return lambda query, *args: collect_job_metrics(
        cluster, lambda: query(cluster, *args), tmp_path
    )


def find_sort_merge_joins(join_key, plans):
    return re.findall(rf"SortMergeJoin(\S*) \[(?:coalesce\()?{join_key}#", plans)


def test_feed_merge_uses_skew_join_for_hot_and_null_keys(work, hot_dir):
    joins = re.findall(
        r"SortMergeJoin(\S*) \[coalesce\(sample", work(merge_count_feed, hot_dir).plans
    )
    assert set(joins) == {"(skew=true)"}


@pytest.mark.parametrize("job", [dashboard_datasets, numbered_summary])
def test_counts_are_scanned_once_per_job(work, awkward_dir, job):
    assert work(job, awkward_dir).scans("counts") == 1


@pytest.mark.parametrize("job", [upsert_deliveries, merge_count_feed])
def test_counts_are_not_shuffled_after_a_load_or_merge(
    spark, work, awkward_dir, output_dir, job
):
    job(spark, awkward_dir, output_dir)
    metrics = work(response_statistics, output_dir)
    assert (metrics.scans("counts"), metrics.shuffles("counts")) == (1, 0)


def test_small_cohort_is_broadcast_to_avoid_shuffling_counts(
    spark, work, trial_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert (
        collect_job_metrics(
            session, lambda: baseline_cutoffs(session, trial_dir), tmp_path
        ).shuffles("counts")
        == 0
    )
    assert work(baseline_cutoffs, trial_dir).shuffles("counts") == 1


def test_csv_parsing_does_not_shuffle(work, trial_dir):
    assert work(parse_csv_files, trial_dir).shuffle_bytes == 0


def test_latest_per_key_applies_window_group_limit_before_shuffle(
    cluster, hot_dir, capsys
):
    plan = executed_plan(
        get_latest_per_key(
            read_sheet(cluster, hot_dir), ["subject"], SHEET_VERSION_COLUMNS
        ),
        capsys,
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan.partition("Exchange")[2])


def test_counts_are_shuffled_once_and_filters_are_pushed_down(cluster, hot_dir, capsys):
    plan = executed_plan(
        relative_frequencies(cluster, hot_dir).where("treatment = 'miraclib'"), capsys
    )
    assert plan.count("Exchange hashpartitioning(sample") == 2
    assert "EqualTo(treatment,miraclib)" in plan


@pytest.mark.parametrize("query", [numbered_summary, rank_test_unrounded])
def test_global_ordering_avoids_single_partition_sort(work, trial_dir, query):
    plan = work(query, trial_dir).plans
    assert all(
        "partial_count(1)" in child_node
        for child_node in re.findall(r"SinglePartition.*\n.*\n(.*)", plan)
    )
    assert re.search(r"Exchange hashpartitioning\([^)]*key_range", plan)


@pytest.mark.parametrize("query", [rank_test_unrounded, project_effect_test])
def test_histogram_exchange_is_reused(cluster, trial_dir, capsys, query):
    assert re.search(
        r"ReusedExchange \[population", executed_plan(query(cluster, trial_dir), capsys)
    )


@pytest.mark.parametrize("query", [parse_csv_files, response_statistics])
def test_parsing_and_statistics_use_no_python_udfs(cluster, trial_dir, capsys, query):
    assert not re.search(
        "Python|Pandas|Arrow", executed_plan(query(cluster, trial_dir), capsys)
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    folder = get_shared_folder(spark)
    assert folder == spark.conf.get(SHARED_FOLDER_SETTING, folder)
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())
