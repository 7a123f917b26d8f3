"""Test that jobs minimise shuffling and scale task count, rather than task size, with the input."""

import re

import pyarrow.parquet as pq
import pytest

from cytotally.operators import versions
from cytotally.plans.audits import sheet_store_diff
from cytotally.plans.dashboard import dashboard_datasets
from cytotally.plans.frequencies import numbered_summary
from cytotally.plans.history import trial_history
from cytotally.plans.merging import upsert_deliveries
from cytotally.plans.profiles import sheet_profile
from cytotally.sources import sizing
from cytotally.streaming.deliveries import stream_sheet_load
from tests.support.datasets import as_sheet, as_stored_tables, wide_row, write_tables
from tests.support.event_log import collect_job_metrics

ROWS = [
    wide_row(f"s{n}", f"u{n % 10}", (n, 2 * n, 3 * n, 4 * n, 5 * n))
    for n in range(3000)
]

LOW_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sizes"),
        sample_sheet=as_sheet(ROWS),
        **as_stored_tables(ROWS),
    )


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session configured to treat a few thousand rows as a large input."""
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", 20_000)
    session = spark.newSession()
    for key, value in LOW_PARTITION_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def work(session, tmp_path):
    return lambda query, *args: collect_job_metrics(
        session, lambda: query(session, *args), tmp_path
    )


def min_shuffle_partitions(metrics, key):
    return min(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key}.*, (\d+)\), ", metrics.plans
            ),
        )
    )


def test_partition_settings_are_restored_after_failure(session):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    original_values = [session.conf.get(key) for key in keys]
    with pytest.raises(ZeroDivisionError), sizing.tasks_sized_for(
        session.range(25_000)
    ):
        assert [session.conf.get(key) for key in keys] == ["10", str(16 * 2**20)]
        raise ZeroDivisionError
    assert [session.conf.get(key) for key in keys] == original_values


def test_history_shuffles_each_sample_once(work, tables):
    assert work(trial_history, tables).shuffle_rows < 2.1 * len(ROWS)


@pytest.mark.parametrize("hot_from", [1, 3])
def test_hot_key_handling_does_not_change_versions(
    spark, awkward_dir, monkeypatch, hot_from
):
    expected = sorted(trial_history(spark, awkward_dir).collect())
    monkeypatch.setattr(versions, "_PROBE_SHARE", 1.0)
    monkeypatch.setattr(versions, "_HOT_IN_PROBE", hot_from)
    assert sorted(trial_history(spark, awkward_dir).collect()) == expected


def test_diff_does_not_shuffle_new_samples(session, work, tmp_path):
    stored_rows = [{**row, "b_cell": -1} for row in ROWS[:20]]
    data_dir = write_tables(
        tmp_path, sample_sheet=as_sheet(ROWS), **as_stored_tables(stored_rows)
    )
    assert work(sheet_store_diff, data_dir).shuffle_rows < len(ROWS) / 10
    changes = sheet_store_diff(session, data_dir).select("sample", "field").collect()
    assert sorted(changes) == sorted((row["sample"], "b_cell") for row in stored_rows)


def test_upsert_shuffles_incoming_counts_only_in_wide_format(work, tmp_path):
    data_dir = write_tables(
        tmp_path, sample_sheet=as_sheet(ROWS), **as_stored_tables(ROWS[:20])
    )
    assert work(upsert_deliveries, data_dir).shuffle_rows < 3.5 * len(ROWS)


def test_streaming_backlog_join_does_not_shuffle_counts(work, tables):
    metrics = work(stream_sheet_load, tables)
    assert (metrics.scans("counts"), metrics.shuffles("counts")) == (1, 0)
    assert min_shuffle_partitions(metrics, "sample") > 2


def test_profile_partition_count_scales_with_input(work, tables):
    assert min_shuffle_partitions(work(sheet_profile, tables), "column_name") > 2


def test_dashboard_partition_count_scales_with_input(work, tables):
    assert (
        min_shuffle_partitions(
            work(dashboard_datasets, tables), "(?:sample|subject|key_range)"
        )
        > 2
    )


def test_row_numbering_partition_count_scales_with_input(work, tables):
    assert (
        min_shuffle_partitions(work(numbered_summary, tables), "(?:sample|key_range)")
        > 2
    )
