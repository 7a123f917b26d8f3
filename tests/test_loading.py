"""Test load and merge output, including invalid input, reruns and interrupted runs."""

import logging

import pyarrow.parquet as pq
import pytest

from cytotally.plans.audits import store_constraint_audit, store_key_audit
from cytotally.plans.exports import wide_export
from cytotally.plans.merging import merge_count_feed, upsert_deliveries
from cytotally.sources.releases import latest_release
from cytotally.sources.tables import Store
from tests.support.compare import assert_rows, get_file_mtimes, collect_tuples
from tests.support.datasets import (
    as_stored_tables,
    make_small_trial,
    wide_row,
    write_tables,
)
from tests.support.faults import fail_before_publishing


def read_store_contents(spark, location):
    store = Store.open(spark, location)
    return [
        sorted(collect_tuples(table), key=str)
        for table in (store.projects, store.subjects, store.samples, store.counts)
    ]


@pytest.mark.parametrize(
    ("merge", "aside"),
    [(upsert_deliveries, "rejected_rows"), (merge_count_feed, "invalid_readings")],
)
def test_merge_is_idempotent(spark, awkward_dir, output_dir, merge, aside):
    input_mtimes = get_file_mtimes(awkward_dir)
    merge(spark, awkward_dir, output_dir)
    merged = read_store_contents(spark, output_dir)
    assert merged != read_store_contents(spark, awkward_dir)
    assert (
        latest_release(spark, output_dir)
        .read(aside)
        .select("reason")
        .distinct()
        .count()
        >= 3
    )

    with fail_before_publishing():
        merge(spark, awkward_dir, output_dir, tables_dir=output_dir)
    rerun_df = merge(spark, awkward_dir, output_dir, tables_dir=output_dir)
    assert rerun_df.filter("action IN ('inserted', 'updated')").isEmpty()
    assert read_store_contents(spark, output_dir) == merged
    assert get_file_mtimes(awkward_dir) == input_mtimes


def test_key_audit_finds_duplicates_and_nulls(spark, tmp_path):
    tables = as_stored_tables(
        [wide_row("s1"), wide_row("s1"), wide_row("s2", sample_type=None)]
    )
    expected = [
        ("projects", 1, 0, 0),
        ("subjects", 1, 0, 0),
        ("samples", 3, 1, 1),
        ("counts", 15, 5, 0),
    ]
    assert_rows(store_key_audit(spark, write_tables(tmp_path, **tables)), expected)


def test_stored_tables_can_be_queried_with_sql(spark, tmp_path):
    session = spark.newSession()
    Store.open(
        session, write_tables(tmp_path, **as_stored_tables(make_small_trial()))
    ).create_views()
    total_df = session.sql(
        "SELECT sum(count) FROM counts JOIN samples USING (sample) WHERE subject = 'u1'"
    )
    assert collect_tuples(total_df) == [(2000,)]
