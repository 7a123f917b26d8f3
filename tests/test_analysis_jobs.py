"""Tests for the outputs published by the analysis, export and dashboard jobs."""

import csv
import logging
from itertools import product
from pathlib import Path

import pytest

from cytotally.plans import exports_sql
from cytotally.plans.dashboard import dashboard_datasets
from cytotally.plans.exports import summary_export, wide_export
from cytotally.plans.frequencies import cohort_frequencies, summary_preview
from cytotally.sources.releases import latest_release
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.datasets import (
    as_sheet,
    as_stored_tables,
    make_small_trial,
    wide_row,
    write_tables,
)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    rows = make_small_trial()
    return write_tables(
        tmp_path_factory.mktemp("small"),
        **as_stored_tables(rows),
        sample_sheet=as_sheet(rows)
    )


def read_exported_rows(release, export_name):
    """Read an export's CSV part files without Spark, as a downstream consumer would."""
    part_files = sorted(Path(release.export_path(export_name)).glob("*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_rerun_replaces_export(spark, small_dir, tmp_path, output_dir):
    summary_export(spark, small_dir, output_dir)
    summary_export(
        spark,
        write_tables(tmp_path, **as_stored_tables([wide_row("only")])),
        output_dir,
    )
    assert [
        row["sample"]
        for row in read_exported_rows(latest_release(spark, output_dir), "summary")
    ] == ["only"] * 5


def test_exports_preserve_special_characters(spark, tmp_path):
    # Build synthetic IDs from characters that CSV writers and readers treat specially.
    special_chars = '",\\ \t\r\n#\0\ufeff\x85\u2028\x1aN'
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    data_dir = write_tables(
        tmp_path,
        **as_stored_tables([wide_row(name, name, project=name) for name in names])
    )
    assert_matches_sql(
        summary_export(spark, data_dir), exports_sql.SUMMARY_EXPORT, data_dir
    )
    assert_matches_sql(wide_export(spark, data_dir), exports_sql.WIDE_EXPORT, data_dir)


def test_logs_cohort_size(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "cytotally"):
        assert cohort_frequencies(spark, small_dir).count() == 20
    assert "3 subjects and 4 samples" in caplog.text


def test_publishes_cohort_size_with_logging_disabled(spark, small_dir, output_dir):
    cohort_frequencies(spark, small_dir, output_dir)
    assert collect_tuples(latest_release(spark, output_dir).read("cohort_size")) == [
        (3, 4)
    ]


def test_preview_truncated_mid_sample_preserves_sample_total(spark, small_dir):
    assert collect_tuples(summary_preview(spark, small_dir, rows=6))[-1] == (
        "s2",
        1000,
        "b_cell",
        120,
        12.0,
    )
