"""Test that sketch-based profiles stay within their documented error bounds."""

import numpy as np
import pytest

from cytotally.plans.profiles import approx_box_statistics, approx_overview
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_tuples
from tests.support.datasets import as_sheet, read_rows, wide_row, write_tables


def test_overview_is_exact_for_small_inputs(spark, data_dir):
    def compute_counts(rows):
        return len(rows), *(
            len({row[name] for row in rows} - {None}) for name in ("subject", "sample")
        )

    sheet = read_rows(data_dir, "sample_sheet")
    projects = [
        ("project", *key, *compute_counts(rows))
        for key, rows in brute_force.group_rows(sheet, "project").items()
    ]
    assert_rows(
        approx_overview(spark, data_dir),
        [*projects, ("all", None, *compute_counts(sheet))],
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    rows = [
        wide_row(f"s{n}", f"u{n % 20_001}", project=f"p{n % 2}") for n in range(80_000)
    ]
    original, duplicated = (
        sorted(
            collect_tuples(
                approx_overview(
                    spark, write_tables(tmp_path / name, sample_sheet=as_sheet(sheet))
                )
            ),
            key=str,
        )
        for name, sheet in (("once", rows), ("twice", rows[::-1] + rows))
    )
    assert [row[3:] for row in original] == [row[3:] for row in duplicated]
    assert [row[3:] for row in original] == [
        pytest.approx((20_001, n), rel=0.03) for n in (80_000, 40_000, 40_000)
    ]


def test_quartiles_are_within_their_rank_error(spark, data_dir):
    sheet = [
        row for row in read_rows(data_dir, "sample_sheet") if row["project"] is not None
    ]
    frequencies = brute_force.sheet_frequencies(
        row for row in sheet if not brute_force.has_negative_count(row)
    )
    groups = brute_force.group_rows(
        (row for row in frequencies if row["value"] is not None),
        "project",
        "population",
    )
    box_stats = approx_box_statistics(spark, data_dir).collect()
    assert sorted(stats[:2] for stats in box_stats) == sorted(groups)
    for stats in box_stats:
        values = np.array(
            [100.0 * row["count"] / row["total"] for row in groups[stats[:2]]]
        )
        assert (stats["n"], stats["min_value"], stats["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (values < stats[name]).sum() <= (q + 0.005) * len(values) + 1
            assert (values > stats[name]).sum() <= (1 - q + 0.005) * len(values) + 1
