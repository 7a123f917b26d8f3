"""Test stored table repair and the version history of ingested rows."""

from datetime import timedelta
from itertools import pairwise

from cytotally.plans.history import restore_trial_tables, trial_history
from cytotally.plans.repair import repair_trial_tables
from cytotally.schema import POPULATIONS, SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES
from cytotally.sources.releases import latest_release
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.datasets import (
    START_TIME,
    as_sheet,
    read_rows,
    wide_row,
    write_tables,
)


def test_repair_cascades_deletes_and_is_idempotent(spark, tmp_path, output_dir):
    subjects = {
        "u1": ({}, "kept"),
        "u2": ({"project": "p9"}, "orphan"),
        "u3": ({"response": "Yes"}, "bad_response"),
    }
    samples = [
        ("s1", "u1", "kept"),
        *((f"s{n}", f"u{n}", "parent_removed") for n in (2, 3)),
        ("s4", "", "orphan"),
    ]
    counts = [
        *(
            ("s1", "b_cell", None, "kept"),
            ("s1", "nk_cell", -1, "negative_count"),
            ("s1", "x", -1, "bad_population"),
        ),
        *(
            ("s3", "x", 1, "parent_removed"),
            ("s4", "b_cell", 1, "parent_removed"),
            ("s9", "x", 1, "orphan"),
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        projects=[{"project": "p1"}, {"project": "unused"}],
        populations=[{"population": name} for name in POPULATIONS],
        subjects=[
            wide_row(None, name, **overrides)
            for name, (overrides, _) in subjects.items()
        ],
        samples=[wide_row(sample, subject) for sample, subject, _ in samples],
        counts=[dict(zip(("sample", "population", "count"), row)) for row in counts],
    )
    expected = [
        *(("projects", name, None, "kept") for name in ("p1", "unused")),
        *(("subjects", name, None, outcome) for name, (_, outcome) in subjects.items()),
        *(("samples", sample, None, outcome) for sample, _, outcome in samples),
        *(
            ("counts", sample, population, outcome)
            for sample, population, _, outcome in counts
        ),
    ]
    assert_rows(repair_trial_tables(spark, data_dir, output_dir), expected)
    assert_rows(
        latest_release(spark, output_dir).read("quarantined_counts"), counts[1:]
    )
    assert_rows(
        repair_trial_tables(spark, output_dir, output_dir),
        [row for row in expected if row[3] == "kept"],
    )


def expected_versions(sheet, key, fields):
    for (key_value,), rows in brute_force.group_rows(
        filter(brute_force.meets_row_rules, sheet), key
    ).items():
        by_time = {
            row["exported_at"]: row
            for row in sorted(rows, key=lambda row: (row["exported_at"], row["row_id"]))
        }
        changes = [
            (new, sorted(f for f in fields if old[f] != new[f]))
            for old, new in pairwise(by_time.values())
        ]
        versions = [
            (by_time[min(by_time)], []),
            *((row, changed) for row, changed in changes if changed),
        ]
        end_times = [*(row["exported_at"] for row, _ in versions[1:]), None]
        for version, ((row, changed), end_time) in enumerate(
            zip(versions, end_times), start=1
        ):
            yield f"{key}s", key_value, version, row["row_id"], row[
                "exported_at"
            ], end_time, changed


def test_versions_are_ordered_by_export_time(spark, awkward_dir, tmp_path):
    ages = (
        60,
        60,
        61,
        61,
        61,
        61,
        61,
        61,
        61,
        61,
        60,
        None,
        None,
        None,
        60,
        60,
        60,
        60,
        60,
        62,
    )
    donor_rows = [
        wide_row(
            "tube",
            "donor",
            age=age,
            row_id=9000 - n,
            delivery_id=0,
            exported_at=START_TIME + timedelta(hours=8 * n),
        )
        for n, age in enumerate(ages)
    ]
    sheet = read_rows(awkward_dir, "sample_sheet") + donor_rows
    expected = [
        *expected_versions(sheet, "subject", SUBJECT_ATTRIBUTES),
        *expected_versions(sheet, "sample", (*SAMPLE_ATTRIBUTES, *POPULATIONS)),
    ]
    assert_rows(
        trial_history(spark, write_tables(tmp_path, sample_sheet=sheet)), expected
    )


def test_restores_tables_to_point_in_time(spark, tmp_path, output_dir):
    rows = [
        wide_row("s1"),
        wide_row("s2", b_cell=-1),
        wide_row("s1", project="p2", b_cell=0),
        wide_row("s3", "u3"),
    ]
    trial_history(
        spark, write_tables(tmp_path, sample_sheet=as_sheet(rows)), output_dir
    )
    assert_rows(
        latest_release(spark, output_dir).read("rejected_rows").select("reason"),
        [("negative_count",)],
    )
    assert_rows(
        restore_trial_tables(spark, output_dir, "2025-03-01 01:59:59Z"),
        [("p1", 1, 1, 5, 1000)],
    )
    assert_rows(
        restore_trial_tables(spark, output_dir, "2025-03-01 02:00:00Z"),
        [("p2", 1, 1, 5, 900)],
    )
