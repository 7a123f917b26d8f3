"""Test the CSV fault report for data providers against a record-by-record reference validator."""

from collections import Counter

from cytotally.plans.csv_faults import check_csv_files, csv_fault_report
from cytotally.schema import ID_COLUMNS, POPULATIONS, SUBJECT_ATTRIBUTES, TRIAL_COLUMNS
from cytotally.sources.releases import latest_release
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.datasets import as_csv, read_rows, wide_row


def expected_file_faults(content):
    header, *rows = brute_force.parse_csv(content) or [[]]
    if missing := [
        (0, "missing_column", name, None)
        for name in TRIAL_COLUMNS
        if name not in header
    ]:
        yield from missing if header else [(0, "unreadable", None, None)]
        return
    numbered_rows = dict(enumerate(rows, start=1))
    raw_records = {
        n: brute_force.text_record(header, fields)
        for n, fields in numbered_rows.items()
        if len(fields) <= len(header)
    }
    typed_records = {
        n: brute_force.typed_record(record) for n, record in raw_records.items()
    }
    sample_counts = Counter(record["sample"] for record in raw_records.values())
    subject_variants = {
        tuple(row[name] for name in ("subject", *SUBJECT_ATTRIBUTES))
        for row, _ in typed_records.values()
    }
    variant_counts = Counter(variant[0] for variant in subject_variants)
    yield from (
        (n, "surplus_fields", None, None)
        for n in numbered_rows.keys() - raw_records.keys()
    )
    for n, (row, bad_values) in typed_records.items():
        checks = [
            *(
                ("null_value", name, row[name] is None)
                for name in (*ID_COLUMNS, "sample_type")
            ),
            *(("bad_number", name, True) for name, _ in bad_values),
            *(("negative_count", name, (row[name] or 0) < 0) for name in POPULATIONS),
            ("bad_response", "response", row["response"] not in ("yes", "no", None)),
            (
                "repeated_sample",
                "sample",
                row["sample"] and sample_counts[row["sample"]] > 1,
            ),
            (
                "subject_conflict",
                "subject",
                row["subject"] and variant_counts[row["subject"]] > 1,
            ),
        ]
        yield from (
            (n, rule, name, raw_records[n][name])
            for rule, name, violated in checks
            if violated
        )


def test_every_fault_is_reported_once(spark, data_dir):
    files = read_rows(data_dir, "csv_files")
    expected = [
        (file["file_id"], *fault)
        for file in files
        for fault in expected_file_faults(file["content"])
    ]
    assert_rows(csv_fault_report(spark, data_dir), expected)


def test_reports_same_faults_for_files_on_disk(spark, tmp_path, output_dir):
    # Synthetic files with deliberate errors.
    rows = [
        wide_row("s1", age="n.d."),
        wide_row("s2", "u2"),
        wide_row("s3", "u3", b_cell="-12.0"),
    ]
    contents = [as_csv(rows), as_csv(rows[1:2]), as_csv(rows) + '"', "", "project\n"]
    (tmp_path / "sent files").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / "sent files" / f"lab {index}.csv").write_text(content, newline="")

    faults_df = check_csv_files(spark, str(tmp_path / "sent files"), output_dir)
    expected = [
        (n, *fault)
        for n, content in enumerate(contents, start=1)
        for fault in expected_file_faults(content)
    ]
    assert_rows(
        faults_df.filter("endswith(file_name, concat(file_id - 1, '.csv'))").drop(
            "file_name"
        ),
        expected,
    )
    release = latest_release(spark, output_dir)
    assert_rows(
        release.read("file_shapes").drop("file_name"),
        [(1, 3, 15), (2, 1, 15), (5, 0, 1)],
    )
    raw_records = [
        (n + 1, [str(rows[n][name]) for name in TRIAL_COLUMNS]) for n in (0, 2)
    ]
    assert_rows(
        release.read("faulty_records").select("record_no", "fields"), raw_records
    )
