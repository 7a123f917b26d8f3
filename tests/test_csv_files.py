"""Test CSV ingestion against a character-by-character reference parser."""

import random
from collections import Counter
from cytotally.plans.intake import csv_bad_values, csv_header_check, parse_csv_files
from cytotally.schema import ID_COLUMNS, TRIAL_COLUMNS
from cytotally.streaming.files import stream_file_intake
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.datasets import as_csv, as_files, read_rows, wide_row, write_tables


def parse_files(data_dir):
    """Yield each file with its header, record count and the records that have no extra fields."""
    for file in sorted(
        read_rows(data_dir, "csv_files"), key=lambda file: file["file_id"]
    ):
        header, *records = brute_force.parse_csv(file["content"]) or [[]]
        parsed_records = [
            brute_force.text_record(header, fields)
            for fields in records
            if len(fields) <= len(header)
        ]
        yield file, header, len(records), parsed_records


def expected_headers(data_dir):
    for file, header, num_rows, _ in parse_files(data_dir):
        missing = [name for name in TRIAL_COLUMNS if name not in header]
        extra = [name for name in header if name not in TRIAL_COLUMNS]
        yield file["file_id"], file["file_name"], len(
            header
        ), num_rows, missing, extra, not missing


def expected_rows(data_dir):
    for file, header, _, records in parse_files(data_dir):
        if set(TRIAL_COLUMNS) <= set(header):
            for typed_row, bad_values in map(brute_force.typed_record, records):
                yield file["file_id"], *typed_row.values(), len(bad_values)


def expected_ledger(data_dir):
    for file, header, num_rows, records in parse_files(data_dir):
        landed = [
            record["sample"]
            for record in records
            if None not in (record[name] for name in ID_COLUMNS)
        ]
        if set(TRIAL_COLUMNS) <= set(header):
            yield file["file_id"], file["file_name"], "landed", len(
                landed
            ), num_rows - len(landed), len(set(landed))
        else:
            yield file["file_id"], file["file_name"], (
                "missing_columns" if header else "unreadable"
            ), 0, 0, 0


def test_header_check(spark, data_dir):
    assert_rows(csv_header_check(spark, data_dir), expected_headers(data_dir))


def test_parsed_rows(spark, data_dir):
    assert_rows(parse_csv_files(spark, data_dir), expected_rows(data_dir))


def test_ingestion_ledger(spark, data_dir):
    assert_rows(stream_file_intake(spark, data_dir), expected_ledger(data_dir))


def test_bad_values(spark, data_dir):
    bad_value_counts = Counter(
        (file["file_id"], *bad_value)
        for file, _, _, records in parse_files(data_dir)
        for record in records
        for bad_value in brute_force.typed_record(record)[1]
    )
    assert_rows(
        csv_bad_values(spark, data_dir),
        [(*key, n) for key, n in bad_value_counts.items()],
    )


def test_fuzzed_input_matches_reference_parser(spark, tmp_path):
    # Build random text from characters that affect CSV parsing.
    rng = random.Random(3)
    tokens = (
        '"',
        '""',
        '","',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "1",
        "NA",
        " ",
        '"b\n,"',
        "﻿",
        "\\",
        "\x85",
    )
    random_texts = [
        "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(1500)
    ]
    data_dir = write_tables(
        tmp_path,
        csv_files=as_files(random_texts + [as_csv([]) + text for text in random_texts]),
    )
    assert_rows(csv_header_check(spark, data_dir), expected_headers(data_dir))
    assert_rows(parse_csv_files(spark, data_dir), expected_rows(data_dir))


def test_long_files_and_fields_are_not_truncated(spark, tmp_path):
    long_text = 'a "quoted", broken\nline ' * 20_000
    rows = [wide_row(f's, "{number}"') for number in range(30_000)] + [
        wide_row("last", condition=long_text)
    ]
    parsed_df = parse_csv_files(
        spark, write_tables(tmp_path, csv_files=as_files([as_csv(rows)]))
    )
    assert_rows(
        parsed_df.select("sample", "condition"),
        [(row["sample"], row["condition"]) for row in rows],
    )
