"""Test reading a large CSV sheet from disk, using synthetic sheets, some deliberately malformed."""

import random

import pytest
from cytotally.schema import TRIAL_COLUMNS, InvalidInput
from cytotally.sources.csv_lines import read_lines
from cytotally.sources.csv_sheets import read_text_sheet
from tests.support.compare import assert_rows
from tests.support.datasets import as_csv, wide_row


def write_text_file(folder, text, name="sheet.csv"):
    (folder / name).write_text(text, newline="")
    return str(folder / name)


def test_multiline_fields_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    tokens = ("\n", "\r\n", '"', ",", '","', "a", "\r")
    values = [
        "." + "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(700)
    ]
    values[300] = 'a field that spans\n\nseveral "splits"\n' * 400
    rows = [
        wide_row(f"s{n}", condition=value, sex=values[-n])
        for n, value in enumerate(values)
    ]
    path = write_text_file(tmp_path, as_csv(rows, ("two\nlines", *TRIAL_COLUMNS)))

    header, records_df = read_text_sheet(session, path)
    assert header == ["two\nlines", *TRIAL_COLUMNS]
    assert read_lines(session, path).select("split").distinct().count() > 10
    expected = [(row["sample"], row["condition"], row["sex"], False) for row in rows]
    assert_rows(
        records_df.select("sample", "condition", "sex", "broken_quoting"), expected
    )


def test_rejects_unreadable_or_mismatched_headers(spark, tmp_path):
    for name, text in {
        "empty.csv": "",
        "bare.csv": as_csv([{}], (*TRIAL_COLUMNS, "x"), lineterminator="\r"),
    }.items():
        with pytest.raises(InvalidInput, match="lacks these columns"):
            read_text_sheet(spark, write_text_file(tmp_path, text, name))
    write_text_file(tmp_path, as_csv([]))
    with pytest.raises(InvalidInput, match="same header"):
        read_text_sheet(spark, str(tmp_path))
