"""Test data builders. All subjects, samples and files are synthetic, and malformed files are intentional."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cytotally.schema import DAY, POPULATIONS, TABLE_SCHEMAS, TRIAL_COLUMNS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

EDGE_CASE_TEXTS = (
    *("", " padded ", 'a, "b"', '"', "back\\slash\\", "#hash", "NA"),
    *("two\nlines", "cr\r\nlf", "lone\rcr", "µ-黒", "\U0001f9ea", "Ａ"),
)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def wide_row(
    sample, subject="u1", counts=(100, 250, 300, 150, 200), **overrides
) -> dict:
    """Build a wide row that defaults to a valid baseline sample from a responder in the study cohort."""
    subject_fields = {
        "project": "p1",
        "subject": subject,
        "condition": "melanoma",
        "age": 60,
        "sex": "M",
    }
    trial_fields = {
        "treatment": "miraclib",
        "response": "yes",
        "sample": sample,
        "sample_type": "PBMC",
        DAY: 0,
    }
    return {
        **subject_fields,
        **trial_fields,
        **dict(zip(POPULATIONS, counts)),
        **overrides,
    }


def as_sheet(rows: list[dict]) -> list[dict]:
    """Add sample sheet metadata to wide rows. ``exported_at`` increases with each row unless the row sets it."""
    return [
        {
            "row_id": row_id,
            "delivery_id": 1,
            "exported_at": START_TIME + timedelta(hours=row_id),
            **row,
        }
        for row_id, row in enumerate(rows)
    ]


def as_stored_tables(rows: list[dict]) -> dict[str, list[dict]]:
    """Normalise consistent wide rows into the four stored tables."""
    return {
        "projects": [
            {"project": name} for name in sorted({row["project"] for row in rows})
        ],
        "subjects": list({row["subject"]: row for row in rows}.values()),
        "samples": list(rows),
        "counts": [
            {"sample": row["sample"], "population": name, "count": row[name]}
            for name in POPULATIONS
            for row in rows
        ],
    }


def as_csv(rows: list[dict], columns=TRIAL_COLUMNS, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [columns, *([row.get(name, "x") for name in columns] for row in rows)]
    )
    return buffer.getvalue()


def as_files(contents: list[str | None]) -> list[dict]:
    return [
        {"file_id": n, "file_name": f"lab_{n % 7}.csv", "content": text}
        for n, text in enumerate(contents)
    ]


def make_reading(reading_id, sample, population, count, offset_hours=0.0) -> dict:
    timestamp = START_TIME + timedelta(hours=offset_hours)
    values = (reading_id, sample, population, count, timestamp, timestamp)
    return dict(zip(TABLE_SCHEMAS["count_feed"].names, values))


def make_small_trial() -> list[dict]:
    """Return seven valid rows whose results are easy to verify by hand."""
    null_attributes = {"age": None, "sex": None, "response": None}
    return [
        wide_row("s1"),
        wide_row("s2", counts=(120, 230, 320, 130, 200), **{DAY: 7}),
        wide_row(
            "s3", "u2", (201, 5000, 6000, 3000, 5799), age=55, sex="F", response="no"
        ),
        wide_row(
            "s4", "u3", (100, 300, None, 200, 200), project="p2", **null_attributes
        ),
        wide_row(
            "s5",
            "u4",
            (301, 200, 200, 150, 149),
            project="p2",
            treatment="other",
            sample_type="WB",
        ),
        wide_row(
            "s6", "u5", (500, 100, 100, 100, 200), project="p2", condition="carcinoma"
        ),
        wide_row(
            "s7",
            "u6",
            (0, 0, 0, 0, 0),
            project="p3",
            condition="healthy",
            treatment="none",
            response=None,
        ),
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all tables with nulls, duplicates, orphans, ties, rounding midpoints, huge and negative counts, and edge-case text."""
    rng = random.Random(seed)
    stored_rows = _make_trial_rows(rng, "S", 70)
    for row, text in zip(stored_rows[::7], EDGE_CASE_TEXTS):
        row["sample"] = text
    return {
        **_make_corrupt_store(rng, stored_rows),
        "populations": [
            {"population": name}
            for name in (*POPULATIONS, "dendritic_cell", "neutrophil")
        ],
        "sample_sheet": _make_corrupt_sheet(
            rng, _make_trial_rows(rng, "N", 50) + rng.sample(stored_rows, 40)
        ),
        "count_feed": _make_count_feed(
            rng, [row["sample"] for row in stored_rows[:45]]
        ),
        "csv_files": as_files(_make_csv_contents(rng, _make_trial_rows(rng, "F", 40))),
    }


def _random_counts(rng: random.Random) -> tuple:
    typical_counts = tuple(rng.randrange(500, 9000) for _ in POPULATIONS)
    edge_cases = (
        (201, 5000, 6000, 3000, 5799),
        (-201, 5000, 6000, 3402, 5799),
        (10, 20, 30, 20, 20),
        (0, 0, 0, 0, 0),
        (None,) * 5,
        (*typical_counts[:4], None),
        (1000, -999, 0, 0, 0),
        (-5, -3, 1, 0, 0),
        (2**52, 2**51, 3, 2**33, 5),
    )
    return rng.choice(edge_cases) if rng.random() < 0.25 else typical_counts


def _make_trial_rows(rng: random.Random, prefix: str, num_subjects: int) -> list[dict]:
    """Generate rows with consistent subject attributes, skewed so the first subject has about a third of the samples."""
    rows = []
    for subject_index in range(num_subjects):
        attributes = {
            "project": rng.choice(("p1", "p1", "p1", "p2", "p3", "P4", "p5", "é6", "")),
            "condition": rng.choice(
                ("melanoma",) * 9 + ("healthy",) * 3 + ("Melanoma", None, "")
            ),
            "age": rng.choice((41, 55, 60, 72, 999, None)),
            "sex": rng.choice(
                ("M", "M", "F", "F", "m", None, rng.choice(EDGE_CASE_TEXTS))
            ),
            "treatment": rng.choice(("miraclib",) * 10 + (" miraclib", None)),
            "response": rng.choice(("yes", "no") * 5 + (None, "Yes")),
        }
        extra_days = rng.choices(
            (0, 7, 14, -7, 28, None),
            k=rng.randrange(3) if subject_index else num_subjects,
        )
        for day in [day for day in (0, 7, 14) if rng.random() < 0.85] + extra_days:
            visit = {
                "sample_type": rng.choice(("PBMC",) * 9 + ("WB", "PBMC ")),
                DAY: day,
            }
            ids = (f"{prefix}-{len(rows) * 37 % 1009}", f"{prefix}U-{subject_index}")
            rows.append(
                wide_row(
                    *ids,
                    _random_counts(rng),
                    **(attributes if subject_index else {}),
                    **visit,
                )
            )
    return rows


def _make_corrupt_store(rng: random.Random, rows: list[dict]) -> dict[str, list[dict]]:
    tables = as_stored_tables(rows)
    samples_without_counts = {row["sample"] for row in rng.sample(rows, 6)}
    counts = [
        row
        for row in tables["counts"]
        if row["sample"] not in samples_without_counts and rng.random() > 0.02
    ]
    for population, num_samples in (("dendritic_cell", 25), ("debris", 2), ("", 3)):
        for row in rng.sample(rows, num_samples):
            counts.append(
                {
                    "sample": row["sample"],
                    "population": population,
                    "count": rng.randrange(4000),
                }
            )
    return {
        "projects": tables["projects"][1:] + [{"project": "unused"}],
        "subjects": tables["subjects"][:-2] + [wide_row(None, "no samples")],
        "samples": tables["samples"],
        "counts": counts
        + [
            {"sample": "unknown", "population": name, "count": -4}
            for name in ("b_cell", "stray")
        ],
    }


def _make_corrupt_sheet(rng: random.Random, rows: list[dict]) -> list[dict]:
    corruptions = (
        *(
            {name: None}
            for name in ("project", "subject", "sample", "sample_type", "sex")
        ),
        *(
            {"age": 61},
            {"response": "partial"},
            {"nk_cell": 17},
            {"condition": ""},
            {"sample": "unknown"},
        ),
    )
    corrupted_rows = [
        {**row, **rng.choice(corruptions)} if rng.random() < 0.08 else row
        for row in rows
    ]
    overrides = (*corruptions, {}, {}, {"response": "no"})
    corrections = [{**row, **rng.choice(overrides)} for row in rng.choices(rows, k=40)]
    sheet = as_sheet(corrupted_rows + corrections)
    for row in sheet:
        row.update(
            delivery_id=row["row_id"] // 4,
            exported_at=START_TIME + timedelta(days=rng.randrange(4)),
        )
    rng.shuffle(sheet)
    return sheet


def _make_count_feed(rng: random.Random, samples: list[str]) -> list[dict]:
    feed = []
    for reading_id in range(700):
        sample = (
            samples[1]
            if rng.random() < 0.3
            else rng.choice((*samples, None, "unknown"))
        )
        population = rng.choice(
            (*POPULATIONS * 5, "neutrophil", "debris", "B_cell", None)
        )
        count = rng.choice((*rng.sample(range(9000), 8), None, -1, 0, 2**40))
        offset_hours = 24 * (samples.index(sample) % 9) if sample in samples else 0
        row = make_reading(
            reading_id,
            sample,
            population,
            count,
            offset_hours + rng.choice((0, 0, 1, 5, 23.99, 24, 24.01, 70)),
        )
        delay = rng.choice((0, 3600, 3601, -500, 90000, None))
        row["measured_at"] = (
            None if delay is None else row["received_at"] - timedelta(seconds=delay)
        )
        feed.append(row)
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)
    return feed


def _make_csv_contents(rng: random.Random, rows: list[dict]) -> list[str | None]:
    valid_csv = as_csv([wide_row("c1"), wide_row("c2")], lineterminator="\n")
    header = valid_csv.splitlines()[0]
    numeric_cases = (
        "41.0",
        "-0",
        "007.000",
        "12.",
        "12.5",
        "1,204",
        " 7",
        "+7",
        "1e3",
        "７",
        "7\n",
        2**63,
        2**63 - 1,
    )
    empty_cases = (None, "", "\ufeff", "\n\r\n", header)
    line_cases = (
        valid_csv.rstrip(),
        f"\ufeff\n{valid_csv}\n\n",
        f"{valid_csv} \n",
        f'{valid_csv}""\n',
        f"{valid_csv}p1,u9,,,,,,short,WB\n",
    )
    quoting_cases = (
        f'{valid_csv}"open',
        *(valid_csv.replace("c2", text) for text in ('c"2', '"c"2', '"NA"')),
    )
    contents = [
        *empty_cases,
        *line_cases,
        *quoting_cases,
        f"{valid_csv.rstrip()},surplus\n",
        valid_csv.replace("age", "Age").replace("250", "?"),
        as_csv(
            [wide_row("c3", age="n.d.")], (*TRIAL_COLUMNS, "note", "age", "note", "")
        ).replace("x,n.d.", "x,5"),
        as_csv([wide_row("c4"), wide_row("c4")]),
        as_csv([wide_row("c5"), wide_row("c6", sex=None)]),
        as_csv(
            [
                wide_row("c7", age="60.0"),
                wide_row("c8"),
                wide_row("c1", "moved", project="p9"),
            ]
        ),
        *(
            as_csv([wide_row(f"n{index}", b_cell=value)] * (1 + index % 2))
            for index, value in enumerate(numeric_cases)
        ),
        *(
            as_csv([wide_row(f"t{text}", f"t{text}", condition=text)])
            for text in EDGE_CASE_TEXTS
        ),
    ]
    for _ in range(40):
        columns = rng.sample((*TRIAL_COLUMNS, "notes"), len(TRIAL_COLUMNS) + 1)
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        contents.append(as_csv(rng.sample(rows, 4), columns, quoting=quoting))
    return contents
