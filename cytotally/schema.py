"""Column names, allowed values and table schemas of the trial data."""

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five cell populations that every delivery reports, in source column order.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# The assessed responses to treatment. Unassessed and healthy subjects have a null response.
RESPONSES = ("yes", "no")

# Days since the first dose; day 0 is the baseline.
DAY = "time_from_treatment_start"

# The 15 columns of a wide-format input row, in source column order.
TRIAL_COLUMNS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    DAY,
    *POPULATIONS,
)
INTEGER_COLUMNS = ("age", DAY, *POPULATIONS)
ID_COLUMNS = ("project", "subject", "sample")
SUBJECT_ATTRIBUTES = ("project", "condition", "age", "sex", "treatment", "response")
SAMPLE_ATTRIBUTES = ("subject", "sample_type", DAY)

# Ordering columns for row versions: the row with the greatest values is the latest.
SHEET_VERSION_COLUMNS = ("exported_at", "row_id")
READING_VERSION_COLUMNS = ("measured_at", "reading_id")

_NON_TEXT_TYPES: dict[str, DataType] = {
    **dict.fromkeys((*INTEGER_COLUMNS, "count", "total_count"), LongType()),
    **dict.fromkeys(("row_id", "delivery_id", "file_id", "reading_id"), LongType()),
    **dict.fromkeys(("exported_at", "measured_at", "received_at"), TimestampType()),
    "percentage": DoubleType(),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema from column names. A column has the same type in every table."""
    return StructType(
        [StructField(name, _NON_TEXT_TYPES.get(name, StringType())) for name in columns]
    )


SUMMARY_SCHEMA = build_schema(
    "sample", "total_count", "population", "count", "percentage"
)

TABLE_SCHEMAS = {
    # Raw input from the labs.
    "sample_sheet": build_schema(
        "row_id", "delivery_id", "exported_at", *TRIAL_COLUMNS
    ),
    "csv_files": build_schema("file_id", "file_name", "content"),
    "count_feed": build_schema(
        "reading_id", "sample", "population", "count", "measured_at", "received_at"
    ),
    # Stored tables.
    "projects": build_schema("project"),
    "populations": build_schema("population"),
    "subjects": build_schema("subject", *SUBJECT_ATTRIBUTES),
    "samples": build_schema("sample", *SAMPLE_ATTRIBUTES),
    "counts": build_schema("sample", "population", "count"),
}

# Primary keys and other non-nullable columns of the four trial tables.
PRIMARY_KEYS = {
    "projects": ("project",),
    "subjects": ("subject",),
    "samples": ("sample",),
    "counts": ("sample", "population"),
}
NOT_NULL_COLUMNS = {
    "projects": (),
    "subjects": ("project",),
    "samples": ("subject", "sample_type"),
    "counts": (),
}


class InvalidInput(ValueError):
    """Raised when the input is invalid and the job can't recover."""


def require_columns(columns: Collection[str], required: Iterable[str]) -> None:
    """Raise ``InvalidInput`` if any required columns are missing, listing all of them."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise InvalidInput(f"The input lacks these columns: {', '.join(missing)}")
