"""Parse and validate the CSV files delivered by labs."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.csv_text import is_invalid_long
from cytotally.functions.expressions import alias_exprs
from cytotally.operators.csv_records import (
    explode_records,
    cast_integer_columns,
    with_header,
)
from cytotally.schema import INTEGER_COLUMNS, TRIAL_COLUMNS
from cytotally.sources.tables import read_table


def parse_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files into typed, wide-format rows using each file's own header.

    Unreadable files, files missing required columns and records with surplus fields are skipped. Invalid
    integer values are set to null and counted in ``bad_values``.
    """
    records = explode_records(read_table(spark, data_dir, "csv_files")).filter(
        "NOT surplus_fields"
    )
    return cast_integer_columns(records).select("file_id", *TRIAL_COLUMNS, "bad_values")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's row and column counts, missing required columns and extra columns."""
    return with_header(read_table(spark, data_dir, "csv_files")).selectExpr(
        "file_id",
        "file_name",
        "size(header) AS num_columns",
        "bigint(size(records)) AS num_rows",
        "missing_columns",
        "extra_columns",
        "size(missing_columns) = 0 AS complete",
    )


def csv_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each invalid integer value per file and column, so the sender can correct them."""
    records = explode_records(
        read_table(spark, data_dir, "csv_files"), incomplete_files=True
    )
    return (
        records.filter("NOT surplus_fields")
        .unpivot("file_id", list(INTEGER_COLUMNS), "column_name", "value")
        .filter(is_invalid_long("value"))
        .groupBy("file_id", "column_name", "value")
        .agg(*alias_exprs(occurrences="count(*)"))
    )
