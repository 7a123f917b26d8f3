"""CSV input and output for lab sample sheets and exports."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from cytotally.functions.csv_text import (
    is_well_quoted,
    split_fields,
    strip_carriage_return,
)
from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.operators.csv_records import extract_trial_fields
from cytotally.schema import TRIAL_COLUMNS, InvalidInput, build_schema, require_columns
from cytotally.sources.csv_lines import read_lines, rejoin_quoted_lines
from cytotally.sources.local import create_local_df

# RFC 4180 with a header. Leading and trailing whitespace is preserved.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a DataFrame to a new folder of CSV files, each with a header. Files are uncompressed by default."""
    df.write.options(**_CSV_WRITE_OPTIONS, lineSep="\n").csv(
        path, compression=compression
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_export``. Empty strings become null; all other values round-trip unchanged."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_WRITE_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as the ``csv_files`` table: one row per file, numbered from 1 in path order.

    Intended for deliveries that are validated per file. Use ``read_text_sheet`` for sheets too large for one task.
    """
    files_df = spark.read.text(path, wholetext=True)
    # Empty files produce no rows, so take the paths from the file listing that Spark builds to plan the scan.
    file_paths = sorted(unquote(urlsplit(uri).path) for uri in files_df.inputFiles())
    listing_df = create_local_df(
        spark,
        list(enumerate(file_paths, start=1)),
        build_schema("file_id", "file_name"),
    )
    file_name_expr = (
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    return listing_df.join(
        files_df.select(*alias_exprs(file_name=file_name_expr, content="value")),
        "file_name",
        "left",
    )


def read_text_sheet(
    spark: SparkSession, path: str, multiline: bool = True
) -> tuple[list[str], DataFrame]:
    """Read a CSV file, or a folder of files with the same header. Large files are split across tasks.

    Returns the header names and a DataFrame with each data ``record``, its trial columns as strings (null if missing),
    and the ``broken_quoting`` and ``surplus_fields`` flags. Columns are matched by exact name, using the first
    occurrence of a duplicate. If ``multiline`` is false, a quote left open at the end of a line is broken quoting.
    """
    records_df = read_lines(spark, path)
    header_row = _read_header_record(records_df)
    if header_row and header_row["any_odd"] and multiline:
        records_df = rejoin_quoted_lines(records_df)
        header_row = (
            _read_header_record(records_df) if header_row["odd"] else header_row
        )
    header = header_row["names"] if header_row and header_row["readable"] else []
    require_columns(header, TRIAL_COLUMNS)

    records_df = _strip_line_endings(records_df)
    metadata_cols = alias_exprs(
        width=str(len(header)),
        positions=f"array({join_exprs(str(header.index(name)) for name in TRIAL_COLUMNS)})",
        broken_quoting=f"NOT {is_well_quoted('record')}",
    )
    data_df = records_df.filter(records_df["record"] != header_row["record"]).select(
        "record", *metadata_cols
    )
    return header, extract_trial_fields(data_df, ["broken_quoting"])


def _strip_line_endings(records_df: DataFrame) -> DataFrame:
    trimmed_df = records_df.selectExpr(
        "* EXCEPT (record)", f"{strip_carriage_return('record')} AS record"
    )
    return trimmed_df.filter("record != ''")


def _read_header_record(records_df: DataFrame) -> Row | None:
    """Return the header record shared by all files, or None if there are no records.

    The row includes the field ``names`` and ``any_odd``, which is true if any input line has an odd quote count.
    """
    per_file = _strip_line_endings(records_df).groupBy("file")
    per_file = per_file.agg(
        *alias_exprs(
            first="min(struct(split, line, odd, record))", any_odd="bool_or(odd)"
        )
    )
    # A file with CR-only line endings would otherwise be parsed as a header with no rows.
    is_readable = rf"""{is_well_quoted("record")} AND NOT contains(regexp_replace(record, '"[^"]*"', ''), '\r')"""
    headers_df = per_file.groupBy("first.record", "first.odd").agg(
        *alias_exprs(any_odd="bool_or(any_odd)")
    )
    header_rows = headers_df.select(
        "*", *alias_exprs(names=split_fields("record"), readable=is_readable)
    ).take(2)
    if len(header_rows) > 1:
        raise InvalidInput("The files of a sheet must all have the same header.")
    return header_rows[0] if header_rows else None
