"""Parse records from a DataFrame that holds one whole CSV file per row.

Column order varies between labs, so each file is parsed using its own header. Spark's CSV source applies a single
header to all files, so this module parses the text with SQL expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.functions.csv_text import (
    null_if_missing,
    split_fields,
    split_records,
    parse_long,
    strip_byte_order_mark,
)
from cytotally.functions.expressions import case_when, join_exprs, alias_exprs
from cytotally.schema import INTEGER_COLUMNS, TRIAL_COLUMNS

_REQUIRED_COLUMNS = f"array({join_exprs(map(repr, TRIAL_COLUMNS))})"

# File-level validation rules, in reporting priority order.
FILE_ERROR_RULES = {
    "unreadable": "size(header) = 0",
    "missing_columns": "size(missing_columns) > 0",
}

# Record-level validation rules, applied after type casting.
RECORD_ERROR_RULES = {
    "surplus_fields": "surplus_fields",
    "bad_number": "bad_values > 0",
}


def with_header(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``header`` fields and data ``records``; check the header against the trial columns.

    Adds ``missing_columns``, ``extra_columns`` and ``file_fault``, which is null for a valid file.
    A file with null content or malformed quoting has an empty header and no records.
    """
    lines_df = files.select(
        "*", *alias_exprs(lines=split_records(strip_byte_order_mark("content")))
    ).drop("content")
    parse_exprs = alias_exprs(
        header=f"coalesce({split_fields('get(lines, 0)')}, array())",
        records="coalesce(slice(lines, 2, array_size(lines)), array())",
    )
    validation_exprs = alias_exprs(
        missing_columns=f"array_except({_REQUIRED_COLUMNS}, header)",
        extra_columns=f"filter(header, name -> NOT array_contains({_REQUIRED_COLUMNS}, name))",
        file_fault=case_when(FILE_ERROR_RULES),
    )
    return (
        lines_df.select("*", *parse_exprs).drop("lines").select("*", *validation_exprs)
    )


def explode_records(
    files: DataFrame,
    keep_cols: Sequence[str] = ("file_id",),
    *,
    incomplete_files: bool = False,
) -> DataFrame:
    """Return one row per data record, with the trial columns as strings and missing values as null.

    Also includes the raw ``record``, its 1-based ``record_no``, a ``surplus_fields`` flag and ``file_fault``.
    A file that yields no records produces one row with a null ``record_no``. Files with missing columns yield
    records only if ``incomplete_files`` is set. Each file is parsed within its partition, without a shuffle.
    """
    records_expr = (
        "records" if incomplete_files else "if(file_fault IS NULL, records, NULL)"
    )
    positions_expr = (
        f"transform({_REQUIRED_COLUMNS}, name -> int(array_position(header, name)) - 1)"
    )
    records = (
        with_header(files)
        .select(
            *keep_cols,
            "file_fault",
            *alias_exprs(
                width="size(header)", positions=positions_expr, wanted=records_expr
            ),
        )
        .selectExpr(
            "* EXCEPT (wanted)", "posexplode_outer(wanted) AS (position, record)"
        )
    )
    return extract_trial_fields(
        records.selectExpr("*", "position + 1 AS record_no"),
        [*keep_cols, "file_fault", "record_no"],
    )


def extract_trial_fields(records: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Extract the trial columns from each ``record``, using their header ``positions`` and the header ``width``."""
    # Spark can't push a filter through a generator, so the fields are split once rather than once per filter.
    records = records.selectExpr(
        "*", f"explode_outer(array({split_fields('record')})) AS fields"
    )
    # Looping over the columns keeps the generated code small enough for the JVM to compile.
    values_expr = f"transform(transform(positions, at -> get(fields, at)), field -> {null_if_missing('field')})"
    column_exprs = {
        name: f"get(ordered, {index})" for index, name in enumerate(TRIAL_COLUMNS)
    }
    output_cols = alias_exprs(
        surplus_fields="array_size(fields) > width", **column_exprs
    )
    return records.selectExpr("*", f"{values_expr} AS ordered").select(
        *keep_cols, "record", *output_cols
    )


def cast_integer_columns(records: DataFrame) -> DataFrame:
    """Cast the integer columns from string to long. Invalid values become null and are counted in ``bad_values``."""
    cast_exprs = {name: expr(parse_long(name)) for name in INTEGER_COLUMNS}
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in INTEGER_COLUMNS)
    typed_df = records.selectExpr("*", f"{non_null_count} AS _filled").withColumns(
        cast_exprs
    )
    return typed_df.selectExpr(
        "* EXCEPT (_filled)", f"_filled - ({non_null_count}) AS bad_values"
    )
