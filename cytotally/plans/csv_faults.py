"""Validate CSV files and report record-level faults to the sender, without loading any data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.csv_text import split_fields, parse_long
from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.operators.csv_records import explode_records, with_header
from cytotally.operators.keys import (
    find_conflicting_keys,
    join_summary,
    find_duplicate_keys,
)
from cytotally.operators.load_rules import BAD_RESPONSE
from cytotally.schema import (
    ID_COLUMNS,
    INTEGER_COLUMNS,
    POPULATIONS,
    SUBJECT_ATTRIBUTES,
)
from cytotally.sources.csv_sheets import read_csv_files
from cytotally.sources.releases import publishing
from cytotally.sources.scratch import materialize
from cytotally.sources.tables import read_table

_FILE_COLUMNS = ("file_id", "file_name")
_RECORD_COLUMNS = (*_FILE_COLUMNS, "record_no")
_FAULT_SCHEMA = "file_id long, file_name string, record_no long, rule string, column_name string, value string"


def csv_fault_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivered file against all load rules and return each fault's record, column and raw value.

    The header is record 0, and a header fault stops validation of that file. Publishes ``faults`` with file
    names, ``faulty_records`` with all their fields, and ``file_shapes`` for the readable files.
    """
    return _publish_faults(read_table(spark, data_dir, "csv_files"), output_dir).drop(
        "file_name"
    )


def check_csv_files(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ``csv_fault_report`` checks on a CSV file or directory. Each fault includes its file path."""
    return _publish_faults(read_csv_files(spark, csv_path), output_dir)


def _publish_faults(files: DataFrame, output_dir: str | None) -> DataFrame:
    shape_exprs = alias_exprs(
        num_rows="bigint(size(records))", num_columns="size(header)"
    )
    headers = materialize(
        with_header(files).select(*_FILE_COLUMNS, "missing_columns", *shape_exprs)
    )
    parse_exprs = alias_exprs(
        **{f"parsed_{name}": parse_long(name) for name in INTEGER_COLUMNS}
    )
    records = materialize(
        explode_records(files, _FILE_COLUMNS)
        .filter("record_no IS NOT NULL")
        .select("*", *parse_exprs)
    )
    with publishing(files.sparkSession, output_dir) as release:
        release.write(
            faults=reduce(
                DataFrame.union,
                [*_find_header_faults(headers), *_find_record_faults(records)],
            ),
            file_shapes=headers.filter("num_columns > 0").drop("missing_columns"),
        )
        faults = release.read("faults", _FAULT_SCHEMA)
        faulty_records = records.join(faults, ["file_id", "record_no"], "left_semi")
        release.write(
            faulty_records=faulty_records.select(
                *_RECORD_COLUMNS, "record", *alias_exprs(fields=split_fields("record"))
            )
        )
    return faults


def _select_faults(
    rows: DataFrame,
    rule: str,
    column_name: str = "string(NULL)",
    value: str = "string(NULL)",
) -> DataFrame:
    return rows.select(
        *_RECORD_COLUMNS,
        *alias_exprs(rule=repr(rule), column_name=column_name, value=value),
    )


def _find_header_faults(headers: DataFrame) -> list[DataFrame]:
    headers = headers.selectExpr("*", "0L AS record_no")
    return [
        _select_faults(headers.filter("num_columns = 0"), "unreadable"),
        _select_faults(
            headers.filter("num_columns > 0"),
            "missing_column",
            "explode(missing_columns)",
        ),
    ]


def _find_record_faults(records: DataFrame) -> list[DataFrame]:
    field_rules = [
        *(
            ("null_value", name, f"{name} IS NULL")
            for name in (*ID_COLUMNS, "sample_type")
        ),
        *(
            ("bad_number", name, f"{name} IS NOT NULL AND parsed_{name} IS NULL")
            for name in INTEGER_COLUMNS
        ),
        *(("negative_count", name, f"parsed_{name} < 0") for name in POPULATIONS),
        ("bad_response", "response", BAD_RESPONSE),
    ]
    fault_exprs = join_exprs(
        f"if({condition}, struct({rule!r} AS rule, {name!r} AS column_name, {name} AS value), NULL)"
        for rule, name, condition in field_rules
    )
    well_formed_records = records.filter("NOT surplus_fields")
    attribute_columns = [
        f"parsed_{name}" if name in INTEGER_COLUMNS else name
        for name in SUBJECT_ATTRIBUTES
    ]
    key_rules = [
        (
            "repeated_sample",
            "sample",
            find_duplicate_keys(well_formed_records, ["file_id", "sample"]),
        ),
        (
            "subject_conflict",
            "subject",
            find_conflicting_keys(
                well_formed_records, ["file_id", "subject"], attribute_columns
            ),
        ),
    ]
    return [
        _select_faults(records.filter("surplus_fields"), "surplus_fields"),
        well_formed_records.selectExpr(
            *_RECORD_COLUMNS, f"inline(array_compact(array({fault_exprs})))"
        ),
        *(
            _select_faults(
                join_summary(
                    well_formed_records, invalid_keys, ["file_id", name], "left_semi"
                ),
                rule,
                repr(name),
                name,
            )
            for rule, name, invalid_keys in key_rules
        ),
    ]
