"""Data quality checks on the sample sheet, run before loading."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import join_exprs, alias_exprs
from cytotally.operators.keys import (
    find_conflicting_keys,
    join_summary,
    find_duplicate_keys,
)
from cytotally.operators.load_rules import BAD_RESPONSE, validate_deliveries
from cytotally.schema import (
    ID_COLUMNS,
    POPULATIONS,
    SHEET_VERSION_COLUMNS,
    SUBJECT_ATTRIBUTES,
    TRIAL_COLUMNS,
)
from cytotally.sources.scratch import materialize
from cytotally.sources.tables import read_sheet


def delivery_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's first failed load check, or ``ok``, with its row, project, subject and sample counts."""
    return validate_deliveries(read_sheet(spark, data_dir), "delivery_id")


def sheet_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and deliveries that violate each load rule across the whole input."""
    sheet = read_sheet(spark, data_dir)
    row_checks = {
        **{
            ("not_null", name): f"{name} IS NULL"
            for name in (*ID_COLUMNS, "sample_type")
        },
        **{("non_negative", name): f"{name} < 0" for name in POPULATIONS},
        ("allowed_value", "response"): BAD_RESPONSE,
    }
    violating_keys = {
        ("unique", "sample"): find_duplicate_keys(sheet, ["sample"]),
        ("consistent", "subject"): find_conflicting_keys(
            sheet, ["subject"], SUBJECT_ATTRIBUTES
        ),
    }
    check_columns = {check: "_".join(check) for check in (*row_checks, *violating_keys)}

    # One column per check, in which each delivery's violating rows are counted exactly once.
    violation_counts = sheet.groupBy("delivery_id").agg(
        *alias_exprs(
            **{
                check_columns[check]: f"count_if({predicate})"
                for check, predicate in row_checks.items()
            }
        )
    )
    for (rule, column), keys in violating_keys.items():
        key_violations = (
            join_summary(sheet, keys, [column]).groupBy("delivery_id").count()
        )
        key_violations = key_violations.withColumnRenamed(
            "count", check_columns[rule, column]
        )
        violation_counts = violation_counts.unionByName(
            key_violations, allowMissingColumns=True
        )

    report_structs = join_exprs(
        f"struct({rule!r} AS rule, {column!r} AS column_name, "
        f"coalesce(sum({name}), 0) AS violations, count_if({name} > 0) AS deliveries)"
        for (rule, column), name in check_columns.items()
    )
    return violation_counts.agg(
        *alias_exprs(report=f"array({report_structs})")
    ).selectExpr("inline(report)")


def repeated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate samples. ``num_versions`` is 1 for exact duplicates and greater for conflicting rows.

    Duplicate IDs are found from the ``sample`` column alone, so only their rows are compared in full.
    """
    sheet = read_sheet(spark, data_dir)
    agg_exprs = alias_exprs(
        num_rows="count(*)",
        num_versions=f"count(DISTINCT struct({join_exprs(TRIAL_COLUMNS)}))",
        num_deliveries="count(DISTINCT delivery_id)",
        latest_row_id=f"max(struct({join_exprs(SHEET_VERSION_COLUMNS)})).row_id",
    )
    duplicates = join_summary(
        sheet,
        materialize(find_duplicate_keys(sheet, ["sample"])),
        ["sample"],
        "left_semi",
    )
    return duplicates.groupBy("sample").agg(*agg_exprs)


def subject_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subject's conflicting attributes, with the most frequent value and how many rows deviate from it."""
    sheet = read_sheet(spark, data_dir)
    conflicts = materialize(
        find_conflicting_keys(sheet, ["subject"], SUBJECT_ATTRIBUTES)
    )
    agg_exprs = alias_exprs(
        num_values="count(*)",
        usual_value="min(struct(-n, value IS NULL, value)).value",
        deviating_rows="sum(n) - max(n)",
    )
    return (
        join_summary(sheet, conflicts, ["subject"], "left_semi")
        .select(
            "subject",
            *alias_exprs(**{name: f"string({name})" for name in SUBJECT_ATTRIBUTES}),
        )
        .unpivot("subject", list(SUBJECT_ATTRIBUTES), "attribute", "value")
        .groupBy("subject", "attribute", "value")
        .agg(*alias_exprs(n="count(*)"))
        .groupBy("subject", "attribute")
        .agg(*agg_exprs)
        .filter("num_values > 1")
    )
