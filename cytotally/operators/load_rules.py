"""Validation rules that wide-format rows must pass before they are loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, when

from cytotally.functions.expressions import (
    any_of,
    case_when,
    join_exprs,
    alias_exprs,
    is_in,
    over,
)
from cytotally.schema import ID_COLUMNS, POPULATIONS, RESPONSES, SUBJECT_ATTRIBUTES
from cytotally.sources.buckets import repartition_into_buckets, materialize_bucketed
from cytotally.sources.scratch import materialize

NULL_ID = any_of(f"{name} IS NULL" for name in ID_COLUMNS)
NEGATIVE_COUNT = f"least({join_exprs(POPULATIONS)}, 0) < 0"
BAD_RESPONSE = f"NOT {is_in('response', RESPONSES)}"

# Row-level validation rules, in reporting priority order.
ROW_RULES = {
    "null_id": NULL_ID,
    "negative_count": NEGATIVE_COUNT,
    "bad_response": BAD_RESPONSE,
    "null_sample_type": "sample_type IS NULL",
}

# Delivery-level validation rules, in reporting priority order.
DELIVERY_RULES = (
    "null_project",
    "null_subject",
    "null_sample",
    "repeated_sample",
    "negative_count",
    "subject_conflict",
    "bad_response",
    "null_sample_type",
)

LOADED = "loaded"
OK = "ok"

_HOT_ROWS = 1000
_MOST_HOT_SAMPLES = 1000
_PROBE_SHARE = 0.1


def split_by_row_rules(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Rejected rows include the first rule they violate as ``reason``."""
    validated_df = df.select("*", *alias_exprs(reason=case_when(ROW_RULES)))
    return validated_df.filter("reason IS NULL").drop("reason"), validated_df.filter(
        "reason IS NOT NULL"
    )


def validate_full_load(
    df: DataFrame, priority_rules: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate a full load, returning every row with its ``outcome`` and the distinct subjects of ``loaded`` rows.

    A rejected row's outcome is the first rule it violates. In addition to the row rules, samples must be unique across
    all rows, including rejected ones, and a subject's otherwise valid rows must have consistent attributes. Loaded rows
    can therefore be normalized into tables with unique keys and no orphans. ``priority_rules`` are evaluated first.

    The rows are shuffled once and materialized as a scratch table bucketed by sample. The result can be reused,
    and its loaded rows written with the same bucketing, without another shuffle.
    """
    # Rows with a null or heavily duplicated sample are rejected in any partition, so salt them to avoid skew.
    sampled_counts = (
        df.select("sample").sample(_PROBE_SHARE, seed=0).groupBy("sample").count()
    )
    hot_key_counts = sampled_counts.filter(
        f"sample IS NOT NULL AND count > {max(_HOT_ROWS * _PROBE_SHARE, 1)}"
    )
    hot_keys = [
        row["sample"]
        for row in hot_key_counts.orderBy(desc("count")).take(_MOST_HOT_SAMPLES)
    ]
    needs_salt = col("sample").isNull() | col("sample").isin(hot_keys)
    salt = expr(f"string(monotonically_increasing_id() div {_HOT_ROWS})")
    bucket_key = coalesce("_elsewhere", "sample")
    bucketed_df = repartition_into_buckets(
        df.withColumn("_elsewhere", when(needs_salt, salt)), bucket_key
    )
    bucketed_df = bucketed_df.withColumns(
        {"_scattered": col("_elsewhere").isNotNull(), "_spot": bucket_key}
    )

    is_duplicate = f"_scattered OR count(*) {over(['_spot', '_scattered'])} > 1"
    rules = {
        **(priority_rules or {}),
        "null_id": NULL_ID,
        "repeated_sample": is_duplicate,
        **ROW_RULES,
    }
    validated_df = materialize_bucketed(
        bucketed_df.select(
            *df.columns, "_spot", *alias_exprs(outcome=case_when(rules))
        ),
        "_spot",
    )

    valid_df = validated_df.filter("outcome IS NULL")
    attributes = f"struct({join_exprs(SUBJECT_ATTRIBUTES)})"
    consistency_exprs = alias_exprs(
        attributes=f"min({attributes})", agreed=f"min({attributes}) = max({attributes})"
    )
    subjects = materialize(valid_df.groupBy("subject").agg(*consistency_exprs))
    # Materialize the conflicts so Spark knows their size and can broadcast them if they are small.
    conflicts = materialize(
        subjects.filter("NOT agreed").select("subject").hint("rebalance")
    )
    conflict_flags = materialize(
        valid_df.join(conflicts, "subject", "left_semi").selectExpr(
            "_spot", "true AS _disputed"
        )
    )
    outcome_expr = f"coalesce(outcome, if(_disputed, 'subject_conflict', {LOADED!r}))"
    outcomes = validated_df.join(conflict_flags, "_spot", "left").select(
        *df.columns, *alias_exprs(outcome=outcome_expr)
    )
    return outcomes, subjects.filter("agreed").select("subject", "attributes.*")


def validate_deliveries(
    df: DataFrame, delivery_col: str, priority_rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate each delivery independently, grouping rows by ``delivery_col``.

    Return a ``verdict`` per delivery (the first rule any of its rows violates, or ``ok``), with ``num_rows`` and the
    distinct counts ``num_projects``, ``num_subjects`` and ``num_samples``. ``priority_rules`` are evaluated first.
    """
    priority_rules = priority_rules or {}
    row_rules = {
        **priority_rules,
        **{f"null_{name}": f"{name} IS NULL" for name in (*ID_COLUMNS, "sample_type")},
        "negative_count": NEGATIVE_COUNT,
        "bad_response": BAD_RESPONSE,
    }
    subject_checks = (
        df.groupBy(delivery_col, "subject", *SUBJECT_ATTRIBUTES)
        .agg(
            *alias_exprs(
                **{
                    name: f"bool_or({condition})"
                    for name, condition in row_rules.items()
                }
            )
        )
        .groupBy(delivery_col)
        .agg(
            *alias_exprs(**{name: f"bool_or({name})" for name in row_rules}),
            *alias_exprs(
                num_projects="count(DISTINCT project)",
                num_subjects="count(DISTINCT subject)",
                subject_conflict="count(subject) > count(DISTINCT subject)",
            ),
        )
    )
    sample_checks = df.groupBy(delivery_col).agg(
        *alias_exprs(
            num_rows="count(*)",
            num_samples="count(DISTINCT sample)",
            repeated_sample="count(sample) > count(DISTINCT sample)",
        )
    )
    verdict_exprs = alias_exprs(
        verdict=case_when(
            {name: name for name in (*priority_rules, *DELIVERY_RULES)}, OK
        )
    )
    count_cols = ("num_rows", "num_projects", "num_subjects", "num_samples")
    return subject_checks.join(sample_checks, delivery_col).select(
        delivery_col, *verdict_exprs, *count_cols
    )
