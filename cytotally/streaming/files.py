"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.expressions import case_when, join_exprs, alias_exprs
from cytotally.operators.csv_records import explode_records
from cytotally.operators.load_rules import NULL_ID
from cytotally.schema import TRIAL_COLUMNS
from cytotally.sources.journal import Journal, Table
from cytotally.sources.releases import Release
from cytotally.sources.scratch import cached
from cytotally.streaming.runner import DEFAULT_TRIGGER, Pace, read_stream, run_stream

LANDING = Table(
    "landing",
    f"file_id long, record_no int, {join_exprs(f'{name} string' for name in TRIAL_COLUMNS)}",
)
REFUSED = Table("refused", "file_id long, record_no int, record string, reason string")
LEDGER = Table(
    "ledger",
    "file_id long, file_name string, status string, landed_rows long, refused_rows long, num_samples long",
)


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append incoming CSV records to a landing table as strings, and return the ingestion log for all files.

    Records with extra fields or missing IDs are quarantined in their raw form.
    """
    return run_stream(
        read_stream(spark, data_dir, "csv_files", pace), _ingest_files, output_dir, pace
    ).appended(LEDGER)


def _ingest_files(files: DataFrame, before: Journal, release: Release) -> None:
    outcome_conditions = {
        "none": "record_no IS NULL",
        "surplus_fields": "surplus_fields",
        "null_id": NULL_ID,
    }
    is_valid = "fate = 'landed'"
    is_rejected = "fate NOT IN ('landed', 'none')"
    classified_df = explode_records(files, ["file_id", "file_name"]).select(
        "*",
        *alias_exprs(
            status="coalesce(file_fault, 'landed')",
            fate=case_when(outcome_conditions, "landed"),
        ),
    )
    agg_exprs = alias_exprs(
        landed_rows=f"count_if({is_valid})",
        refused_rows=f"count_if({is_rejected})",
        num_samples=f"count(DISTINCT if({is_valid}, sample, NULL))",
    )
    with cached(classified_df):
        release.write(
            landing=classified_df.filter(is_valid).select(
                "file_id", "record_no", *TRIAL_COLUMNS
            ),
            refused=classified_df.filter(is_rejected).selectExpr(
                "file_id", "record_no", "record", "fate AS reason"
            ),
            ledger=classified_df.groupBy("file_id", "file_name", "status").agg(
                *agg_exprs
            ),
        )
