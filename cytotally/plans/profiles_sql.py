"""Plain SQL equivalents of the exact profiling queries."""

from cytotally.plans.selection_sql import UNPIVOTED
from cytotally.schema import INTEGER_COLUMNS, TRIAL_COLUMNS

UNPIVOT_COUNTS = f"SELECT row_id, sample, {UNPIVOTED} FROM sample_sheet"

SHEET_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS num_rows, count(*) - count({name}) AS num_nulls,
        count(DISTINCT {name}) AS num_distinct, min(number) AS min_value, max(number) AS max_value
    FROM (SELECT {name}, {name if name in INTEGER_COLUMNS else "NULL"}::BIGINT AS number FROM sample_sheet)"""
    for name in TRIAL_COLUMNS
)
