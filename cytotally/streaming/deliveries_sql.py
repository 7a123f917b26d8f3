"""Batch SQL equivalents of the final results of the sample sheet streaming jobs."""

from cytotally.plans.merging_sql import DELIVERED_TABLES, JOINED_COLUMNS
from cytotally.plans.selection_sql import (
    BASIS_POINTS,
    FREQUENCIES,
    IN_STUDY_COHORT,
    ROW_TOTAL,
    UNPIVOTED,
    box_statistics_ctes,
)

LOADED_TABLES = f"""
WITH {DELIVERED_TABLES}
SELECT {JOINED_COLUMNS} FROM new_counts JOIN new_samples USING (sample) JOIN new_subjects USING (subject)"""

BASELINE_BREAKDOWN = f"""
WITH baseline AS (
    SELECT * FROM sample_sheet
    WHERE {IN_STUDY_COHORT} AND time_from_treatment_start = 0 AND sample IS NOT NULL AND subject IS NOT NULL
)
SELECT * FROM (
    SELECT 'project' AS dimension, project AS label, count(DISTINCT sample) AS total FROM baseline GROUP BY project
    UNION ALL SELECT 'response', response, count(DISTINCT subject) FROM baseline GROUP BY response
    UNION ALL SELECT 'sex', sex, count(DISTINCT subject) FROM baseline GROUP BY sex
)
WHERE label IS NOT NULL"""

OUTLIER_ALERTS = f"""
WITH {FREQUENCIES}, {box_statistics_ctes("shares", "sample_type, population")},
arriving AS (
    SELECT *, {BASIS_POINTS} AS points
    FROM (SELECT row_id, sample, sample_type, {ROW_TOTAL} AS total_count, {UNPIVOTED} FROM sample_sheet)
)
SELECT row_id, population, sample, sample_type,
    points / 100 AS percentage, low / 100 AS lower_limit, high / 100 AS upper_limit
FROM arriving JOIN boxes USING (sample_type, population)
WHERE points NOT BETWEEN low AND high"""
