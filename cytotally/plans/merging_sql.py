"""Plain SQL equivalents of the incremental load results."""

from cytotally.plans.selection_sql import (
    BASIS_POINTS,
    HAS_NEGATIVE_COUNT,
    NEWEST_FIRST,
    UNPIVOTED,
)

# CTEs for the latest version of each subject, sample and count among the valid sample sheet rows.
DELIVERED_TABLES = f"""
accepted AS (
    SELECT * FROM sample_sheet
    WHERE project IS NOT NULL AND subject IS NOT NULL AND sample IS NOT NULL AND sample_type IS NOT NULL
        AND NOT {HAS_NEGATIVE_COUNT} AND coalesce(response IN ('yes', 'no'), true)
),
latest AS (SELECT DISTINCT ON (sample) * FROM accepted {NEWEST_FIRST}),
new_subjects AS (
    SELECT DISTINCT ON (subject) subject, project, condition, age, sex, treatment, response FROM accepted {NEWEST_FIRST}
),
new_samples AS (SELECT sample, subject, sample_type, time_from_treatment_start FROM latest),
new_counts AS (SELECT sample, {UNPIVOTED} FROM latest)"""

JOINED_COLUMNS = """sample, population, count, sample_type, time_from_treatment_start,
    subject, project, condition, age, sex, treatment, response"""

UPSERT_DELIVERIES = f"""
WITH {DELIVERED_TABLES},
all_subjects AS (FROM new_subjects UNION ALL BY NAME FROM subjects ANTI JOIN new_subjects USING (subject)),
all_counts AS (FROM new_counts UNION ALL BY NAME FROM counts ANTI JOIN new_counts USING (sample, population)),
all_samples AS (
    SELECT *, CASE WHEN sample IN (SELECT sample FROM samples) THEN 'replaced' ELSE 'inserted' END AS action
    FROM new_samples
    UNION ALL BY NAME SELECT *, 'kept' AS action FROM samples ANTI JOIN new_samples USING (sample)
)
SELECT {JOINED_COLUMNS}, action FROM all_counts JOIN all_samples USING (sample) JOIN all_subjects USING (subject)"""

MERGE_COUNT_FEED = f"""
WITH readings AS (
    SELECT DISTINCT ON (sample, population) *
    FROM count_feed SEMI JOIN samples USING (sample) SEMI JOIN populations USING (population)
    WHERE coalesce(count >= 0, true)
    ORDER BY measured_at DESC NULLS LAST, reading_id DESC
),
merged AS (
    SELECT sample, population, CASE WHEN reading_id IS NULL THEN counts.count ELSE readings.count END AS count,
        CASE
            WHEN counts.sample IS NULL THEN 'inserted'
            WHEN reading_id IS NOT NULL AND counts.count IS DISTINCT FROM readings.count THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM counts FULL JOIN readings USING (sample, population)
)
SELECT sample, total_count, population, count, {BASIS_POINTS} / 100 AS percentage, action
FROM (SELECT *, (sum(count) OVER (PARTITION BY sample))::BIGINT AS total_count FROM merged)"""
