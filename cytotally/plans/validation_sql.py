"""Plain SQL equivalents of the sample sheet data quality checks."""

from cytotally.plans.selection_sql import (
    HAS_NEGATIVE_COUNT,
    NEWEST_FIRST,
    SUBJECT_VERSION,
)

DELIVERY_VERDICTS = f"""
SELECT delivery_id,
    CASE
        WHEN bool_or(project IS NULL) THEN 'null_project'
        WHEN bool_or(subject IS NULL) THEN 'null_subject'
        WHEN bool_or(sample IS NULL) THEN 'null_sample'
        WHEN max(copies) > 1 THEN 'repeated_sample'
        WHEN bool_or({HAS_NEGATIVE_COUNT}) THEN 'negative_count'
        WHEN max(versions) > 1 THEN 'subject_conflict'
        WHEN bool_or(response NOT IN ('yes', 'no')) THEN 'bad_response'
        WHEN bool_or(sample_type IS NULL) THEN 'null_sample_type'
        ELSE 'ok'
    END AS verdict,
    count(*) AS num_rows, count(DISTINCT project) AS num_projects,
    count(DISTINCT subject) AS num_subjects, count(DISTINCT sample) AS num_samples
FROM (
    SELECT *, count(*) OVER (PARTITION BY delivery_id, sample) AS copies,
        count(DISTINCT {SUBJECT_VERSION}) OVER (PARTITION BY delivery_id, subject) AS versions
    FROM sample_sheet
)
GROUP BY delivery_id"""

SHEET_VIOLATION_REPORT = f"""
WITH counted AS (
    SELECT *, count(sample) OVER (PARTITION BY sample) AS copies,
        count(DISTINCT {SUBJECT_VERSION}) OVER (PARTITION BY subject) AS versions
    FROM sample_sheet
),
checks AS (
    SELECT delivery_id, unnest([
        ('not_null', 'project', project IS NULL),
        ('not_null', 'subject', subject IS NULL),
        ('not_null', 'sample', sample IS NULL),
        ('not_null', 'sample_type', sample_type IS NULL),
        ('unique', 'sample', copies > 1),
        ('non_negative', 'b_cell', b_cell < 0),
        ('non_negative', 'cd8_t_cell', cd8_t_cell < 0),
        ('non_negative', 'cd4_t_cell', cd4_t_cell < 0),
        ('non_negative', 'nk_cell', nk_cell < 0),
        ('non_negative', 'monocyte', monocyte < 0),
        ('allowed_value', 'response', response NOT IN ('yes', 'no')),
        ('consistent', 'subject', subject IS NOT NULL AND versions > 1)
    ]) AS finding
    FROM counted
)
SELECT finding[1] AS rule, finding[2] AS column_name,
    count(*) FILTER (finding[3]) AS violations, count(DISTINCT delivery_id) FILTER (finding[3]) AS deliveries
FROM checks GROUP BY ALL"""

REPEATED_SAMPLES = f"""
SELECT sample, count(*) AS num_rows,
    count(DISTINCT (subject, {SUBJECT_VERSION}, sample_type, time_from_treatment_start,
        b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)) AS num_versions,
    count(DISTINCT delivery_id) AS num_deliveries, first(row_id {NEWEST_FIRST}) AS latest_row_id
FROM sample_sheet WHERE sample IS NOT NULL GROUP BY sample HAVING count(*) > 1"""

SUBJECT_CONFLICTS = """
WITH attributes AS (
    SELECT subject, unnest(['project', 'condition', 'age', 'sex', 'treatment', 'response']) AS attribute,
        unnest([project, condition, age::VARCHAR, sex, treatment, response]) AS value
    FROM sample_sheet WHERE subject IS NOT NULL
)
SELECT subject, attribute, count(*) AS num_values, first(value ORDER BY n DESC, value NULLS LAST) AS usual_value,
    (sum(n) - max(n))::BIGINT AS deviating_rows
FROM (SELECT subject, attribute, value, count(*) AS n FROM attributes GROUP BY ALL)
GROUP BY subject, attribute HAVING count(*) > 1"""
