"""Plain SQL equivalents of the full load results."""

from cytotally.plans.selection_sql import HAS_NEGATIVE_COUNT, ROW_TOTAL, SUBJECT_VERSION

ROW_OUTCOMES = f"""
WITH screened AS (
    SELECT *, CASE
        WHEN project IS NULL OR subject IS NULL OR sample IS NULL THEN 'null_id'
        WHEN count(*) OVER (PARTITION BY sample) > 1 THEN 'repeated_sample'
        WHEN {HAS_NEGATIVE_COUNT} THEN 'negative_count'
        WHEN response NOT IN ('yes', 'no') THEN 'bad_response'
        WHEN sample_type IS NULL THEN 'null_sample_type'
    END AS fault
    FROM sample_sheet
)
SELECT *, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN count(DISTINCT {SUBJECT_VERSION}) OVER (PARTITION BY subject, fault) > 1 THEN 'subject_conflict'
    ELSE 'loaded'
END AS outcome
FROM screened"""

REBUILD_TRIAL_TABLES = f"""
SELECT row_id, sample, outcome, CASE WHEN outcome = 'loaded' THEN project END AS stored_project,
    CASE WHEN outcome = 'loaded' THEN {ROW_TOTAL} END AS stored_total
FROM ({ROW_OUTCOMES})"""

STORED_PER_PROJECT = f"""
SELECT project, count(DISTINCT subject) AS num_subjects, count(*) AS num_samples, 5 * count(*) AS num_counts,
    sum({ROW_TOTAL})::BIGINT AS total_cells
FROM ({ROW_OUTCOMES}) WHERE outcome = 'loaded' GROUP BY project"""

REPUBLISHED_PER_PROJECT = """
SELECT project, count(DISTINCT subject) AS num_subjects, count(DISTINCT sample) AS num_samples, count(*) AS num_counts,
    sum(count)::BIGINT AS total_cells
FROM counts JOIN samples USING (sample) JOIN subjects USING (subject) GROUP BY project"""
