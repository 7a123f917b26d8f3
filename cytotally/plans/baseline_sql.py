"""Reference SQL for the baseline queries."""

from cytotally.plans.selection_sql import IN_STUDY_COHORT, MEAN_COUNT

BASELINE_SAMPLES = f"""
SELECT row_number() OVER (ORDER BY sample) AS row_no, sample, subject, project, sex, response
FROM samples JOIN subjects USING (subject)
WHERE {IN_STUDY_COHORT} AND time_from_treatment_start = 0"""

BASELINE_MEAN_COUNT = f"""
SELECT {MEAN_COUNT} AS mean_count
FROM subjects JOIN samples USING (subject) JOIN counts USING (sample)
WHERE condition = 'melanoma' AND sex = 'M' AND response = 'yes'
    AND time_from_treatment_start = 0 AND population = 'b_cell'"""

BASELINE_REPORT = f"""
WITH baseline AS ({BASELINE_SAMPLES})
SELECT 'samples' AS section, 'all' AS label, count(*)::DOUBLE AS value FROM baseline
UNION ALL SELECT 'project', project, count(*) FROM baseline GROUP BY project
UNION ALL SELECT 'response', response, count(DISTINCT subject) FROM baseline
    WHERE response IS NOT NULL GROUP BY response
UNION ALL SELECT 'sex', sex, count(DISTINCT subject) FROM baseline WHERE sex IS NOT NULL GROUP BY sex
UNION ALL SELECT 'avg_b_cell', 'all', mean_count FROM ({BASELINE_MEAN_COUNT})"""

BASELINE_CROSSTAB = f"""
SELECT project, response, sex, count(DISTINCT sample) AS num_samples, count(DISTINCT subject) AS num_subjects
FROM ({BASELINE_SAMPLES})
GROUP BY CUBE (project, response, sex)
HAVING grouping(project, response, sex)
    = 4 * (project IS NULL)::INT + 2 * (response IS NULL)::INT + (sex IS NULL)::INT"""
