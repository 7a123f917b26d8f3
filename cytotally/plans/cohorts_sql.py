"""Plain SQL equivalents of the descriptive cohort queries."""

from cytotally.plans.selection_sql import MEAN_COUNT

COHORT_SIZES = """
SELECT condition, treatment, sample_type,
    count(DISTINCT sample) AS num_samples, count(DISTINCT subject) AS num_subjects,
    count(DISTINCT project) AS num_projects,
    count(DISTINCT subject) FILTER (response = 'yes') AS responders,
    count(DISTINCT subject) FILTER (response = 'no') AS non_responders
FROM counts JOIN samples USING (sample) JOIN subjects USING (subject)
GROUP BY ALL"""

ARM_DEMOGRAPHICS = """
SELECT project, condition, treatment, count(*) AS num_subjects,
    count(*) FILTER (response = 'yes') AS responders, count(*) FILTER (response = 'no') AS non_responders,
    responders / nullif(responders + non_responders, 0) AS response_rate,
    count(*) FILTER (sex = 'M') AS males, count(*) FILTER (sex = 'F') AS females,
    count(*) FILTER (age IS NULL OR sex IS NULL) AS missing_demographics, median(age) AS median_age
FROM subjects GROUP BY project, condition, treatment"""

MISSING_TIMEPOINTS = """
SELECT *, CASE WHEN 0 IN (day_0, day_7, day_14) THEN 'missing' ELSE 'repeated' END AS status
FROM (
    SELECT subject, sample_type, project,
        count(*) FILTER (time_from_treatment_start = 0) AS day_0,
        count(*) FILTER (time_from_treatment_start = 7) AS day_7,
        count(*) FILTER (time_from_treatment_start = 14) AS day_14,
        count(sample) - day_0 - day_7 - day_14 AS other_days
    FROM subjects LEFT JOIN samples USING (subject) GROUP BY subject, sample_type, project
)
WHERE day_0 != 1 OR day_7 != 1 OR day_14 != 1"""

MEAN_COUNTS_BY_GROUP = f"""
SELECT population, condition, sex, response, time_from_treatment_start, count(count) AS n, {MEAN_COUNT} AS avg_count
FROM counts JOIN samples USING (sample) JOIN subjects USING (subject)
WHERE condition IS NOT NULL AND sex IS NOT NULL AND response IS NOT NULL AND time_from_treatment_start IS NOT NULL
GROUP BY ALL"""

POPULATION_COVERAGE = """
WITH known AS (SELECT sample, project FROM samples JOIN subjects USING (subject)),
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT population) FROM counts JOIN known USING (sample))) AS population FROM known
)
SELECT project, population, count(count) AS measured, count(present) - count(count) AS null_counts,
    count(*) - count(present) AS absent
FROM expected LEFT JOIN (SELECT *, true AS present FROM counts) USING (sample, population)
GROUP BY ALL"""
