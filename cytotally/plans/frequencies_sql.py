"""Plain SQL equivalents of the frequency queries."""

from cytotally.plans.selection_sql import FREQUENCIES, IN_STUDY_COHORT

RELATIVE_FREQUENCIES = f"""
WITH {FREQUENCIES}
SELECT sample, subject, condition, treatment, response, sample_type, time_from_treatment_start,
    population, count, total_count, percentage
FROM frequencies"""

COHORT_FREQUENCIES = f"{RELATIVE_FREQUENCIES} WHERE {IN_STUDY_COHORT}"

COHORT_SIZE = f"""
SELECT count(DISTINCT subject) AS subjects, count(DISTINCT sample) AS samples FROM ({COHORT_FREQUENCIES})"""

FREQUENCY_OVERVIEW = f"""
SELECT count(*) AS "rows", count(DISTINCT sample) AS samples, count(DISTINCT subject) AS subjects,
    count(DISTINCT population) AS populations
FROM ({RELATIVE_FREQUENCIES})"""

SUMMARY = f"WITH {FREQUENCIES} SELECT sample, total_count, population, count, percentage FROM frequencies"

SUMMARY_PREVIEW = f"{SUMMARY} ORDER BY sample, population LIMIT 20"

NUMBERED_SUMMARY = f"SELECT row_number() OVER (ORDER BY sample, population) AS row_no, * FROM ({SUMMARY})"
