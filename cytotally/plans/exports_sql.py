"""Plain SQL equivalents of the export queries."""

from cytotally.plans.frequencies_sql import SUMMARY

SUMMARY_EXPORT = SUMMARY

WIDE_COUNTS = """
SELECT sample,
    max(count) FILTER (population = 'b_cell') AS b_cell,
    max(count) FILTER (population = 'cd8_t_cell') AS cd8_t_cell,
    max(count) FILTER (population = 'cd4_t_cell') AS cd4_t_cell,
    max(count) FILTER (population = 'nk_cell') AS nk_cell,
    max(count) FILTER (population = 'monocyte') AS monocyte
FROM counts GROUP BY sample"""

WIDE_EXPORT = f"""
SELECT nullif(project, '') AS project, nullif(subject, '') AS subject, nullif(condition, '') AS condition, age,
    nullif(sex, '') AS sex, nullif(treatment, '') AS treatment, nullif(response, '') AS response,
    nullif(sample, '') AS sample, nullif(sample_type, '') AS sample_type, time_from_treatment_start,
    b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM samples JOIN subjects USING (subject) LEFT JOIN ({WIDE_COUNTS}) USING (sample)"""
