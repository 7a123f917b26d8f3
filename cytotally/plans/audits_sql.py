"""Reference SQL for the audits."""

from cytotally.plans.exports_sql import WIDE_COUNTS
from cytotally.plans.selection_sql import NEWEST_FIRST, POPULATION_NAMES
from cytotally.schema import TRIAL_COLUMNS

STORE_CONSTRAINT_AUDIT = f"""
SELECT 'subjects' AS table_name, subject AS row_key, NULL::VARCHAR AS population, 'orphan' AS rule, project AS value
FROM subjects ANTI JOIN projects USING (project)
UNION ALL SELECT 'samples', sample, NULL, 'orphan', subject FROM samples ANTI JOIN subjects USING (subject)
UNION ALL SELECT 'counts', sample, population, 'orphan', sample FROM counts ANTI JOIN samples USING (sample)
UNION ALL SELECT 'subjects', subject, NULL, 'bad_response', response FROM subjects WHERE response NOT IN ('yes', 'no')
UNION ALL SELECT 'counts', sample, population, 'negative_count', count::VARCHAR FROM counts WHERE count < 0
UNION ALL SELECT 'counts', sample, population, 'bad_population', population FROM counts
WHERE population NOT IN ({POPULATION_NAMES})"""

STORE_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS num_rows,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys,
        count(*) FILTER (({required}) IS NULL) AS incomplete_rows
    FROM {table}"""
    for table, key, required in (
        ("projects", "project", "project"),
        ("subjects", "subject", "subject || project"),
        ("samples", "sample", "sample || subject || sample_type"),
        ("counts", "sample, population", "sample || population"),
    )
)

FEED_CONSTRAINT_CHECK = """
WITH readings AS (
    SELECT reading_id, sample, population, count, count(*) AS copies,
        count(*) OVER (PARTITION BY sample, population) AS of_key
    FROM count_feed GROUP BY reading_id, sample, population, count
),
judged AS (
    SELECT *, EXISTS (FROM samples s WHERE s.sample = r.sample) AS known,
        EXISTS (FROM counts c WHERE c.sample = r.sample AND c.population = r.population) AS is_stored,
        EXISTS (FROM populations p WHERE p.population = r.population) AS registered
    FROM readings r
)
SELECT population, registered, count(*) AS readings, sum(copies - 1)::BIGINT AS redeliveries,
    count(*) - count(sample) AS null_samples, count(sample) FILTER (NOT known) AS orphans,
    count(*) FILTER (count < 0) AS negative_counts,
    count(DISTINCT sample) FILTER (of_key > 1 AND population IS NOT NULL) AS repeated_keys,
    count(DISTINCT sample) FILTER (is_stored) AS stored_keys
FROM judged GROUP BY ALL"""

_FIELD_CHANGES = " UNION ALL ".join(
    f"""SELECT sample, '{name}' AS field, kept.{name}::VARCHAR AS stored_value,
        delivered.{name}::VARCHAR AS delivered_value, row_id
    FROM delivered JOIN kept USING (sample) WHERE kept.{name} IS DISTINCT FROM delivered.{name}"""
    for name in TRIAL_COLUMNS
    if name != "sample"
)

SHEET_STORE_DIFF = f"""
WITH delivered AS (SELECT DISTINCT ON (sample) * FROM sample_sheet {NEWEST_FIRST}),
kept AS (SELECT * FROM samples LEFT JOIN subjects USING (subject) LEFT JOIN ({WIDE_COUNTS}) USING (sample))
{_FIELD_CHANGES}"""
