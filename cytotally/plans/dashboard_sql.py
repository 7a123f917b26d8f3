"""Plain SQL equivalent of the dashboard's headline metrics query."""

from cytotally.plans.baseline_sql import BASELINE_SAMPLES
from cytotally.plans.selection_sql import FREQUENCIES, IN_STUDY_COHORT

HEADLINES = f"""
WITH {FREQUENCIES},
cohort AS (SELECT * FROM frequencies WHERE {IN_STUDY_COHORT}),
medians AS (
    SELECT population, median(points) FILTER (response = 'yes') / 100 AS responders,
        median(points) FILTER (response = 'no') / 100 AS non_responders
    FROM cohort GROUP BY population
)
SELECT 'overview' AS page, 'all' AS item, 'rows' AS metric, count(*)::DOUBLE AS value FROM frequencies
UNION ALL SELECT 'overview', 'all', 'samples', count(DISTINCT sample) FROM frequencies
UNION ALL SELECT 'overview', 'all', 'subjects', count(DISTINCT subject) FROM frequencies
UNION ALL SELECT 'overview', 'all', 'populations', count(DISTINCT population) FROM frequencies
UNION ALL SELECT 'comparison', 'all', 'samples', count(DISTINCT sample) FROM cohort
UNION ALL SELECT 'comparison', 'all', 'subjects', count(DISTINCT subject) FROM cohort
UNION ALL SELECT 'comparison', population, 'responders_median', responders FROM medians
UNION ALL SELECT 'comparison', population, 'non_responders_median', non_responders FROM medians
UNION ALL SELECT 'baseline', 'all', 'samples', count(*) FROM ({BASELINE_SAMPLES})"""
