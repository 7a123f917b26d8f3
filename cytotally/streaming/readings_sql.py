"""Reference SQL for the final results of the streaming jobs over the reading feed."""

from cytotally.plans.selection_sql import BASIS_POINTS, POPULATION_NAMES

SAMPLE_FREQUENCIES = f"""
WITH latest AS (
    SELECT DISTINCT ON (sample, population) * FROM count_feed
    WHERE sample IS NOT NULL AND count >= 0 AND population IN ({POPULATION_NAMES})
    ORDER BY measured_at DESC NULLS LAST, reading_id DESC
),
complete AS (
    SELECT *, (sum(count) OVER (PARTITION BY sample))::BIGINT AS total_count FROM latest
    QUALIFY count(*) OVER (PARTITION BY sample) = 5
)
SELECT sample, total_count, population, count, {BASIS_POINTS} / 100 AS percentage FROM complete"""

FEED_QUALITY = """
SELECT make_timestamp(epoch_us(coalesce(measured_at, received_at)))::DATE AS day, population, count(*) AS readings,
    count(*) FILTER (received_at > measured_at + INTERVAL 1 HOUR) AS late_readings,
    count(*) - count(count) AS null_counts, count(*) FILTER (count < 0) AS negative_counts,
    sum(count) FILTER (count >= 0) / count(*) FILTER (count >= 0) AS mean_count
FROM (SELECT DISTINCT * FROM count_feed)
GROUP BY ALL"""

INCOMPLETE_SAMPLES = f"""
WITH expected AS (
    SELECT *, unnest([{POPULATION_NAMES}]) AS population
    FROM (SELECT sample, min(received_at) AS first_received_at FROM count_feed WHERE sample IS NOT NULL GROUP BY sample)
),
arrivals AS (SELECT sample, population, min(received_at) AS arrived FROM count_feed WHERE count >= 0 GROUP BY ALL)
SELECT sample, first_received_at,
    list_sort(list(population) FILTER (arrived IS NULL OR arrived > first_received_at + INTERVAL 24 HOUR)) AS missing,
    CASE WHEN count(arrived) = 5 THEN max(arrived) END AS completed_at
FROM expected LEFT JOIN arrivals USING (sample, population)
GROUP BY sample, first_received_at HAVING len(missing) > 0"""
