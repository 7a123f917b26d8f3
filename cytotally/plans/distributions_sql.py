"""Plain SQL equivalents of the distribution queries."""

from cytotally.plans.selection_sql import FREQUENCIES, box_statistics_ctes

BOX_STATISTICS = f"""
WITH {FREQUENCIES}, {box_statistics_ctes("arms", "population, response")}
SELECT population, response, n, boxes.q1 / 100 AS q1, q2 / 100 AS median, boxes.q3 / 100 AS q3,
    least(boxes.q1, min(points) FILTER (points >= low)) / 100 AS lower_whisker,
    greatest(boxes.q3, max(points) FILTER (points <= high)) / 100 AS upper_whisker
FROM boxes JOIN arms USING (population, response)
GROUP BY population, response, n, boxes.q1, q2, boxes.q3"""

BOX_OUTLIERS = f"""
WITH {FREQUENCIES}, {box_statistics_ctes("arms", "population, response")}
SELECT sample, population, subject, response, percentage, CASE WHEN points < low THEN 'low' ELSE 'high' END AS side
FROM arms JOIN boxes USING (population, response)
WHERE points NOT BETWEEN low AND high"""

OUTSIDE_HEALTHY_RANGE = f"""
WITH {FREQUENCIES},
controls AS (
    SELECT * FROM shares WHERE condition = 'healthy'
    QUALIFY row_number() OVER (
        PARTITION BY subject, sample_type, population ORDER BY time_from_treatment_start NULLS LAST, sample
    ) = 1
),
ranges AS (
    SELECT sample_type, population,
        list(percentage ORDER BY percentage)[(count(*) + 39) // 40] AS range_low,
        list(percentage ORDER BY percentage)[(39 * count(*) + 39) // 40] AS range_high
    FROM controls GROUP BY ALL
)
SELECT sample, population, subject, sample_type, percentage, range_low, range_high
FROM shares JOIN ranges USING (sample_type, population)
WHERE condition != 'healthy' AND percentage NOT BETWEEN range_low AND range_high"""

ARM_TIME_COURSE = f"""
WITH {FREQUENCIES}
SELECT condition, treatment, sample_type, population, response, time_from_treatment_start,
    count(*) AS n, count(DISTINCT subject) AS num_subjects,
    median(points) / 100 AS median_percentage, sum(points) / (100 * count(*)) AS mean_percentage
FROM shares
WHERE response IN ('yes', 'no')
    AND condition IS NOT NULL AND treatment IS NOT NULL AND time_from_treatment_start IS NOT NULL
GROUP BY ALL"""

CHANGE_FROM_BASELINE = f"""
WITH {FREQUENCIES},
baselines AS (
    SELECT subject, sample_type, population, count(*) AS n, sum(points) AS summed
    FROM shares WHERE time_from_treatment_start = 0 GROUP BY ALL
)
SELECT sample, population, subject, sample_type, time_from_treatment_start, percentage,
    coalesce(n, 0) AS baseline_samples, summed / (100 * n) AS baseline_percentage,
    (n * points - summed) / (100 * n) AS change
FROM shares LEFT JOIN baselines USING (subject, sample_type, population)
WHERE time_from_treatment_start > 0"""
