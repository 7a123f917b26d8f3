"""Plain SQL equivalents of the comparison queries that do not compute p-values."""

from cytotally.plans.selection_sql import FREQUENCIES

POPULATION_CORRELATIONS = f"""
WITH {FREQUENCIES},
ranked AS (
    SELECT a.response, a.population AS population_a, b.population AS population_b,
        (rank() OVER (pair ORDER BY a.points) - rank() OVER (pair ORDER BY a.points DESC)) / 2 AS x,
        (rank() OVER (pair ORDER BY b.points) - rank() OVER (pair ORDER BY b.points DESC)) / 2 AS y
    FROM arms a JOIN arms b ON a.sample = b.sample AND a.population < b.population
    WINDOW pair AS (PARTITION BY a.response, a.population, b.population)
)
SELECT response, population_a, population_b, count(*) AS n,
    sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) AS correlation
FROM ranked GROUP BY ALL"""

BASELINE_CUTOFFS = f"""
WITH {FREQUENCIES},
tallied AS (
    SELECT population, response, percentage,
        count(*) FILTER (response = 'yes') OVER whole AS n_yes, count(*) FILTER (response = 'no') OVER whole AS n_no,
        count(*) FILTER (response = 'yes') OVER (whole ORDER BY points DESC) AS yes_from,
        count(*) FILTER (response = 'no') OVER (whole ORDER BY points DESC) AS no_from,
        count(*) FILTER (response = 'yes') OVER (whole ORDER BY points) AS yes_upto,
        count(*) FILTER (response = 'no') OVER (whole ORDER BY points) AS no_upto
    FROM arms WHERE time_from_treatment_start = 0
    WINDOW whole AS (PARTITION BY population)
),
areas AS (
    SELECT population, sum((no_upto + n_no - no_from) / 2) / n_yes / n_no AS auc
    FROM tallied WHERE response = 'yes' AND n_no > 0 GROUP BY population, n_yes, n_no
),
candidates AS (
    SELECT *, unnest(['high', 'low']) AS direction, unnest([yes_from, yes_upto]) AS right_yes,
        unnest([n_no - no_from, n_no - no_upto]) AS right_no
    FROM tallied
)
SELECT population, auc, direction, percentage AS cutoff,
    right_yes / n_yes AS sensitivity, right_no / n_no AS specificity
FROM candidates JOIN areas USING (population)
QUALIFY row_number() OVER (
    PARTITION BY population ORDER BY right_yes * n_no + right_no * n_yes DESC, direction, percentage
) = 1"""
