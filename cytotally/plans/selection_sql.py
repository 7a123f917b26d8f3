"""Fragments shared by the plain SQL equivalents of the queries, in the DuckDB dialect."""

POPULATION_NAMES = "'b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'"

IN_STUDY_COHORT = (
    "condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'"
)

BASIS_POINTS = """CAST(sign(count) * sign(total_count)
    * ((20000 * abs(count::HUGEINT) + abs(total_count)) // nullif(2 * abs(total_count::HUGEINT), 0)) AS BIGINT)"""

MEAN_COUNT = """CAST(sign(sum(count))
    * ((200 * abs(sum(count)) + count(count)) // nullif(2 * count(count), 0)) AS BIGINT) / 100"""

# SELECT expressions that unpivot a wide row into five long-format rows.
UNPIVOTED = f"""unnest([{POPULATION_NAMES}]) AS population,
    unnest([b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte]) AS count"""

ROW_TOTAL = "list_sum([b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte])::BIGINT"

HAS_NEGATIVE_COUNT = "coalesce(b_cell < 0 OR cd8_t_cell < 0 OR cd4_t_cell < 0 OR nk_cell < 0 OR monocyte < 0, false)"

SUBJECT_VERSION = "(project, condition, age, sex, treatment, response)"

NEWEST_FIRST = "ORDER BY exported_at DESC, row_id DESC"

# CTEs for each stored count's share of its sample total, and the subsets with a non-null share.
FREQUENCIES = f"""
totalled AS (
    SELECT *, (sum(count) OVER (PARTITION BY sample))::BIGINT AS total_count
    FROM counts JOIN samples USING (sample) JOIN subjects USING (subject)
),
frequencies AS (SELECT *, {BASIS_POINTS} AS points, points / 100 AS percentage FROM totalled),
shares AS (SELECT * FROM frequencies WHERE points IS NOT NULL),
arms AS (SELECT * FROM shares WHERE {IN_STUDY_COHORT} AND response IN ('yes', 'no'))"""


def box_statistics_ctes(source: str, group_columns: str) -> str:
    """Build CTEs ending in ``boxes``, which holds quartiles and outlier fences in basis points."""

    def quartile_expr(q: float) -> str:
        position = f"least(greatest(n * {q} + 0.5, 1), n)"
        lower, upper = (
            f"sorted[{round_fn}({position})::BIGINT]" for round_fn in ("floor", "ceil")
        )
        return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))::DOUBLE"

    return f"""
sorted_groups AS (SELECT {group_columns}, count(*) AS n, list(points ORDER BY points) AS sorted FROM {source} GROUP BY ALL),
boxes AS (
    SELECT {group_columns}, n, {quartile_expr(0.25)} AS q1, {quartile_expr(0.5)} AS q2, {quartile_expr(0.75)} AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM sorted_groups
)"""
