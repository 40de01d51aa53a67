-- High-risk students retained per program over the grid of assumptions.
-- uses: scored_rows
SELECT program, (cell // 21 * 5)::INT AS participation_pct, (cell % 21 * 5)::INT AS reduction_pct, n_targeted,
    n_non_persisters, n_non_persisters * participation_pct * reduction_pct / 10000 AS additional_students_retained
FROM (
    SELECT program, count(*) AS n_targeted, count(*) FILTER (persisted_next_term = 0) AS n_non_persisters,
        unnest(range(21 * 21)) AS cell
    FROM scored_rows
    WHERE risk_category = 'high'
    GROUP BY program
)
