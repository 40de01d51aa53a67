-- Persistence in first terms, after gaps and in consecutive terms.
-- uses: feature_table
SELECT continuity, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
    count(persisted_next_term) AS n_labelled, avg(persisted_next_term) AS persistence_rate
FROM (
    SELECT *, CASE WHEN prior_term_enrolled_flag = 1 THEN 'consecutive'
        WHEN term_order = min(term_order) OVER (PARTITION BY student_id) THEN 'first_term'
        ELSE 'after_gap' END AS continuity
    FROM feature_table
)
GROUP BY continuity
