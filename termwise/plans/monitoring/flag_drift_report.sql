-- The 0/1 inputs of the newest thousand logged rows against the train split.
-- uses: input_values, logged_values
WITH trained AS (
    SELECT feature, input_no, avg(number) AS e, count(number) AS n_reference_rows
    FROM model_inputs
    LEFT JOIN (FROM input_values WHERE term_order <= 12 AND persisted_next_term IS NOT NULL) USING (feature, input_no)
    WHERE feature SIMILAR TO '.*_(flag|numeric)'
    GROUP BY ALL
), newest AS (
    SELECT feature, avg((number >= 0.5)::INT) AS a, count(id) AS n_current_rows
    FROM model_inputs
    LEFT JOIN (FROM logged_values QUALIFY dense_rank() OVER (ORDER BY id DESC) <= 1000) USING (feature)
    GROUP BY ALL
), measured AS (
    SELECT *, [[greatest(a, 1e-4), greatest(e, 1e-4)], [greatest(1 - a, 1e-4), greatest(1 - e, 1e-4)]] AS bins,
        CASE WHEN n_current_rows >= 30 AND a IS NOT NULL
            THEN list_sum([(b[1] - b[2]) * ln(b[1] / b[2]) FOR b IN bins]) END AS psi,
        (psi >= 0.1)::INT + (psi >= 0.25)::INT AS level,
        coalesce(['stable', 'moderate_shift', 'significant_shift'][level + 1], 'insufficient_data') AS status
    FROM trained JOIN newest USING (feature)
)
SELECT feature, psi, status, (row_number() OVER (ORDER BY coalesce(level, 0) DESC, feature))::INT AS report_rank,
    first(status) OVER (ORDER BY coalesce(level, 0) DESC, input_no) AS overall_status, n_reference_rows, n_current_rows
FROM measured
