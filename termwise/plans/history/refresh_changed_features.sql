-- Feature rows that are new or different after the corrections. Columns that follow from others are not compared.
-- uses: feature_table, merge_corrections
WITH rebuilt AS (
    SELECT merge_corrections.* EXCLUDE (origin),
        (sum(credits_attempted) OVER history)::BIGINT AS cumulative_credits_attempted,
        (sum(credits_completed) OVER history)::BIGINT AS cumulative_credits_completed,
        sum(courses_withdrawn) OVER history AS cumulative_withdrawals,
        sum(courses_repeated) OVER history AS cumulative_repeats,
        round(avg(term_gpa) OVER history, 9) AS cumulative_gpa,
        round(term_gpa - lag(term_gpa, 1, term_gpa) OVER history, 9) AS gpa_change,
        round(coalesce(term_gpa - avg(term_gpa) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0), 9)
            AS academic_momentum,
        (count(*) OVER (PARTITION BY student_id ORDER BY term_order RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING))::INT
            AS prior_term_enrolled_flag
    FROM merge_corrections JOIN terms USING (term_id)
    WINDOW history AS (PARTITION BY student_id ORDER BY term_number, term_order)
), changed AS (
    SELECT * FROM (SELECT * REPLACE (coalesce(persisted_next_term, -1) AS persisted_next_term) FROM rebuilt)
    NATURAL ANTI JOIN (SELECT * REPLACE (coalesce(persisted_next_term, -1) AS persisted_next_term) FROM feature_table)
)
SELECT student_id, term_id, CASE WHEN existed THEN 'updated' ELSE 'inserted' END AS change_type, term_gpa,
    cumulative_gpa, gpa_change, academic_momentum, cumulative_credits_attempted, cumulative_credits_completed,
    prior_term_enrolled_flag
FROM changed LEFT JOIN (SELECT student_id, term_id, true AS existed FROM feature_table) USING (student_id, term_id)
