-- Features from the lines received before 2024, and whether today's differ.
-- uses: feature_table
WITH known AS (
    SELECT * FROM checked_enrollments JOIN terms USING (term_id)
    WHERE len(broken_columns) = 0 AND received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY student_id, term_id ORDER BY line_id DESC) = 1
), earlier AS (
    SELECT student_id, term_id, term_gpa, round(avg(term_gpa) OVER history, 9) AS cumulative_gpa,
        round(coalesce(term_gpa - avg(term_gpa) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0), 9)
            AS academic_momentum,
        (sum(credits_completed) OVER history)::BIGINT AS cumulative_credits_completed,
        (count(*) OVER (PARTITION BY student_id ORDER BY term_order RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING))::INT
            AS prior_term_enrolled_flag
    FROM known
    WINDOW history AS (PARTITION BY student_id ORDER BY term_number, term_order)
)
SELECT earlier.*, term_order IS NULL AS restated FROM earlier NATURAL LEFT JOIN feature_table
