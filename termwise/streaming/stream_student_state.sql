-- Each student's last feature row once every line has been read.
-- uses: feature_table
SELECT student_id, count(*) OVER (PARTITION BY student_id) AS n_terms, term_id AS last_term_id,
    cumulative_credits_attempted, cumulative_credits_completed, cumulative_gpa, gpa_change, academic_momentum,
    prior_term_enrolled_flag
FROM feature_table
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY term_number DESC, term_order DESC) = 1
