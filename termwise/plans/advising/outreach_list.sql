-- The 25 riskiest current students of each program.
-- uses: serving_scores
SELECT program,
    (row_number() OVER (PARTITION BY program ORDER BY round(risk_probability, 12) DESC, student_id))::INT AS risk_rank,
    student_id, risk_probability, risk_category, term_gpa, advising_contact_flag
FROM serving_scores JOIN feature_table USING (student_id, term_id)
WHERE term_order = (SELECT max(term_order) FROM terms) AND is_graduating_term = 0
QUALIFY risk_rank <= 25
