-- The serving model's score and risk category of every labelled student-term.
-- uses: scored_rows
SELECT student_id, term_id, term_order, persisted_next_term, model_version, raw_probability, persistence_probability,
    risk_probability, risk_category
FROM scored_rows
