-- The top factors of the students on the outreach list, with their own values.
-- uses: outreach_list, top_factors
SELECT program, risk_rank, student_id, factor_rank, feature, contribution, direction, number AS input_value,
    text AS input_category
FROM outreach_list JOIN top_factors USING (student_id) JOIN input_values USING (student_id, term_id, feature)
WHERE term_order = (SELECT max(term_order) FROM terms)
