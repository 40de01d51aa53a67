-- The five largest contributions of every feature row.
-- uses: linear_terms, serving_model
SELECT student_id, term_id,
    (row_number() OVER (PARTITION BY student_id, term_id ORDER BY abs(contribution) DESC, input_no))::INT
        AS factor_rank,
    feature, contribution,
    CASE WHEN contribution > 0 THEN 'increases_persistence_likelihood' ELSE 'increases_risk' END AS direction
FROM linear_terms SEMI JOIN serving_model USING (model_version)
QUALIFY factor_rank <= 5
