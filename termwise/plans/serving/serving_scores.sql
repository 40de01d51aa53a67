-- Every feature row scored by the serving model, which is a logistic one.
-- uses: linear_terms, serving_model
SELECT student_id, term_id, model_version, intercept + parts AS log_odds, 1 / (1 + exp(-log_odds)) AS raw_probability,
    1 / (1 + exp(calibration_a * log_odds + calibration_b)) AS persistence_probability,
    1 - persistence_probability AS risk_probability,
    CASE WHEN risk_probability < low_max THEN 'low' WHEN risk_probability < medium_max THEN 'medium' ELSE 'high' END
        AS risk_category
FROM (SELECT student_id, term_id, model_version, sum(part ORDER BY input_no) AS parts FROM linear_terms GROUP BY ALL)
JOIN serving_model USING (model_version)
