-- The records of accepted requests, scored and explained by the serving model, which is a logistic one.
-- uses: request_terms, serving_model
WITH scored AS (
    SELECT request_id, record_no, model_version, sum(part) AS total,
        list({
            feature: feature, contribution: round(contribution, 4),
            direction: CASE WHEN contribution > 0 THEN 'increases_persistence_likelihood' ELSE 'increases_risk' END
        } ORDER BY abs(contribution) DESC, input_no)[:5] AS top_contributing_factors
    FROM request_terms
    GROUP BY ALL
)
SELECT request_id, record_no, record_id,
    1 / (1 + exp(calibration_a * (intercept + total) + calibration_b)) AS persistence_probability,
    1 - persistence_probability AS risk_probability,
    CASE WHEN risk_probability < low_max THEN 'low' WHEN risk_probability < medium_max THEN 'medium' ELSE 'high' END
        AS risk_category,
    'log_odds' AS score_scale, top_contributing_factors, model_version
FROM scored JOIN serving_model USING (model_version) JOIN record_validation USING (request_id, record_no)
