-- The five weightiest inputs of each accepted record under the serving model, which is a logistic one.
-- uses: score_and_log_requests
SELECT request_id, record_no,
    (row_number() OVER (record ORDER BY abs(request_terms.contribution) DESC, input_no))::INT AS factor_rank,
    record_id, model_version, risk_probability, score_scale,
    round(intercept + background, 4) AS base_value,
    round(sum(request_terms.contribution) OVER record, 4) AS total_contribution,
    feature, x AS numeric_value, CASE WHEN x IS NULL THEN text END AS text_value,
    round(request_terms.contribution, 4) AS contribution,
    CASE WHEN request_terms.contribution > 0 THEN 'increases_persistence_likelihood' ELSE 'increases_risk' END
        AS direction
FROM request_terms
JOIN serving_model USING (model_version)
JOIN (SELECT model_version, sum(weight * background_mean) AS background FROM model_weights GROUP BY ALL)
    USING (model_version)
JOIN score_and_log_requests USING (request_id, record_no, model_version)
WINDOW record AS (PARTITION BY request_id, record_no)
QUALIFY factor_rank <= 5
