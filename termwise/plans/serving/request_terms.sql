-- Per accepted record, logistic member and input: its value, its part of the log-odds, and its contribution.
-- uses: request_outcomes, model_inputs
WITH inputs AS (
    SELECT request_id, record_no, text,
        CASE field WHEN 'enrollment_intensity' THEN 'enrollment_intensity_numeric' ELSE field END AS feature,
        CASE field WHEN 'enrollment_intensity' THEN (text = 'full_time')::INT ELSE number END AS x
    FROM record_fields JOIN request_outcomes USING (request_id)
    WHERE status = 'accepted'
)
SELECT request_id, record_no, model_version, feature, input_no, x, text,
    sum(weight * (coalesce(x, (text = category)::INT) - center) / spread) AS part,
    part - sum(weight * background_mean) AS contribution
FROM inputs JOIN model_weights USING (feature) JOIN model_inputs USING (feature)
GROUP BY request_id, record_no, model_version, feature, input_no, x, text
