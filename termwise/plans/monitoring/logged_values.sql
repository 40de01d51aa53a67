-- One row per logged prediction and model input, with a number, a text or neither.
-- uses: model_inputs
SELECT id, model_version, logged_at_utc, feature, input_no,
    CASE WHEN is_numeric AND json_type(features, feature) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (features ->> feature)::DOUBLE END AS number,
    CASE WHEN NOT is_numeric AND json_type(features, feature) = 'VARCHAR' THEN features ->> feature END AS text
FROM (SELECT *, unnest((SELECT list(feature) FROM model_inputs)) AS feature FROM prediction_log)
JOIN model_inputs USING (feature)
