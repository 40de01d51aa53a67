-- How often each payload key is present, null or missing, per logged version.
-- uses: model_inputs
SELECT model_version, payload_key, payload_key IN (SELECT feature FROM model_inputs) AS is_model_input,
    count(*) FILTER (json_type(features, payload_key) <> 'NULL') AS n_present,
    count(*) FILTER (json_type(features, payload_key) = 'NULL') AS n_null,
    count(*) FILTER (json_type(features, payload_key) IS NULL) AS n_missing
FROM prediction_log
JOIN (
    SELECT DISTINCT model_version,
        unnest(json_keys(features) || (SELECT list(feature) FROM model_inputs)) AS payload_key
    FROM prediction_log
) USING (model_version)
GROUP BY model_version, payload_key
