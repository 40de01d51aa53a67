-- Every saved or logged model version with its traffic.
SELECT model_version, model_type, trained_at_utc, low_max, medium_max, count(id) AS n_logged,
    min(logged_at_utc) AS first_logged_at_utc, max(logged_at_utc) AS last_logged_at_utc,
    count(*) FILTER (risk_category = 'high') / nullif(count(id), 0) AS high_risk_share,
    model_version = (SELECT max(model_version) FROM model_versions) AS is_serving
FROM model_versions FULL JOIN prediction_log USING (model_version)
GROUP BY model_version, model_type, trained_at_utc, low_max, medium_max
