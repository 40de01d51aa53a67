-- How logged risk categories move under the serving model, which is a logistic one.
-- uses: logged_values, serving_model
WITH rescored AS (
    SELECT id,
        1 / (1 + exp(calibration_b + calibration_a
            * (intercept + sum(weight * (coalesce(number, (text = category)::INT) - center) / spread)))) AS probability,
        CASE WHEN 1 - probability < low_max THEN 'low' WHEN 1 - probability < medium_max THEN 'medium'
            ELSE 'high' END AS band
    FROM serving_model JOIN model_weights USING (model_version) JOIN logged_values USING (feature)
    GROUP BY id, calibration_a, calibration_b, intercept, low_max, medium_max
    HAVING bool_and(number IS NOT NULL OR text IS NOT NULL)
)
SELECT model_version, risk_category AS logged_category, coalesce(band, 'unscorable') AS new_category,
    count(*) AS n_rows,
    avg(persistence_probability) AS mean_logged_probability, avg(probability) AS mean_new_probability
FROM prediction_log LEFT JOIN rescored USING (id)
GROUP BY ALL
