-- Volume and risk mix per version in every seven-day window.
SELECT (logged_at_utc AT TIME ZONE 'UTC')::DATE - days_back::INT AS window_start, model_version, count(*) AS n_logged,
    count(*) FILTER (risk_category = 'low') AS n_low, count(*) FILTER (risk_category = 'medium') AS n_medium,
    count(*) FILTER (risk_category = 'high') AS n_high, avg(1 - persistence_probability) AS mean_risk
FROM (SELECT *, unnest(range(7)) AS days_back FROM prediction_log)
GROUP BY ALL
