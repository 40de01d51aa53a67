-- Bin shares of several selections of the log: each version's whole and recent traffic against its own baseline,
-- and the newest rows and each day against the serving model's.
-- uses: saved_bins, logged_values, serving_model
WITH selections AS (
    SELECT 'whole' AS selection, NULL::DATE AS log_date, model_version, id
    FROM model_versions LEFT JOIN prediction_log USING (model_version)
    UNION ALL
    SELECT 'recent', NULL, model_version, id
    FROM model_versions LEFT JOIN prediction_log USING (model_version)
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY id DESC) <= 1000
    UNION ALL
    SELECT 'newest', NULL, serving_model.model_version, id
    FROM serving_model LEFT JOIN (SELECT id FROM prediction_log ORDER BY id DESC LIMIT 1000) ON true
    UNION ALL
    SELECT 'day', (logged_at_utc AT TIME ZONE 'UTC')::DATE, (SELECT model_version FROM serving_model), id
    FROM prediction_log
)
SELECT selection, log_date, selections.model_version, feature, saved_bins.input_no, feature_type, n_reference_rows,
    bin_no, category, expected_share, count(id) AS n_current_rows, count(number) + count(text) AS n_present,
    count(*) FILTER (text = category OR (number >= bin_low AND number < bin_high)) AS n_values,
    n_values / nullif(n_present, 0) AS actual_share,
    CASE WHEN n_present > 0 THEN (greatest(actual_share, 1e-4) - greatest(expected_share, 1e-4))
        * ln(greatest(actual_share, 1e-4) / greatest(expected_share, 1e-4)) END AS psi_term
FROM selections JOIN saved_bins USING (model_version) LEFT JOIN logged_values USING (id, feature)
GROUP BY selection, log_date, selections.model_version, feature, saved_bins.input_no, feature_type, n_reference_rows,
    bin_no, category, expected_share
