-- The stability index and status of each feature in each selection of the log.
-- uses: traffic_bins
SELECT selection, log_date, model_version, feature, input_no, feature_type, n_reference_rows, n_current_rows, n_present,
    sum(psi_term) FILTER (n_current_rows >= 30) AS psi,
    CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_shift' WHEN psi >= 0.25 THEN 'significant_shift'
        ELSE 'insufficient_data' END AS status
FROM traffic_bins
GROUP BY selection, log_date, model_version, feature, input_no, feature_type, n_reference_rows, n_current_rows,
    n_present
