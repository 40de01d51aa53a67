-- The drift report once the whole log has been read.
-- uses: drift_report
SELECT feature, psi, status, overall_status, n_current_rows, (SELECT count(*) FROM prediction_log) AS n_seen
FROM drift_report
