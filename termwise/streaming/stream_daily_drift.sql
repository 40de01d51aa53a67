-- Each day of the log against the serving model's baseline.
-- uses: traffic_stability
SELECT log_date, feature, n_current_rows, n_present AS n_values, psi, status
FROM traffic_stability WHERE selection = 'day'
