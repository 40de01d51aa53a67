-- Per saved version, the stability of its recent traffic, or the train-test distance if that is thin.
-- uses: traffic_stability, ks_train_test
SELECT model_version, feature, 'psi' AS measure, coalesce(psi, 0) AS statistic, status, n_current_rows AS n_recent
FROM traffic_stability
WHERE selection = 'recent' AND n_current_rows >= 30
UNION ALL
SELECT DISTINCT model_version, ks_train_test.feature, 'ks', ks_statistic, NULL, n_current_rows
FROM traffic_stability JOIN ks_train_test ON selection = 'recent' AND n_current_rows < 30
