-- The serving model's metrics on the test split.
-- uses: slice_metrics
SELECT model_version, coalesce(n_samples, 0) AS n_samples, positive_rate,
    coalesce(COLUMNS('^(tn|fp|fn|tp|precision_score|recall_score|f1_score)$'), 0), roc_auc, average_precision,
    brier_score
FROM serving_model LEFT JOIN slice_metrics ON dimension = 'test'
