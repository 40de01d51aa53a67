-- The serving model's metrics per term, by program and overall.
-- uses: slice_metrics
SELECT term_order, group_value AS program, n_samples, positive_rate, mean_probability, roc_auc, average_precision,
    brier_score
FROM slice_metrics
WHERE dimension = 'program'
