-- The size of each dashboard dataset.
-- uses: overview_kpis, risk_band_attrition, risk_histogram, global_importance, persistence_by_term_number
-- uses: bottleneck_report, evaluate_model, drift_report, intervention_impact
SELECT *, (SELECT model_version FROM serving_model) AS model_version
FROM (
    SELECT 'overview_kpis' AS dataset, count(*) AS n_rows FROM overview_kpis
    UNION ALL SELECT 'risk_band_attrition', count(*) FROM risk_band_attrition
    UNION ALL SELECT 'risk_histogram', count(*) FROM risk_histogram
    UNION ALL SELECT 'global_importance', count(*) FROM global_importance
    UNION ALL SELECT 'persistence_by_term_number', count(*) FROM persistence_by_term_number
    UNION ALL SELECT 'bottleneck_report', count(*) FROM bottleneck_report
    UNION ALL SELECT 'evaluate_model', count(*) FROM evaluate_model
    UNION ALL SELECT 'drift_report', count(*) FROM drift_report
    UNION ALL SELECT 'intervention_impact', count(*) FROM intervention_impact
)
