-- Every feature row scored by the newest ensemble.
-- uses: all_model_scores
SELECT student_id, term_id, logistic_probability, forest_probability, boosted_probability, raw_probability,
    persistence_probability, risk_category
FROM all_model_scores
WHERE model_version = (SELECT max(model_version) FROM model_versions WHERE model_type = 'ensemble')
