-- Every feature row scored by every saved model. Trees are walked one level per step.
-- uses: linear_terms
WITH RECURSIVE walk AS (
    SELECT student_id, term_id, model_version, member_type, tree_no, node_no
    FROM feature_table JOIN model_nodes ON node_no = 0
    UNION ALL
    SELECT student_id, term_id, model_version, member_type, tree_no,
        CASE WHEN coalesce(number, (text = category)::INT) <= threshold THEN left_no ELSE right_no END
    FROM walk
    JOIN model_nodes USING (model_version, member_type, tree_no, node_no)
    JOIN input_values USING (student_id, term_id, feature)
), members AS (
    SELECT student_id, term_id, model_version, member_type, sum(leaf_value ORDER BY tree_no) AS total,
        CASE member_type WHEN 'random_forest' THEN total / count(*) ELSE 1 / (1 + exp(-total)) END AS probability
    FROM walk JOIN model_nodes USING (model_version, member_type, tree_no, node_no)
    WHERE left_no = -1
    GROUP BY student_id, term_id, model_version, member_type
    UNION ALL
    SELECT student_id, term_id, model_version, 'logistic_regression', intercept + sum(part ORDER BY input_no) AS total,
        1 / (1 + exp(-total))
    FROM linear_terms JOIN model_versions USING (model_version)
    GROUP BY student_id, term_id, model_version, intercept
), combined AS (
    SELECT student_id, term_id, model_version, avg(probability ORDER BY member_type) AS raw_probability,
        max(total) FILTER (member_type = 'logistic_regression') AS log_odds,
        max(probability) FILTER (member_type = 'logistic_regression') AS logistic_probability,
        max(probability) FILTER (member_type = 'random_forest') AS forest_probability,
        max(probability) FILTER (member_type = 'boosted_trees') AS boosted_probability
    FROM members
    GROUP BY ALL
)
SELECT combined.*, model_type,
    CASE model_type WHEN 'logistic_regression' THEN log_odds ELSE raw_probability END AS score,
    1 / (1 + exp(calibration_a * score + calibration_b)) AS persistence_probability,
    CASE WHEN 1 - persistence_probability < low_max THEN 'low'
        WHEN 1 - persistence_probability < medium_max THEN 'medium' ELSE 'high' END AS risk_category
FROM combined JOIN model_versions USING (model_version)
