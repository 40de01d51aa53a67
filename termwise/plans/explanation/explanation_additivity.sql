-- Base value plus contributions against the score, on the test split.
-- uses: explain_linear, serving_scores
WITH base AS (
    SELECT model_version, intercept + sum(weight * background_mean) AS base_value
    FROM serving_model JOIN model_weights USING (model_version)
    GROUP BY model_version, intercept
), totals AS (
    SELECT *, base_value + total_contribution AS t, 1 / (1 + exp(-t)) AS squashed
    FROM (SELECT student_id, term_id, sum(contribution) AS total_contribution FROM explain_linear GROUP BY ALL)
    JOIN serving_scores USING (student_id, term_id) JOIN base USING (model_version)
)
SELECT student_id, term_id, base_value, total_contribution, raw_probability,
    CASE WHEN abs(squashed - raw_probability) < abs(t - raw_probability) THEN 'log_odds'
        ELSE 'probability' END AS score_scale,
    CASE score_scale WHEN 'log_odds' THEN squashed ELSE t END AS reconstructed_probability,
    abs(reconstructed_probability - raw_probability) <= 1e-6 AS is_additive
FROM totals
